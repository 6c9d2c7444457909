"""Tests for the data that canonical (silver) loads persist, beyond the rows their jobs return."""

import json
from decimal import Decimal

from millrace.model import CUSTOMER, ORDER
from millrace.plans.quality.rules import quarantine_orders
from millrace.plans.silver.canonical import Silver, append_new_records, merge_records
from millrace.plans.silver.orders import order_status_canonical
from millrace.sources.landing import Landing
from millrace.storage.warehouse import Load
from tests.compare import collect_rows, collect_sorted_values
from tests.feeds import at, make_change, write_tables


def orders(spark, landing_dir, *rows) -> Landing:
    tables = {"sage_sales_orders": list(rows), "sap_sales_orders": []}
    return Landing(spark, write_tables(landing_dir, tables))


def test_stale_change_does_not_overwrite_or_undelete_records(
    spark, warehouse, tmp_path
):
    landing = orders(
        spark,
        tmp_path / "first",
        make_change("2025-01-05", order_id="kept", status=None),
        make_change("2025-01-01", order_id="gone", status="Draft"),
        make_change("2025-01-03", order_id="gone", is_deleted=True),
        make_change("2025-01-05", order_id="gone", is_deleted=True),
    )
    stale_changes = [
        make_change("2024-12-04", order_id=order_id, status="Closed")
        for order_id in ("kept", "gone")
    ]
    assert merge_records(warehouse, landing, ORDER, Load()) == 2
    assert (
        merge_records(
            warehouse, orders(spark, tmp_path / "late", *stale_changes), ORDER, Load()
        )
        == 0
    )
    assert merge_records(warehouse, landing, ORDER, Load()) == 0
    stored_df = Silver(warehouse).latest(ORDER)
    assert collect_rows(stored_df, "order_number", "order_status", "is_current") == {
        ("kept", None, True): 1,
        ("gone", "Draft", False): 1,
    }
    assert collect_sorted_values(stored_df.filter("is_deleted"), "valid_to") == [
        at("2025-01-03")
    ]


def test_late_arriving_change_between_deletions_becomes_closed_version(
    spark, warehouse, tmp_path
):
    def merge_and_get_version(batch_name: str, *rows) -> tuple:
        merge_records(
            warehouse, orders(spark, tmp_path / batch_name, *rows), ORDER, Load()
        )
        [row] = Silver(warehouse).latest(ORDER).collect()
        return row.is_current, row.order_status, row.valid_from, row.valid_to

    deletions = [
        make_change(f"2025-01-0{day}", order_id="A", is_deleted=True) for day in (3, 7)
    ]
    assert merge_and_get_version("first", *deletions) == (
        False,
        None,
        None,
        at("2025-01-03"),
    )
    late_update = make_change("2025-01-04", order_id="A", status="Closed")
    assert merge_and_get_version("second", late_update) == (
        False,
        "Closed",
        at("2025-01-04"),
        at("2025-01-07"),
    )
    late_deletion = make_change("2025-01-05", order_id="A", is_deleted=True)
    assert merge_and_get_version("third", late_deletion) == (
        False,
        "Closed",
        at("2025-01-04"),
        at("2025-01-05"),
    )


def test_rows_with_missing_key_or_unknown_type_become_dead_letters(
    spark, warehouse, tmp_path
):
    parties = [
        ("customer", "C"),
        ("customer", None),
        ("vendor", None),
        ("robot", "R"),
        (None, "N"),
    ]
    rows = [
        make_change("2025-01-01", party_type=party_type, party_id=party_id)
        for party_type, party_id in parties
    ]
    landing = Landing(spark, write_tables(tmp_path, {"party_master": rows}))
    assert [merge_records(warehouse, landing, CUSTOMER, Load()) for _ in range(2)] == [
        1,
        0,
    ]
    error_messages = collect_sorted_values(
        warehouse.dead_letters.read(), "error_message"
    )
    assert error_messages == ["missing_key", "missing_key,unknown_kind", "unknown_kind"]


def test_insert_only_load_does_not_update_existing_orders(spark, warehouse, tmp_path):
    table = warehouse.table("first_seen", ORDER.key)
    landing = orders(
        spark,
        tmp_path / "feed",
        make_change("2025-01-01", order_id="A", status="Draft"),
    )
    assert append_new_records(warehouse, table, landing.changes(ORDER), Load()) == 1
    later_changes = [
        make_change("2025-02-01", order_id=order_id, status="Closed")
        for order_id in "AB"
    ]
    changes_df = orders(spark, tmp_path / "feed", *later_changes).changes(ORDER)
    assert [
        append_new_records(warehouse, table, changes_df, Load()) for _ in range(2)
    ] == [1, 0]
    stored_rows = collect_rows(table.read(), "order_number", "order_status")
    assert stored_rows == {("A", "Draft"): 1, ("B", "Closed"): 1}


def test_each_change_is_accepted_or_quarantined_exactly_once(spark, warehouse, awkward):
    landing = Landing(spark, awkward)
    for _ in range(2):
        quarantined_df = quarantine_orders(warehouse, landing, Load())
    key_columns = ["source_system", "change_id"]
    valid_keys = collect_rows(
        warehouse.table("checked_sales_order").read(), *key_columns
    )
    all_keys = collect_rows(landing.changes(ORDER).distinct(), *key_columns)
    assert valid_keys + collect_rows(quarantined_df, *key_columns) == all_keys
    dead_letters = warehouse.dead_letters.read().collect()
    dead_letter_keys = [
        (row.source_system, json.loads(row.payload)["change_id"])
        for row in dead_letters
    ]
    assert sorted(dead_letter_keys) == sorted(all_keys - valid_keys)
    assert {(row.retry_count, row.resolved_at) for row in dead_letters} == {(0, None)}


def test_unmapped_statuses_are_counted(spark, warehouse, tmp_path):
    statuses = [" dRAFT ", "On Hold", "On Hold", "A", None]
    rows = [
        make_change(
            "2025-01-01", order_id=str(i), status=status, total_amount=Decimal(1)
        )
        for i, status in enumerate(statuses)
    ]
    order_status_canonical(
        spark, orders(spark, tmp_path / "feed", *rows).folder, warehouse.root
    )
    unmapped_df = warehouse.table("unmapped_order_status").read()
    counts = dict(unmapped_df.select("source_status", "orders").collect())
    assert counts == {"On Hold": 2, "A": 1, None: 1}
