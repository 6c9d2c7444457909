"""Tests that an initial load avoids unnecessary full-row scans and shuffles. All orders are synthetic."""

from pathlib import Path
from threading import Lock

import pyarrow.parquet as pq
import pytest

from millrace import settings
from millrace.config.feeds import get_all_feeds, get_entity_feeds
from millrace.model import ORDER, PRODUCT, VENDOR
from millrace.plans.bronze.staging import (
    StagingArea,
    load_bronze,
    stage_feed,
    stage_table,
)
from millrace.plans.gold.facts import ORDER_BOOK
from millrace.plans.gold.loading import load_gold
from millrace.plans.silver.canonical import Silver, load_silver, merge_records
from millrace.plans.silver.rebuild import rebuild_silver
from millrace.sources.landing import Landing
from millrace.storage import scratch, table
from millrace.storage.warehouse import Load, Warehouse
from tests.compare import collect_rows, collect_sorted_values
from tests.feeds import at, make_change, write_tables

ORDERS = get_all_feeds()["sage_sales_orders"]


@pytest.fixture
def plans(monkeypatch, capsys) -> dict[str, str]:
    """Capture the physical plan of each DataFrame written, keyed by output path."""
    plans_by_path = {}
    original_write = scratch.write_measured

    def capture_plan_and_write(df, path, *args, **kwargs):
        with explain_lock:
            df.explain()
            plans_by_path[path] = capsys.readouterr().out
        return original_write(df, path, *args, **kwargs)

    explain_lock = Lock()
    for module in (scratch, table):
        monkeypatch.setattr(module, "write_measured", capture_plan_and_write)
    return plans_by_path


def test_unique_changes_are_staged_in_read_order(spark, warehouse, tmp_path):
    ids = [number * 37 % 101 for number in range(101)]
    rows = [
        make_change("2025-01-01", order_id="A", change_id=n)
        for n in [200, *ids, 200, 200]
    ]
    landing = Landing(spark, write_tables(tmp_path / "landing", {ORDERS.name: rows}))
    assert stage_feed(warehouse, landing, ORDERS, Load()) == 102
    staged_ids = [
        row.change_id for row in stage_table(warehouse, ORDERS).read().collect()
    ]
    assert [n for n in staged_ids if n != 200] == ids


@pytest.mark.parametrize(
    ("has_copies", "broadcast_keys"), [(False, 100), (True, 100), (True, 1)]
)
def test_deletes_and_null_key_rows_are_staged_separately_from_upserts(
    spark, tmp_path, has_copies, broadcast_keys
):
    session, day = spark.newSession(), "2025-01-01"
    session.conf.set(settings.BROADCAST_KEYS, str(broadcast_keys))
    upserts = [make_change(day, order_id=order_id) for order_id in ("A", "A", "")]
    upserts.append(make_change(None, day, order_id="B", is_deleted=None))
    deletes_and_null_keys = [
        make_change(day, order_id="A", is_deleted=True),
        make_change(day),
        make_change(day, is_deleted=None),
    ]
    rows_to_duplicate = [
        make_change(day, order_id="C"),
        make_change(day, order_id="D", is_deleted=True),
        make_change(day),
    ]
    duplicates = (
        [
            *rows_to_duplicate,
            *rows_to_duplicate,
            rows_to_duplicate[0] | {"is_deleted": True},
        ]
        if has_copies
        else []
    )
    rows = [*upserts, *deletes_and_null_keys, *duplicates]
    landing = Landing(session, write_tables(tmp_path / "landing", {ORDERS.name: rows}))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    stage_feed(warehouse, landing, ORDERS, Load())

    def get_change_ids(changes: list[dict]) -> set[int]:
        return {row["change_id"] for row in changes}

    staging_table = stage_table(warehouse, ORDERS)
    assert collect_sorted_values(staging_table.read(), "change_id") == sorted(
        get_change_ids(rows)
    )
    ids_per_file = [
        get_change_ids(pq.read_table(file).to_pylist())
        for file in Path(staging_table.path).rglob("*.parquet")
    ]
    assert ids_per_file and not any(
        ids & get_change_ids(upserts) and ids & get_change_ids(deletes_and_null_keys)
        for ids in ids_per_file
    )


def test_deletes_and_duplicates_are_separated_in_the_same_scan(spark, tmp_path, plans):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [make_change("2025-01-01", order_id="A")] * 2 + [
        make_change("2025-01-01", is_deleted=True)
    ]
    landing = Landing(session, write_tables(tmp_path, {ORDERS.name: rows}))
    assert stage_feed(Warehouse(session), landing, ORDERS, Load()) == 2
    [plan] = [plan for path, plan in plans.items() if "/bronze_" in path]
    assert (
        sum("FileScan" in line and "order_id" in line for line in plan.splitlines())
        == 2
    )
    assert plan.count("BroadcastHashJoin") == 2


@pytest.mark.parametrize(("changes_of_one", "shuffles"), [(0, 1), (2000, 2)])
def test_large_table_loads_with_one_shuffle_unless_keys_are_skewed(
    spark, tmp_path, plans, changes_of_one, shuffles
):
    session = spark.newSession()
    session.conf.set(settings.PRUNE_ABOVE_ROWS, "0")
    session.conf.set(settings.SLICE_ROWS, "100")
    days = ("2025-01-03", "2025-01-02")
    rows = [
        make_change(day, order_id=str(n), status=day)
        for day in days
        for n in range(200)
    ]
    rows += [make_change("2025-01-01", order_id="7") for _ in range(changes_of_one)]
    folder = write_tables(
        tmp_path / "landing", {ORDERS.name: rows, "sap_sales_orders": []}
    )
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    merge_records(warehouse, Landing(session, folder), ORDER, Load())
    stored_rows = collect_rows(
        Silver(warehouse).live(ORDER), "order_number", "order_status"
    )
    assert stored_rows == {(str(n), days[0]): 1 for n in range(200)}
    [path] = [path for path in plans if "/silver_sales_order/" in path]
    assert plans[path].count("Exchange") == shuffles
    files = sorted(Path(path).glob("*.parquet"))
    order_numbers = [
        n for file in files for n in pq.read_table(file)["order_number"].to_pylist()
    ]
    assert order_numbers == sorted(order_numbers)
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "ZSTD"


def test_single_scan_closes_deleted_records_regardless_of_change_history(
    spark, warehouse, tmp_path, plans
):
    def make_order_change(order_id: str | None, day: int | None, **values) -> dict:
        return make_change(
            day and f"2025-01-0{day}", "2025-02-01", order_id=order_id, **values
        )

    versions = [
        ("closed", 1),
        ("closed", 3),
        ("back", 3),
        ("untimed", None),
        ("", 1),
        (None, 1),
    ]
    deletions = [("closed", day) for day in (2, 4, 5)]
    deletions += [("back", 2), ("untimed", None), ("unseen", 2), ("", 1), (None, 2)]
    rows = [
        make_order_change(order_id, day, status=f"day {day}")
        for order_id, day in versions
    ]
    rows += [
        make_order_change(order_id, day, is_deleted=True) for order_id, day in deletions
    ]
    tables = {ORDERS.name: rows * 2, "sap_sales_orders": []}
    merge_records(
        warehouse, Landing(spark, write_tables(tmp_path, tables)), ORDER, Load()
    )
    jan_1, jan_2, jan_3, jan_4, jan_5 = (at(f"2025-01-0{day}") for day in range(1, 6))
    deleted_df = Silver(warehouse).latest(ORDER).filter("is_deleted")
    columns = [
        "order_number",
        "order_status",
        "valid_from",
        "valid_to",
        "last_modified",
    ]
    assert collect_rows(deleted_df, *columns) == {
        ("closed", "day 3", jan_3, jan_4, jan_5): 1,
        ("untimed", "day None", None, None, None): 1,
        ("unseen", None, None, jan_2, jan_2): 1,
        ("", "day 1", jan_1, jan_1, jan_1): 1,
    }
    assert collect_sorted_values(Silver(warehouse).live(ORDER), "order_number") == [
        "back"
    ]
    [plan] = [plan for path, plan in plans.items() if "/silver_sales_order/" in path]
    # Expect two scans: one for deleted records and one for active records.
    assert (
        sum("FileScan" in line and "order_id" in line for line in plan.splitlines())
        == 2
    )


def test_rebuild_parses_each_payload_once_for_records_and_dead_letters(
    spark, warehouse, tmp_path, plans
):
    tables = {
        ORDERS.name: [
            make_change("2025-01-01", order_id="A"),
            make_change("2025-01-01"),
        ],
        "sap_sales_orders": [make_change("2025-01-01", vbeln="B")],
    }
    landing = Landing(spark, write_tables(tmp_path / "landing", tables))
    load_bronze(warehouse, landing, get_entity_feeds(ORDER.name), Load())
    plans.clear()
    assert rebuild_silver(warehouse, Load(), [ORDER]) == 2
    assert collect_sorted_values(warehouse.dead_letters.read(), "error_message") == [
        "missing_key"
    ]
    assert sum(plan.count("Generate inline") for plan in plans.values()) == len(tables)


def test_silver_load_and_rebuild_do_not_call_count(
    spark, warehouse, tmp_path, monkeypatch
):
    day = "2025-01-01"
    tables = {
        ORDERS.name: [
            make_change(day, order_id="A"),
            make_change(None, day, order_id="A"),
            make_change(day),
        ]
        * 2,
        "sap_sales_orders": [],
        "product_master": [make_change(day, product_sku=""), make_change(day)],
    }
    landing = Landing(spark, write_tables(tmp_path / "landing", tables))
    load_bronze(warehouse, landing, get_entity_feeds(ORDER.name, PRODUCT.name), Load())
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("rows were counted")
    )
    assert load_silver(warehouse, Load(), [ORDER, PRODUCT]) == 3
    assert rebuild_silver(warehouse, Load(), [ORDER]) == 1
    stored_rows = collect_rows(
        Silver(warehouse).live(ORDER), "order_number", "last_modified"
    )
    assert stored_rows == {("A", at(day)): 1}
    assert (
        collect_sorted_values(warehouse.dead_letters.read(), "error_message")
        == ["missing_key"] * 2
    )


def test_size_bound_is_known_for_new_changes_but_not_for_subset_of_large_feed(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(settings.PRUNE_ABOVE_ROWS, "4")
    staging_area = StagingArea(Warehouse(session))
    positions = []
    for party_types in (["customer"] * 3, ["customer", "vendor"]):
        rows = [
            make_change("2025-01-01", party_type=party_type, party_id="P")
            for party_type in party_types
        ]
        landing = Landing(session, write_tables(tmp_path, {"party_master": rows}))
        stage_feed(
            staging_area.warehouse, landing, get_all_feeds()["party_master"], Load()
        )
        positions.append(staging_area.position(VENDOR))
    assert [staging_area.size_bound(VENDOR, since) for since in (None, *positions)] == [
        None,
        2,
        0,
    ]


@pytest.mark.parametrize(
    ("id_length", "join"), [(5, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_facts_are_shuffled_only_when_dimension_is_too_large_to_broadcast(
    spark, tmp_path, plans, id_length, join
):
    session = spark.newSession()
    customer_id = "C" * id_length
    day = "2025-01-01"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.BROADCAST_KEYS, "100")
    tables = {
        ORDERS.name: [
            make_change(day, order_id="A", order_date=at(day), customer_id=customer_id)
        ],
        "sap_sales_orders": [],
        "party_master": [make_change(day, party_type="customer", party_id=customer_id)],
    }
    landing = Landing(session, write_tables(tmp_path, tables))
    warehouse = Warehouse(session)
    load_gold(warehouse, landing, Load(), [ORDER_BOOK])
    assert collect_sorted_values(
        ORDER_BOOK.table(warehouse).read(), "customer_key"
    ) == [1]
    [plan] = [plan for path, plan in plans.items() if "/gold_fact_order_book/" in path]
    assert join in plan
