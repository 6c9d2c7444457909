"""Tests for watermark-based loads, failure handling and config-driven sources."""

import json
import os
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest

from millrace.config import CONFIG_DIR_ENV_VAR, ConfigError, read_config
from millrace.config.feeds import get_all_feeds
from millrace.plans.bronze.extracts import bronze_raw_payload, extract_mapped_feeds
from millrace.plans.bronze.staging import load_bronze, stage_feed, stage_table
from millrace.plans.loads.restart import InjectedFailure, FaultInjectingWarehouse
from millrace.plans.operations.watermarks import compute_feed_staleness
from millrace.plans.silver.jobs import silver_sales_orders
from millrace.settings import AS_OF
from millrace.sources.landing import Landing
from millrace.storage.warehouse import Load
from tests.compare import get_step_outcomes, collect_rows, collect_sorted_values
from tests.feeds import at, make_change, write_tables

ORDERS = get_all_feeds()["sage_sales_orders"]
READINGS = get_all_feeds()["custom_inventory"]


@pytest.fixture
def deliver(spark, tmp_path):
    def write_to_landing(feed, *rows) -> Landing:
        return Landing(
            spark, write_tables(tmp_path / "landing", {feed.name: list(rows)})
        )

    return write_to_landing


def test_strict_load_counts_skipped_rows_and_non_strict_load_recovers_them(
    warehouse, deliver
):
    first_change = make_change("2025-01-02", order_id="first")
    assert (
        stage_feed(
            warehouse, deliver(ORDERS, first_change, first_change), ORDERS, Load()
        )
        == 1
    )
    landing = deliver(
        ORDERS,
        make_change("2025-01-01", "2025-01-05", order_id="late"),
        make_change("2025-01-02", "2025-01-05", order_id="tied"),
        make_change(None, "2025-01-05", order_id="untimed"),
        make_change("2025-01-02T00:00:00.000001", "2025-01-05", order_id="newer"),
    )
    assert stage_feed(warehouse, landing, ORDERS, Load(), strict=True) == 1
    assert stage_table(warehouse, ORDERS).state["rows_passed_by"] == 3
    assert stage_feed(warehouse, landing, ORDERS, Load()) == 3
    table = stage_table(warehouse, ORDERS)
    assert collect_sorted_values(table.read(), "natural_key") == [
        "first",
        "late",
        "newer",
        "tied",
        "untimed",
    ]
    assert table.state["watermark"] == "2025-01-02T00:00:00.000001"


def test_null_timestamp_rows_are_staged_once_when_watermark_is_unset(
    warehouse, deliver
):
    landing = deliver(ORDERS, make_change(None, "2025-01-01"))
    row_counts = [
        stage_feed(warehouse, landing, ORDERS, Load(), strict=True) for _ in range(2)
    ]
    assert (
        row_counts == [1, 0]
        and stage_table(warehouse, ORDERS).state["watermark"] is None
    )


def test_future_dated_change_is_flagged_without_blocking_later_loads(
    warehouse, deliver
):
    timestamps = [
        ("2099-01-01", "2025-01-02"),
        ("2025-01-03", None),
        ("2020-01-01", "2020-01-01"),
    ]
    for changed_at, extracted_at in timestamps:
        landing = deliver(ORDERS, make_change(changed_at, extracted_at))
        assert load_bronze(warehouse, landing, [ORDERS], Load(at=AS_OF)) == 1
    staleness_df = compute_feed_staleness(warehouse, [ORDERS, READINGS], AS_OF)
    assert set(
        collect_rows(staleness_df, "source_table", "status", "is_in_future")
    ) == {
        ("sales_orders", "OK", True),
        ("inventory", "STALE", False),
    }


def test_reads_only_new_files_and_skips_redelivered_rows(warehouse, deliver):
    old_change = make_change("2025-01-01", order_id="old")
    landing = deliver(ORDERS, old_change)
    stage_feed(warehouse, landing, ORDERS, Load())
    [ingested_file] = Path(landing.path(ORDERS.name)).iterdir()
    original_stat = ingested_file.stat()
    # Corrupt the file, preserving its size and mtime, so that reading it again would fail.
    ingested_file.write_bytes(bytes(original_stat.st_size))
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        stage_feed(
            warehouse,
            deliver(ORDERS, old_change, make_change("2025-01-02")),
            ORDERS,
            Load(),
        )
        == 1
    )


def test_failed_load_writes_only_log_entry_and_dead_letter(spark, warehouse, deliver):
    stage_feed(warehouse, deliver(ORDERS, make_change("2025-01-01")), ORDERS, Load())
    landing = deliver(ORDERS, make_change("2025-02-01"))
    table_name = "bronze_sage_sales_orders"
    with pytest.raises(InjectedFailure):
        stage_feed(
            FaultInjectingWarehouse(spark, warehouse.root, table_name),
            landing,
            ORDERS,
            Load("again"),
        )
    table = stage_table(warehouse, ORDERS)
    assert (table.read().count(), table.state["watermark"]) == (
        1,
        "2025-01-01T00:00:00",
    )
    assert get_step_outcomes(warehouse, "again") == {table_name: ("Failed", 0)}
    assert collect_sorted_values(warehouse.dead_letters.read(), "source_table") == [
        table_name
    ]

    assert stage_feed(warehouse, landing, ORDERS, Load("again")) == 1
    assert get_step_outcomes(warehouse, "again") == {table_name: ("Success", 1)}
    landing = deliver(ORDERS, make_change("2025-03-01"))
    assert stage_feed(warehouse, landing, ORDERS, Load("again")) == 0


def test_rejected_row_is_dead_lettered_once_and_does_not_advance_watermark(
    warehouse, deliver
):
    invalid_row = make_change(
        "2025-06-01", inventory_id="bad", quantity_reserved=Decimal("-0.0001")
    )
    landing = deliver(
        READINGS,
        make_change("2025-01-01", inventory_id="good"),
        invalid_row,
        invalid_row,
    )
    assert [stage_feed(warehouse, landing, READINGS, Load()) for _ in range(2)] == [
        1,
        0,
    ]
    assert stage_table(warehouse, READINGS).state["watermark"] == "2025-01-01T00:00:00"
    [dead_letter] = warehouse.dead_letters.read().collect()
    assert (dead_letter.source_id, dead_letter.error_message) == (
        "bad",
        "negative_quantity",
    )
    assert json.loads(dead_letter.payload)["quantity_reserved"] == -0.0001


@pytest.mark.parametrize("strict", [False, True])
def test_row_limited_loads_drain_backlog_without_splitting_timestamp_ties(
    warehouse, deliver, strict
):
    days = [1, 2, 2, 2, 3, 4, 5]
    landing = deliver(ORDERS, *(make_change(f"2025-01-0{day}") for day in days))
    row_counts = [
        stage_feed(warehouse, landing, ORDERS, Load(), 2, strict) for _ in range(4)
    ]
    assert row_counts == [4, 2, 1, 0]


def test_raw_payload_is_single_line_json_with_all_columns(strained, awkward):
    for payload in collect_sorted_values(
        bronze_raw_payload(strained, awkward), "raw_payload"
    ):
        assert "\n" not in payload
        assert (
            json.loads(payload).keys()
            == get_all_feeds()["sap_sales_orders"].types.keys()
        )


def test_rejects_mapping_of_missing_column_before_loading(spark, warehouse, awkward):
    with pytest.raises(ConfigError, match="no column colour"):
        replace(ORDERS, column_mapping={"colour": "shade"})
    feed_with_extra_column = replace(
        ORDERS,
        columns=ORDERS.columns | {"colour": "string"},
        column_mapping={"colour": "shade"},
    )
    with pytest.raises(ConfigError, match="does not deliver colour"):
        extract_mapped_feeds(
            warehouse, Landing(spark, awkward), [READINGS, feed_with_extra_column]
        )
    assert not warehouse.table("extract_custom_inventory").exists


def test_rejects_unknown_entity():
    with pytest.raises(ConfigError, match="unknown entity sales_orders"):
        replace(ORDERS, entities={"sales_orders": {}})


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_new_erp_source_requires_only_configuration(
    spark, tmp_path, monkeypatch, file_format
):
    mapping = {"order_number": "nr", "total_amount": "cents * 0.01"}
    source = {
        "source_system": "mill",
        "source_table": "orders",
        "format": file_format,
        "columns": {"nr": "int", "cents": "bigint", "stamp": "timestamp_ntz"},
        "record_key": ["nr"],
        "watermark_column": "stamp",
        "entities": {"sales_order": {"columns": mapping}},
    }
    sources = {
        ORDERS.name: read_config("sources.json")[ORDERS.name],
        "mill_orders": source,
    }
    (tmp_path / "sources.json").write_text(json.dumps(sources))
    monkeypatch.setenv(CONFIG_DIR_ENV_VAR, str(tmp_path))
    folder = write_tables(
        tmp_path / "landing", {ORDERS.name: [make_change("2025-01-01", order_id="7")]}
    )
    row = (1, 7, 1250, at("2025-01-01"), False, at("2025-01-01"))
    source_df = spark.createDataFrame([row], get_all_feeds()["mill_orders"].schema)
    source_df.write.save(f"{folder}/mill_orders.{file_format}", file_format)

    orders_df = silver_sales_orders(spark, folder)
    assert collect_rows(orders_df, "source_system", "order_number", "total_amount") == {
        ("sage", "7", None): 1,
        ("mill", "7", Decimal("12.5")): 1,
    }
