"""Tests for dead letters, watermark history, constraints and calendar gaps."""

import json
from decimal import Decimal

from millrace.config.feeds import get_all_feeds
from millrace.plans.bronze.staging import stage_table, watermark_history
from millrace.plans.gold.dimensions import build_calendar, currency_table
from millrace.plans.operations.dead_letters import (
    dead_letter_replay,
    retry_dead_letters,
)
from millrace.plans.operations.runs import update_statistics
from millrace.plans.operations.watermarks import purge_watermarks, compute_staleness
from millrace.plans.quality.constraints import count_constraint_violations
from millrace.plans.quality.references import count_calendar_gaps
from millrace.settings import AS_OF
from millrace.sources.landing import Landing
from millrace.storage.warehouse import Load
from tests.compare import get_step_outcomes, collect_rows, collect_sorted_values
from tests.feeds import at, write_tables

_WATERMARK_SCHEMA = """source_system string, source_table string, updated_at timestamp_ntz,
    last_watermark_value timestamp_ntz"""


def payload(
    amount: str = "1", time: str = "2025-01-01T00:00:00", key: str = '"order_id"'
) -> str:
    return f'{{{key}: "A", "last_modified": "{time}", "total_amount": {amount}}}'


# Synthetic payloads, many deliberately invalid, mapped to their expected outcome and amount.
PAYLOADS = {
    payload("1.00005"): ("replayed", Decimal("1.0001")),
    payload("-1.00005"): ("replayed", Decimal("-1.0001")),
    payload("12345678901234.56785"): ("replayed", Decimal("12345678901234.5679")),
    payload('"2.5"'): ("replayed", Decimal("2.5")),
    payload("1e2"): ("replayed", Decimal(100)),
    payload("1e14"): ("replayed", None),
    payload('"1,5"'): ("replayed", None),
    payload("true"): ("replayed", None),
    payload('{"net": 1}'): ("replayed", None),
    payload(key='"ORDER_ID"'): ("invalid", None),
    payload(time="2025-02-29T00:00:00"): ("invalid", None),
    payload(time="2025-01-01T24:00:00"): ("invalid", None),
    payload(time="2025-01-01T00:00:00Z"): ("invalid", None),
    payload(time="2025-01-01T00:00:00.000000"): ("invalid", None),
    payload(time="2025-1-1T00:00:00"): ("invalid", None),
    payload("NaN"): ("malformed", None),
    payload("01"): ("malformed", None),
    payload(key="'order_id'"): ("malformed", None),
    payload() + payload(): ("malformed", None),
    payload() + ', {"_digest": ""}]': ("malformed", None),
    json.dumps(payload()): ("malformed", None),
    "7": ("malformed", None),
}


def test_replay_stages_only_valid_payloads_exactly_once(spark, warehouse, tmp_path):
    common_fields = {
        "source_system": "sage",
        "source_table": "sales_orders",
        "created_at": AS_OF,
    }
    dead_letters = [
        {**common_fields, "dead_letter_id": i, "payload": text, "retry_count": 0}
        for i, text in enumerate(PAYLOADS)
    ]
    landing_dir = write_tables(tmp_path, {"dead_letter": dead_letters})
    outcomes_df = dead_letter_replay(spark, landing_dir, warehouse.root).orderBy(
        "dead_letter_id"
    )
    assert (
        dict(zip(PAYLOADS, outcomes_df.select("outcome", "amount").collect()))
        == PAYLOADS
    )

    replayed_ids = collect_sorted_values(
        outcomes_df.filter("outcome = 'replayed'"), "dead_letter_id"
    )
    resolved_df = warehouse.dead_letters.read().filter("resolved_at IS NOT NULL")
    assert collect_sorted_values(resolved_df, "dead_letter_id") == replayed_ids
    assert dead_letter_replay(spark, landing_dir, warehouse.root).count() == len(
        dead_letters
    ) - len(replayed_ids)
    staging_table = stage_table(warehouse, get_all_feeds()["sage_sales_orders"])
    assert (
        staging_table.read().count() == len(replayed_ids)
        and "watermark" not in staging_table.state
    )


def test_dead_letter_retry_is_persisted_logged_and_idempotent(
    spark, warehouse, awkward
):
    result_df = retry_dead_letters(spark, awkward, warehouse.root, Load("pass"))
    stored_df = warehouse.dead_letters.read()
    shared_columns = result_df.columns[:-2]
    assert collect_rows(stored_df, *shared_columns) == collect_rows(
        result_df, *shared_columns
    )
    unchanged_columns = ["dead_letter_id", "payload", "error_message", "created_at"]
    source_df = Landing(spark, awkward).table("dead_letter")
    assert collect_rows(stored_df, *unchanged_columns) == collect_rows(
        source_df, *unchanged_columns
    )
    retried_count = result_df.filter("retried").count()
    assert get_step_outcomes(warehouse, "pass") == {
        "retry_dead_letters": ("Success", retried_count)
    }

    rerun_df = retry_dead_letters(spark, awkward, warehouse.root, Load("pass"))
    assert collect_rows(rerun_df, *shared_columns) == collect_rows(
        result_df, *shared_columns
    )


def test_update_statistics_preserves_dates_missing_from_log(spark, warehouse, awkward):
    log_df = Landing(spark, awkward).table("job_log")
    before_df = update_statistics(warehouse, log_df, Load()).read()
    after_df = update_statistics(
        warehouse, log_df.filter("start_time >= '2026-01-01'"), Load()
    ).read()
    assert set(collect_rows(after_df, "job_name", "run_date").values()) == {1}
    before_cutoff = "run_date < '2026-01-01'"
    assert collect_rows(after_df.filter(before_cutoff)) == collect_rows(
        before_df.filter(before_cutoff)
    )
    assert collect_rows(after_df) != collect_rows(before_df)


def test_purge_keeps_latest_watermark_per_source(spark, warehouse):
    records = [
        ("sage", "busy", at("2025-12-01T23:59:59"), None),
        ("sage", "busy", at("2025-12-02"), None),
        ("sage", "busy", at("2025-12-31"), None),
        (None, "idle", at("2024-01-01"), None),
        (None, "idle", at("2024-02-01"), None),
    ]
    warehouse.store(
        watermark_history(warehouse).name,
        spark.createDataFrame(records, _WATERMARK_SCHEMA),
    )
    assert purge_watermarks(warehouse, Load(at=AS_OF)) == 2
    remaining_df = watermark_history(warehouse).read()
    assert set(remaining_df.collect()) == {records[1], records[2], records[4]}
    assert purge_watermarks(warehouse, Load(at=AS_OF)) == 0


def test_staleness_counts_hour_boundaries_and_sorts_oldest_first(spark):
    update_times = [
        "2026-01-01T01:00",
        "2025-12-31T23:59",
        "2025-12-31",
        "2025-12-30T23:59",
        None,
    ]
    records = [("sage", str(time), time and at(time), None) for time in update_times]
    staleness_df = compute_staleness(
        spark.createDataFrame(records, _WATERMARK_SCHEMA), AS_OF
    )
    assert staleness_df.select("hours_since_update", "status").collect() == [
        (None, "STALE"),
        (25, "STALE"),
        (24, "OK"),
        (1, "OK"),
        (-1, "OK"),
    ]


def test_constraint_audit_detects_rows_that_bypassed_load_validation(spark, warehouse):
    rows = [("EUR", 1, 1), ("EUR", 2, -1), ("EUR", 3, None), ("GBP", 3, 1)]
    table = currency_table(warehouse)
    columns = ["currency_code", "currency_key", "exchange_rate"]
    table.publish(table.appending(spark.createDataFrame(rows, columns)))
    violations_df = count_constraint_violations(warehouse).select(
        "rule_name", "violations"
    )
    assert dict(violations_df.collect()) == {
        "positive_rate": 1,
        "unique_code": 2,
        "unique_key": 1,
    }


def test_consecutive_missing_calendar_days_count_as_one_gap(spark):
    complete_df = build_calendar(spark, (2024, 2024))
    incomplete_df = complete_df.filter("month <> 2 AND date_key <> 20240704")
    gaps_df = count_calendar_gaps(
        incomplete_df, {"daily": complete_df, "empty": complete_df.limit(0)}
    )
    assert dict(gaps_df.select("table_name", "gap_count").collect()) == {
        "dim_date": 2,
        "daily": 30,
        "empty": 0,
    }
