"""Measure the source-to-gold latency of order changes from a job log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import (
    MIN_TIMESTAMP,
    timestamp_ntz_lit,
    interval_to_seconds,
)
from millrace.model import ORDER
from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import MaxBefore, order_with_range_slices
from millrace.plans.operations.runs import get_successful_runs
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource
from millrace.storage.scratch import Scratch

GOLD_LATENCY_TARGET = timedelta(hours=4)


def _reverse_time_key(time_column: str) -> Column:
    """Return a sort key that orders timestamps from latest to earliest."""
    return timestamp_ntz_lit(MIN_TIMESTAMP) - F.col(time_column)


def with_completion_time(
    df: DataFrame,
    runs_df: DataFrame,
    job_name: Column,
    ready_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``: the earliest end of the job's runs starting at or after ``ready_column``.

    Start and ready times are unioned into one timeline per job and scanned in reverse, in daily
    slices. This avoids a range join between each row and all later runs.
    """
    keyed_df = df.withColumns(
        {"job_name": job_name, "place": _reverse_time_key(ready_column)}
    )
    join_keys = ["job_name", "place"]
    run_starts_df = runs_df.groupBy(
        "job_name", _reverse_time_key("start_time").alias("place")
    ).agg(F.max(_reverse_time_key("end_time")).alias("end"), F.lit(False).alias("asks"))
    events_df = union_all(
        [
            run_starts_df,
            keyed_df.selectExpr(*join_keys, "true AS asks").dropna().distinct(),
        ]
    )
    day_bucket = F.expr("place DIV INTERVAL 1 DAY")
    timeline = order_with_range_slices(
        events_df, ["job_name"], ["place", "asks"], day_bucket
    )
    matches_df = timeline.scan(first=MaxBefore("end")).rows.filter("asks")
    end_times_df = matches_df.select(
        *join_keys,
        (timestamp_ntz_lit(MIN_TIMESTAMP) - F.col("first")).alias(output_column)
    )
    return lookup_join(keyed_df, end_times_df, join_keys).drop(*join_keys)


def compute_gold_latencies(
    source: RecordSource,
    log_df: DataFrame,
    silver_job: str = "silver_sales_order",
    target: timedelta = GOLD_LATENCY_TARGET,
) -> DataFrame:
    """Return each order change with its latency and the times it reached staging, silver and gold.

    Changes from the same poll are processed as one batch, so runs are looked up once per poll.
    """
    scratch = Scratch(log_df.sparkSession)
    poll_key = ["feed", "extracted_at"]
    successful_runs_df = get_successful_runs(log_df).filter("end_time >= start_time")
    runs_df = scratch.pin(
        successful_runs_df.select("job_name", "start_time", "end_time")
    ).rows
    changes_df = source.changes(ORDER).select(
        *ORDER.key, "change_id", "last_modified", *poll_key
    )
    is_logged = F.col("extracted_at") >= log_df.select(F.min("start_time")).scalar()
    polls_df = (
        changes_df.select(poll_key)
        .filter(is_logged)
        .distinct()
        .withColumn("is_logged", F.lit(True))
    )
    for job_name, ready_column, output_column in (
        (F.concat(F.lit("bronze_"), "feed"), "extracted_at", "staged_at"),
        (F.lit(silver_job), "staged_at", "silver_at"),
        (F.lit("gold_fact_sales"), "silver_at", "gold_at"),
    ):
        polls_df = scratch.pin(
            with_completion_time(
                polls_df, runs_df, job_name, ready_column, output_column
            )
        ).rows
    latency = interval_to_seconds(F.col("gold_at") - F.col("last_modified"))
    outcome = (
        F.when(F.isnull("is_logged"), "before_log")
        .when(F.isnull("gold_at"), "pending")
        .when(F.isnull("last_modified"), "untimed")
        .when(latency <= target.total_seconds(), "on_time")
        .otherwise("late")
    )
    return lookup_join(changes_df.distinct(), polls_df, poll_key).select(
        "source_system",
        "change_id",
        "order_number",
        F.col("last_modified").alias("change_time"),
        "staged_at",
        "silver_at",
        "gold_at",
        latency.alias("latency_seconds"),
        outcome.alias("outcome"),
    )


def order_gold_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order change's source-to-gold latency against the four-hour target.

    The outcome is 'before_log' if the change landed before any logged run, 'pending' if it has not
    reached gold, 'untimed' if it has no change time, and otherwise 'on_time' or 'late'.
    """
    landing = Landing(spark, data_dir)
    return compute_gold_latencies(
        landing, landing.table("job_log"), "silver_sales_orders"
    )
