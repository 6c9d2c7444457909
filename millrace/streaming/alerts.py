"""Hourly failure alerts from the stream of run log records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import date_key, hour_start
from millrace.operators.narrowing import KeySet, filter_to_batch_range
from millrace.storage.scratch import Scratch
from millrace.storage.table import Draft, Table
from millrace.storage.warehouse import Load, TableVersions, Warehouse
from millrace.streaming.streams import Streams

_JOB_WINDOW_KEY = ["job_name", "window_start"]


def alert_table(warehouse: Warehouse) -> Table:
    return warehouse.table("job_failure_alerts", _JOB_WINDOW_KEY)


def _extract_run_outcomes(log_df: DataFrame) -> DataFrame:
    succeeded = F.col("status") == "Success"
    failed = F.col("status") == "Failed"
    return log_df.filter(succeeded | failed).select(
        "job_name",
        hour_start("created_at").alias("window_start"),
        date_key(F.to_date("created_at")).alias("date_key"),
        "job_id",
        succeeded.alias("succeeded"),
        F.when(failed, F.col("created_at")).alias("first_failure"),
        F.when(failed, F.struct("created_at", "log_id", "error_message")).alias(
            "last_failure"
        ),
    )


def _aggregate_per_run(outcomes_df: DataFrame) -> DataFrame:
    """Aggregate to one row per run and hour. Partial results can be safely re-aggregated."""
    return outcomes_df.groupBy("date_key", "job_id", *_JOB_WINDOW_KEY).agg(
        F.max("succeeded").alias("succeeded"),
        F.min("first_failure").alias("first_failure"),
        F.max("last_failure").alias("last_failure"),
    )


def _build_alerts(outcomes_df: DataFrame) -> DataFrame:
    return (
        _aggregate_per_run(outcomes_df)
        .groupBy(_JOB_WINDOW_KEY)
        .agg(
            F.count("first_failure").alias("failed_runs"),
            F.count_if("succeeded").alias("successful_runs"),
            F.min("first_failure").alias("first_failure_at"),
            F.max("last_failure")["error_message"].alias("last_error"),
        )
        .filter("failed_runs > 0")
    )


def start_failure_alerts(streams: Streams) -> StreamingQuery:
    """Maintain one alert per job and hour with failures, updating it when late records arrive.

    Streaming aggregations do not support exact distinct counts, so each micro-batch stores its
    per-run outcomes and the affected hours are recomputed from that table.
    """
    warehouse = streams.warehouse

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        outcomes = warehouse.table("job_outcomes")
        alerts = alert_table(warehouse)

        def recompute_alerts(last_versions: TableVersions, scratch: Scratch) -> Draft:
            df = outcomes.read()
            if alerts.exists:
                df = KeySet.of(batch_df, _JOB_WINDOW_KEY, scratch).keep(
                    filter_to_batch_range(df, batch_df, "date_key")
                )
            return alerts.upserting(_build_alerts(df))

        runs_df = _aggregate_per_run(batch_df).sortWithinPartitions("date_key")
        warehouse.load_table(outcomes, load, lambda *_: outcomes.appending(runs_df))
        warehouse.load_table(alerts, load, recompute_alerts)

    return streams.each_batch(
        "failure_alerts",
        _extract_run_outcomes(streams.control_table("job_log")),
        process_batch,
    )


def stream_job_failure_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process new run log records and return one alert per job and hour with failures."""
    streams = Streams.open(spark, data_dir, warehouse_dir)
    start_failure_alerts(streams).awaitTermination()
    return alert_table(streams.warehouse).read()
