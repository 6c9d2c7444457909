"""Jobs that replay feed history into the staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import get_all_feeds, get_erp_feeds
from millrace.operators.frames import union_all
from millrace.plans.bronze.staging import (
    StagingArea,
    load_bronze,
    get_stage_load_history,
)
from millrace.settings import DOCUMENT_CUTOFF
from millrace.sources.replay import JobCall, load_number_sql
from millrace.storage.warehouse import Load


def _stage_and_read(job: JobCall, feed_name: str) -> DataFrame:
    """Stage one feed with strict watermark filtering and return its staging table."""
    feed = get_all_feeds()[feed_name]
    warehouse = job.run(
        partial(load_bronze, feeds=[feed], strict=True), DOCUMENT_CUTOFF
    )
    staged = StagingArea(warehouse).read(feed)
    return staged.selectExpr(
        "change_id",
        f"{load_number_sql()} AS load_no",
        "source_system",
        "natural_key",
        "last_modified",
        "is_deleted",
        *(
            name
            for name in feed.columns
            if name not in (feed.watermark_column, "source_system")
        ),
    )


def bronze_load_sage_sales_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Stage Sage sales orders incrementally using a watermark."""
    return _stage_and_read(
        JobCall.open(spark, data_dir, warehouse_dir, load), "sage_sales_orders"
    )


def bronze_load_sage_invoices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Stage Sage invoices and payments incrementally using a watermark."""
    return _stage_and_read(
        JobCall.open(spark, data_dir, warehouse_dir, load), "sage_invoices"
    )


def bronze_load_sap_sales_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Stage SAP sales orders incrementally using a watermark."""
    return _stage_and_read(
        JobCall.open(spark, data_dir, warehouse_dir, load), "sap_sales_orders"
    )


def bronze_load_sap_invoices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Stage SAP invoices incrementally using a watermark."""
    return _stage_and_read(
        JobCall.open(spark, data_dir, warehouse_dir, load), "sap_invoices"
    )


def bronze_load_custom_inventory(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Stage inventory records incrementally, rejecting those with a negative quantity."""
    return _stage_and_read(
        JobCall.open(spark, data_dir, warehouse_dir, load), "custom_inventory"
    )


def run_bronze_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Stage all ERP feeds in two loads and report each load's row counts and resulting watermark.

    The second load reads only changes after the first load's watermark. Late-arriving changes are
    skipped; ``bronze_late_row_recovery`` backfills them.
    """
    job = JobCall.open(spark, data_dir, warehouse_dir, load)
    feeds = get_erp_feeds()
    warehouse = job.run(partial(load_bronze, feeds=feeds, strict=True), DOCUMENT_CUTOFF)
    return get_stage_load_history(warehouse, feeds).selectExpr(
        f"{load_number_sql()} AS load_no",
        "source_system",
        "source_table",
        "rows_written AS rows_staged",
        "rows_rejected",
        "watermark",
    )


def bronze_late_row_recovery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Backfill and return the late-arriving changes that strict watermark loads skipped.

    After recovery, the staging tables contain every valid change from their feeds exactly once.
    """
    job = JobCall.open(spark, data_dir, warehouse_dir, load)
    feeds = get_erp_feeds()
    for current_load, landing_snapshot in job.loads(DOCUMENT_CUTOFF):
        load_bronze(job.warehouse, landing_snapshot, feeds, current_load, strict=True)
    recovery_load = Load(f"{current_load.id}/recovery", current_load.at)
    load_bronze(job.warehouse, job.landing, feeds, recovery_load)
    columns = ["change_id", "natural_key", "last_modified", "extracted_at"]
    return union_all(
        StagingArea(job.warehouse)
        .read(feed)
        .filter(F.col("load_id") == recovery_load.id)
        .select(F.lit(feed.name).alias("feed"), *columns)
        for feed in feeds
    )
