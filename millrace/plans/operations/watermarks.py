"""Source freshness monitoring and watermark retention."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import Feed
from millrace.functions.conditions import is_true
from millrace.functions.dates import (
    count_time_boundaries,
    timestamp_ntz_lit,
    interval_to_seconds,
)
from millrace.operators.frames import constant_rows, union_all
from millrace.operators.joins import lookup_join
from millrace.operators.latest import get_last_per_group
from millrace.plans.bronze.staging import watermark_history
from millrace.settings import STALE_HOURS, WATERMARK_RETENTION_DAYS
from millrace.sources.landing import Landing
from millrace.storage.scratch import Scratch
from millrace.storage.warehouse import Load, Warehouse

SOURCE_KEY = ["source_system", "source_table"]


def feed_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that landed within the 15-minute and 4-hour targets, per feed and day.

    Lag is measured from change time to extraction time. Duplicate deliveries are counted once.
    """
    changes_df = Landing(spark, data_dir).deliveries().drop("record_key").distinct()
    lag = F.col("extracted_at") - F.col("change_time")
    return changes_df.groupBy(
        "feed", F.to_date("extracted_at").alias("landed_date")
    ).agg(
        F.count("*").alias("changes"),
        F.count_if(F.isnull("change_time")).alias("untimed"),
        F.count_if(lag <= timedelta(minutes=15)).alias("within_15_min"),
        F.count_if(lag <= timedelta(hours=4)).alias("within_4_hours"),
        interval_to_seconds(F.max(lag)).alias("max_lag_seconds"),
    )


def compute_staleness(
    watermarks_df: DataFrame, as_of: datetime, threshold_hours: int = STALE_HOURS
) -> DataFrame:
    """Return the latest watermark record per source with its age in clock hours, oldest first.

    A source that has never been updated is also marked stale.
    """
    age_hours = count_time_boundaries(
        F.col("updated_at"), timestamp_ntz_lit(as_of), timedelta(hours=1)
    )
    status = F.when(age_hours <= threshold_hours, "OK").otherwise("STALE")
    latest_df = get_last_per_group(
        watermarks_df, SOURCE_KEY, ["updated_at", "last_watermark_value"]
    )
    staleness_df = latest_df.withColumns(
        {"hours_since_update": age_hours, "status": status}
    )
    return staleness_df.orderBy("updated_at", *SOURCE_KEY)


def compute_feed_staleness(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    as_of: datetime,
    threshold_hours: int = STALE_HOURS,
) -> DataFrame:
    """Run ``compute_staleness`` on the stored history, treating feeds with no records as stale.

    ``is_in_future`` flags a watermark later than ``as_of``. Strict loads skip all changes older
    than that watermark.
    """
    history_table = watermark_history(warehouse)
    source_keys = (
        F.struct(
            *(
                F.lit(getattr(feed, name)).cast("string").alias(name)
                for name in SOURCE_KEY
            )
        )
        for feed in feeds
    )
    null_timestamps = dict.fromkeys(
        ["updated_at", "last_watermark_value"], F.lit(None).cast("timestamp_ntz")
    )
    expected_df = constant_rows(warehouse.spark, {}).select(
        F.inline(F.array(*source_keys))
    )
    watermark_dfs = [
        expected_df.withColumns(null_timestamps),
        *([history_table.read()] if history_table.exists else []),
    ]
    staleness_df = compute_staleness(union_all(watermark_dfs), as_of, threshold_hours)
    return staleness_df.withColumn(
        "is_in_future",
        is_true(F.col("last_watermark_value") > timestamp_ntz_lit(as_of)),
    )


def purge_watermarks(
    warehouse: Warehouse, load: Load, retention_days: int = WATERMARK_RETENTION_DAYS
) -> int:
    """Delete expired records from the watermark history, then log and return the number deleted.

    The latest record for each source never expires, since losing it would force a full reload.
    """
    table = watermark_history(warehouse)
    if not table.exists:
        return 0
    history_df = table.read()
    # A struct join key is null-safe, so feeds with a null source system still match.
    keyed_df = history_df.withColumn("source", F.struct(*SOURCE_KEY))
    latest_df = keyed_df.groupBy("source").agg(F.max("updated_at").alias("newest"))
    is_expired = F.col("updated_at") < F.least(
        "newest", timestamp_ntz_lit(load.at - timedelta(retention_days))
    )
    flagged_df = lookup_join(keyed_df, latest_df, ["source"])
    flagged_df = flagged_df.select(
        *history_df.columns, is_true(is_expired).alias("expired")
    )
    with warehouse.step("cleanup_old_watermarks", load) as run, Scratch(
        warehouse.spark
    ) as scratch:
        materialized = scratch.pin(flagged_df, expired=F.count_if("expired"))
        run.rows = materialized.metrics["expired"]
        if run.rows:
            table.publish(
                table.replacing(materialized.rows.filter("NOT expired").drop("expired"))
            )
        return run.rows
