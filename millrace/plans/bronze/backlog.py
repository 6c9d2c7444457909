"""Batch planning and late-arriving row detection for watermark-based loads."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import Feed, get_erp_feeds
from millrace.functions.dates import timestamp_ntz_lit, interval_to_seconds
from millrace.operators.batching import find_batch_end, plan_batches
from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import MaxBefore, order_with_range_slices
from millrace.session import run_concurrently
from millrace.settings import BATCH_SIZE
from millrace.sources.landing import Landing
from millrace.storage.scratch import Scratch


def bronze_capped_batch(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = datetime(2024, 2, 1),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return each feed's next size-capped batch after the watermark, with its new watermark.

    All changes that share the batch's last timestamp are included. Otherwise the next load, which
    starts strictly after the new watermark, would skip them.
    """
    landing = Landing(spark, data_dir)
    changed_at = F.col("change_time")

    def get_next_batch(feed: Feed) -> DataFrame:
        pending = landing.deliveries([feed]).filter(
            changed_at > timestamp_ntz_lit(watermark)
        )
        batch_end = timestamp_ntz_lit(
            find_batch_end(pending, "change_time", batch_size) or watermark
        )
        return (
            pending.filter(changed_at <= batch_end)
            .drop("extracted_at")
            .withColumn("next_watermark", batch_end)
        )

    batches = run_concurrently(
        spark, (partial(get_next_batch, feed) for feed in get_erp_feeds())
    )
    return union_all(batches).distinct()


def bronze_backlog_batches(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Plan each feed's full backlog as consecutive size-capped batches, null timestamps first.

    A batch holds ``batch_size`` changes plus any that share its last timestamp. Its maximum change
    time is the starting watermark for the next batch.
    """
    changes = Landing(spark, data_dir).deliveries()
    histogram = changes.groupBy("feed", F.col("change_time").alias("time")).agg(
        F.count_distinct("change_id").alias("frequency")
    )
    return plan_batches(histogram, batch_size).selectExpr(
        "feed",
        "int(batch_no) AS batch_no",
        "row_count",
        "first_time AS first_change_time",
        "last_time AS watermark",
    )


def compute_poll_watermarks(deliveries: DataFrame) -> DataFrame:
    """Compute the watermark ``before`` and ``after`` each poll, assuming one load per poll."""
    polls = deliveries.groupBy("feed", "extracted_at").agg(
        F.max("change_time").alias("newest")
    )
    daily_slices = order_with_range_slices(
        polls, ["feed"], ["extracted_at"], F.to_date("extracted_at")
    )
    watermarks = daily_slices.scan(before=MaxBefore("newest")).rows
    return watermarks.selectExpr(
        "feed", "extracted_at", "before", "greatest(before, newest) AS after"
    )


def watermark_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving changes and how far each is behind the watermark.

    Assumes each feed is loaded at every poll. A change is missed if its timestamp is null or not
    after the watermark from earlier polls. These rows need to be reloaded.
    """
    deliveries = Landing(spark, data_dir).deliveries()
    poll_keys = ["feed", "extracted_at"]
    watermarks = compute_poll_watermarks(deliveries).selectExpr(
        *poll_keys, "before AS watermark"
    )
    # Materialize the watermarks so the planner knows their size and can avoid shuffling deliveries.
    joined = lookup_join(
        deliveries, Scratch(spark).pin(watermarks).rows, poll_keys, "inner"
    )
    missed = joined.filter("coalesce(change_time, watermark) <= watermark").distinct()
    lateness = F.col("watermark") - F.col("change_time")
    return missed.withColumn("seconds_behind", interval_to_seconds(lateness))
