"""Data profiling for feeds: missing values, duplicates and key cardinality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.config.feeds import Feed, get_erp_feeds
from millrace.functions.conditions import all_not_null
from millrace.functions.dates import month_start
from millrace.functions.text import concat_key
from millrace.operators.frames import union_all
from millrace.operators.narrowing import KeySet
from millrace.sources.landing import Landing
from millrace.storage.scratch import Scratch

# 2 ** 14 registers per sketch keep the standard error of a distinct count under 1%.
SKETCH_BITS = 14


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null and blank values in every column in a single pass."""
    blank_counts = [
        F.count_if(F.trim(name) == "") if dtype == "string" else F.lit(0)
        for name, dtype in df.dtypes
    ]
    counts_df = df.agg(
        F.count("*").alias("row_count"),
        F.lit(df.columns).alias("column_name"),
        F.array(*map(F.count, df.columns)).alias("filled"),
        F.array(*blank_counts).alias("blank_count"),
    )
    column_stats = F.inline(F.arrays_zip("column_name", "filled", "blank_count"))
    return counts_df.select("row_count", column_stats).selectExpr(
        "column_name",
        "row_count",
        "row_count - filled AS null_count",
        "blank_count",
        "try_divide(row_count - filled, row_count) AS null_share",
    )


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and blank values in every column of the ERP feeds.

    A blank is a string that is empty or contains only spaces, which a null check would miss.
    """
    landing = Landing(spark, data_dir)
    return union_all(
        count_missing_values(landing.read(feed)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in get_erp_feeds()
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record versions that were delivered more than once.

    ``kind`` is 'repeated' for a duplicate of the same delivery, 'resent' for the same content with
    a new change ID, and 'conflict' if the content differs. A first pass over the key columns finds
    the duplicated versions, so that only their contents need to be compared.
    """
    landing = Landing(spark, data_dir)

    def read_versions(feed: Feed) -> DataFrame:
        return landing.read(feed).select(
            F.lit(feed.name).alias("feed"),
            concat_key(feed.record_key).alias("record_key"),
            F.col(feed.watermark_column).alias("change_time"),
            "change_id",
            F.struct(*feed.columns, "is_deleted").alias(feed.name),
        )

    feeds = get_erp_feeds()
    version_key = ["feed", "record_key", "change_time"]
    deliveries_df = union_all(map(read_versions, feeds)).filter(
        all_not_null(version_key)
    )
    duplicates_df = KeySet.of(
        deliveries_df, version_key, Scratch(spark), more_than=1
    ).keep(deliveries_df)
    variants_df = duplicates_df.groupBy(
        *version_key, *(feed.name for feed in feeds)
    ).agg(F.count("*").alias("copies"), F.count_distinct("change_id").alias("changes"))
    versions_df = variants_df.groupBy(version_key).agg(
        F.sum("copies").alias("row_count"),
        F.sum("changes").alias("change_count"),
        F.count("*").alias("variant_count"),
    )
    duplicate_kind = (
        F.when(F.col("variant_count") > 1, "conflict")
        .when(F.col("change_count") > 1, "resent")
        .otherwise("repeated")
    )
    return versions_df.filter("row_count > 1").withColumn("kind", duplicate_kind)


def feed_key_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct record keys per feed, to detect bulk reloads.

    Builds one HyperLogLog sketch per month in a single pass and merges them for cumulative counts.
    """
    # Hash the keys first because the sketch ignores empty strings.
    key_hash = F.when(F.isnotnull("record_key"), F.xxhash64("record_key"))
    deliveries_df = Landing(spark, data_dir).deliveries()
    monthly_df = deliveries_df.groupBy(
        "feed", month_start("extracted_at").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key_hash, SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("feed").orderBy("month")
    )
    return monthly_df.select(
        "feed",
        "month",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("distinct_keys"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_keys_to_date"),
    )
