"""Extracts driven by column mappings, and the raw payload archive for auditing."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config import ConfigError
from millrace.config.feeds import Feed, get_all_feeds
from millrace.operators.frames import union_all
from millrace.operators.latest import deduplicate_changes
from millrace.session import run_concurrently
from millrace.sources.landing import Landing
from millrace.sources.payloads import from_payload, source_system_column, to_payload
from millrace.storage.warehouse import Warehouse


def extract_mapped_feeds(
    warehouse: Warehouse, landing: Landing, feeds: Sequence[Feed]
) -> DataFrame:
    """Write each feed's changes with its column mapping applied and return their union.

    Nothing is loaded if any mapping references a column missing from its source schema.
    """

    def validate_mapping(feed: Feed) -> None:
        source_cols = {name.lower() for name in landing.as_delivered(feed).columns}
        if missing := [
            name for name in feed.column_mapping if name.lower() not in source_cols
        ]:
            raise ConfigError(
                f"source {feed.name} does not deliver {', '.join(missing)}"
            )

    def extract_feed(feed: Feed) -> DataFrame:
        changes = deduplicate_changes(landing.read(feed))
        mapped = changes.select(
            source_system_column(feed).alias("source_system"),
            F.lit(feed.source_table).alias("source_table"),
            "change_id",
            *(
                F.col(source).alias(target)
                for source, target in feed.column_mapping.items()
            ),
        )
        return warehouse.store(f"extract_{feed.name}", mapped)

    run_concurrently(
        warehouse.spark, (partial(validate_mapping, feed) for feed in feeds)
    )
    return union_all(
        run_concurrently(
            warehouse.spark, (partial(extract_feed, feed) for feed in feeds)
        )
    )


def config_mapped_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract every feed that has a column mapping, so new sources only need configuration."""
    feeds = [feed for feed in get_all_feeds().values() if feed.column_mapping]
    return extract_mapped_feeds(
        Warehouse(spark, warehouse_dir), Landing(spark, data_dir), feeds
    )


def bronze_raw_payload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed_name: str = "sap_sales_orders",
) -> DataFrame:
    """Archive each change of a feed as JSON, then parse typed rows from the archive alone.

    The archive preserves the source data, including deletes and rows without a key, so a load can
    be audited or replayed after a mapping change.
    """
    feed = get_all_feeds()[feed_name]
    changes = deduplicate_changes(Landing(spark, data_dir).read(feed))
    payloads = changes.select(to_payload(feed.types).alias("raw_payload"))
    archive = Warehouse(spark, warehouse_dir).store(f"audit_{feed.name}", payloads)
    parsed = archive.withColumn("restored", from_payload("raw_payload", feed.schema))
    change_id, *other_cols = (f"restored.{name}" for name in feed.types)
    return parsed.select(change_id, "raw_payload", *other_cols)
