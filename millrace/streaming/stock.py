"""Current stock levels per product and warehouse, maintained from streamed inventory readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.model import INVENTORY
from millrace.operators.frames import union_all
from millrace.operators.latest import get_last_per_group
from millrace.plans.gold.facts import STOCK_POSITION_KEY, READING_ORDER, STOCK_MEASURES
from millrace.plans.reports.inventory import get_current_stock_levels
from millrace.plans.silver.canonical import merge_records, silver_table
from millrace.sources.records import RecordSource
from millrace.storage.scratch import Scratch
from millrace.storage.table import Draft, Table
from millrace.storage.warehouse import Load, TableVersions, Warehouse
from millrace.streaming.streams import Batch, Streams


def levels_table(warehouse: Warehouse) -> Table:
    return warehouse.table("stock_levels", STOCK_POSITION_KEY)


def update_levels(warehouse: Warehouse, batch: RecordSource, load: Load) -> None:
    """Merge a batch of inventory readings and recompute the affected stock positions.

    Each position takes the latest of its stored level and its new readings. Historical readings
    are only scanned for a replacement when the batch corrects, reassigns or deletes the reading
    behind a stored level.
    """
    merge_records(warehouse, batch, INVENTORY, load)
    readings = silver_table(warehouse, INVENTORY)
    levels = levels_table(warehouse)

    def compute_levels(readings_df: DataFrame) -> DataFrame:
        latest_df = get_current_stock_levels(readings_df.filter("is_current"))
        return latest_df.select(
            *STOCK_POSITION_KEY, "inventory_id", *READING_ORDER, *STOCK_MEASURES
        )

    def stage_levels(last_versions: TableVersions, scratch: Scratch) -> Draft:
        if not levels.exists:
            return levels.replacing(compute_levels(readings.read()))
        changes_df = readings.read(last_versions.get(readings.name, 0))
        invalidated = levels.read(
            only=levels.keys_of(changes_df, INVENTORY.key, scratch)
        )
        invalidated = scratch.pin(invalidated.select(STOCK_POSITION_KEY))
        new_df = compute_levels(changes_df)
        existing_df = levels.read(
            only=levels.keys_of(new_df, STOCK_POSITION_KEY, scratch)
        )
        candidate_dfs = [
            new_df,
            existing_df.join(invalidated.rows, STOCK_POSITION_KEY, "left_anti"),
        ]
        if invalidated.size:
            history_df = readings.read(
                only=readings.keys_of(invalidated.rows, STOCK_POSITION_KEY, scratch)
            )
            candidate_dfs.append(compute_levels(history_df))
        latest_df = get_last_per_group(
            union_all(candidate_dfs), STOCK_POSITION_KEY, READING_ORDER
        )
        return levels.upserting(latest_df, clearing=invalidated.rows)

    warehouse.load_table(
        levels, load, stage_levels, {readings.name: readings.last_change}
    )


def start_stock_levels(streams: Streams) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, load: Load) -> None:
        update_levels(streams.warehouse, Batch(batch_df), load)

    return streams.each_batch("stock_levels", streams.judged(INVENTORY), process_batch)


def stream_stock_levels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the readings received since the last run and return the current stock levels."""
    streams = Streams.open(spark, data_dir, warehouse_dir)
    start_stock_levels(streams).awaitTermination()
    return levels_table(streams.warehouse).read().drop("change_id")
