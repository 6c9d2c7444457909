"""Streaming row counts and extraction lag for each feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import hour_start, interval_to_seconds
from millrace.storage.table import Table
from millrace.storage.warehouse import Load, Warehouse
from millrace.streaming.streams import Streams

LAG_TARGET = timedelta(minutes=15)

_WINDOW_COLUMN = "window_start"


def arrival_table(warehouse: Warehouse) -> Table:
    return warehouse.table("feed_arrivals", ["feed", _WINDOW_COLUMN])


def start_feed_arrivals(streams: Streams) -> StreamingQuery:
    """Maintain the row count and maximum lag for each feed and extraction hour.

    The aggregation state is one row per feed and hour. It grows with time rather than data
    volume, so windows are never closed and late files are still counted.
    """
    warehouse = streams.warehouse
    lag = F.col("extracted_at") - F.col("change_time")
    by_feed_hour = streams.deliveries().groupBy(
        "feed", hour_start("extracted_at").alias(_WINDOW_COLUMN)
    )
    hourly_stats_df = by_feed_hour.agg(
        F.count("*").alias("row_count"),
        F.count_if(lag > LAG_TARGET).alias("over_target"),
        interval_to_seconds(F.max(lag)).alias("max_lag_seconds"),
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        table = arrival_table(warehouse)
        if table.has_load(load.id):
            # Spark only saves state when a batch is evaluated, so replayed batches must run too.
            batch_df.write.format("noop").mode("append").save()
        warehouse.load_table(
            table, load, lambda *_: table.upserting(batch_df.repartition("feed"))
        )

    return streams.each_batch(
        "feed_arrivals", hourly_stats_df, process_batch, mode="update"
    )


def stream_feed_arrivals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each feed's hourly count and lag with new rows, and return all hourly windows."""
    streams = Streams.open(spark, data_dir, warehouse_dir)
    start_feed_arrivals(streams).awaitTermination()
    return arrival_table(streams.warehouse).read()
