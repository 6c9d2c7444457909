"""Order streams: staging every row and upserting changes into the canonical table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.model import ORDER
from millrace.plans.silver.canonical import Silver, merge_records
from millrace.sources.records import RecordSource
from millrace.storage.warehouse import Load
from millrace.streaming.streams import Batch, Streams


def _select_staged_orders(source: RecordSource) -> DataFrame:
    return source.changes(ORDER).selectExpr(
        "source_system",
        "change_id",
        "order_number AS natural_key",
        "customer_id",
        "ordered_at AS order_date",
        "total_amount",
        "order_status AS source_status",
        "last_modified",
        "is_deleted",
        "extracted_at",
    )


def _stage_folder(streams: Streams) -> str:
    return f"{streams.warehouse.root}/streamed_orders"


def start_order_staging(streams: Streams) -> StreamingQuery:
    """Append incoming order rows to the staging directory using the exactly-once file sink."""
    writer = _select_staged_orders(streams).writeStream.format("parquet")
    return streams.start("order_staging", writer.option("path", _stage_folder(streams)))


def stream_bronze_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the order rows received since the last run and return all staged rows."""
    streams = Streams.open(spark, data_dir, warehouse_dir)
    start_order_staging(streams).awaitTermination()
    return spark.read.schema(_select_staged_orders(streams.landing).schema).parquet(
        _stage_folder(streams)
    )


def start_order_upsert(streams: Streams) -> StreamingQuery:
    """Upsert order changes into the canonical table using the batch load's merge logic."""

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        merge_records(streams.warehouse, Batch(batch_df), ORDER, load)

    return streams.each_batch("order_upsert", streams.judged(ORDER), process_batch)


def stream_silver_order_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the order changes received since the last run and return the current orders."""
    streams = Streams.open(spark, data_dir, warehouse_dir)
    start_order_upsert(streams).awaitTermination()
    orders_df = Silver(streams.warehouse).live(ORDER)
    return orders_df.selectExpr(
        *ORDER.key,
        "change_id",
        "customer_id AS customer_natural_key",
        "order_date",
        "total_amount",
        "order_status",
        "last_modified",
        "data_quality_score",
    )
