"""Jobs that maintain the dimension tables and surrogate keys."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.model import ORDER_LINE, PRODUCT, Entity
from millrace.operators.keys import with_dense_keys
from millrace.operators.versions import changed_columns, compare_snapshots
from millrace.plans.gold.dimensions import (
    DIM_CUSTOMER,
    DIM_LOCATION,
    DIM_PRODUCT,
    DIM_VENDOR,
    Dimension,
    currency_table,
    merge_currencies,
    merge_dimension,
)
from millrace.settings import AS_OF, DIMENSION_CUTOFFS, DOCUMENT_CUTOFF
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource
from millrace.sources.replay import JobCall, load_number_sql
from millrace.storage.scratch import Scratch
from millrace.storage.table import Draft, Table
from millrace.storage.warehouse import Load, TableVersions, Warehouse


def _replay_dimension_loads(job: JobCall, dimension: Dimension) -> DataFrame:
    warehouse = job.run(
        partial(merge_dimension, dimension=dimension), *DIMENSION_CUTOFFS
    )
    return dimension.table(warehouse).read()


def gold_dim_product(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Incrementally load the SCD2 product dimension, tracking name, cost and category."""
    return _replay_dimension_loads(
        JobCall.open(spark, data_dir, warehouse_dir, load), DIM_PRODUCT
    )


def gold_dim_customer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Incrementally load the SCD2 customer dimension, tracking address and region."""
    return _replay_dimension_loads(
        JobCall.open(spark, data_dir, warehouse_dir, load), DIM_CUSTOMER
    )


def gold_dim_vendor(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Incrementally load the SCD2 vendor dimension, tracking name and payment terms."""
    return _replay_dimension_loads(
        JobCall.open(spark, data_dir, warehouse_dir, load), DIM_VENDOR
    )


def gold_dim_location(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Incrementally load the SCD2 location dimension, tracking name, region and country."""
    return _replay_dimension_loads(
        JobCall.open(spark, data_dir, warehouse_dir, load), DIM_LOCATION
    )


def gold_dim_currency(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Merge two batches and return one row per currency with its latest exchange rate."""
    job = JobCall.open(spark, data_dir, warehouse_dir, load)
    for load, batch in job.loads(DOCUMENT_CUTOFF, only_new=True):
        merge_currencies(job.warehouse, batch, load, as_of=max(load.at, AS_OF))
    return currency_table(job.warehouse).read().drop("quote")


def scd2_classify_changes(
    spark: SparkSession, data_dir: str, last_load_at: datetime = DIMENSION_CUTOFFS[-1]
) -> DataFrame:
    """Classify each product as new, changed, same or absent, and list its changed columns.

    This is a dry run, so a bulk change in a source can be caught before it creates SCD2 versions.
    """
    landing = Landing(spark, data_dir)
    tracked_columns = DIM_PRODUCT.tracked
    before_df = landing.before(last_load_at).members(
        PRODUCT, "product_sku", *tracked_columns
    )
    after_df = landing.members(PRODUCT, "product_sku", *tracked_columns)
    return compare_snapshots(
        before_df, after_df, ["product_sku"], tracked_columns
    ).select(
        "product_sku",
        "change_type",
        changed_columns(tracked_columns).alias("changed_columns"),
        F.col("old.standard_cost").alias("old_cost"),
        F.col("new.standard_cost").alias("new_cost"),
    )


def key_map_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table(
        f"gold_keys_{entity.name}", entity.key, surrogate_key="surrogate_key"
    )


def extend_key_map(
    warehouse: Warehouse, source: RecordSource, entity: Entity, load: Load
) -> int:
    """Assign the next available surrogate keys to unmapped natural keys, in natural key order."""
    table = key_map_table(warehouse, entity)

    def prepare_draft(since: TableVersions, scratch: Scratch) -> Draft:
        keys_df = source.changes(entity, since).select(entity.key).dropna()
        new_keys_df = keys_df.distinct()
        if table.exists:
            new_keys_df = new_keys_df.join(
                table.read_near(keys_df, entity.key, scratch), entity.key, "left_anti"
            )
        key_map_df = with_dense_keys(
            new_keys_df, "surrogate_key", entity.key, table.last_key, scratch
        )
        return table.appending(key_map_df.withColumn("load_id", F.lit(load.id)))

    return warehouse.load_table(table, load, prepare_draft, source.position(entity))


def surrogate_key_assignment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Assign order lines dense, deterministic surrogate keys that are stable across loads.

    Each load continues the sequence in natural key order. Deleted lines retain their keys.
    """
    job = JobCall.open(spark, data_dir, warehouse_dir, load)
    warehouse = job.run(
        partial(extend_key_map, entity=ORDER_LINE), DOCUMENT_CUTOFF, only_new=True
    )
    key_map_df = key_map_table(warehouse, ORDER_LINE).read()
    return key_map_df.selectExpr(
        *ORDER_LINE.key, "surrogate_key", f"{load_number_sql()} AS load_no"
    )
