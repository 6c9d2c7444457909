"""Jobs that load, merge and repair individual fact tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import timestamp_ntz_lit
from millrace.model import ORDER
from millrace.operators.joins import lookup_join
from millrace.operators.versions import compare_snapshots
from millrace.plans.gold.dimensions import DIM_CUSTOMER, merge_dimension
from millrace.plans.gold.facts import (
    ORDER_BOOK,
    STOCK_POSITION_KEY,
    PROCUREMENT,
    SALES,
    SALES_HEADER,
    SHIPMENTS,
    STOCK,
    STOCK_MEASURES,
    Fact,
)
from millrace.plans.gold.loading import (
    load_gold,
    merge_fact,
    resolve_late_arriving_members,
)
from millrace.plans.silver.canonical import Silver, merge_records
from millrace.settings import DIMENSION_CUTOFFS, DOCUMENT_CUTOFF, UNKNOWN_KEY
from millrace.sources.replay import JobCall
from millrace.storage.warehouse import Load, Warehouse


def build_star_schema(job: JobCall, fact: Fact) -> Warehouse:
    """Load one fact and its dimensions directly from the full feeds and return the warehouse."""
    return job.run(partial(load_gold, facts=[fact]))


def _load_and_read_fact(job: JobCall, fact: Fact) -> DataFrame:
    return fact.table(build_star_schema(job, fact)).read()


def _dimension_reference_columns(fact: Fact) -> list[str]:
    """List each dimension's natural key (unless in the grain), match flag and surrogate key."""
    columns = []
    for dimension in fact.dimensions:
        if dimension.id_column not in fact.grain:
            columns.append(dimension.id_column)
        columns += [
            f"{dimension.key} > 0 AS {dimension.entity.name}_known",
            dimension.key,
        ]
    return columns


def gold_fact_sales_header(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Load the sales fact at order grain, with current customer and location keys.

    Each order is modeled as a single line with one unit of the unknown product. Orders with a
    missing date or a negative total are rejected.
    """
    return _load_and_read_fact(
        JobCall.open(spark, data_dir, warehouse_dir, load), SALES_HEADER
    ).selectExpr(
        *SALES_HEADER.grain,
        "order_line_number",
        "date_key",
        "order_date",
        *_dimension_reference_columns(SALES_HEADER),
        "product_key",
        "quantity_ordered",
        "unit_price",
        "total_amount",
        "discount_amount",
        "currency_code",
        "order_status",
    )


def gold_fact_sales_line(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Load the sales fact at order-line grain; date, customer and currency come from the order.

    Lines without an active, dated order, or with a negative quantity, price or amount, are
    rejected. Lines with an unmatched natural key are kept and get the unknown member key (-1).
    """
    return _load_and_read_fact(
        JobCall.open(spark, data_dir, warehouse_dir, load), SALES
    ).selectExpr(
        *SALES.grain,
        "date_key",
        "order_date",
        *_dimension_reference_columns(SALES),
        "quantity_ordered",
        "unit_price",
        "total_amount",
        "discount_amount",
        "tax_amount",
        "currency_code",
        "order_status",
    )


def gold_fact_inventory(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Load the inventory fact: closing stock and its value per product, warehouse and day.

    Closing stock is the last reading of the day. Days without a reading have no row.
    """
    return _load_and_read_fact(
        JobCall.open(spark, data_dir, warehouse_dir, load), STOCK
    ).selectExpr(
        *STOCK_POSITION_KEY,
        "date_key",
        *_dimension_reference_columns(STOCK),
        *STOCK_MEASURES,
        "inventory_value",
    )


def gold_fact_procurement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Load the procurement fact at purchase-line grain, with vendor and product keys.

    Lines with a missing date or a negative quantity are rejected.
    """
    return _load_and_read_fact(
        JobCall.open(spark, data_dir, warehouse_dir, load), PROCUREMENT
    ).selectExpr(
        *PROCUREMENT.grain,
        "date_key",
        "po_date",
        *_dimension_reference_columns(PROCUREMENT),
        "quantity_ordered",
        "quantity_received",
        "unit_cost",
        "total_amount",
        "currency_code",
        "status",
    )


def gold_fact_shipment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Load the shipment fact at line grain, with prices from the matching order lines.

    Lines with a missing date or a negative quantity are rejected. Lines with no matching order or
    order line are kept, with a null customer or price respectively.
    """
    return _load_and_read_fact(
        JobCall.open(spark, data_dir, warehouse_dir, load), SHIPMENTS
    ).selectExpr(
        *SHIPMENTS.grain,
        "date_key",
        "ship_date",
        *_dimension_reference_columns(SHIPMENTS),
        "quantity_shipped",
        "unit_price",
        "total_amount",
        "carrier",
        "tracking_number",
        "currency_code",
    )


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Merge a new batch into the order fact table and return the merge action for each order.

    The batch is first merged into the canonical orders, which track deletes and change timestamps.
    Late-arriving stale rows therefore have no effect, and only changed orders are rebuilt.
    """
    job = JobCall.open(spark, data_dir, warehouse_dir, load)
    warehouse = job.warehouse
    fact = replace(ORDER_BOOK, name="order_totals", dimensions=[])
    value_columns = ["date_key", "customer_id", "total_amount", "order_status"]
    for load, batch in job.loads(DOCUMENT_CUTOFF, only_new=True):
        before_table = fact.table(warehouse)
        merge_records(warehouse, batch, ORDER, load)
        merge_fact(warehouse, Silver(warehouse), fact, load)
    after_df = (
        fact.table(warehouse).read().select(*fact.grain, *value_columns, fact.key)
    )
    snapshots = (
        before_table.read().select(after_df.columns)
        if before_table.exists
        else after_df.limit(0)
    ), after_df
    change_type = F.col("change_type")
    action = (
        F.when(change_type == "new", "insert")
        .when(change_type == "absent", "delete")
        .when(change_type == "changed", "update")
        .otherwise("keep")
    )
    diff_df = compare_snapshots(*snapshots, fact.grain, value_columns)
    return diff_df.withColumn("last", F.coalesce("new", "old")).select(
        *fact.grain,
        action.alias("action"),
        *(f"last.{name}" for name in (*value_columns, fact.key)),
    )


def late_dimension_repair(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Load orders ahead of the customer dimension, then backfill late-arriving customer keys.

    Returns the orders whose customer was initially missing, whether or not it was later resolved.
    """
    job = JobCall.open(spark, data_dir, warehouse_dir, load)
    warehouse = job.warehouse
    for load, source in job.loads(DIMENSION_CUTOFFS[0]):
        merge_dimension(warehouse, source, DIM_CUSTOMER, load)
        merge_fact(warehouse, job.landing, ORDER_BOOK, load)
        resolve_late_arriving_members(warehouse, ORDER_BOOK, load)

    is_after_cutoff = F.col("valid_from") > timestamp_ntz_lit(DIMENSION_CUTOFFS[0])
    is_late_or_unknown = is_after_cutoff | (F.col("customer_key") == UNKNOWN_KEY)
    late_customers_df = DIM_CUSTOMER.table(warehouse).read().filter(is_late_or_unknown)
    orders_df = ORDER_BOOK.table(warehouse).read().filter("customer_id IS NOT NULL")
    return lookup_join(
        orders_df, late_customers_df, ["customer_key"], "inner"
    ).selectExpr(
        *ORDER_BOOK.grain,
        "order_date",
        "customer_id",
        "customer_key > 0 AS repaired",
        "party_name AS customer_name",
        "customer_key",
    )
