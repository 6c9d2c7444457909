"""Inventory reports: month-end valuation, stock movements and reorder shortfalls."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.config.workflows import lifecycles
from millrace.functions.conditions import is_true, all_not_null
from millrace.functions.money import amount, coalesce_zero, total, compute_amount
from millrace.functions.statuses import parse_workflow_state
from millrace.model import INVENTORY, PRODUCT, PURCHASE_LINE
from millrace.operators.joins import lookup_join
from millrace.operators.latest import get_last_per_group
from millrace.plans.gold.facts import STOCK_POSITION_KEY, READING_ORDER, STOCK
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource


def compute_month_end_values(
    source: RecordSource, first_month: date, last_month: date
) -> DataFrame:
    """Compute month-end quantity and value per warehouse from each product's latest snapshot.

    Each stock position is first reduced to one snapshot per month, with all history before
    ``first_month`` treated as one month, so the report range bounds the window size regardless of
    the snapshot count. The deltas between snapshots are summed per warehouse, and only these
    aggregates are carried forward to later months.
    """
    start_date = F.last_day(F.lit(first_month))
    end_date = F.last_day(F.lit(last_month))
    snapshot_month = F.greatest(
        F.last_day("snapshot_date"), F.last_day(F.add_months(start_date, -1))
    )
    snapshots = source.live(INVENTORY).filter(
        all_not_null(STOCK_POSITION_KEY) & (F.col("snapshot_date") <= end_date)
    )
    snapshots = snapshots.withColumn("read_in", snapshot_month)
    closing_snapshots = get_last_per_group(
        snapshots, [*STOCK_POSITION_KEY, "read_in"], READING_ORDER
    )
    position_window = Window.partitionBy(*STOCK_POSITION_KEY).orderBy("read_in")

    def compute_delta(value: Column) -> Column:
        return coalesce_zero(value) - coalesce_zero(F.lag(value).over(position_window))

    deltas = closing_snapshots.select(
        "warehouse_code",
        "read_in",
        F.lag("read_in").over(position_window).isNull().alias("is_first"),
        compute_delta(F.col("quantity_on_hand")).alias("quantity"),
        compute_delta(compute_amount("quantity_on_hand", "unit_cost")).alias("value"),
    )
    monthly_deltas = deltas.groupBy("warehouse_code", "read_in").agg(
        F.count("*").alias("readings"),
        F.count_if("is_first").alias("new_products"),
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
    )
    month_offsets = F.sequence(
        F.lit(0), F.months_between(end_date, "read_in").cast("int")
    )
    month_ends = F.transform(
        month_offsets, lambda offset: F.last_day(F.add_months("read_in", offset))
    )
    carried_deltas = monthly_deltas.withColumn(
        "month_end", F.explode(month_ends)
    ).filter(F.col("month_end") >= start_date)
    in_month_count = F.when(
        F.col("read_in") == F.col("month_end"), F.col("readings")
    ).otherwise(0)
    return carried_deltas.groupBy("warehouse_code", "month_end").agg(
        F.sum("new_products").alias("products"),
        F.sum(F.col("new_products") - in_month_count).alias("carried_forward"),
        total("quantity").alias("quantity_on_hand"),
        total("value").alias("inventory_value"),
    )


def inventory_month_end_value(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2025, 12, 1),
) -> DataFrame:
    """Value each warehouse's stock at every month end, forward-filling missing snapshots.

    A product may have no snapshot for months. ``carried_forward`` counts the products in a
    warehouse whose latest snapshot predates that month.
    """
    return compute_month_end_values(Landing(spark, data_dir), first_month, last_month)


def compute_stock_movements(daily_stock: DataFrame) -> DataFrame:
    """Compute the change between consecutive non-null closing quantities per product and warehouse.

    The inventory fact has one row per position and day, so the number of days bounds each window
    partition.
    """
    position_window = Window.partitionBy(*STOCK_POSITION_KEY).orderBy("snapshot_date")
    quantity = F.col("quantity_on_hand")
    change = F.col("quantity_change")
    deltas = daily_stock.filter(quantity.isNotNull()).select(
        *STOCK.grain,
        quantity,
        F.lag("snapshot_date").over(position_window).alias("previous_date"),
        amount(quantity - coalesce_zero(F.lag(quantity).over(position_window))).alias(
            "quantity_change"
        ),
    )
    movement_type = (
        F.when(F.isnull("previous_date"), "opening")
        .when(change > 0, "in")
        .when(change < 0, "out")
        .otherwise("none")
    )
    return deltas.withColumn("movement", movement_type)


def inventory_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stock movements from the differences between successive daily snapshots.

    The sources provide only stock levels. A position's first snapshot is its 'opening' movement,
    and its changes sum to its latest quantity.
    """
    return compute_stock_movements(STOCK.rows(Landing(spark, data_dir)))


def get_current_stock_levels(snapshots: DataFrame) -> DataFrame:
    """Return the latest live snapshot per position, ignoring any dated after their extraction."""
    valid_snapshots = snapshots.filter(all_not_null(STOCK_POSITION_KEY)).filter(
        "last_updated <= extracted_at"
    )
    return get_last_per_group(valid_snapshots, STOCK_POSITION_KEY, READING_ORDER)


def find_stock_shortfalls(source: RecordSource) -> DataFrame:
    """Return the positions whose available stock is below their product's reorder point."""
    is_open = parse_workflow_state(lifecycles()[PURCHASE_LINE.name]).isin(
        "Submitted", "Approved"
    )
    open_quantity = F.greatest(
        coalesce_zero("quantity_ordered") - coalesce_zero("quantity_received"), F.lit(0)
    )
    open_purchases = source.live(PURCHASE_LINE).filter(is_open)
    on_order = open_purchases.groupBy("product_sku").agg(
        F.sum(open_quantity).alias("awaited")
    )
    thresholds = source.members(
        PRODUCT, "product_sku", "reorder_point", "minimum_stock"
    )
    products = thresholds.join(on_order, "product_sku", "left")
    stock_levels = lookup_join(
        get_current_stock_levels(source.live(INVENTORY)),
        products,
        ["product_sku"],
        "inner",
    )
    available = F.col("quantity_available")
    reorder_point = F.col("reorder_point")
    return stock_levels.filter(available < reorder_point).select(
        *STOCK_POSITION_KEY,
        available,
        reorder_point,
        amount(reorder_point - available).alias("shortfall"),
        is_true(available < F.col("minimum_stock")).alias("below_minimum"),
        amount(coalesce_zero("awaited")).alias("quantity_on_order"),
    )


def reorder_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stock positions that need reordering, with the quantity already on order.

    Purchase lines have no warehouse, so the quantity on order is a product-level total.
    """
    return find_stock_shortfalls(Landing(spark, data_dir))
