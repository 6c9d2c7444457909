"""Sales reports: order-to-cash, line fulfilment, fiscal rollup and point-in-time costing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import fiscal_quarter, fiscal_year
from millrace.functions.money import amount, coalesce_zero, total, compute_amount
from millrace.functions.text import coalesce_unknown
from millrace.model import INVOICE, ORDER, ORDER_LINE, PRODUCT, SHIPMENT
from millrace.operators.asof import asof_join
from millrace.operators.joins import lookup_join
from millrace.plans.gold.facts import SALES, with_unit_price
from millrace.settings import CALENDAR_YEARS
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource, supplied_by
from millrace.storage.warehouse import Warehouse


def build_order_lifecycles(source: RecordSource) -> DataFrame:
    """Return each live order with its invoiced, paid and shipped amounts and lead times in days.

    Invoices and shipments are pre-aggregated to one row per order to avoid double counting.
    """
    invoices = source.live(INVOICE)
    invoice_totals = invoices.groupBy(ORDER.key).agg(
        F.count("*").alias("invoices"),
        F.sum("invoice_amount").alias("invoiced"),
        F.sum("paid_amount").alias("paid"),
        F.min("invoice_date").alias("first_invoice"),
        F.to_date(F.max("payment_date")).alias("last_payment"),
    )
    shipments = with_unit_price(source.live(SHIPMENT), source.live(ORDER_LINE))
    shipment_totals = shipments.groupBy(ORDER.key).agg(
        F.count_distinct("shipment_number").alias("shipments"),
        F.sum(F.col("quantity_shipped") * F.col("unit_price")).alias("shipped"),
        F.min("ship_date").alias("first_shipment"),
    )
    orders = (
        source.live(ORDER)
        .join(invoice_totals, ORDER.key, "left")
        .join(shipment_totals, ORDER.key, "left")
    )
    return orders.select(
        *ORDER.key,
        "order_date",
        F.col("total_amount").alias("ordered_amount"),
        coalesce_zero("invoices").alias("invoice_count"),
        amount(coalesce_zero("invoiced")).alias("invoiced_amount"),
        F.when(
            supplied_by(INVOICE, "paid_amount"), amount(coalesce_zero("paid"))
        ).alias("paid_amount"),
        coalesce_zero("shipments").alias("shipment_count"),
        amount(coalesce_zero("shipped")).alias("shipped_amount"),
        F.datediff("first_shipment", "order_date").alias("days_to_ship"),
        F.datediff("first_invoice", "order_date").alias("days_to_invoice"),
        F.datediff("last_payment", "order_date").alias("days_to_pay"),
    )


def order_to_cash(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the order-to-cash table: one row per order with amounts and lead times.

    Lead times run from the order date to the first shipment, first invoice and last payment.
    """
    lifecycles = build_order_lifecycles(Landing(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("gold_order_to_cash", lifecycles)


def compute_line_fulfilment(source: RecordSource) -> DataFrame:
    """Compare ordered and shipped quantities for each live order line with a positive quantity."""
    shipments = source.live(SHIPMENT)
    shipment_totals = shipments.groupBy(
        *ORDER.key, F.col("order_line_number").alias("line_number")
    ).agg(
        F.sum("quantity_shipped").alias("sent"),
        F.max("ship_date").alias("last_ship_date"),
    )
    ordered = F.col("quantity")
    shipped = coalesce_zero("sent")
    fulfilment_status = (
        F.when(shipped <= 0, "open")
        .when(shipped < ordered, "partial")
        .when(shipped == ordered, "complete")
        .otherwise("over")
    )
    lines = source.live(ORDER_LINE).filter(ordered > 0)
    return lines.join(shipment_totals, ORDER_LINE.key, "left").select(
        *ORDER_LINE.key,
        "product_sku",
        ordered.alias("quantity_ordered"),
        amount(shipped).alias("quantity_shipped"),
        amount(F.greatest(ordered - shipped, F.lit(0))).alias("quantity_open"),
        fulfilment_status.alias("fulfilment"),
        "last_ship_date",
    )


def order_line_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the open backlog and over-deliveries per order line.

    A line is 'open', 'partial', 'complete' or 'over' depending on its total shipped quantity.
    """
    return compute_line_fulfilment(Landing(spark, data_dir))


def build_fiscal_rollup(
    source: RecordSource, years: tuple[int, int] = CALENDAR_YEARS
) -> DataFrame:
    """Roll up sales by currency (level 0), fiscal year (1), quarter (2) and product category (3).

    Each order belongs to one currency and quarter, so distinct order counts are needed only at the
    two finest levels. The coarser levels sum the quarterly counts.
    """
    sales = SALES.rows(source).filter(F.year("order_date").between(*years))
    products = source.members(PRODUCT, "product_sku", "category")
    lines = lookup_join(sales, products, ["product_sku"]).withColumns(
        {
            "fiscal_year": fiscal_year("order_date"),
            "fiscal_quarter": fiscal_quarter("order_date"),
            "category": coalesce_unknown("category"),
        }
    )
    quarter_grain = ["currency_code", "fiscal_year", "fiscal_quarter"]
    category_grain = [*quarter_grain, "category"]
    subtotals = lines.groupingSets(
        [category_grain, quarter_grain], *category_grain
    ).agg(
        F.count("*").alias("lines"),
        F.count_distinct(*ORDER.key).alias("orders"),
        F.sum("total_amount").alias("sold"),
    )
    levels = F.when(F.isnull("category"), F.lit([0, 1, 2])).otherwise(F.lit([3]))
    level = F.col("level")
    return (
        subtotals.withColumn("level", F.explode(levels))
        .groupBy(
            level,
            "currency_code",
            F.when(level >= 1, F.col("fiscal_year")).alias("fiscal_year"),
            F.when(level >= 2, F.col("fiscal_quarter")).alias("fiscal_quarter"),
            "category",
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("orders").alias("order_count"),
            total("sold").alias("total_amount"),
        )
    )


def sales_fiscal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales with fiscal subtotals; amounts are never summed across currencies."""
    return build_fiscal_rollup(Landing(spark, data_dir))


def join_lines_to_product_versions(source: RecordSource) -> DataFrame:
    """Join the lines of live, dated orders to the product version valid at order time."""
    orders = (
        source.live(ORDER)
        .filter("ordered_at IS NOT NULL")
        .select(*ORDER.key, "ordered_at")
    )
    lines = source.live(ORDER_LINE).select(*ORDER_LINE.key, "product_sku", "quantity")
    product_changes = source.changes(PRODUCT).selectExpr(
        "*", "natural_key AS product_sku", "change_id AS product_change_id"
    )
    enriched_lines = asof_join(
        lookup_join(lines, orders, ORDER.key, "inner"),
        product_changes,
        on="product_sku",
        at="ordered_at",
        row_key=ORDER_LINE.key,
        attributes=["product_change_id", "product_name", "standard_cost", "list_price"],
    )
    return enriched_lines.select(
        *ORDER_LINE.key,
        "ordered_at",
        "product_sku",
        "quantity",
        "version.*",
        compute_amount("quantity", "version.standard_cost").alias("line_cost"),
    )


def sales_lines_asof_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost each order line with the product version that was valid when the order was placed.

    Using the current cost would misstate the margin of historical orders. The cost is null for
    orders placed before the product's first version or while it was deleted.
    """
    return join_lines_to_product_versions(Landing(spark, data_dir))
