"""Drill-across report over all four fact tables at the shared product and month grain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.dates import month_start
from millrace.functions.money import amount, coalesce_zero, total
from millrace.model import PRODUCT
from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join
from millrace.plans.gold.facts import (
    STOCK_POSITION_KEY,
    PROCUREMENT,
    SALES,
    SHIPMENTS,
    STOCK,
    Fact,
)
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource

_PRODUCT_MONTH_KEY = ["product_sku", "month"]
_FLOW_MEASURES = [
    "quantity_sold",
    "quantity_shipped",
    "quantity_purchased",
    "quantity_received",
]


def _compute_monthly_stock_deltas(daily_stock: DataFrame) -> DataFrame:
    """Compute the change between consecutive monthly closing quantities per stock position.

    The running total of these deltas gives the closing stock of any set of positions, which avoids
    forward-filling each position. The number of months bounds each window partition.
    """
    closing_levels = daily_stock.groupBy(
        *STOCK_POSITION_KEY, month_start(STOCK.date).alias("month")
    ).agg(coalesce_zero(F.max_by(STOCK.quantity, STOCK.date)).alias("level"))
    previous_level = F.lag("level").over(
        Window.partitionBy(*STOCK_POSITION_KEY).orderBy("month")
    )
    return closing_levels.select(
        *_PRODUCT_MONTH_KEY,
        (F.col("level") - coalesce_zero(previous_level)).alias("stock_change")
    )


def drill_across(source: RecordSource) -> DataFrame:
    """Return flow quantities and closing stock for each product and month present in any fact.

    The facts are unioned and aggregated to avoid join fan-out. Products that are null or not live
    are grouped under a null SKU.
    """

    def select_monthly_measures(fact: Fact, *measures: str) -> DataFrame:
        fact_rows = fact.unpriced_rows(source).withColumn(
            "month", month_start(fact.date)
        )
        return fact_rows.selectExpr(*_PRODUCT_MONTH_KEY, *measures)

    facts = [
        select_monthly_measures(SALES, "quantity_ordered AS quantity_sold"),
        select_monthly_measures(SHIPMENTS, "quantity_shipped"),
        select_monthly_measures(
            PROCUREMENT, "quantity_ordered AS quantity_purchased", "quantity_received"
        ),
        _compute_monthly_stock_deltas(STOCK.rows(source)),
    ]
    sum_exprs = [total(name).alias(name) for name in (*_FLOW_MEASURES, "stock_change")]
    products = source.members(
        PRODUCT, "product_sku", "natural_key AS known", "category"
    )
    enriched = lookup_join(
        union_all(facts).groupBy(_PRODUCT_MONTH_KEY).agg(*sum_exprs),
        products,
        ["product_sku"],
    )
    monthly_totals = enriched.groupBy(
        F.col("known").alias("product_sku"), "month", "category"
    ).agg(*sum_exprs)
    running_total = F.sum("stock_change").over(
        Window.partitionBy("product_sku").orderBy("month")
    )
    return monthly_totals.withColumn("closing_stock", amount(running_total)).drop(
        "stock_change"
    )


def product_drill_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quantities sold, shipped, purchased and in stock per product and month."""
    return drill_across(Landing(spark, data_dir))
