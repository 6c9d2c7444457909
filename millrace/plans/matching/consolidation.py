"""Consolidate sales per company across all ERPs, deduplicating both orders and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import total
from millrace.operators.joins import lookup_join
from millrace.plans.matching.customers import resolve_golden_customers
from millrace.plans.silver.orders import with_amount_usd, resolve_golden_orders
from millrace.sources.records import RecordSource
from millrace.sources.replay import JobCall
from millrace.storage.scratch import Scratch
from millrace.storage.warehouse import Load, Warehouse

CONSOLIDATED_TABLE = "gold_consolidated_order"


def consolidate(warehouse: Warehouse, source: RecordSource, load: Load) -> int:
    """Write the golden customers, then the golden orders with their company id and USD amount.

    Uses exchange rates quoted before the load time. Returns the number of orders.
    """
    with warehouse.step("consolidation", load) as run, Scratch(
        warehouse.spark
    ) as scratch:
        customers_df = warehouse.store(
            "silver_golden_customer", resolve_golden_customers(source, scratch), load
        )
        golden_ids_df = customers_df.selectExpr("party_id AS customer_id", "golden_id")
        orders_df = with_amount_usd(
            resolve_golden_orders(source, "currency_code", "exchange_rate"),
            source,
            load.at,
        )
        warehouse.store(
            CONSOLIDATED_TABLE,
            lookup_join(orders_df, golden_ids_df, ["customer_id"]),
            load,
        )
        run.rows = warehouse.table(CONSOLIDATED_TABLE).state["rows_written"]
        return run.rows


def run_cross_erp_consolidation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Consolidate the ERPs' orders into sales per company in US dollars.

    Orders without a live customer are grouped under a null ``golden_id``. ``merged_orders`` counts
    orders in multiple ERPs; ``unconverted_orders`` lack a total or rate and are not summed.
    """
    warehouse = JobCall.open(spark, data_dir, warehouse_dir, load).run(consolidate)
    per_company = warehouse.table(CONSOLIDATED_TABLE).read().groupBy("golden_id")
    return per_company.agg(
        F.count("*").alias("order_count"),
        F.count_if(F.size("sources") > 1).alias("merged_orders"),
        F.count_if(F.isnull("amount_usd")).alias("unconverted_orders"),
        total("amount_usd").alias("amount_usd"),
    )
