"""Order standardisation across ERPs: deduplication, status mapping and currency conversion."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import get_entity_feeds
from millrace.config.workflows import lifecycles
from millrace.functions.conditions import any_of, all_not_null
from millrace.functions.dates import timestamp_ntz_lit
from millrace.functions.money import compute_amount
from millrace.functions.statuses import parse_workflow_state
from millrace.model import ORDER
from millrace.operators.joins import lookup_join
from millrace.operators.latest import change_sort_key
from millrace.settings import AS_OF, BASE_CURRENCY, DEDUP_WINDOW_DAYS
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource, get_max_time_per_feed
from millrace.storage.scratch import Scratch
from millrace.storage.warehouse import Warehouse


def get_recent_orders(source: RecordSource, days: int) -> DataFrame:
    """Return the latest row for each order modified within ``days`` of its feed's latest change."""
    changes = source.changes(ORDER)
    in_window = any_of(
        (F.col("feed") == feed)
        & (F.col("last_modified") >= timestamp_ntz_lit(max_time) - timedelta(days))
        for feed, max_time in get_max_time_per_feed(changes, "last_modified").items()
    )
    row_struct = F.struct(
        "change_id",
        "last_modified",
        "is_deleted",
        "customer_id",
        "total_amount",
        "order_status",
    )
    return (
        changes.filter(in_window & all_not_null(ORDER.key))
        .groupBy(ORDER.key)
        .agg(
            F.max_by(row_struct, change_sort_key()).alias("kept"),
            (F.count("*") - 1).alias("rows_dropped"),
        )
        .select(*ORDER.key, "kept.*", "rows_dropped")
    )


def silver_dedup_window(
    spark: SparkSession, data_dir: str, days: int = DEDUP_WINDOW_DAYS
) -> DataFrame:
    """Deduplicate orders within the lookback window and count the rows dropped per order.

    The latest row is kept, even if it is a delete. The window ends at each feed's latest change
    rather than the current time, so a paused feed still returns rows.
    """
    return get_recent_orders(Landing(spark, data_dir), days)


def resolve_golden_orders(source: RecordSource, *extra_columns: str) -> DataFrame:
    """Return the most recently modified record per order number as its golden record.

    Ties go to the ERP configured first. ``extra_columns`` are also taken from the selected record.
    """
    source_systems = F.lit(
        [feed.source_system for feed in get_entity_feeds(ORDER.name)]
    )
    precedence = F.struct(
        "last_modified", -F.array_position(source_systems, F.col("source_system"))
    )
    value_columns = [
        "customer_id",
        "order_date",
        "total_amount",
        "order_status",
        "last_modified",
    ]
    # Wrap the total in a struct so that min and max do not ignore nulls.
    total_struct = F.struct("total_amount")
    return (
        source.live(ORDER)
        .groupBy("order_number")
        .agg(
            F.max_by(
                F.struct("source_system", *value_columns, *extra_columns), precedence
            ).alias("winner"),
            F.array_intersect(source_systems, F.collect_set("source_system")).alias(
                "sources"
            ),
            (F.min(total_struct) != F.max(total_struct)).alias("totals_differ"),
        )
        .select("order_number", "winner.*", "sources", "totals_differ")
    )


def cross_erp_order_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge orders across ERPs into golden records that list their source systems.

    This avoids double-counting orders that exist in several systems. ``totals_differ`` flags
    orders whose amounts differ between systems.
    """
    golden_orders = resolve_golden_orders(Landing(spark, data_dir))
    return Warehouse(spark, warehouse_dir).store("silver_golden_order", golden_orders)


def map_order_states(source: RecordSource) -> DataFrame:
    """Return each active order's raw status and its mapped workflow state, or null if unmapped."""
    orders = source.live(ORDER).withColumn(
        "state", parse_workflow_state(lifecycles()[ORDER.name])
    )
    return orders.selectExpr(
        *ORDER.key,
        "order_status AS source_status",
        "state AS order_status",
        "state IS NOT NULL AS is_mapped",
    )


def order_status_canonical(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map order statuses to workflow states.

    Statuses with no configured mapping are counted in the ``unmapped_order_status`` table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    states = warehouse.store(
        "silver_order_status", map_order_states(Landing(spark, data_dir))
    )
    unmapped = states.filter("NOT is_mapped").groupBy("source_system", "source_status")
    warehouse.store("unmapped_order_status", unmapped.agg(F.count("*").alias("orders")))
    return states


def rate_quote(as_of: datetime) -> Column:
    """Return a change's exchange rate as a struct that sorts by order time, or null if invalid."""
    is_before_as_of = F.col("ordered_at") < timestamp_ntz_lit(as_of)
    is_valid = is_before_as_of & ~F.col("is_deleted") & F.isnotnull("exchange_rate")
    return F.when(is_valid, F.struct("ordered_at", "change_id", "exchange_rate"))


def with_amount_usd(
    orders: DataFrame, source: RecordSource, as_of: datetime
) -> DataFrame:
    """Add ``amount_usd`` using each order's rate, or else its currency's latest in ``source``."""
    is_base_currency = F.col("currency_code") == BASE_CURRENCY
    fx_changes = source.changes(ORDER).filter(~is_base_currency)
    latest_rate = F.max(rate_quote(as_of))["exchange_rate"].alias("newest")
    # Materialize the rates so the planner knows their size and can avoid shuffling the orders.
    rates = (
        Scratch(fx_changes.sparkSession)
        .pin(fx_changes.groupBy("currency_code").agg(latest_rate))
        .rows
    )
    rate = F.when(is_base_currency, 1).otherwise(F.coalesce("exchange_rate", "newest"))
    rate_source = (
        F.when(is_base_currency, "base")
        .when(F.isnotnull("exchange_rate"), "order")
        .when(F.isnotnull("newest"), "latest")
        .otherwise("none")
    )
    rate_columns = {
        "exchange_rate": rate.cast("decimal(18,8)"),
        "rate_source": rate_source,
    }
    orders_with_rates = (
        lookup_join(orders, rates, ["currency_code"])
        .withColumns(rate_columns)
        .drop("newest")
    )
    return orders_with_rates.withColumn(
        "amount_usd", compute_amount("total_amount", "exchange_rate")
    )


def orders_in_base_currency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Convert order totals to US dollars and record the source of each exchange rate.

    ``rate_source`` is 'base' for USD orders, 'order' for the order's own rate, 'latest' when
    falling back to the currency's latest rate, and 'none' when no valid rate is available.
    """
    landing = Landing(spark, data_dir)
    return with_amount_usd(landing.live(ORDER), landing, as_of).select(
        *ORDER.key,
        "currency_code",
        "total_amount",
        "exchange_rate",
        "rate_source",
        "amount_usd",
    )
