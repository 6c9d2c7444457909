"""Jobs that build the canonical silver tables from the source feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import get_all_feeds
from millrace.functions.conditions import any_of, all_not_null
from millrace.functions.dates import timestamp_ntz_lit, month_start
from millrace.model import (
    CUSTOMER,
    ENTITIES,
    INVENTORY,
    INVOICE,
    LOCATION,
    ORDER,
    PRODUCT,
    SHIPMENT,
    VENDOR,
    Entity,
)
from millrace.operators.frames import sum_by_label, union_all
from millrace.plans.bronze.staging import load_bronze
from millrace.plans.silver.canonical import (
    Silver,
    append_new_records,
    history_table,
    load_silver,
    merge_records,
    merge_shipments,
    version_records,
)
from millrace.settings import DOCUMENT_CUTOFF
from millrace.sources.records import get_max_time_per_feed
from millrace.sources.replay import JobCall
from millrace.storage.warehouse import Load


def _run_incremental_merge(call: JobCall, entity: Entity) -> DataFrame:
    """Merge the rows extracted before the cutoff, then the rest, and return the active records."""
    warehouse = call.run(
        partial(merge_records, entity=entity), DOCUMENT_CUTOFF, only_new=True
    )
    return Silver(warehouse).live(entity)


def _build_version_history(call: JobCall, entity: Entity) -> DataFrame:
    return history_table(
        call.run(partial(version_records, entity=entity)), entity
    ).read()


def silver_sales_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Upsert orders from all ERPs into the canonical table and return the active ones.

    Orders are keyed by ERP and order number, so the same number in two ERPs does not collide. The
    data quality score is 50 if the customer is missing and 100 otherwise.
    """
    return _run_incremental_merge(
        JobCall.open(spark, data_dir, warehouse_dir, load), ORDER
    ).selectExpr(
        *ORDER.key,
        "customer_id AS customer_natural_key",
        "order_date",
        "total_amount",
        "order_status",
        "ship_date",
        "warehouse_code",
        "last_modified",
        "data_quality_score",
    )


def silver_invoices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Return active invoices from all ERPs, with payment status where the ERP records payments.

    An invoice is 'Paid' once its payments cover its amount. Overpayments appear as a negative
    outstanding amount.
    """
    return _run_incremental_merge(
        JobCall.open(spark, data_dir, warehouse_dir, load), INVOICE
    ).selectExpr(
        *INVOICE.key,
        "order_number AS order_natural_key",
        "invoice_date",
        "invoice_amount",
        "tax_amount",
        "paid_amount",
        "outstanding_amount",
        "payment_status",
        "currency_code",
        "customer_id AS customer_natural_key",
    )


def silver_inventory(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Return valid inventory snapshots after applying updates and deletes.

    Rows with a negative quantity are rejected, so the snapshot keeps its last valid values.
    """
    return _run_incremental_merge(
        JobCall.open(spark, data_dir, warehouse_dir, load), INVENTORY
    ).select(
        "inventory_id",
        "natural_key",
        "product_sku",
        "warehouse_code",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "unit_cost",
        "data_quality_score",
    )


def silver_shipments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Return active shipment lines enriched with the ordering customer's ship-to address.

    Lines with no matching order or customer are kept with a null address.
    """
    call = JobCall.open(spark, data_dir, warehouse_dir, load)
    shipments = Silver(call.run(partial(merge_shipments, known=call.landing))).live(
        SHIPMENT
    )
    return shipments.selectExpr(
        *SHIPMENT.key,
        "order_number AS order_natural_key",
        "ship_date",
        "quantity_shipped",
        "carrier",
        "tracking_number",
        "ship_to_name",
        "ship_to_address",
        "ship_to_city",
        "ship_to_postal_code",
    )


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Build SCD Type 2 customer history, tracking address changes."""
    return _build_version_history(
        JobCall.open(spark, data_dir, warehouse_dir, load), CUSTOMER
    )


def silver_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Build SCD Type 2 product history, tracking cost and price changes."""
    return _build_version_history(
        JobCall.open(spark, data_dir, warehouse_dir, load), PRODUCT
    )


def silver_vendors(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Build SCD Type 2 vendor history, tracking name and payment terms changes."""
    return _build_version_history(
        JobCall.open(spark, data_dir, warehouse_dir, load), VENDOR
    )


def silver_locations(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Build SCD Type 2 location history, tracking name, region and country changes."""
    return _build_version_history(
        JobCall.open(spark, data_dir, warehouse_dir, load), LOCATION
    )


def soft_delete_close(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """End-date and return the last version of each order deleted at the source.

    Soft deletes keep an order's last values and validity period available to reports. Orders that
    were later restored are excluded.
    """
    call = JobCall.open(spark, data_dir, warehouse_dir, load)
    silver = Silver(call.run(partial(merge_records, entity=ORDER)))
    deleted_orders = silver.latest(ORDER).filter("is_deleted")
    return deleted_orders.select(
        *ORDER.key,
        "customer_id",
        "total_amount",
        "order_status",
        "valid_from",
        "valid_to",
        "is_current",
    )


def silver_append_new_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Append orders from each feed's latest monthly load whose keys are not yet in the table.

    This is the insert-only alternative to merging: existing orders are never updated.
    """
    call = JobCall.open(spark, data_dir, warehouse_dir, load)
    table = call.warehouse.table("silver_sales_order_first_seen", ORDER.key)
    orders = call.landing.changes(ORDER)
    changes = orders.withColumn("load_month", month_start("extracted_at"))
    in_latest_load = any_of(
        (F.col("feed") == feed)
        & (F.col("extracted_at") >= timestamp_ntz_lit(max_time.date().replace(day=1)))
        for feed, max_time in get_max_time_per_feed(orders, "extracted_at").items()
    )
    for current_load, _ in call.loads():
        backfill_load = Load(f"{current_load.id}/earlier", current_load.at)
        append_new_records(
            call.warehouse, table, changes.filter(~in_latest_load), backfill_load
        )
        append_new_records(
            call.warehouse, table, changes.filter(in_latest_load), current_load
        )
    appended = table.read().filter(F.col("load_id") == current_load.id)
    return appended.selectExpr(
        *ORDER.key,
        "customer_id AS customer_natural_key",
        "order_date",
        "total_amount",
        "order_status",
        "load_month",
    )


def summarize_silver_counts(silver: Silver) -> DataFrame:
    """Count staged and rejected changes, and current and deleted records, per canonical table."""
    entity_counts = []
    for name, entity in ENTITIES.items():
        rejected_flag = (~all_not_null(entity.key)).cast("int").alias("rejected_rows")
        change_counts = silver.changes(entity).select(
            F.lit(1).alias("changes_read"), rejected_flag
        )
        record_counts = silver.latest(entity).selectExpr(
            "int(is_current) AS current_rows", "int(is_deleted) AS deleted_records"
        )
        entity_counts.append(
            union_all([change_counts, record_counts]).withColumn(
                "table_name", F.lit(name)
            )
        )
    return sum_by_label(union_all(entity_counts), "table_name", ENTITIES)


def run_silver_transform(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Stage every feed in bronze, build all canonical tables, and return reconciliation counts.

    For each table, reports the changes read, the changes rejected for a missing key, and the
    active and deleted records.
    """
    call = JobCall.open(spark, data_dir, warehouse_dir, load)
    for load, landing in call.loads():
        load_bronze(call.warehouse, landing, list(get_all_feeds().values()), load)
        load_silver(call.warehouse, load)
    return summarize_silver_counts(Silver(call.warehouse))
