"""Invoice streams: deduplicating redelivered rows and matching invoices to shipped orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.config.workflows import lifecycles
from millrace.functions.conditions import all_not_null
from millrace.functions.dates import to_time_units
from millrace.functions.statuses import matches_status_exactly
from millrace.model import INVOICE, ORDER
from millrace.operators.frames import union_all
from millrace.operators.joins import PAIRS_PER_TILE, lookup_join, tiled_join
from millrace.operators.latest import deduplicate_changes
from millrace.operators.narrowing import KeySet, filter_to_batch_range
from millrace.sources.records import RecordSource
from millrace.storage.scratch import Scratch
from millrace.storage.table import Draft, Table
from millrace.storage.warehouse import Load, TableVersions, Warehouse
from millrace.streaming.streams import Streams

MATCH_WINDOW = timedelta(days=14)

_ORDER_PERIOD_KEY = [*ORDER.key, "period"]


def invoice_table(warehouse: Warehouse) -> Table:
    return warehouse.table("streamed_invoices", partition_by="change_month")


def start_invoice_dedup(streams: Streams) -> StreamingQuery:
    """Append each distinct invoice row once, regardless of how late its duplicates arrive.

    A state store could never safely evict rows, so batches are deduplicated against the target
    table. Duplicates share a change time, so only the batch's month partitions are compared.
    """
    warehouse = streams.warehouse
    changes_df = streams.changes(INVOICE).filter("invoice_number IS NOT NULL")
    invoices_df = changes_df.selectExpr(
        *INVOICE.key,
        "order_number",
        "invoiced_at AS invoice_date",
        "invoice_amount",
        "tax_amount",
        "paid_amount",
        "payment_date",
        "customer_id",
        "currency_code",
        "last_modified",
        "is_deleted",
        "coalesce(year(last_modified) * 100 + month(last_modified), 0) AS change_month",
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        table = invoice_table(warehouse)

        def stage_new_invoices(last_versions: TableVersions, scratch: Scratch) -> Draft:
            new_df = batch_df.distinct()
            if table.exists:
                deduplicated = scratch.pin(new_df, months=F.collect_set("change_month"))
                existing_df = table.read_near(deduplicated.rows, INVOICE.key, scratch)
                in_batch_months = F.col("change_month").isin(
                    deduplicated.metrics["months"]
                )
                new_df = deduplicated.rows.subtract(existing_df.filter(in_batch_months))
            return table.appending(new_df.hint("rebalance", "change_month"))

        warehouse.load_table(table, load, stage_new_invoices)

    return streams.each_batch("invoice_dedup", invoices_df, process_batch)


def stream_dedup_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate new invoice rows, and return all stored rows."""
    streams = Streams.open(spark, data_dir, warehouse_dir)
    start_invoice_dedup(streams).awaitTermination()
    return invoice_table(streams.warehouse).read().drop("change_month")


def _build_billing_events(source: RecordSource, window: timedelta) -> DataFrame:
    """Union order shipments and invoice changes, bucketed into periods of length ``window``."""
    shipments_df = source.changes(ORDER).filter(
        matches_status_exactly(lifecycles()[ORDER.name], "Shipped")
    )
    invoices_df = source.changes(INVOICE)
    common_cols = [*ORDER.key, "feed", "change_id", "last_modified", "is_deleted"]
    events_df = union_all(
        [
            shipments_df.selectExpr(*common_cols, "false AS is_invoice"),
            invoices_df.selectExpr(
                *common_cols, "true AS is_invoice", "invoice_number", "invoice_amount"
            ),
        ]
    )
    valid_df = events_df.filter(
        ~F.col("is_deleted") & all_not_null(["order_number", "last_modified"])
    )
    return valid_df.drop("is_deleted").withColumn(
        "period", to_time_units(F.col("last_modified"), window)
    )


def _assign_shipping_periods(events_df: DataFrame) -> DataFrame:
    """Explode each invoice into its own and the prior period, as its shipment may be in either."""
    period = F.col("period")
    periods = F.when(F.col("is_invoice"), F.array(period, period - 1)).otherwise(
        F.array(period)
    )
    return events_df.withColumn("period", F.explode(periods))


def _match_shipments_to_invoices(
    events_df: DataFrame, window: timedelta, scratch: Scratch
) -> DataFrame:
    """Left join each shipment to the invoice changes that follow it within ``window``.

    The range join becomes an equi-join on the shipping period, so a long-lived order is never
    compared with its full history. Skewed join keys are split across tasks.
    """
    pair_count = F.expr(
        "double(count_if(is_invoice)) * count_if(NOT is_invoice) AS pairs"
    )
    skewed_keys_df = (
        events_df.groupBy(_ORDER_PERIOD_KEY)
        .agg(pair_count)
        .filter(F.col("pairs") > PAIRS_PER_TILE)
    )
    with_counts_df = lookup_join(
        events_df, scratch.pin(skewed_keys_df).rows, _ORDER_PERIOD_KEY
    )
    shipments_df = with_counts_df.filter("NOT is_invoice").selectExpr(
        *_ORDER_PERIOD_KEY,
        "pairs",
        "change_id AS order_change_id",
        "last_modified AS shipped_at",
    )
    invoices_df = with_counts_df.filter("is_invoice").selectExpr(
        *_ORDER_PERIOD_KEY,
        "pairs",
        "change_id AS invoice_change_id",
        "invoice_number",
        "last_modified AS invoiced_at",
        "invoice_amount",
    )
    in_window = F.col("invoiced_at").between(
        F.col("shipped_at"), F.col("shipped_at") + window
    )
    return tiled_join(
        shipments_df,
        invoices_df,
        _ORDER_PERIOD_KEY,
        "order_change_id",
        "left",
        in_window,
    ).select(
        "source_system",
        "order_change_id",
        "invoice_change_id",
        "order_number",
        "shipped_at",
        "invoice_number",
        "invoiced_at",
        "invoice_amount",
        "period",
    )


def match_table(warehouse: Warehouse) -> Table:
    return warehouse.table("order_invoice_match", _ORDER_PERIOD_KEY)


def start_invoice_matching(
    streams: Streams, window: timedelta = MATCH_WINDOW
) -> StreamingQuery:
    """Incrementally match each shipment to the invoice changes within ``window`` after it.

    A stream-stream outer join would have to drop late invoices. Instead, events are stored and
    each micro-batch recomputes matches for the affected periods only. This also retracts a
    shipment's unmatched row when its invoice arrives late.
    """
    warehouse = streams.warehouse
    event_key = ["change_id", "feed"]

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        events = warehouse.table("billing_events")
        matches = match_table(warehouse)

        def stage_new_events(last_versions: TableVersions, scratch: Scratch) -> Draft:
            new_df = deduplicate_changes(batch_df, "feed")
            if events.exists:
                new_df = new_df.join(
                    filter_to_batch_range(events.read(), batch_df, "period"),
                    event_key,
                    "left_anti",
                )
            return events.appending(new_df.sortWithinPartitions("period"))

        def recompute_matches(last_versions: TableVersions, scratch: Scratch) -> Draft:
            if not matches.exists:
                all_events_df = _assign_shipping_periods(events.read())
                return matches.replacing(
                    _match_shipments_to_invoices(all_events_df, window, scratch)
                )
            candidates_df = _assign_shipping_periods(
                filter_to_batch_range(events.read(), batch_df, "period", margin=1)
            )
            affected_keys = KeySet.of(
                _assign_shipping_periods(batch_df), _ORDER_PERIOD_KEY, scratch
            )
            return matches.upserting(
                _match_shipments_to_invoices(
                    affected_keys.keep(candidates_df), window, scratch
                )
            )

        warehouse.load_table(events, load, stage_new_events)
        warehouse.load_table(matches, load, recompute_matches)

    return streams.each_batch(
        "invoice_matching", _build_billing_events(streams, window), process_batch
    )


def stream_order_invoice_match(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match shipped orders to invoices. Invoice columns are null if none follows in 14 days."""
    streams = Streams.open(spark, data_dir, warehouse_dir)
    start_invoice_matching(streams).awaitTermination()
    return match_table(streams.warehouse).read().drop("period")
