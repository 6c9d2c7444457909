"""Order lineage tracing and reconciliation across the warehouse layers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.conditions import (
    any_of,
    is_true,
    passes_all_checks,
    all_not_null,
)
from millrace.functions.dates import timestamp_ntz_lit
from millrace.functions.money import amount, coalesce_zero, total
from millrace.model import ORDER, ORDER_LINE
from millrace.operators.frames import union_all
from millrace.operators.latest import CHANGE_ORDER, change_sort_key
from millrace.plans.gold.facts import LINE_CHECKS, ORDER_CHECKS, Fact, line_measures
from millrace.plans.silver.canonical import Silver
from millrace.settings import DOCUMENT_CUTOFF
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource, get_max_time_per_feed
from millrace.storage.warehouse import Warehouse


def _lineage_status_columns(
    staged_count: Column, in_silver: Column, in_gold: Column, is_stale: Column
) -> list[Column]:
    first_missing_layer = (
        F.when(staged_count == 0, "bronze")
        .when(~in_silver, "silver")
        .when(~in_gold, "gold")
    )
    return [
        staged_count.alias("staged_changes"),
        in_silver.alias("in_silver"),
        in_gold.alias("in_gold"),
        first_missing_layer.alias("lost_at"),
        is_stale.alias("is_stale"),
    ]


def lineage_trace(
    spark: SparkSession, data_dir: str, cutoff: datetime = DOCUMENT_CUTOFF
) -> DataFrame:
    """Trace each order from its feed to gold and report the first layer it is missing from.

    Staging is modeled as two incremental loads, one at the cutoff and one after it. An order is
    stale if its latest change arrived late and was skipped by the watermark. No warehouse is
    required; use ``trace_stored_lineage`` to run the same check against stored tables.
    """
    changes_df = Landing(spark, data_dir).changes(ORDER)
    is_before_cutoff = F.col("extracted_at") < timestamp_ntz_lit(cutoff)
    is_behind_watermark = any_of(
        (F.col("feed") == feed)
        & ~is_true(F.col("last_modified") > timestamp_ntz_lit(watermark))
        for feed, watermark in get_max_time_per_feed(
            changes_df.filter(is_before_cutoff), "last_modified"
        ).items()
    )
    flagged_df = changes_df.filter(all_not_null(ORDER.key)).select(
        *ORDER.key,
        *CHANGE_ORDER,
        (is_before_cutoff | ~is_behind_watermark).alias("staged"),
        (~F.col("is_deleted")).alias("exists"),
        (~F.col("is_deleted") & passes_all_checks(ORDER_CHECKS)).alias("loadable"),
    )
    staged_sort_key = F.when(F.col("staged"), change_sort_key())
    in_silver, in_gold = (
        is_true(F.max_by(flag, staged_sort_key)) for flag in ("exists", "loadable")
    )
    status_columns = _lineage_status_columns(
        F.count_if("staged"), in_silver, in_gold, ~F.max_by("staged", change_sort_key())
    )
    return (
        flagged_df.distinct()
        .groupBy(ORDER.key)
        .agg(F.count("*").alias("source_changes"), *status_columns)
    )


def trace_stored_lineage(
    warehouse: Warehouse, source: RecordSource, fact: Fact
) -> DataFrame:
    """Trace each source order through the stored staging, silver and sales fact tables."""

    def summarize_changes(
        record_source: RecordSource, count_alias: str, latest_alias: str
    ) -> DataFrame:
        changes_by_order = (
            record_source.conformed(ORDER)
            .filter(all_not_null(ORDER.key))
            .groupBy(ORDER.key)
        )
        change_count = F.count_distinct("change_id").alias(count_alias)
        return changes_by_order.agg(
            change_count, F.max(change_sort_key()).alias(latest_alias)
        )

    silver = Silver(warehouse)
    orders_df = summarize_changes(source, "source_changes", "newest")
    for layer_df in (
        summarize_changes(silver, "staged", "newest_staged"),
        silver.live(ORDER).selectExpr(*ORDER.key, "true AS is_live"),
        fact.table(warehouse)
        .read()
        .selectExpr(*ORDER.key, "true AS is_loaded")
        .distinct(),
    ):
        orders_df = orders_df.join(layer_df, ORDER.key, "left")
    is_stale = ~F.equal_null("newest", "newest_staged")
    status_columns = _lineage_status_columns(
        coalesce_zero("staged"), is_true("is_live"), is_true("is_loaded"), is_stale
    )
    return orders_df.select(*ORDER.key, "source_changes", *status_columns)


def reconcile_layers(source: RecordSource, sales_lines_df: DataFrame) -> DataFrame:
    """Compare order counts and amounts across staging, silver and the sales fact by source and day.

    Sales lines are aggregated per order first, then attributed to the date of their live order.
    """
    group_keys = ["source_system", "order_date"]
    grouped_changes = source.changes(ORDER).groupBy(*group_keys, "feed")
    staged_counts_df = grouped_changes.agg(
        F.count_distinct("change_id").alias("changes")
    )
    sales_totals_df = sales_lines_df.groupBy(ORDER.key).agg(
        F.struct(
            F.count("*").alias("lines"), F.sum("total_amount").alias("amount")
        ).alias("sold")
    )
    orders_df = (
        source.live(ORDER)
        .join(sales_totals_df, ORDER.key, "left")
        .selectExpr(
            *group_keys,
            "order_number",
            "total_amount",
            "nvl2(order_date, sold, NULL) AS sold",
        )
    )
    silver_orders = F.count("order_number")
    silver_amount = total("total_amount")
    gold_orders = F.count("sold")
    gold_amount = total("sold.amount")
    return (
        union_all([staged_counts_df, orders_df])
        .groupBy(group_keys)
        .agg(
            coalesce_zero(F.sum("changes")).alias("stage_rows"),
            silver_orders.alias("silver_orders"),
            silver_amount.alias("silver_amount"),
            gold_orders.alias("gold_orders"),
            coalesce_zero(F.sum("sold.lines")).alias("gold_lines"),
            gold_amount.alias("gold_amount"),
            (silver_orders - gold_orders).alias("missing_orders"),
            amount(silver_amount - gold_amount).alias("missing_amount"),
        )
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders across staging, silver and gold by source and day.

    ``missing_orders`` and ``missing_amount`` measure what is in silver but not in gold, which
    narrows a discrepancy down to a day. Amounts stay in their original currencies.
    """
    landing = Landing(spark, data_dir)
    valid_lines_df = line_measures(landing.live(ORDER_LINE)).filter(
        passes_all_checks(LINE_CHECKS)
    )
    return reconcile_layers(landing, valid_lines_df)


def find_mismatched_orders(source: RecordSource) -> DataFrame:
    """Return orders whose header and line totals differ, or that have no header, lines or total."""
    headers_df = source.live(ORDER).selectExpr(
        *ORDER.key, "change_id", "total_amount AS header_total"
    )
    lines_by_order = source.live(ORDER_LINE).groupBy(ORDER.key)
    line_totals_df = lines_by_order.agg(
        F.count("*").alias("lines"), F.sum("line_amount").alias("summed")
    )
    lines_total = amount(coalesce_zero("summed"))
    difference = amount(coalesce_zero("header_total") - lines_total)
    issue = (
        F.when(F.isnull("change_id"), "no_header")
        .when(F.isnull("lines"), "no_lines")
        .when(F.isnull("header_total"), "no_total")
        .when(difference != 0, "mismatch")
    )
    comparison_df = headers_df.join(line_totals_df, ORDER.key, "full").select(
        *ORDER.key,
        issue.alias("issue"),
        "header_total",
        coalesce_zero("lines").alias("line_count"),
        lines_total.alias("lines_total"),
        difference.alias("difference"),
    )
    return comparison_df.filter("issue IS NOT NULL")


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders whose total is not the sum of their lines.

    ``issue`` is 'no_header', 'no_lines', 'no_total' or 'mismatch'. These orders cause discrepancies
    between header-level and line-level reports.
    """
    return find_mismatched_orders(Landing(spark, data_dir))
