"""Purchasing reports: vendor scorecard and purchase order lifecycle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.workflows import lifecycles
from millrace.functions.conditions import all_not_null
from millrace.functions.money import total
from millrace.functions.statuses import parse_workflow_state
from millrace.functions.text import coalesce_unknown
from millrace.model import PURCHASE_LINE, VENDOR
from millrace.operators.joins import lookup_join
from millrace.operators.latest import change_sort_key
from millrace.plans.gold.facts import PROCUREMENT
from millrace.settings import AS_OF
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource
from millrace.storage.warehouse import Warehouse

OTHER_STATE = "Other"


def _sum_over_received_lines(quantity: str) -> Column:
    return total(F.when(F.isnotnull("received_on"), F.col(quantity))).cast("double")


def compute_vendor_scores(source: RecordSource) -> DataFrame:
    """Compute spend, fill rate and lead time per vendor and currency.

    A line's receipt date is the date of its first change with state Received or Closed. Fill rate
    and lead time cover received lines only.
    """
    is_received = parse_workflow_state(lifecycles()[PURCHASE_LINE.name]).isin(
        "Received", "Closed"
    )
    receipts = (
        source.changes(PURCHASE_LINE)
        .filter(is_received & ~F.col("is_deleted"))
        .groupBy(PURCHASE_LINE.key)
        .agg(F.to_date(F.min("last_modified")).alias("received_on"))
    )
    total_received, total_ordered = map(
        _sum_over_received_lines, ["quantity_received", "quantity_ordered"]
    )
    scores = (
        PROCUREMENT.rows(source)
        .filter("vendor_id IS NOT NULL")
        .join(receipts, PURCHASE_LINE.key, "left")
        .groupBy("vendor_id", "currency_code")
        .agg(
            F.count("*").alias("line_count"),
            total("total_amount").alias("spend"),
            F.count("received_on").alias("received_lines"),
            F.try_divide(total_received, total_ordered).alias("fill_rate"),
            F.avg(F.datediff("received_on", "po_date")).alias("avg_lead_days"),
        )
    )
    return lookup_join(
        scores, source.members(VENDOR, "vendor_id", "party_name"), ["vendor_id"]
    ).select(
        "vendor_id",
        "currency_code",
        coalesce_unknown("party_name").alias("vendor_name"),
        "line_count",
        "spend",
        "received_lines",
        "fill_rate",
        "avg_lead_days",
    )


def vendor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score vendors on spend, fill rate and lead time from the purchase line change history."""
    return compute_vendor_scores(Landing(spark, data_dir))


def build_purchase_lifecycles(source: RecordSource, as_of: datetime) -> DataFrame:
    """Return each live line with its first timestamp per state and its time in the current state.

    Uses aggregations to avoid sorting the history: the current run of a state starts at the first
    change after the latest change with a different state.
    """
    lifecycle = lifecycles()[PURCHASE_LINE.name]
    key = PURCHASE_LINE.key
    state = F.coalesce(parse_workflow_state(lifecycle), F.lit(OTHER_STATE)).alias(
        "state"
    )
    changes = source.changes(PURCHASE_LINE).filter(
        all_not_null([*key, "last_modified"])
    )
    history = changes.filter("NOT is_deleted").select(
        *key, state, change_sort_key().alias("rank")
    )
    modified_at = F.col("rank.last_modified")

    def when_in_state(state_name: str, value: Column) -> Column:
        return F.when(F.col("state") == state_name, value)

    milestone_exprs = {
        f"{name.lower().removesuffix('ed')}ed_at": F.min(
            when_in_state(name, modified_at)
        )
        for name in lifecycle.transitions
    }
    max_ranks = (
        F.max(when_in_state(name, F.col("rank")))
        for name in (*lifecycle.transitions, OTHER_STATE)
    )
    run_boundaries = history.groupBy(key).agg(
        F.sort_array(F.array(*max_ranks), asc=False)[1].alias("broken")
    )
    in_current_run = F.isnull("broken") | (F.col("rank") > F.col("broken"))
    timestamp_exprs = milestone_exprs | {
        "state_since": F.min(F.when(in_current_run, modified_at))
    }
    history_by_line = lookup_join(history, run_boundaries, key).groupBy(key)
    milestones = history_by_line.agg(
        *(expr.alias(name) for name, expr in timestamp_exprs.items())
    )
    lines = source.live(PURCHASE_LINE).select(*key, "vendor_id", "product_sku", state)
    days_in_state = F.datediff(F.lit(as_of.date()), F.to_date("state_since"))
    return lines.join(milestones, key, "left").withColumn(
        "days_in_state", days_in_state
    )


def purchase_order_lifecycle(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Store and return each purchase line's milestones in the configured workflow.

    Skipped states stay null, backward transitions preserve milestones already reached, and unknown
    statuses map to the state 'Other'.
    """
    lines = build_purchase_lifecycles(Landing(spark, data_dir), as_of)
    return Warehouse(spark, warehouse_dir).store("gold_purchase_lifecycle", lines)
