"""Validation rules: count violations and quarantine invalid rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import Feed, get_entity_feeds
from millrace.config.rules import get_validation_rules
from millrace.functions.conditions import (
    violates_check,
    failed_check_names,
    fails_any_check,
    passes_all_checks,
)
from millrace.model import ORDER
from millrace.operators.frames import union_all
from millrace.operators.latest import deduplicate_changes
from millrace.sources.landing import Landing
from millrace.sources.payloads import to_payload
from millrace.sources.records import FeedRowSource, conform, with_derived_columns
from millrace.sources.replay import JobCall
from millrace.storage.warehouse import Load, Warehouse

ORDER_VALIDATION_CHECKS = {
    "missing_key": "order_number IS NOT NULL",
    "missing_date": "ordered_at IS NOT NULL",
    "negative_amount": "total_amount >= 0",
}


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Evaluate all of a table's rules in one pass and return one row per rule."""
    violation_counts = [
        F.count_if(violates_check(check)).alias(name) for name, check in rules.items()
    ]
    counts_df = df.agg(F.count("*").alias("checked_rows"), *violation_counts)
    per_rule_df = counts_df.unpivot("checked_rows", None, "rule_name", "violations")
    return per_rule_df.select("rule_name", "checked_rows", "violations")


def dq_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each validation rule configured in ``rules.json``.

    Every delivered row is checked, including duplicates and deletes.
    """
    landing = Landing(spark, data_dir)
    return union_all(
        count_rule_violations(landing.table(name), rules)
        for name, rules in get_validation_rules().items()
    )


def quarantine_orders(
    warehouse: Warehouse, source: FeedRowSource, load: Load
) -> DataFrame:
    """Store valid order changes with their quality score and return rejected ones with reasons.

    Rejected changes are also written to the dead-letter table. Reruns do not duplicate them.
    """

    def read_changes(feed: Feed) -> DataFrame:
        extra_columns = {
            "source_table": F.lit(feed.source_table),
            "payload": to_payload(feed.types),
        }
        return conform(
            source.read(feed).withColumns(extra_columns), feed, ORDER, *extra_columns
        )

    def deduplicate_and_score(df: DataFrame) -> DataFrame:
        return with_derived_columns(deduplicate_changes(df, "feed"), ORDER)

    orders_df = union_all(map(read_changes, get_entity_feeds(ORDER.name)))
    valid_df = deduplicate_and_score(
        orders_df.filter(passes_all_checks(ORDER_VALIDATION_CHECKS)).drop(
            "source_table", "payload"
        )
    )
    rejected_df = deduplicate_and_score(
        orders_df.filter(fails_any_check(ORDER_VALIDATION_CHECKS))
    ).withColumns(
        {
            "source_id": F.col("order_number"),
            "error_message": failed_check_names(ORDER_VALIDATION_CHECKS),
        }
    )
    table = warehouse.table("checked_sales_order")
    warehouse.load_table(
        table,
        load,
        lambda *_: table.replacing(valid_df),
        rejects=lambda _: [rejected_df],
    )
    return rejected_df.selectExpr(
        "source_system",
        "change_id",
        "source_id",
        "split(error_message, ',') AS reasons",
        "data_quality_score",
        "payload",
    )


def dq_quarantine_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Score incoming order changes and quarantine those that fail validation.

    A change is quarantined if it has no order number or date, or has a negative total. Invalid
    changes never fail the load.
    """
    job_call = JobCall.open(spark, data_dir, warehouse_dir, load)
    for load, source in job_call.loads():
        quarantined_df = quarantine_orders(job_call.warehouse, source, load)
    return quarantined_df
