"""Post-load validation of database-style constraints on the stored tables."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.config.feeds import get_erp_feeds
from millrace.functions.conditions import not_null_sql
from millrace.functions.money import coalesce_zero
from millrace.model import ENTITIES
from millrace.operators.frames import union_all
from millrace.plans.gold.dimensions import DIMENSIONS, currency_table
from millrace.plans.gold.facts import FACTS
from millrace.plans.quality.rules import count_rule_violations
from millrace.plans.silver.canonical import silver_table
from millrace.storage.table import Table
from millrace.storage.warehouse import Warehouse


class Constraints(NamedTuple):
    """The row-level check constraints and unique keys of a table."""

    table: Table
    checks: Mapping[str, str]
    unique: Mapping[str, Sequence[str]]


def count_duplicate_keys(
    df: DataFrame, rule_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return a one-row summary counting the duplicate rows beyond the first for each key."""
    rows_per_key = F.col("count")
    return (
        df.groupBy(*key_columns)
        .count()
        .select(
            F.lit(rule_name).alias("rule_name"),
            coalesce_zero(F.sum(rows_per_key)).alias("checked_rows"),
            coalesce_zero(F.sum(rows_per_key - 1)).alias("violations"),
        )
    )


def _iter_table_constraints(warehouse: Warehouse) -> Iterator[Constraints]:
    systems_sql = ", ".join(
        sorted({f"'{feed.source_system}'" for feed in get_erp_feeds()})
    )
    for entity in ENTITIES.values():
        checks = {
            "complete": not_null_sql(entity.key),
            "known_source": f"source_system IN ({systems_sql})",
        }
        yield Constraints(
            silver_table(warehouse, entity), checks, {"unique_record": entity.key}
        )
    for dimension in DIMENSIONS:
        version_key = ["natural_key", "version_number"]
        checks = {
            "complete": not_null_sql(
                [dimension.key, dimension.name_column, *version_key]
            ),
            "starts_before_end": "valid_from <= valid_to",
        }
        unique_keys = {"unique_version": version_key, "unique_key": [dimension.key]}
        yield Constraints(dimension.table(warehouse), checks, unique_keys)
    unique_keys = {"unique_code": ["currency_code"], "unique_key": ["currency_key"]}
    yield Constraints(
        currency_table(warehouse), {"positive_rate": "exchange_rate > 0"}, unique_keys
    )
    for fact in FACTS.values():
        key_columns = [
            fact.key,
            "date_key",
            *(dimension.key for dimension in fact.dimensions),
        ]
        checks = {"complete": not_null_sql([*key_columns, *fact.grain]), **fact.checks}
        unique_keys = {"unique_grain": fact.grain, "unique_key": [fact.key]}
        yield Constraints(fact.table(warehouse), checks, unique_keys)


def count_constraint_violations(warehouse: Warehouse) -> DataFrame:
    """Count checked rows and violations per constraint for each loaded silver and gold table."""
    reports = []
    for table, checks, unique_keys in _iter_table_constraints(warehouse):
        if table.exists:
            df = table.read()
            duplicate_counts = [
                count_duplicate_keys(df, name, key) for name, key in unique_keys.items()
            ]
            report_df = union_all(
                [count_rule_violations(df, checks), *duplicate_counts]
            )
            reports.append(report_df.select(F.lit(table.name).alias("table_name"), "*"))
    return union_all(reports)
