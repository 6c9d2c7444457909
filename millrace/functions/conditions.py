"""Row-level predicates with the null semantics required by the warehouse's validation rules.

A check is a SQL condition from the configuration. Like a CHECK constraint, it is violated only
when it evaluates to false, so null passes.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, list(conditions) or [F.lit(False)])


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def not_null_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate requiring all the columns to be non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    return F.expr(not_null_sql(columns))


def violates_check(check: str) -> Column:
    return F.expr(f"({check}) IS FALSE")


def passes_all_checks(checks: Mapping[str, str]) -> Column:
    """Return true for rows that violate none of the checks."""
    return F.expr(
        " AND ".join(f"({check}) IS NOT FALSE" for check in checks.values()) or "true"
    )


def fails_any_check(checks: Mapping[str, str]) -> Column:
    """Build a filter for rows that violate any check, in a form that allows data skipping."""
    return F.expr(" OR ".join(f"NOT ({check})" for check in checks.values()) or "false")


def failed_check_names(checks: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the failed checks, in order, or null if all pass."""
    names = (F.when(violates_check(check), name) for name, check in checks.items())
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def quality_score(*required_cols: str) -> Column:
    """Return 100 if all required id columns are non-null, otherwise 50."""
    return F.when(all_not_null(required_cols), 100).otherwise(50).cast("decimal(5,2)")
