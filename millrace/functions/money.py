"""Exact decimal arithmetic, currency codes and exchange rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.settings import BASE_CURRENCY

# Up to ten integer digits, optionally followed by up to eight decimal places.
_RATE_PATTERN = r"\A[0-9]{1,10}(\.[0-9]{1,8})?\z"


def amount(value: Column) -> Column:
    """Cast to decimal(38,4), rounding half away from zero. Maximum precision avoids overflow."""
    return value.cast("decimal(38,4)")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the column as an amount, returning 0 if there are no non-null values."""
    return amount(coalesce_zero(F.sum(value)))


def compute_amount(quantity_col: str, price_col: str) -> Column:
    """Return quantity times price as an amount, or null if either is null."""
    return amount(F.col(quantity_col) * F.col(price_col))


def normalize_currency(code: Column | str) -> Column:
    """Trim and uppercase a currency code, defaulting to the base currency if null or blank."""
    return F.coalesce(F.nullif(F.upper(F.trim(code)), F.lit("")), F.lit(BASE_CURRENCY))


def parse_rate(text: Column | str) -> Column:
    """Parse an exchange rate from a plain positive decimal string; return null otherwise."""
    trimmed = F.trim(text)
    return F.nullif(
        F.when(trimmed.rlike(_RATE_PATTERN), trimmed).cast("decimal(18,8)"), F.lit(0)
    )
