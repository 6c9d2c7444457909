"""Date and time helpers. All use TIMESTAMP_NTZ and are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TIMESTAMP = datetime(1970, 1, 1)
MAX_TIMESTAMP = datetime.max


def timestamp_ntz_lit(value: date) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_time_units(timestamp: Column, unit: timedelta) -> Column:
    """Return the number of whole units between 0001-01-01 and the timestamp."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_lit(datetime.min), F.lit(unit)
    )


def count_time_boundaries(start: Column, end: Column, unit: timedelta) -> Column:
    """Count unit boundaries crossed between two timestamps, e.g. 23:59 to 00:00 is one hour."""
    return to_time_units(end, unit) - to_time_units(start, unit)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, rounding toward negative infinity."""
    return F.floor(interval.cast("decimal(20,6)")).cast("bigint")


def hour_start(timestamp: Column | str) -> Column:
    midnight = F.to_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def month_start(timestamp: Column | str) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def date_key(date_col: Column | str) -> Column:
    """Return the date as a yyyymmdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def fiscal_year(date_col: Column | str) -> Column:
    """Return the fiscal year, which starts in July and is named for the year it ends in."""
    return F.year(F.add_months(date_col, 6))


def fiscal_quarter(date_col: Column | str) -> Column:
    return F.quarter(F.add_months(date_col, 6))


def sunday_week_of_year(date_col: Column | str) -> Column:
    """Return the week number, where weeks start on Sunday and 1 January is always in week 1."""
    weekday_offset = F.dayofweek(F.trunc(date_col, "year")) - 1
    return F.ceil((F.dayofyear(date_col) + weekday_offset) / 7).cast("int")
