"""Exact percentiles of integer values, computed without holding a group in memory."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.ordered import SumBefore, order_with_range_slices

# Each histogram slice spans 2 ** 16 values, so it has at most that many rows.
_RANGE_BITS = 16


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute linearly interpolated percentiles per key, exact to two decimal places.

    Args:
        histogram: one row per key and integer ``value_col``, with its ``frequency``.
        percents: mapping of output column name to integer percentage.
        extra_aggs: additional aggregates to compute over the histogram in the same pass.
    """
    sliced = order_with_range_slices(
        histogram, keys, [value_col], F.shiftright(value_col, _RANGE_BITS)
    )
    ranked = sliced.scan(_first=SumBefore("frequency")).rows
    max_ranks = histogram.groupBy(*keys).agg((F.sum("frequency") - 1).alias("_last"))
    percentiles = [
        _interpolate_percentile(value_col, percent).alias(name)
        for name, percent in percents.items()
    ]
    return (
        lookup_join(ranked, max_ranks, keys)
        .groupBy(*keys)
        .agg(*extra_aggs, *percentiles)
    )


def _interpolate_percentile(value_col: str, percent: int) -> Column:
    """Weight each value by its rank range's proximity to the target rank, in hundredths."""
    offset_from_first = F.col("_last") * percent - F.col("_first") * 100
    offset_from_last = offset_from_first - (F.col("frequency") - 1) * 100
    distance = F.greatest(-offset_from_first, offset_from_last, F.lit(0))
    weighted = F.when(distance < 100, F.col(value_col) * (100 - distance))
    return (F.sum(weighted) * Decimal("0.01")).cast("decimal(18,2)")
