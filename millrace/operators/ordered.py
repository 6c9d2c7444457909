"""Skew-resistant window functions: lag, lead and running aggregates per key.

A window sends all rows of a key to one task. Here a skewed key is split into slices, which are
contiguous ranges of its sort order. Each slice is windowed independently, and the other slices'
contribution is joined in as one pre-aggregated summary row per slice. The result does not depend
on the slice boundaries, so they can be sampled. Without skewed keys this is one plain window.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from millrace import settings
from millrace.operators.latest import get_last_per_group
from millrace.operators.narrowing import KEY_HASH, key_hash
from millrace.storage.scratch import MaterializedFrame, Scratch

SLICE = "_slice"
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32
# Slices are hash partitioned, so many are needed per partition to balance the load.
SLICES_PER_PARTITION = 16

_IS_SKEWED = "_is_long"


class RunningAggregate(ABC):
    """A window aggregate that can be computed per slice and merged across slices."""

    def __init__(self, value: Column | str):
        self.value = value

    @abstractmethod
    def over(self, value: Column | str, window: WindowSpec) -> Column:
        """Aggregate a value over the rows of a slice, or over a key's slice summaries."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate for a whole slice, with rows ordered by ``sort_key``."""

    def combine(self, within_slice: Column, cross_slice: str) -> Column:
        """Merge the result within a row's slice with the result from other slices, if any."""
        return F.coalesce(within_slice, cross_slice)


class SumBefore(RunningAggregate):
    """The sum over all preceding rows, or 0 for the first row."""

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(_preceding_rows(window)), F.lit(0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, within_slice: Column, cross_slice: str) -> Column:
        return within_slice + F.coalesce(cross_slice, F.lit(0))


class MaxBefore(RunningAggregate):
    """The maximum over all preceding rows."""

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        return F.max(value).over(_preceding_rows(window))

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def combine(self, within_slice: Column, cross_slice: str) -> Column:
        return F.greatest(within_slice, cross_slice)


class LastBefore(RunningAggregate):
    """The last non-null value among the preceding rows."""

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(_preceding_rows(window))

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(F.isnotnull(self.value), sort_key))


class NextValue(RunningAggregate):
    """The value of the next row. It must be non-null; wrap nullable values in a struct."""

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        return F.lead(value).over(window)

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Ordered:
    """Rows with non-null ``keys`` and an ``order`` that is unique within each key.

    If ``sliced`` is true, the ``SLICE`` column is non-decreasing in each key's sort order.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    def scan(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add one column per running aggregate. Chained calls share one shuffle of the rows."""
        window = Window.partitionBy(*self._group).orderBy(*self.order)
        within_slice = {
            name: agg.over(agg.value, window) for name, agg in aggregates.items()
        }
        if not self.sliced:
            return replace(self, rows=self.rows.withColumns(within_slice))
        cross_slice = {f"_outside{name}": agg for name, agg in aggregates.items()}
        merged = {
            name: aggregates[name].combine(within_slice[name], f"_outside{name}")
            for name in aggregates
        }
        joined = self.rows.join(self._outside(cross_slice), self._group, "left")
        return replace(self, rows=joined.withColumns(merged).drop(*cross_slice))

    @property
    def _group(self) -> list[str]:
        return [*self.keys, _IS_SKEWED, SLICE] if self.sliced else list(self.keys)

    def _outside(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of a skewed key, compute the contribution of the key's other slices."""
        sort_key = F.struct(*self.order)
        summaries = [
            agg.summary(sort_key).alias(name) for name, agg in aggregates.items()
        ]
        slices = self.rows.filter(_IS_SKEWED).groupBy(self._group).agg(*summaries)
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        return slices.withColumns(
            {name: agg.over(name, window) for name, agg in aggregates.items()}
        )


def order_with_range_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_expr: Column
) -> Ordered:
    """Slice by a range expression, for data with a bounded number of rows per range."""
    return Ordered(
        df.withColumns({_IS_SKEWED: F.lit(True), SLICE: slice_expr}), keys, order, True
    )


def order_with_skew_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scratch: Scratch,
    *,
    size: int | None = None,
    tiebreak: str | None = None,
) -> Ordered:
    """Slice only the skewed keys, which have too many rows for one task.

    The input is scanned more than once, so it should be read directly from files.

    Args:
        size: the row count, if known.
        tiebreak: deduplicate on keys and order, keeping the row with the highest value in
            this column.
    """

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return (
            get_last_per_group(input_df, [*keys, *order], [tiebreak])
            if tiebreak
            else input_df
        )

    size = df.count() if size is None else size
    rows_per_slice = _get_rows_per_slice(df.sparkSession, size)
    if size > rows_per_slice:
        boundaries_df = _sample_slice_boundaries(df, keys, order, rows_per_slice)
        boundaries = scratch.pin(boundaries_df, cuts=F.sum(F.size("cuts")))
        if boundaries.size:
            deduplicated = scratch.pin(deduplicate(df)).rows if tiebreak else df
            return Ordered(
                _assign_slices(deduplicated, keys, order, boundaries), keys, order, True
            )
    return Ordered(deduplicate(df.repartition(*keys)), keys, order, False)


def has_skewed_key(df: DataFrame, keys: Sequence[str], size: int) -> bool:
    """Estimate from a sample of the ``size`` rows whether any key is too large for one task."""
    rows_per_slice = _get_rows_per_slice(df.sparkSession, size)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(*keys).sample(fraction=stride / rows_per_slice, seed=0)
    return not sample.groupBy(*keys).count().filter(F.col("count") > stride).isEmpty()


def _get_rows_per_slice(spark: SparkSession, size: int) -> int:
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    return max(
        settings.get_tuning_value(spark, settings.SLICE_ROWS), size // num_slices
    )


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(key_hash(keys).alias(KEY_HASH), *order)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return one row of boundaries per skewed key, with a fixed number of samples per slice."""
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(*keys, *order).sample(fraction=stride / rows_per_slice, seed=0)
    points = F.sort_array(F.collect_list(_point(keys, order)))
    boundaries = F.filter(points, lambda _, index: (index > 0) & (index % stride == 0))
    per_key = sample.groupBy(key_hash(keys).alias(KEY_HASH)).agg(
        boundaries.alias("cuts")
    )
    return per_key.filter("size(cuts) > 0")


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: MaterializedFrame,
) -> DataFrame:
    """Assign slice IDs by binary search: a row's ID is the number of boundaries at or before it.

    Regardless of row count, there are at most about ``MAX_SLICES`` boundaries and fewer skewed keys.
    """
    skewed_keys = F.broadcast(boundaries.rows.select(KEY_HASH))
    all_boundaries = boundaries.rows.select(
        F.sort_array(F.flatten(F.collect_list("cuts")))
    ).scalar()
    df = df.join(skewed_keys, key_hash(keys) == F.col(KEY_HASH), "left").withColumns(
        {
            _IS_SKEWED: F.isnotnull(KEY_HASH),
            SLICE: F.lit(0),
            "_cuts": all_boundaries,
            "_point": _point(keys, order),
        }
    )
    for bit in reversed(range(boundaries.metrics["cuts"].bit_length())):
        candidate = F.col(SLICE) + (1 << bit)
        should_advance = F.col(_IS_SKEWED) & (
            F.get("_cuts", candidate - 1) <= F.col("_point")
        )
        df = df.withColumn(
            SLICE, F.when(should_advance, candidate).otherwise(F.col(SLICE))
        )
    return df.drop(KEY_HASH, "_cuts", "_point")
