"""Key-based filters that prune a large table at scan time."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import settings
from millrace.functions.conditions import all_of, any_of, is_true
from millrace.storage.scratch import MaterializedFrame, Scratch

KEY_HASH = "_key_hash"

# Approximate maximum number of range predicates pushed down per key column.
MAX_RANGES = 32
_PREFIX_LENGTHS = range(1, 17)
# Approximate number of keys sampled to choose the range granularity.
SAMPLED_KEYS = 1000
# Up to this many rows per key, a full scan is cheaper than computing range predicates.
ROWS_PER_KEY = 32


def key_hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns)


@dataclass(frozen=True)
class KeySet:
    """A set of key values used to filter a large table.

    Keys are stored as fixed-width hashes, so their count determines whether they are safe to
    broadcast. A hash collision matches all rows of an extra key (false positives) but never
    drops a matching row.

    Attributes:
        bounds: a predicate with literal bounds that every key satisfies. It is pushed down to
            the scan to skip files, row groups and pages outside the bounds.
    """

    columns: Sequence[str]
    hashes: MaterializedFrame
    bounds: Column
    scratch: Scratch

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], scratch: Scratch, more_than: int = 0
    ) -> "KeySet":
        """Build a set of the keys, including nulls, whose row count exceeds ``more_than``."""
        key_counts = df.groupBy(key_hash(columns).alias(KEY_HASH)).count()
        hashes = key_counts.filter(F.col("count") > more_than).select(KEY_HASH)
        return cls(columns, scratch.pin(hashes), F.lit(True), scratch)

    @classmethod
    def stored(
        cls, keys: MaterializedFrame, columns: Sequence[str], scratch: Scratch
    ) -> "KeySet":
        """Build a set from already materialized rows, whose count is at most ``keys.size``."""
        hashes = keys._replace(rows=keys.rows.select(key_hash(columns).alias(KEY_HASH)))
        return cls(columns, hashes, F.lit(True), scratch)

    @classmethod
    def bounded(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        scratch: Scratch,
        among: int | None = None,
    ) -> "KeySet":
        """Build a set of all distinct keys, with range predicates covering them as ``bounds``.

        Args:
            among: row count of the table to filter. Range predicates are omitted if the keys
                cover a large fraction of it.
        """
        keys = scratch.pin(df.select(*columns).distinct())
        unbounded = cls.stored(keys, columns, scratch)
        if among is not None and unbounded.is_much_of(among):
            return unbounded
        lengths = _choose_prefix_lengths(keys)
        bounds = all_of(
            _build_range_filter(keys.rows, name, lengths.get(name, 0))
            for name in columns
        )
        return replace(unbounded, bounds=bounds)

    @property
    def size(self) -> int:
        return self.hashes.size

    def is_much_of(self, row_count: int) -> bool:
        """Return whether there are too many keys for data skipping to help on a table this size."""
        return self.size > max(SAMPLED_KEYS, row_count // ROWS_PER_KEY)

    def near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in the set, without shuffling ``df``.

        A set too large to broadcast is compressed into a Bloom filter whose number of 64-bit words
        equals the broadcast limit. The false positive rate stays low up to about ten keys per word.
        """
        df = df.filter(self.bounds)
        if self._is_small:
            return self._join(df, "left_semi")
        word, mask = self._place_in_filter(F.col(KEY_HASH))
        bloom_filter = self.hashes.rows.groupBy(word.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        word, mask = self._place_in_filter(key_hash(self.columns))
        might_contain = (word == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def keep(self, df: DataFrame, also: Column | None = None) -> DataFrame:
        """Return the rows whose key is in the set, prefiltering with ``near`` before any shuffle.

        Args:
            also: predicate selecting additional rows to keep, regardless of their key.
        """
        if also is None:
            return (
                self.near(df)
                if self._is_small
                else self._join(self.near(df), "left_semi")
            )
        if not self._is_small:
            return self.keep(df.filter(~is_true(also))).unionByName(df.filter(also))
        in_key_set = key_hash(self.columns).isin(F.broadcast(self.hashes.rows))
        return df.filter(also | (self.bounds & in_key_set))

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the exact complement of ``keep``, using an anti join."""
        return self._join(df, "left_anti", self.bounds)

    @property
    def _broadcast_limit(self) -> int:
        return settings.get_tuning_value(
            self.hashes.rows.sparkSession, settings.BROADCAST_KEYS
        )

    @property
    def _is_small(self) -> bool:
        return self.size <= self._broadcast_limit

    def _place_in_filter(self, hash_col: Column) -> tuple[Column, Column]:
        """Return the Bloom filter word index and a three-bit mask from the hash's high bits."""
        one = F.lit(1).cast("bigint")
        positions = (
            F.shiftrightunsigned(hash_col, shift).cast("int") % 64
            for shift in (46, 52, 58)
        )
        bits = (F.call_function("shiftleft", one, position) for position in positions)
        return F.pmod(hash_col, self._broadcast_limit), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    def _join(self, df: DataFrame, how: str, *conditions: Column) -> DataFrame:
        hashes = F.broadcast(self.hashes.rows) if self._is_small else self.hashes.rows
        return df.join(
            hashes, [key_hash(self.columns) == F.col(KEY_HASH), *conditions], how
        )


def _prefix(column: str, length: int) -> Column:
    """Build a grouping key from a value's string length and prefix, or nullness if ``length`` is 0."""
    if not length:
        return F.isnull(column)
    return F.expr(
        f"xxhash64(length(string({column})), left(string({column}), {length}))"
    )


def _choose_prefix_lengths(keys: MaterializedFrame) -> dict[str, int]:
    """Return each column's longest prefix length, if any, with at most ``MAX_RANGES`` sampled prefixes."""
    sample = keys.rows.sample(
        fraction=SAMPLED_KEYS / max(keys.size, SAMPLED_KEYS), seed=0
    )
    map_args = ", ".join(f"'{name}', string({name})" for name in sample.columns)
    values = sample.selectExpr(f"explode(map({map_args})) AS (name, text)").repartition(
        1
    )
    candidates = values.withColumn("cut", F.explode(F.lit(list(_PREFIX_LENGTHS))))
    prefix_count = F.expr(
        "count(DISTINCT xxhash64(length(text), left(text, cut))) AS prefixes"
    )
    counts = (
        candidates.groupBy("name", "cut")
        .agg(prefix_count)
        .filter(F.col("prefixes") <= MAX_RANGES)
    )
    return dict(counts.groupBy("name").max("cut").collect())


def _build_range_filter(keys_df: DataFrame, column: str, prefix_length: int) -> Column:
    """Build a predicate with one range per key prefix.

    Retries with a shorter prefix if the sample substantially underestimated the range count.
    """
    per_prefix = keys_df.groupBy(_prefix(column, prefix_length)).agg(
        F.min(column), F.max(column)
    )
    ranges = per_prefix.limit(2 * MAX_RANGES + 1).collect()
    if len(ranges) > 2 * MAX_RANGES:
        return _build_range_filter(keys_df, column, prefix_length // 2)
    value = F.col(column)
    return any_of(
        value.isNull() if low is None else value.between(low, high)
        for _, low, high in ranges
    )


def filter_to_batch_range(
    df: DataFrame, batch_df: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Filter to the batch's min/max range of an integer column, widened by ``margin``.

    The bounds are pushed down as literals, so the scan skips data entirely outside the range.
    """
    [(low, high)] = batch_df.agg(
        F.min(column) - margin, F.max(column) + margin
    ).collect()
    return df.filter(F.col(column).between(low, high))
