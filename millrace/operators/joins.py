"""Joins that tolerate heavy key skew."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS_PER_TILE = 50_000
# More tiles per partition than this would replicate rows without improving load balance.
TILES_PER_PARTITION = 8


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join rows to a lookup table on a key that may be heavily skewed.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, but only if both sides come directly from a shuffle and nothing
    downstream relies on the partitioning. Each lookup therefore also joins on its own seeded hash
    of the key, so it shares no partitioning with a window, aggregate or other lookup.
    """
    if mismatched_cols := [
        c for c in on if rows.schema[c].dataType != lookup_df.schema[c].dataType
    ]:
        raise TypeError(
            f"{', '.join(mismatched_cols)} must have the same type on both sides of a lookup"
        )
    key_aliases = {column: f"_member_{column}" for column in on}
    seed = F.lit(crc32(",".join(lookup_df.columns).encode()))
    keys_match = F.xxhash64(seed, *key_aliases) == F.xxhash64(
        seed, *key_aliases.values()
    )
    keys_match &= F.expr(
        " AND ".join(f"{key} = {alias}" for key, alias in key_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Run a salted many-to-many inner or left join that splits large groups across tasks.

    Both sides need a ``pairs`` column with the group's output row count, or null if it is small.
    Each left row is assigned to one tile (salt bucket) by the hash of ``salt_by``, and each right
    row is replicated to all tiles of its group. The partition count is fixed because Spark would
    otherwise coalesce partitions based on their small input size rather than their output size.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_tiles = F.greatest(F.ceil(F.col("pairs") / PAIRS_PER_TILE), F.lit(1))
    num_tiles = F.least(target_tiles, F.lit(TILES_PER_PARTITION * num_partitions))
    join_keys = [on, "_tile"] if isinstance(on, str) else [*on, "_tile"]
    key_aliases = {column: f"_right_{column}" for column in join_keys}
    salted = left.withColumn("_tile", F.pmod(F.xxhash64(salt_by), num_tiles))
    replicated = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted, replicated = (
        df.drop("pairs").repartition(num_partitions, *join_keys)
        for df in (salted, replicated)
    )
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    conditions += [] if where is None else [where]
    joined = salted.join(
        replicated.withColumnsRenamed(key_aliases).hint("merge"), conditions, how
    )
    return joined.drop("_tile", *key_aliases.values())
