"""Surrogate keys: dense and deterministic for dimensions, unique with gaps for large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.storage.scratch import MaterializedFrame, Scratch


def _ensure_key_column(df: DataFrame, key_col: str) -> DataFrame:
    return (
        df
        if key_col in df.columns
        else df.withColumn(key_col, F.lit(None).cast("bigint"))
    )


def with_dense_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], after: int, scratch: Scratch
) -> DataFrame:
    """Assign consecutive keys, starting at ``after`` + 1, to rows that have no key yet.

    Rows are range-partitioned by ``order_by``, which should define a unique order, and each
    partition is offset by the number of preceding rows. Keys depend only on the set of input
    rows, so task retries and warehouse rebuilds produce the same keys.
    """
    sorted_df = _ensure_key_column(df, key_col).orderBy(F.isnotnull(key_col), *order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed = scratch.pin(sorted_df.withColumns(position_cols), last=F.max("_place"))
    new_key = _dense_row_index(indexed) + (after + 1)
    return indexed.rows.withColumn(key_col, F.coalesce(key_col, new_key)).drop(
        *position_cols
    )


def _dense_row_index(indexed: MaterializedFrame) -> Column:
    """Return a contiguous row index by removing the gaps in ``_place`` between partitions.

    Collects at most one row per partition to the driver.
    """
    if not indexed.size or indexed.metrics["last"] == indexed.size - 1:
        return F.col("_place")
    partition_stats = sorted(
        indexed.rows.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1)
    rows_before = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = first_row_id - rows_before
        rows_before += row_count
    return F.col("_place") - F.get(F.lit(offsets), "_range")


def with_unique_keys(df: DataFrame, key_col: str, after: int) -> DataFrame:
    """Assign unique keys greater than ``after`` to rows that have no key yet, without a shuffle.

    Like an identity column, the keys have gaps and are nondeterministic until written, so this
    must be the last step before the write. Each task uses its own id range and only one attempt
    per task is committed, which keeps the keys unique if executors are lost.
    """
    new_key = F.monotonically_increasing_id() + (after + 1)
    return _ensure_key_column(df, key_col).withColumn(
        key_col, F.coalesce(key_col, new_key)
    )
