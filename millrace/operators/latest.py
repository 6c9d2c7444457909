"""Deduplicate change rows and select the latest change per record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.conditions import is_true, all_not_null
from millrace.operators.narrowing import KeySet
from millrace.storage.scratch import Scratch

# Changes are ordered by timestamp (nulls first), then by change id.
CHANGE_ORDER = ("last_modified", "change_id")


def change_sort_key() -> Column:
    """Return a struct that sorts and compares changes by ``CHANGE_ORDER``."""
    return F.struct(*CHANGE_ORDER)


def get_last_per_group(
    df: DataFrame, group_by: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by ``order_by`` ascending, nulls first.

    Spark plans a filter on rank 1 as a partial group limit before the shuffle. Each input
    partition emits at most one row per group, so hot keys are reduced map-side, as in a
    partial aggregate, and columns that the caller does not use are still pruned.
    """
    window = Window.partitionBy(*group_by).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def deduplicate_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep one row per combination of change id and ``extra_keys``.

    Faster than ``dropDuplicates``, which aggregates every column.
    """
    return get_last_per_group(changes, ["change_id", *extra_keys], ["change_id"])


def deduplicate_changes_low_shuffle(
    changes: DataFrame, scratch: Scratch, apart: Column
) -> DataFrame:
    """Deduplicate like ``deduplicate_changes``, without shuffling rows whose id is unique.

    The input is scanned more than once, so it should be read directly from files.

    Args:
        apart: true for rows that must not share a partition with the unshuffled rows.
    """
    counts = changes.groupBy("change_id").count()
    duplicate_ids = scratch.pin(counts.filter("count > 1").select("change_id"))
    non_isolated = changes.filter(~is_true(apart))
    if not duplicate_ids.size:
        return non_isolated.unionByName(changes.filter(apart))
    duplicates = KeySet.stored(duplicate_ids, ["change_id"], scratch)
    return duplicates.omit(non_isolated).unionByName(
        deduplicate_changes(duplicates.keep(changes, also=apart))
    )


def latest(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change per key, including deletions. Rows with a null key are dropped."""
    return get_last_per_group(
        changes.filter(all_not_null(key_cols)), key_cols, CHANGE_ORDER
    )


def get_latest_sorted(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the same rows as ``latest``, range-partitioned and sorted by key in one shuffle.

    There is no map-side reduction, so this is unsuitable for keys with very many changes.
    """
    return get_last_per_group(
        changes.filter(all_not_null(key_cols)).repartitionByRange(*key_cols),
        key_cols,
        CHANGE_ORDER,
    )


def filter_newer_records(
    incoming: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    preserve_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming records that are new or more recent than the existing row.

    Both inputs must have one row per key. ``preserve_cols`` are copied from the existing row.
    """
    sort_key = change_sort_key()
    joined = incoming.join(
        existing.select(*key_cols, *preserve_cols, sort_key.alias("_stored")),
        list(key_cols),
        "left",
    )
    return joined.filter(F.isnull("_stored") | (sort_key > F.col("_stored"))).drop(
        "_stored"
    )
