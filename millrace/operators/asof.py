"""As-of join: attach to each row the record version that was valid at the row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace import settings
from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join
from millrace.operators.latest import get_last_per_group
from millrace.operators.narrowing import KeySet
from millrace.operators.ordered import LastBefore, order_with_skew_slices
from millrace.storage.scratch import Scratch


def asof_join(
    df: DataFrame,
    changes: DataFrame,
    *,
    on: str,
    at: str,
    row_key: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Add a ``version`` struct with the attributes of record ``on`` as of non-null time ``at``.

    Uses the latest change whose timestamp is null or no later than ``at``. The struct is null if
    there is no such change or it is a deletion. Keys with few changes use a range join on their
    validity intervals. For hot keys, that would compare every row with every version, so their
    rows and changes are sorted into a single timeline instead.

    Args:
        row_key: uniquely identifies a row, so rows with equal timestamps can be split across slices.
    """
    spark = df.sparkSession
    scratch = Scratch(spark)
    versions = changes.filter(F.isnotnull(on)).select(
        on,
        "change_id",
        F.col("last_modified").alias("_from"),
        F.when(~F.col("is_deleted"), F.struct(*attributes)).alias("version"),
    )
    hot_keys = KeySet.of(
        versions,
        [on],
        scratch,
        settings.get_tuning_value(spark, settings.PROBED_VERSIONS),
    )
    if not hot_keys.size:
        return _asof_by_interval(df, versions, on, at)
    interval_df = _asof_by_interval(hot_keys.omit(df), hot_keys.omit(versions), on, at)
    timeline_df = _asof_by_timeline(
        hot_keys.keep(df), hot_keys.keep(versions), on, at, row_key, scratch
    )
    return interval_df.unionByName(timeline_df)


def _asof_by_interval(
    df: DataFrame, versions: DataFrame, on: str, at: str
) -> DataFrame:
    """Join each row to the version whose validity interval contains its timestamp.

    Duplicates and changes superseded at the same timestamp get empty intervals.
    """
    window = Window.partitionBy(on).orderBy("_from", "change_id")
    # Wrap timestamps in structs so that null compares as the earliest value.
    valid_from = F.struct("_from")
    row_time = F.struct(F.col(at).alias("_from"))
    intervals = versions.withColumn("_until", F.lead(valid_from).over(window)).drop(
        "change_id"
    )
    is_valid = (valid_from <= row_time) & (
        F.isnull("_until") | (row_time < F.col("_until"))
    )
    return lookup_join(df, intervals, [on], where=is_valid).drop("_from", "_until")


def _asof_by_timeline(
    df: DataFrame,
    versions: DataFrame,
    on: str,
    at: str,
    row_key: Sequence[str],
    scratch: Scratch,
) -> DataFrame:
    """Forward-fill the latest change onto each row. Changes sort first at equal timestamps."""
    changes = get_last_per_group(versions, [on, "_from"], ["change_id"]).select(
        on, "_from", F.lit(False).alias("_is_row"), F.struct("version").alias("_change")
    )
    probes = df.withColumns({"_from": F.col(at), "_is_row": F.lit(True)})
    events = scratch.pin(union_all([probes, changes]))
    order_by = ["_from", "_is_row", *row_key]
    timelines = order_with_skew_slices(
        events.rows, [on], order_by, scratch, size=events.size
    )
    matched = timelines.scan(_valid=LastBefore("_change")).rows.filter("_is_row")
    return matched.select(*df.columns, "_valid.version")
