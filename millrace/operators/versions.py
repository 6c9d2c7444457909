"""Slowly changing dimensions: SCD Type 2 versioning, snapshot comparison and interval audits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.conditions import all_not_null
from millrace.functions.dates import MAX_TIMESTAMP, MIN_TIMESTAMP, timestamp_ntz_lit
from millrace.operators.ordered import (
    NextValue,
    LastBefore,
    MaxBefore,
    SumBefore,
    order_with_skew_slices,
)
from millrace.storage.scratch import Scratch


def build_scd2_versions(
    changes: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    attributes: Sequence[str],
    scratch: Scratch,
    size: int | None = None,
) -> DataFrame:
    """Build numbered SCD2 versions with half-open validity intervals from a full change history.

    Consecutive changes with equal tracked columns collapse into one version, which takes the
    attributes of its last change. A delete closes the version. Null timestamps default to 1970,
    and changes with the same key and timestamp are deduplicated to the last one delivered.

    Args:
        size: an upper bound on the number of changes, if known.
    """
    changed_at = F.coalesce("last_modified", timestamp_ntz_lit(MIN_TIMESTAMP))
    events = changes.select(
        *key, *attributes, "is_deleted", "change_id", changed_at.alias("_at")
    )
    state = F.struct("is_deleted", *tracked_cols)
    is_active = ~F.col("is_deleted")
    starts_version = is_active & ~state.eqNullSafe(F.col("_previous"))
    ends_version = is_active & ~state.eqNullSafe(F.col("_next.state"))
    start_time = F.when(starts_version, F.col("_at"))
    history = (
        order_with_skew_slices(
            events.filter(all_not_null(key)),
            key,
            ["_at"],
            scratch,
            size=size,
            tiebreak="change_id",
        )
        .scan(
            _previous=LastBefore(state),
            _next=NextValue(F.struct("_at", state.alias("state"))),
        )
        .scan(
            _opened=SumBefore(starts_version.cast("int")),
            _opened_at=MaxBefore(start_time),
        )
    )
    return history.rows.filter(ends_version).select(
        *key,
        (F.col("_opened") + starts_version.cast("int"))
        .cast("int")
        .alias("version_number"),
        F.coalesce(start_time, "_opened_at").alias("valid_from"),
        F.coalesce("_next._at", timestamp_ntz_lit(MAX_TIMESTAMP)).alias("valid_to"),
        F.isnull("_next").alias("is_current"),
        *attributes,
    )


def open_versions(
    df: DataFrame, version_number: Column, effective_at: datetime
) -> DataFrame:
    """Add the SCD2 columns that mark each row as current from ``effective_at``."""
    return df.withColumns(
        {
            "version_number": version_number,
            "valid_from": timestamp_ntz_lit(effective_at),
            "valid_to": timestamp_ntz_lit(MAX_TIMESTAMP),
            "is_current": F.lit(True),
        }
    )


def compute_scd2_updates(
    current: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    effective_at: datetime,
) -> DataFrame:
    """Return the SCD2 rows to upsert: new versions and the closed versions they supersede.

    An incoming row opens a version if its key is new or a tracked column has changed. Versions
    open and close at the same timestamp, so there are no gaps or overlaps. ``incoming`` has the
    columns of ``current`` except those added by ``open_versions``.
    """
    versions = current.select(*key, F.struct("*").alias("old"))
    joined = incoming.join(versions, list(key), "left")
    changed = joined.filter(
        F.isnull("old")
        | (F.struct(*tracked_cols) != _select_struct_fields("old", tracked_cols))
    )
    opened = open_versions(
        changed, F.coalesce("old.version_number", F.lit(0)) + 1, effective_at
    )
    closed = (
        F.col("old")
        .withField("valid_to", timestamp_ntz_lit(effective_at))
        .withField("is_current", F.lit(False))
    )
    return opened.select(
        F.inline(F.array_compact(F.array(F.struct(*current.columns), closed)))
    )


def _select_struct_fields(struct_col: str, field_names: Sequence[str]) -> Column:
    """Project fields of a struct into a new struct. Struct comparison is null-safe per field."""
    return F.struct(*(f"{struct_col}.{name}" for name in field_names))


def compare_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots on the key, with their rows as structs ``old`` and ``new``.

    ``change_type`` is 'new', 'absent', 'changed' or 'same'. The comparison is null-safe, so a
    transition to or from null counts as a change.
    """
    old = before.select(*key, F.struct("*").alias("old"))
    new = after.select(*key, F.struct("*").alias("new"))
    change_type = (
        F.when(F.isnull("old"), "new")
        .when(F.isnull("new"), "absent")
        .when(
            _select_struct_fields("old", tracked_cols)
            == _select_struct_fields("new", tracked_cols),
            "same",
        )
        .otherwise("changed")
    )
    return old.join(new, list(key), "full").withColumn("change_type", change_type)


def changed_columns(tracked_cols: Sequence[str]) -> Column:
    """Return the names of the tracked columns that differ in a ``compare_snapshots`` row."""
    is_changed = F.col("change_type") == "changed"
    names = (
        F.when(is_changed & ~F.equal_null(f"old.{c}", f"new.{c}"), c)
        for c in tracked_cols
    )
    return F.array_compact(F.array(*names))


def audit_intervals(
    versions: DataFrame, key: Sequence[str], tiebreak: str, scratch: Scratch
) -> DataFrame:
    """Count versions, current rows, overlaps and gaps per key of a stored table.

    A version overlaps if it starts before the maximum ``valid_to`` of earlier versions and leaves
    a gap if it starts after it. Current versions are treated as open-ended. A key is valid
    (``is_sound``) if it has exactly one current row and no overlaps or gaps.
    """
    intervals = order_with_skew_slices(
        versions, key, ["valid_from", tiebreak], scratch
    ).scan(_reach=MaxBefore("valid_to"), _endless=MaxBefore("is_current"))
    start = F.col("valid_from")
    max_prior_end = F.col("_reach")
    has_prior_current = F.col("_endless")
    counts = intervals.rows.groupBy(*key).agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_rows"),
        F.count_if(has_prior_current | (start < max_prior_end)).alias("overlap_count"),
        F.count_if(~has_prior_current & (start > max_prior_end)).alias("gap_count"),
    )
    is_valid = F.expr("current_rows = 1 AND overlap_count = 0 AND gap_count = 0")
    return counts.withColumn("is_sound", is_valid)
