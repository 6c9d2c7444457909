"""Split changes into bounded batches, keeping changes with the same timestamp together."""

from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import timestamp_ntz_lit
from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import (
    NextValue,
    LastBefore,
    SumBefore,
    order_with_skew_slices,
    order_with_range_slices,
)
from millrace.storage.scratch import Scratch

# Number of consecutive changes that a single task scans for batch boundaries.
RANGE_CHANGES = 1 << 16


def find_batch_end(changes: DataFrame, time: str, size: int) -> datetime | None:
    """Return the timestamp of the ``size``-th earliest distinct change, or the last if fewer exist.

    Only the first few days are deduplicated and sorted. Approximate daily counts determine how
    many days to read, and more are added if the estimate was too high, so the result is exact.
    Every day has at least one change, so at most ``size`` days are collected to the driver.
    """
    timestamped = changes.filter(F.isnotnull(time)).select("change_id", time)
    daily_stats = timestamped.groupBy(F.to_date(time)).agg(
        F.approx_count_distinct("change_id").alias("changes"), F.max(time).alias("end")
    )
    days = daily_stats.orderBy("end").limit(size).collect()
    for day, estimated_total in zip(days, accumulate(day.changes for day in days)):
        is_last = day is days[-1]
        if is_last or estimated_total >= 2 * size:
            batch = (
                timestamped.filter(F.col(time) <= timestamp_ntz_lit(day.end))
                .distinct()
                .sort(time)
                .limit(size)
            )
            [(row_count, batch_end)] = batch.agg(F.count("*"), F.max(time)).collect()
            if is_last or row_count == size:
                return batch_end
    return None


def plan_batches(histogram: DataFrame, size: int) -> DataFrame:
    """Plan batches for each ``feed`` from its distinct ``time`` values and their ``frequency``.

    Returns a one-based ``batch_no``, ``row_count``, ``first_time`` and ``last_time`` per batch.

    A batch ends at the first timestamp that brings it to ``size``, so each boundary depends on
    the previous one. Boundaries are found in parallel by pointer jumping. Each timestamp first
    gets a hop to the end of the batch that would start there. Hops are then composed across
    blocks that double in size. Only hops that can be a block's entry point are kept, so each
    level is half the size of the one below. Traversing the levels top-down from the first change
    visits every actual boundary. Every step joins narrow rows, regardless of the batch size.
    """
    scratch = Scratch(histogram.sparkSession)
    candidates = scratch.pin(
        _build_candidate_batches(histogram, size, scratch), last=F.max("start")
    )
    levels = []
    hops = candidates.rows.selectExpr(
        "feed", "previous", "start", "next", "1L AS batches"
    )
    while (block_size := size << len(levels)) <= (candidates.metrics["last"] or 0):
        hops = (
            scratch.pin(_compose_hops(hops, block_size, size)).rows if levels else hops
        )
        levels.append(
            hops.filter(f"next DIV {2 * block_size} = start DIV {2 * block_size}")
        )
    starts = candidates.rows.filter("start = 0").selectExpr(
        "feed", "start", "1L AS batch_no"
    )
    for inner_hops in reversed(levels):
        stack_expr = (
            "stack(2, start, batch_no, next, batch_no + batches) AS (start, batch_no)"
        )
        starts = (
            lookup_join(starts, inner_hops, ["feed", "start"])
            .selectExpr("feed", stack_expr)
            .dropna()
        )
    return starts.join(candidates.rows, ["feed", "start"]).selectExpr(
        "feed", "batch_no", "next - start AS row_count", "first_time", "last_time"
    )


def _build_candidate_batches(
    histogram: DataFrame, size: int, scratch: Scratch
) -> DataFrame:
    """Build the candidate batch that starts at each timestamp.

    ``start`` is the number of changes before the batch, ``next`` is the cumulative count at its
    end, and ``previous`` is the ``start`` of the preceding timestamp.
    """
    materialized = scratch.pin(histogram)
    timestamps = order_with_skew_slices(
        materialized.rows, ["feed"], ["time"], scratch, size=materialized.size
    )
    scan_aggs = {
        "start": SumBefore("frequency"),
        "before": LastBefore("frequency"),
        "after": NextValue(F.struct("time")),
    }
    spans = scratch.pin(
        timestamps.scan(**scan_aggs).rows.select(
            "feed", "time", "frequency", *scan_aggs
        )
    ).rows
    boundaries = spans.selectExpr(
        "feed",
        "start AS place",
        "false AS asks",
        "struct(time, start + frequency AS next) AS span",
    )
    probes = spans.selectExpr("*", f"start + {size - 1} AS place", "true AS asks")
    range_id = F.expr(f"place DIV {RANGE_CHANGES}")
    events = order_with_range_slices(
        union_all([boundaries, probes]), ["feed"], ["place", "asks"], range_id
    )
    matched = events.scan(last=LastBefore("span")).rows.filter("asks")
    return matched.selectExpr(
        "feed",
        "start - coalesce(before, 0) AS previous",
        "start",
        "last.next",
        "IF(last.time IS NULL, NULL, coalesce(time, after.time)) AS first_time",
        "last.time AS last_time",
    )


def _compose_hops(hops: DataFrame, block: int, size: int) -> DataFrame:
    """Compose hops that exit a half-block into hops that exit the full block."""
    entry_hops = hops.filter(f"previous < start DIV {block} * {block} + {size}")
    next_hops = hops.selectExpr(
        "feed", "start AS next", "next AS further", "batches AS more"
    )
    is_same_block = F.expr(f"next DIV {block} = start DIV {block}")
    return lookup_join(
        entry_hops, next_hops, ["feed", "next"], where=is_same_block
    ).selectExpr(
        "feed",
        "previous",
        "start",
        "coalesce(further, next) AS next",
        "batches + coalesce(more, 0) AS batches",
    )
