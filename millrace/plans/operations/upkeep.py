"""Daily warehouse maintenance and health reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import settings
from millrace.config.feeds import Feed, get_all_feeds
from millrace.operators.frames import union_all
from millrace.operators.versions import audit_intervals
from millrace.plans.gold.dimensions import DIMENSIONS, calendar_table
from millrace.plans.gold.facts import FACTS, SALES, STAR_FACTS
from millrace.plans.gold.loading import resolve_late_arriving_members
from millrace.plans.operations.dead_letters import (
    increment_retry_counts,
    replay_dead_letters,
)
from millrace.plans.operations.runs import (
    slow_jobs,
    statistics_table,
    compute_success_rates,
    update_statistics,
)
from millrace.plans.operations.watermarks import (
    compute_feed_staleness,
    purge_watermarks,
)
from millrace.plans.quality.constraints import count_constraint_violations
from millrace.plans.quality.reconciliation import reconcile_layers
from millrace.plans.quality.references import count_calendar_gaps, audit_star_references
from millrace.plans.silver.canonical import Silver
from millrace.session import run_concurrently
from millrace.storage.scratch import Scratch
from millrace.storage.warehouse import Load, Warehouse


@dataclass(frozen=True)
class Thresholds:
    """Health check thresholds, retention period and retry limit.

    Attributes:
        slow_ms: a job is slow if its successful runs in the last ``window_days`` average longer.
        stale_hours: a feed is stale after more than this many clock hours without a load.
        retention_days: watermark records older than this are purged.
        max_retries: an unresolved dead letter is abandoned after this many retries.
    """

    slow_ms: int = settings.SLOW_MS
    window_days: int = settings.SLOW_WINDOW_DAYS
    stale_hours: int = settings.STALE_HOURS
    retention_days: int = settings.WATERMARK_RETENTION_DAYS
    max_retries: int = settings.MAX_RETRIES


def run_housekeeping(
    warehouse: Warehouse,
    run_log_df: DataFrame,
    feeds: Sequence[Feed],
    load: Load,
    thresholds: Thresholds = Thresholds(),
) -> dict[str, int]:
    """Run health checks, purge watermarks and retry dead letters as of the load timestamp.

    Slow jobs and stale feeds are written to ``report_slow_jobs`` and ``report_stale_feeds``.
    Returns the item count for each task.
    """

    def write_report(task: str, df: DataFrame) -> dict[str, int]:
        return {task: warehouse.store(f"report_{task}", df, load).count()}

    def purge_expired_watermarks() -> dict[str, int]:
        return {
            "watermarks_deleted": purge_watermarks(
                warehouse, load, thresholds.retention_days
            )
        }

    def retry_dead_letters() -> dict[str, int]:
        counts = (0, 0)
        if warehouse.dead_letters.table().exists:
            dead_letters_df = increment_retry_counts(
                warehouse, load, thresholds.max_retries
            )
            counts = dead_letters_df.agg(
                F.count_if("retried"), F.count_if("abandoned")
            ).first()
        return dict(zip(["letters_retried", "letters_abandoned"], counts))

    with warehouse.step("upkeep", load) as run:
        slow_jobs_df = slow_jobs(
            run_log_df, load.at, thresholds.window_days, thresholds.slow_ms
        )
        staleness_df = compute_feed_staleness(
            warehouse, feeds, load.at, thresholds.stale_hours
        )
        reports = {
            "slow_jobs": slow_jobs_df,
            "stale_feeds": staleness_df.filter("status = 'STALE'"),
        }
        tasks = [
            *(partial(write_report, *item) for item in reports.items()),
            purge_expired_watermarks,
            retry_dead_letters,
        ]
        task_counts = {
            task: n
            for result in run_concurrently(warehouse.spark, tasks)
            for task, n in result.items()
        }
        run.rows = sum(task_counts.values())
        return task_counts


def run_maintenance(
    warehouse: Warehouse,
    load: Load,
    thresholds: Thresholds = Thresholds(),
    compact: bool = False,
) -> dict[str, int]:
    """Replay dead letters, resolve late-arriving members, update statistics and run housekeeping.

    Run this between loads, never concurrently with one. With ``compact``, every table is also
    rewritten into a single directory, which costs a full scan but avoids merging overrides on read.
    """
    with warehouse.step("maintenance", load):
        if warehouse.dead_letters.table().exists:
            replay_dead_letters(warehouse, load)
        for fact in FACTS.values():
            if fact.table(warehouse).exists:
                resolve_late_arriving_members(warehouse, fact, load)
        update_statistics(
            warehouse,
            warehouse.run_log.read(_get_statistics_start_date(warehouse)),
            load,
        )
        recent_runs_df = warehouse.run_log.read(
            load.at.date() - timedelta(thresholds.window_days)
        )
        task_counts = run_housekeeping(
            warehouse, recent_runs_df, list(get_all_feeds().values()), load, thresholds
        )
        if compact:
            for table in warehouse.tables():
                table.compact()
        return task_counts


def _get_statistics_start_date(warehouse: Warehouse) -> date:
    """Return the day before the latest statistics date, as its runs may still have been active."""
    table = statistics_table(warehouse)
    last_run_date = (
        table.read().agg(F.max("run_date")).first()[0] if table.exists else None
    )
    return last_run_date - timedelta(1) if last_run_date else date.min


def unsound_members(warehouse: Warehouse) -> DataFrame:
    """Return dimension members whose versions overlap, have gaps or lack a single current row."""
    versions_df = union_all(
        dimension.table(warehouse)
        .read()
        .withColumns(
            {"dimension": F.lit(dimension.entity.name), "key": F.col(dimension.key)}
        )
        .filter(F.col("key") != settings.UNKNOWN_KEY)
        for dimension in DIMENSIONS
    )
    audit_df = audit_intervals(
        versions_df, ["natural_key", "dimension"], "key", Scratch(warehouse.spark)
    )
    return audit_df.filter("NOT is_sound")


def build_health_reports(
    warehouse: Warehouse, as_of: datetime, thresholds: Thresholds = Thresholds()
) -> dict[str, DataFrame]:
    """Build named diagnostic reports from the tables and run log of a fully loaded star schema."""
    run_log_df = warehouse.run_log.read()
    dead_letters_df = warehouse.dead_letters.read()
    fact_dates = {
        f"fact_{fact.name}": fact.table(warehouse)
        .read()
        .withColumnRenamed(fact.date, "full_date")
        for fact in STAR_FACTS
    }
    reconciliation_df = reconcile_layers(
        Silver(warehouse), SALES.table(warehouse).read()
    )
    feeds = list(get_all_feeds().values())
    return {
        "watermarks": compute_feed_staleness(
            warehouse, feeds, as_of, thresholds.stale_hours
        ),
        "slow_jobs": slow_jobs(
            run_log_df, as_of, thresholds.window_days, thresholds.slow_ms
        ),
        "weeks_below_success_target": compute_success_rates(run_log_df).filter(
            "NOT meets_target"
        ),
        "open_dead_letters": dead_letters_df.filter("resolved_at IS NULL")
        .groupBy("step")
        .count(),
        "calendar_gaps": count_calendar_gaps(
            calendar_table(warehouse).read(), fact_dates
        ),
        "broken_constraints": count_constraint_violations(warehouse).filter(
            "violations > 0"
        ),
        "foreign_keys": audit_star_references(warehouse),
        "unresolved_keys": audit_star_references(warehouse, real_members=True).filter(
            "orphan_rows > 0"
        ),
        "unsound_members": unsound_members(warehouse),
        "days_with_missing_orders": reconciliation_df.filter("missing_orders > 0"),
    }
