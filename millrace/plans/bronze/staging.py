"""Incremental loads from the landing folder into the staging tables."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.config.feeds import Feed, get_entity_feeds
from millrace.functions.conditions import fails_any_check, passes_all_checks
from millrace.functions.dates import timestamp_ntz_lit
from millrace.functions.text import concat_key
from millrace.model import Entity
from millrace.operators.batching import find_batch_end
from millrace.operators.frames import constant_rows
from millrace.operators.latest import (
    deduplicate_changes,
    deduplicate_changes_low_shuffle,
)
from millrace.plans.bronze.arrivals import Due, by_arrival, by_watermark, stored_time
from millrace.session import run_concurrently
from millrace.sources.landing import Landing
from millrace.sources.payloads import letter, source_system_column, to_payload
from millrace.sources.records import FeedRowSource, get_validation_checks
from millrace.storage.scratch import Scratch
from millrace.storage.table import Draft, Table
from millrace.storage.warehouse import Load, TableVersions, Warehouse

_LOAD_STATE_SCHEMA = """
    struct<
        source_system: string, source_table: string, watermark_column: string,
        watermark: timestamp_ntz, load_id: string, loaded_at: timestamp_ntz,
        rows_written: bigint, rows_rejected: bigint, rows_passed_by: bigint>
"""


def stage_table(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table(f"bronze_{feed.name}")


def watermark_history(warehouse: Warehouse) -> Table:
    """Return the table that records each feed's watermark after every load."""
    return warehouse.table("watermark_history")


class StagingArea(FeedRowSource):
    """A row source backed by the warehouse's staging tables."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self, feed: Feed, since: TableVersions | None = None) -> DataFrame:
        table = stage_table(self.warehouse, feed)
        return table.read((since or {}).get(table.name, 0))

    def position(self, *entities: Entity) -> TableVersions:
        feeds = get_entity_feeds(*(entity.name for entity in entities))
        tables = [stage_table(self.warehouse, feed) for feed in feeds]
        return {table.name: table.last_change for table in tables}

    def size_bound(
        self, entity: Entity, since: TableVersions | None = None
    ) -> int | None:
        total_rows = 0
        for feed in get_entity_feeds(entity.name):
            table = stage_table(self.warehouse, feed)
            row_count = table.rows_since((since or {}).get(table.name, 0))
            if feed.claim(entity.name) and table.pays_to_narrow(row_count):
                # The entity's subset of a large feed may be small enough for a cheaper plan.
                return None
            total_rows += row_count
        return total_rows


def with_load_metadata(df: DataFrame, feed: Feed, load: Load) -> DataFrame:
    """Select the feed's columns and add the staging table's metadata columns."""
    return df.selectExpr(*feed.types).withColumns(
        {
            "raw_payload": F.when(F.lit(feed.keeps_payload), to_payload(feed.types)),
            "source_system": source_system_column(feed),
            "natural_key": concat_key(feed.natural_key or feed.record_key),
            "last_modified": F.col(feed.watermark_column),
            "load_id": F.lit(load.id),
            "loaded_at": timestamp_ntz_lit(load.at),
        }
    )


def filter_unstaged(changes_df: DataFrame, table: Table, scratch: Scratch) -> DataFrame:
    """Return the changes whose ``change_id`` is not yet in the staging table."""
    if not table.exists:
        return changes_df
    staged_ids_df = table.read_near(changes_df, ["change_id"], scratch).select(
        "change_id"
    )
    return changes_df.join(staged_ids_df, "change_id", "left_anti")


def stage_feed(
    warehouse: Warehouse,
    landing: Landing,
    feed: Feed,
    load: Load,
    batch_size: int | None = None,
    strict: bool = False,
) -> int:
    """Deduplicate and stage the changes received since the last load; return the row count.

    The watermark advances to the latest staged change timestamp, not the wall-clock time, and is
    committed atomically with the rows. Rows that fail the feed's checks are dead-lettered.

    Args:
        batch_size: limit the load to this many of the earliest changes, plus ties with the last.
        strict: load only changes after the watermark, and count the late arrivals skipped.
            The next non-strict load picks those up.
    """
    table = stage_table(warehouse, feed)
    changed_at = F.col(feed.watermark_column)

    def append_valid_rows(pending: Due, scratch: Scratch) -> Draft:
        valid_df = pending.rows.filter(passes_all_checks(feed.checks))
        if pending.may_be_staged and table.exists:
            valid_df = filter_unstaged(valid_df, table, scratch)
            batch_df = deduplicate_changes(valid_df)
        elif feed.format == "jdbc":
            # A duplicate may be inserted into the source database between two reads.
            batch_df = deduplicate_changes(valid_df)
        else:
            # Silver filters for these rows, so separating them lets its scans skip other files.
            is_deleted_or_invalid = F.col("is_deleted") | fails_any_check(
                get_validation_checks(feed)
            )
            batch_df = deduplicate_changes_low_shuffle(
                valid_df, scratch, apart=is_deleted_or_invalid
            )
        if batch_size and (
            cutoff := find_batch_end(valid_df, feed.watermark_column, batch_size)
        ):
            batch_df = batch_df.filter(
                changed_at.isNull() | (changed_at <= timestamp_ntz_lit(cutoff))
            )
        latest_arrival = F.max(F.least("extracted_at", timestamp_ntz_lit(load.at)))
        staged_df = with_load_metadata(batch_df, feed, load)
        return table.appending(
            staged_df, watermark=F.max(changed_at), arrived=latest_arrival
        )

    def write_dead_letters(pending: Due) -> int:
        invalid_df = pending.rows.filter(fails_any_check(feed.checks))
        dead_letter_dfs = (
            [invalid_df.withColumns(letter(feed, feed.checks))] if feed.checks else []
        )
        return warehouse.dead_letters.file(table.name, dead_letter_dfs, load.at)

    def get_watermark_update(draft: Draft, name: str) -> dict[str, str | None]:
        latest = max(
            filter(None, [stored_time(table, name), draft.metrics[name]]), default=None
        )
        return {name: latest.isoformat() if latest else None}

    def prepare_draft(since: TableVersions, scratch: Scratch) -> Draft:
        pending = (by_watermark if strict else by_arrival)(landing, feed, table)
        tasks = [
            partial(append_valid_rows, pending, scratch),
            partial(write_dead_letters, pending),
        ]
        draft, rejected_count = run_concurrently(warehouse.spark, tasks)
        draft.metrics["rejected"] = rejected_count
        draft.state |= get_watermark_update(draft, "watermark") | {
            "source_system": feed.source_system,
            "source_table": feed.source_table,
            "watermark_column": feed.watermark_column,
            "rows_passed_by": pending.passed_by,
        }
        if not batch_size or draft.part.rows < batch_size:
            draft.state |= pending.progress | get_watermark_update(draft, "arrived")
        return draft

    return warehouse.load_table(table, load, prepare_draft)


def load_bronze(
    warehouse: Warehouse, landing: Landing, feeds: Sequence[Feed], load: Load, **options
) -> int:
    """Stage feeds concurrently under one load ID, passing ``options`` to ``stage_feed``."""
    with warehouse.step("bronze_load", load) as run:
        tasks = (
            partial(stage_feed, warehouse, landing, feed, load, **options)
            for feed in feeds
        )
        run.rows = sum(run_concurrently(warehouse.spark, tasks))
        _record_watermarks(warehouse, feeds)
        return run.rows


def _record_watermarks(warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    """Append each feed's latest load to the watermark history, unless already recorded."""
    history = watermark_history(warehouse)
    states = {feed.name: stage_table(warehouse, feed).state for feed in feeds}
    new_states = {
        name: s for name, s in states.items() if history.state.get(name) != s["load_id"]
    }
    if not new_states:
        return
    parsed = F.from_json(
        F.lit(json.dumps(list(new_states.values()))), f"array<{_LOAD_STATE_SCHEMA}>"
    )
    states_df = constant_rows(warehouse.spark, {"state": F.explode(parsed)}).select(
        "state.*"
    )
    draft = history.appending(
        states_df.withColumnsRenamed(
            {"watermark": "last_watermark_value", "loaded_at": "updated_at"}
        )
    )
    draft.state |= {name: state["load_id"] for name, state in new_states.items()}
    history.publish_addition(draft)


def get_stage_load_history(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per committed load of each feed, with its row counts and watermark."""
    tables = [stage_table(warehouse, feed) for feed in feeds]
    commit_dirs = [table.commits.path for table in tables if table.exists]
    states_df = (
        warehouse.spark.read.schema(f"state {_LOAD_STATE_SCHEMA}")
        .json(commit_dirs)
        .select("state.*")
    )
    return states_df.filter("load_id IS NOT NULL").distinct()
