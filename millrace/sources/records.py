"""Storage-independent interfaces for reading feed rows as canonical records."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.config import ConfigError
from millrace.config.feeds import Feed, get_erp_feeds, get_entity_feeds
from millrace.functions.conditions import (
    fails_any_check,
    not_null_sql,
    passes_all_checks,
)
from millrace.functions.text import concat_key
from millrace.model import Entity
from millrace.operators.frames import union_all
from millrace.operators.latest import latest
from millrace.operators.narrowing import KeySet
from millrace.sources.payloads import letter, source_system_column
from millrace.storage.warehouse import TableVersions

# Key of the rebuild counter in ``TableVersions``. If the counter has changed, records may have
# been removed without a delete event.
REBUILDS = "rebuilds"


class RecordSource(ABC):
    """A source of canonical changes and the records derived from them.

    All jobs read through this interface, so they run the same way on raw feeds and on a warehouse.
    Sources that track ``TableVersions`` return only the data added after ``since``; other sources
    ignore it and return everything.
    """

    @abstractmethod
    def conformed(
        self, entity: Entity, since: TableVersions | None = None
    ) -> DataFrame:
        """Return the entity's changes from all of its feeds, without derived columns."""

    @abstractmethod
    def rejects(
        self, entity: Entity, since: TableVersions | None = None
    ) -> list[DataFrame]:
        """Return dead letters for the entity's rows that fail validation."""

    def position(self, *entities: Entity) -> TableVersions:
        """Return the current table versions for the entities; empty if they are not tracked."""
        return {}

    def size_bound(
        self, entity: Entity, since: TableVersions | None = None
    ) -> int | None:
        """Return an upper bound on the entity's change count, or None if it must be counted."""
        return None

    def changes(self, entity: Entity, since: TableVersions | None = None) -> DataFrame:
        """Return the entity's changes, including derived columns."""
        return with_derived_columns(self.conformed(entity, since), entity)

    def latest(
        self,
        entity: Entity,
        since: TableVersions | None = None,
        only: KeySet | None = None,
    ) -> DataFrame:
        """Return the latest change per key, including deletes, optionally filtered by ``only``."""
        records = with_derived_columns(
            latest(self.conformed(entity, since), entity.key), entity
        )
        return only.keep(records) if only else records

    def live(
        self,
        entity: Entity,
        since: TableVersions | None = None,
        only: KeySet | None = None,
    ) -> DataFrame:
        """Return the active records: those whose latest change is not a delete."""
        return self.latest(entity, since, only).filter("NOT is_deleted")

    def members(self, entity: Entity, id_column: str, *columns: str) -> DataFrame:
        """Return active master records, aliasing the natural key to the join key ``id_column``."""
        return self.live(entity).selectExpr(f"natural_key AS {id_column}", *columns)


class FeedRowSource(RecordSource):
    """A record source backed by rows in their original feed schemas."""

    # Whether to exclude rows that fail their feed's checks from the changes.
    checked = True

    @abstractmethod
    def read(self, feed: Feed, since: TableVersions | None = None) -> DataFrame:
        """Read a feed's rows with their original columns."""

    def deliveries(self, feeds: Sequence[Feed] | None = None) -> DataFrame:
        """Return the id, key and timestamps of each change in ``feeds`` (default: ERP feeds)."""
        return union_all(
            self.read(feed).select(
                F.lit(feed.name).alias("feed"),
                "change_id",
                concat_key(feed.record_key).alias("record_key"),
                F.col(feed.watermark_column).alias("change_time"),
                "extracted_at",
            )
            for feed in feeds or get_erp_feeds()
        )

    def conformed(
        self, entity: Entity, since: TableVersions | None = None
    ) -> DataFrame:
        def conform_feed(feed: Feed) -> DataFrame:
            df = self.read(feed, since)
            if entity_filter := feed.claim(entity.name):
                df = df.filter(entity_filter)
            if self.checked and feed.checks:
                df = df.filter(passes_all_checks(feed.checks))
            return conform(df, feed, entity)

        return union_all(map(conform_feed, get_entity_feeds(entity.name)))

    def rejects(
        self, entity: Entity, since: TableVersions | None = None
    ) -> list[DataFrame]:
        dead_letters = []
        for feed in get_entity_feeds(entity.name):
            checks = get_validation_checks(feed)
            invalid_rows = self.read(feed, since).filter(
                entity_ownership_filter(feed, entity) & fails_any_check(checks)
            )
            dead_letters.append(invalid_rows.withColumns(letter(feed, checks)))
        return dead_letters


def conform(
    df: DataFrame, feed: Feed, entity: Entity, *extra_columns: str
) -> DataFrame:
    """Map a feed's rows to an entity's non-derived columns, passing ``extra_columns`` through.

    Each canonical column uses its configured expression, falling back to the feed column of the
    same name and then to null.
    """
    mapping = feed.entities[entity.name].get("columns", {})
    if unknown_columns := sorted(mapping.keys() - entity.columns.keys()):
        raise ConfigError(
            f"feed {feed.name} maps {', '.join(unknown_columns)}, not in {entity.name}"
        )
    source_exprs = {name: name for name in feed.columns} | mapping
    cast_exprs = [
        f"CAST({source_exprs.get(c, 'NULL')} AS {dtype}) AS {c}"
        for c, dtype in entity.columns.items()
    ]
    return df.withColumns(
        {"source_system": source_system_column(feed), "feed": F.lit(feed.name)}
    ).selectExpr(
        "source_system",
        *cast_exprs,
        "feed",
        "change_id",
        f"{feed.watermark_column} AS last_modified",
        "is_deleted",
        "extracted_at",
        *extra_columns,
    )


def with_derived_columns(changes: DataFrame, entity: Entity) -> DataFrame:
    derived_columns = entity.derive()
    return changes.withColumns(derived_columns) if derived_columns else changes


def get_validation_checks(feed: Feed) -> dict[str, str]:
    """Return the SQL predicates that a valid feed row must satisfy, keyed by check name."""
    entity_filters = [feed.claim(name) for name in feed.entities]
    entity_check = (
        {"unknown_kind": f"(({') OR ('.join(entity_filters)})) IS TRUE"}
        if all(entity_filters)
        else {}
    )
    return {"missing_key": not_null_sql(feed.record_key), **entity_check, **feed.checks}


def entity_ownership_filter(feed: Feed, entity: Entity) -> Column:
    """Build a filter for an entity's rows; unmatched rows belong to the feed's first entity."""
    entity_filter = F.expr(feed.claim(entity.name) or "true")
    matches_any_entity = get_validation_checks(feed).get("unknown_kind")
    is_first_entity = entity.name == next(iter(feed.entities))
    return (
        entity_filter | ~F.expr(matches_any_entity)
        if matches_any_entity and is_first_entity
        else entity_filter
    )


def supplied_by(entity: Entity, column: str) -> Column:
    """Build a filter for rows whose source system provides the given entity column."""
    source_systems = [
        feed.source_system
        for feed in get_entity_feeds(entity.name)
        if feed.supplies(column)
    ]
    return F.col("source_system").isin(source_systems)


def get_max_time_per_feed(changes: DataFrame, time_column: str) -> dict[str, datetime]:
    """Collect the maximum ``time_column`` per feed (one row each), omitting feeds without one."""
    return dict(
        changes.groupBy("feed")
        .agg(F.max(time_column).alias("newest"))
        .dropna()
        .collect()
    )
