"""Parquet tables with atomic commits.

Plain Parquet has no transactions and no MERGE, so each load writes a new directory that becomes
visible once a small numbered commit file references it. The same file stores the load's state,
such as its watermark, which keeps the state consistent with the data.

Upserts are merge-on-read: only changed rows are written, and they override older rows with the
same key at read time.
"""

import json
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from hashlib import sha256
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import settings
from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join
from millrace.operators.narrowing import KeySet
from millrace.storage.files import Folder
from millrace.storage.scratch import Scratch, write_measured

# Boolean tombstone column that marks an upserted row as a delete of its key.
REMOVED_COLUMN = "_removed"
# String column with the reason a row was rejected. Rejected rows have a null partition value.
REJECTION_COLUMN = "_rejection"
_COMMIT_COLUMN = "_commit"

MAX_PARTS = 32
# Zstandard's fastest level compresses payloads and IDs much better than Spark's default codec.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class ConcurrentLoadError(RuntimeError):
    """Raised when another writer commits first. The load must be rerun."""


class Part(NamedTuple):
    """Metadata for one committed data directory."""

    folder: str
    rows: int
    commit: int
    overrides: bool


@dataclass(frozen=True)
class Commit:
    """Table metadata as of one commit. Number 0 is the table before its first load.

    ``load_ids`` lists only the IDs that may not be in the table's load index yet.
    """

    number: int = 0
    schema: dict | None = None
    key: Sequence[str] = ()
    partition_by: str | None = None
    parts: Sequence[Part] = ()
    load_ids: Sequence[str] = ()
    state: dict[str, Any] = field(default_factory=dict)
    cluster_by: str | None = None


@dataclass
class Draft:
    """A staged write that is not yet visible to readers, and the state to commit with it."""

    part: Part
    schema: StructType
    metrics: dict[str, Any]
    replaces: Sequence[Part] = ()
    state: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table with one writer at a time and any number of readers.

    Args:
        key: Upsert key columns. An upsert replaces all existing rows with a matching key.
        partition_by: Partition column, with one directory per value.
        surrogate_key: Column whose high-water mark is tracked as ``last_key``.
        cluster_by: Clustering column. Each file covers a narrow range of its values, so a scan
            for a batch's keys can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        surrogate_key: str | None = None,
        cluster_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.commits = Folder(spark, f"{path}/commits")
        self._loads = Folder(spark, f"{path}/loads")
        self.head = self._newest_commit()
        self.key = list(self.head.key or key)
        self.partition_by = self.head.partition_by or partition_by
        self.cluster_by = self.head.cluster_by or cluster_by
        self.surrogate_key = surrogate_key

    @property
    def exists(self) -> bool:
        return self.head.number > 0

    @property
    def state(self) -> dict[str, Any]:
        return self.head.state

    @property
    def last_key(self) -> int:
        return self.state.get("last_key", 0)

    @property
    def last_change(self) -> int:
        """The number of the latest commit that changed data."""
        return max((part.commit for part in self.head.parts), default=0)

    @property
    def is_large(self) -> bool:
        """Whether the table is large enough to benefit from pruning scans by a batch's keys."""
        return self.pays_to_narrow(self.stored_rows)

    @property
    def stored_rows(self) -> int:
        """The row count across all committed parts, including overridden rows."""
        return sum(part.rows for part in self.head.parts)

    def rows_since(self, commit: int) -> int:
        """Return the row count of the parts that ``read`` scans for changes after ``commit``."""
        return sum(part.rows for part in self.head.parts if part.commit > commit)

    def pays_to_narrow(self, rows: int) -> bool:
        """Return whether the row count is high enough to justify range clustering and pruning."""
        return rows > settings.get_tuning_value(self.spark, settings.PRUNE_ABOVE_ROWS)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load was committed at any point in the table's history."""
        return load_id in self.head.load_ids or self._loads.has(
            _load_index_file_name(load_id)
        )

    def read(self, since: int = 0, only: KeySet | None = None) -> DataFrame:
        """Return a snapshot of the committed rows, unaffected by later loads.

        Args:
            since: Exclude rows written at or before this commit.
            only: Key filter applied at scan time, so other rows skip the merge-on-read join.
        """
        if not self.exists:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        df = self._resolve(
            [part for part in self.head.parts if part.commit > since], only
        )
        return df.filter(f"{_COMMIT_COLUMN} > {since} AND NOT {REMOVED_COLUMN}").drop(
            REMOVED_COLUMN, _COMMIT_COLUMN
        )

    def keys_of(
        self, batch_df: DataFrame, columns: Sequence[str], scratch: Scratch
    ) -> KeySet:
        """Return the batch's key set, with bounds for pruning if this table is large."""
        if self.is_large:
            return KeySet.bounded(batch_df, columns, scratch, among=self.stored_rows)
        return KeySet.of(batch_df, columns, scratch)

    def read_near(
        self, batch_df: DataFrame, columns: Sequence[str], scratch: Scratch
    ) -> DataFrame:
        """Return a superset of the rows that match the batch on ``columns``."""
        return self.read(
            only=self.keys_of(batch_df, columns, scratch) if self.is_large else None
        )

    def as_query(self) -> str:
        """Return SQL for a view that reads the latest committed rows at query time.

        Commits are listed before data files, so every directory they reference is complete.
        """
        if not self.exists:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        path = self.path.replace("`", "``")
        schema = StructType.fromJson(self.head.schema)
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        join_condition = " AND ".join(f"own.{name} = newer.{name}" for name in self.key)
        anti_join_clause = f"""
            LEFT ANTI JOIN (
                SELECT {", ".join(self.key)}, max({_COMMIT_COLUMN}) AS newest FROM published
                WHERE array_contains((SELECT overriding FROM head), 'part=' || part) GROUP BY ALL
            ) newer ON {join_condition} AND own.{_COMMIT_COLUMN} < newer.newest"""
        return f"""
            WITH head AS (
                SELECT transform(parts, p -> p[0]) AS folders,
                    transform(filter(parts, p -> p[3] = 'true'), p -> p[0]) AS overriding
                FROM (
                    SELECT max(from_json(value, 'number bigint, parts array<array<string>>')).parts
                    FROM text.`{path}/commits`
                ) AS newest_commit(parts)
            ),
            published AS (
                SELECT {", ".join(casts)}, part FROM parquet.`{path}/data`
                WHERE array_contains((SELECT folders FROM head), 'part=' || part)
                    AND {self.partition_by or "part"} IS NOT NULL
            )
            SELECT * EXCEPT (part, {REMOVED_COLUMN}, {_COMMIT_COLUMN})
            FROM published own {anti_join_clause if self.key else ""}
            WHERE NOT {REMOVED_COLUMN}"""

    def as_empty_query(self) -> str:
        """Return SQL with the schema of ``as_query`` and no rows. Planning it opens no files."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been loaded into {self.path}")
        schema = StructType.fromJson(self.head.schema)
        casts = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return f"SELECT * EXCEPT ({REMOVED_COLUMN}, {_COMMIT_COLUMN}) FROM (SELECT {casts}) WHERE false"

    def clustered(self, rows: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Sort rows into clustering order for writing. Spark splits oversized partitions.

        Args:
            max_rows: Upper bound on the row count. Small inputs are not worth a range shuffle.
        """
        if not self.partition_by:
            is_large = max_rows is None or self.pays_to_narrow(max_rows)
            return (rows.sort if is_large else rows.sortWithinPartitions)(
                self.cluster_by, *self.key
            )
        rebalanced_df = rows.hint("rebalance", self.partition_by)
        return rebalanced_df.sortWithinPartitions(self.partition_by, self.cluster_by)

    def appending(self, rows: DataFrame, **metrics: Column) -> Draft:
        """Stage an append. In a keyed table, the appended keys must not already exist."""
        return self._write(self._stamped(rows), metrics)

    def upserting(
        self, rows: DataFrame, clearing: DataFrame | None = None, **metrics: Column
    ) -> Draft:
        """Stage an upsert by key. Rows flagged with ``REMOVED_COLUMN`` delete their key.

        Existing rows for the keys in ``clearing`` are deleted even if nothing replaces them.
        """
        rows = self._stamped(rows)
        if clearing is not None:
            rows = union_all(
                [rows, self._stamped(clearing.withColumn(REMOVED_COLUMN, F.lit(True)))]
            )
        return self._write(rows, metrics, overrides=bool(self.head.parts))

    def replacing(self, rows: DataFrame, **metrics: Column) -> Draft:
        """Stage a full overwrite of the table."""
        return self._write(self._stamped(rows), metrics, replaces=self.head.parts)

    def set_aside(self, draft: Draft) -> DataFrame:
        """Return a draft's rejected rows, identified by a null partition value.

        Readers never see these rows, so a single write both loads data and quarantines rejects.
        """
        return self._scan([draft.part], draft.schema).filter(
            F.isnull(self.partition_by)
        )

    def publish(self, draft: Draft, load_id: str | None = None) -> None:
        """Commit a draft, failing if another writer has changed the table since it was opened."""
        head = self.head
        parts = [part for part in head.parts if part not in draft.replaces]
        for committed_id in head.load_ids:
            with suppress(FileExistsError):
                self._loads.create(
                    _load_index_file_name(committed_id), _commit_file_name(head.number)
                )
        commit = Commit(
            number=head.number + 1,
            schema=StructType(
                [f for f in draft.schema if f.name != REJECTION_COLUMN]
            ).jsonValue(),
            key=self.key,
            partition_by=self.partition_by,
            parts=[*parts, draft.part] if draft.part.rows else parts,
            load_ids=[load_id] if load_id else [],
            state=head.state | draft.state,
            cluster_by=self.cluster_by,
        )
        try:
            self.commits.create(
                _commit_file_name(commit.number), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"{self.name} was changed by another load"
            ) from error
        self.head = commit

    def publish_addition(self, draft: Draft) -> None:
        """Commit an append that does not depend on existing rows, retrying on write conflicts."""
        while True:
            with suppress(ConcurrentLoadError):
                self.merge_small_parts()
                return self.publish(draft)
            self.head = self._newest_commit()

    def compact(self) -> None:
        """Rewrite the table as a single part, so readers have no overrides to apply."""
        if len(self.head.parts) > 1:
            self._merge(self.head.parts)

    def merge_small_parts(self) -> None:
        """Compact the small parts left by frequent loads without rewriting large, older ones."""
        if len(self.head.parts) > MAX_PARTS:
            self._merge(_select_parts_to_compact(self.head.parts))

    def _merge(self, tail_parts: Sequence[Part]) -> None:
        is_full_compaction = len(tail_parts) == len(self.head.parts)
        df = self._resolve(tail_parts)
        df = df.filter(f"NOT {REMOVED_COLUMN}") if is_full_compaction else df
        if self.cluster_by:
            df = self.clustered(df)
        else:
            # Keep rows in commit order so incremental scans can skip older data.
            partition_cols = [self.partition_by] if self.partition_by else []
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, _COMMIT_COLUMN
            )
        overrides = not is_full_compaction and any(
            part.overrides for part in tail_parts
        )
        draft = self._write(df, {}, overrides, replaces=tail_parts)
        draft.part = draft.part._replace(commit=max(part.commit for part in tail_parts))
        self.publish(draft)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        defaults = (
            {} if REMOVED_COLUMN in rows.columns else {REMOVED_COLUMN: F.lit(False)}
        )
        return rows.withColumns(
            {**defaults, _COMMIT_COLUMN: F.lit(self.head.number + 1)}
        )

    def _write(
        self,
        rows: DataFrame,
        metrics: dict[str, Column],
        overrides: bool = False,
        replaces: Sequence[Part] = (),
    ) -> Draft:
        folder = f"part=p{uuid4().hex}"
        metrics = {"rows": F.count(self.partition_by or "*"), **metrics}
        if self.surrogate_key:
            metrics["last_key"] = F.greatest(
                F.max(self.surrogate_key), F.lit(self.last_key)
            )
        path = f"{self.path}/data/{folder}"
        metric_values = write_measured(
            rows, path, metrics, self.partition_by, **_COMPRESSION_OPTIONS
        )
        if self.partition_by and not (self.exists or metric_values["rows"]):
            # An empty partitioned write creates no files, but views need one to infer the schema.
            empty_df = rows.drop(self.partition_by).limit(0)
            empty_df.write.parquet(f"{path}/{self.partition_by}=0")
        part = Part(folder, metric_values["rows"], self.head.number + 1, overrides)
        state = {"last_key": metric_values["last_key"]} if self.surrogate_key else {}
        return Draft(part, rows.schema, metric_values, replaces, state)

    def _resolve(self, parts: Sequence[Part], only: KeySet | None = None) -> DataFrame:
        """Read the given parts, dropping rows overridden by a later part among them."""
        schema = StructType.fromJson(self.head.schema)

        def scan_valid_rows(selected_parts: Sequence[Part]) -> DataFrame:
            df = self._scan(selected_parts, schema)
            return (
                df.filter(F.isnotnull(self.partition_by)) if self.partition_by else df
            )

        df = only.keep(scan_valid_rows(parts)) if only else scan_valid_rows(parts)
        upsert_parts = [part for part in parts[1:] if part.overrides]
        if not upsert_parts:
            return df
        upserts_df = scan_valid_rows(upsert_parts)
        if only and set(only.columns) <= set(self.key):
            upserts_df = only.near(upserts_df)
        elif (
            only
            and self.is_large
            and not only.is_much_of(sum(p.rows for p in upsert_parts))
        ):
            # A newer version may no longer match the filter, but must still override the old row.
            upserts_df = self.keys_of(df, self.key, only.scratch).near(upserts_df)
        latest_commits_df = upserts_df.groupBy(self.key).agg(
            F.max(_COMMIT_COLUMN).alias("_newest")
        )
        is_superseded = F.col(_COMMIT_COLUMN) < F.col("_newest")
        return lookup_join(
            df, latest_commits_df, self.key, "left_anti", where=is_superseded
        )

    def _scan(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        data_dir = f"{self.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_dir)
        return reader.parquet(*(f"{data_dir}/{part.folder}" for part in parts)).drop(
            "part"
        )

    def _newest_commit(self) -> Commit:
        """Find the latest commit by exponential search.

        Commit numbers are contiguous, so no directory listing is needed.
        """
        number, step = 0, 1
        while step:
            if self.commits.has(_commit_file_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number == 0:
            return Commit()
        fields = json.loads(self.commits.read(_commit_file_name(number)))
        return Commit(**fields | {"parts": [Part(*part) for part in fields["parts"]]})


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _load_index_file_name(load_id: str) -> str:
    return sha256(load_id.encode()).hexdigest()


def _select_parts_to_compact(parts: Sequence[Part]) -> Sequence[Part]:
    """Return the trailing parts, starting at the first no larger than all later ones combined.

    Falls back to the last two parts if none qualifies.
    """
    for start, part in enumerate(parts[:-2]):
        if part.rows <= sum(later_part.rows for later_part in parts[start + 1 :]):
            return parts[start:]
    return parts[-2:]
