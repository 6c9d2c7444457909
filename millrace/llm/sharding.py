"""Shard assignment using a fixed number of virtual slots.

Records are hashed into thousands of slots, and a small versioned map assigns each slot to a shard.
The map is balanced by bytes per slot. Rebalancing updates it incrementally, so only records in
reassigned slots have to move.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.keys import with_dense_keys
from millrace.storage.files import Folder
from millrace.storage.scratch import Scratch

SLOTS = 4096
# A slot that exceeds this fraction of a shard's bytes has its records salted across all slots.
MAX_SLOT_LOAD_RATIO = 0.5
# Rebalancing stops when no two shards differ by more than this fraction of the mean shard size.
TOLERANCE = 0.01

_UNASSIGNED = -1


def record_size(text: Column | str) -> Column:
    """Return the text's size in UTF-8 bytes (0 for null), plus one byte for the separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def _array_literal(values: Sequence[int], element_type: str = "int") -> Column:
    """Build an array from a single JSON literal to avoid sending Spark thousands of literals."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. Version 0 has no assignments.

    Attributes:
        group: the shard key column. Records with the same value share a shard, and null is
            treated as a regular value.
        record: the column that identifies a record within its group.
        shard_of: the shard assigned to each slot.
        spread: hot slots that are too large for one shard. Their records are salted with
            ``record``, which splits a very large group so that it does not skew the shards.
    """

    group: str = "text"
    record: str = "doc_id"
    shard_of: Sequence[int] = (_UNASSIGNED,) * SLOTS
    spread: Sequence[int] = ()
    shards: int = 0
    version: int = 0

    def slot(self) -> Column:
        base_slot = F.pmod(F.xxhash64(self.group), len(self.shard_of))
        salted_slot = F.pmod(F.xxhash64(self.group, self.record), len(self.shard_of))
        return (
            F.when(base_slot.isin(list(self.spread)), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self) -> Column:
        """Return each record's shard. Requires no shuffle and also applies to future records."""
        return F.get(_array_literal(self.shard_of), self.slot())

    def rebalanced(
        self, records: DataFrame, num_shards: int, size_bytes: Column
    ) -> "SlotMap":
        """Return the next map version, balancing the records by bytes across ``num_shards``.

        Duplicate rows are all counted. Empty slots are assigned round-robin, so an empty table
        still produces a usable map. Collects one sum per slot to the driver.
        """
        if not 0 < num_shards <= len(self.shard_of):
            raise ValueError(f"there must be from 1 to {len(self.shard_of)} shards")
        loads = self._loads(records, size_bytes)
        hot_slots = np.flatnonzero(
            loads
            > max(MAX_SLOT_LOAD_RATIO * loads.sum() / num_shards, 2 * loads.mean())
        )
        salted_map = replace(
            self, spread=tuple(sorted({*self.spread, *hot_slots.tolist()}))
        )
        if len(salted_map.spread) > len(self.spread):
            loads = salted_map._loads(records, size_bytes)
        assignments = tuple(
            rebalance_slots(np.array(self.shard_of), loads, num_shards).tolist()
        )
        return replace(
            salted_map,
            shard_of=assignments,
            shards=num_shards,
            version=self.version + 1,
        )

    def _loads(self, records: DataFrame, size_bytes: Column) -> np.ndarray:
        record_sizes = records.select(
            self.slot().alias("slot"), size_bytes.alias("size")
        )
        loads = np.zeros(len(self.shard_of), np.int64)
        for slot, total in record_sizes.groupBy("slot").sum("size").collect():
            loads[slot] = total or 0
        return loads


def rebalance_slots(
    assignments: np.ndarray, loads: np.ndarray, num_shards: int
) -> np.ndarray:
    """Greedily reassign slots to balance the shards while limiting data movement.

    Slots without a valid shard go to the least-loaded shard, largest first. Slots then move from
    the most-loaded shard to the least-loaded one. Each move picks the largest slot that takes
    neither shard past the mean, falling back to the smallest slot.
    """
    assignments = assignments.copy()
    is_unassigned = (assignments < 0) | (assignments >= num_shards)
    totals = np.bincount(
        assignments[~is_unassigned], loads[~is_unassigned], num_shards
    ).astype(float)
    for slot in sorted(np.flatnonzero(is_unassigned), key=lambda slot: -loads[slot]):
        assignments[slot] = totals.argmin() if loads[slot] else slot % num_shards
        totals[assignments[slot]] += loads[slot]
    while (imbalance := np.ptp(totals)) > TOLERANCE * totals.mean():
        source, target = totals.argmax(), totals.argmin()
        movable = np.flatnonzero(
            (assignments == source) & (loads > 0) & (loads < imbalance)
        )
        if not len(movable):
            break
        max_transfer = min(
            totals[source] - totals.mean(), totals.mean() - totals[target]
        )
        slot = movable[
            np.argmax(np.where(loads[movable] <= max_transfer, 1, -1) * loads[movable])
        ]
        assignments[slot] = target
        totals[source] -= loads[slot]
        totals[target] += loads[slot]
    return assignments


class SlotMapStore:
    """Stores each slot map version as an immutable, atomically written file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def publish(self, slot_map: SlotMap) -> None:
        """Store a version; raises ``FileExistsError`` if another writer stored it first."""
        self._folder.create(
            _slot_map_filename(slot_map.version), json.dumps(asdict(slot_map))
        )

    def read(self, version: int) -> SlotMap:
        fields = json.loads(self._folder.read(_slot_map_filename(version)))
        return SlotMap(
            **fields | {name: tuple(fields[name]) for name in ("shard_of", "spread")}
        )

    def latest(self) -> SlotMap | None:
        version = 0
        while self._folder.has(_slot_map_filename(version + 1)):
            version += 1
        return self.read(version) if version else None


def _slot_map_filename(version: int) -> str:
    return f"slot-map-{version:06d}.json"


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` within the shard.

    Each shard is ordered by slot and record, and is numbered in parallel. Tied rows get
    consecutive positions. Existing columns with any of these three names are replaced.
    """
    sharded = records.select(
        F.struct("*").alias("row"),
        F.col(slot_map.record).alias("record"),
        slot_map.slot().alias("virtual_slot"),
        slot_map.shard().alias("shard"),
    )
    order_by = ["shard", "virtual_slot", "record"]
    numbered = with_dense_keys(
        sharded, "number", order_by, -1, Scratch(records.sparkSession)
    )
    shard_starts = dict(numbered.groupBy("shard").min("number").collect())
    offsets = _array_literal(
        [shard_starts.get(shard, 0) for shard in range(slot_map.shards)], "bigint"
    )
    shard_cols = {
        "virtual_slot": F.col("virtual_slot"),
        "shard": F.col("shard"),
        "position": F.col("number") - F.get(offsets, "shard"),
    }
    input_cols = {
        name: F.col("row")[name]
        for name in records.columns
        if name.lower() not in shard_cols
    }
    return numbered.select(
        [value.alias(name) for name, value in (input_cols | shard_cols).items()]
    )


def moved(records: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return the records whose shard differs between two map versions."""
    return records.filter(old_map.shard() != new_map.shard())


def write_shards(records: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, allowing multiple tasks per shard."""
    sharded = records.withColumn("shard", slot_map.shard())
    sharded.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
