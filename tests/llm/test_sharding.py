"""Tests for sharding with virtual slots."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from millrace.llm import sharding
from millrace.llm.jobs import shard_manifest
from millrace.llm.sharding import SlotMap, SlotMapStore, rebalance_slots, record_size
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
    write_corpus,
)

TEXTS = [generate_prose(n, 5 + n % 90) for n in range(900)]


def assert_contiguous_positions(assignments: list[tuple[int, int]]) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in sorted(assignments):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalancing_minimizes_slot_reassignment():
    slot_loads = np.random.default_rng(0).integers(1, 1000, 4096)
    eight_shards = rebalance_slots(np.full(4096, -1), slot_loads, 8)
    nine_shards = rebalance_slots(eight_shards, slot_loads, 9)
    seven_shards = rebalance_slots(eight_shards, slot_loads, 7)
    for shard_by_slot in (seven_shards, eight_shards, nine_shards):
        shard_loads = np.bincount(shard_by_slot, slot_loads)
        assert np.ptp(shard_loads) <= 0.01 * shard_loads.mean()
    assert set(nine_shards[nine_shards != eight_shards]) == {8} and set(
        eight_shards[seven_shards != eight_shards]
    ) == {7}
    assert (rebalance_slots(eight_shards, slot_loads, 8) == eight_shards).all()


def test_manifest_balances_bytes_and_splits_only_oversized_groups(spark, tmp_path):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, *TEXTS[:50], *[generate_prose(1000)] * 450]
    folder = write_corpus(
        tmp_path, documents={"doc_id": list(range(len(texts))), "text": texts}
    )
    rows = sorted(shard_manifest(spark, folder).collect())
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(b) + 1, crc32(b)) for b in encoded_texts
    ]
    shard_sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(shard_sizes) == 8 and np.ptp(shard_sizes) <= 0.01 * shard_sizes.mean()
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    assert (
        len({(text, row.shard) for text, row in zip(texts, rows)})
        == len(set(texts)) + 7
    )


def test_slot_map_versions_are_persisted_and_identify_moved_records(spark, tmp_path):
    records_df = make_documents_df(spark, TEXTS)
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    assert store.latest() is None
    initial_map = SlotMap().rebalanced(records_df, 4, record_size("text"))
    store.publish(initial_map)
    store.publish(store.latest().rebalanced(records_df, 5, record_size("text")))
    assert store.read(1) == initial_map and store.latest().version == 2
    with pytest.raises(FileExistsError):
        store.publish(initial_map)

    sharding.write_shards(records_df, store.latest(), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(written_df.drop("shard")) == collect_rows(records_df)
    moved_df = sharding.moved(records_df, initial_map, store.latest())
    assert collect_rows(moved_df) == collect_rows(
        written_df.filter("shard = 4").drop("shard")
    )


def test_slot_map_from_empty_table_assigns_edge_case_rows(spark):
    slot_map = SlotMap().rebalanced(
        make_documents_df(spark, []), 3, record_size("text")
    )
    assert sharding.assign_shards(make_documents_df(spark, []), slot_map).isEmpty()
    texts = [None, None, "x", "x", generate_prose(1, 200_000)]
    records_df = with_colliding_columns(
        make_documents_df(spark, texts, [None, None, 1, 1, 2])
    )
    assigned_df = sharding.assign_shards(records_df, slot_map)
    assert_contiguous_positions(assigned_df.select("shard", "position").collect())
    passthrough_columns = [
        name for name in records_df.columns if name not in ("shard", "position")
    ]
    assert collect_rows(assigned_df, *passthrough_columns) == collect_rows(
        records_df, *passthrough_columns
    )
