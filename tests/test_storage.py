"""Tests for atomic table writes, dead letters, the run log and the scratch directory."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from millrace.config import ConfigError
from millrace.operators.keys import with_unique_keys
from millrace.operators.narrowing import KeySet
from millrace.settings import AS_OF
from millrace.storage import table as table_module
from millrace.storage.scratch import Scratch, get_checkpoint_dir
from millrace.storage.table import REJECTION_COLUMN, REMOVED_COLUMN, ConcurrentLoadError
from millrace.storage.warehouse import Load, Warehouse
from tests.compare import get_step_outcomes, collect_rows, collect_sorted_values


def numbers(spark, keys, value: int = 0):
    return (
        spark.range(20)
        .filter(F.col("id").isin(list(keys)))
        .withColumn("value", F.lit(value))
    )


def test_rows_and_state_are_visible_only_after_publish(spark, warehouse):
    table = warehouse.table("t")
    table.publish(table.appending(numbers(spark, [1])))
    snapshot_df = table.read()
    draft = table.appending(numbers(spark, [2]))
    draft.state["mark"] = "new"
    assert collect_sorted_values(warehouse.table("t").read(), "id") == [1]
    assert warehouse.table("t").state == {}

    table.publish(draft, "second")
    reopened = warehouse.table("t")
    assert collect_sorted_values(reopened.read(), "id") == [1, 2]
    assert collect_sorted_values(reopened.read(since=1), "id") == [2]
    assert reopened.state == {"mark": "new"} and reopened.has_load("second")
    assert collect_sorted_values(snapshot_df, "id") == [1]


def test_load_id_is_retained_after_a_thousand_later_loads(spark, warehouse):
    table = warehouse.table("t")
    empty_draft = table.appending(numbers(spark, []))
    for i in range(1002):
        table.publish(empty_draft, f"load/{i}")
    assert [warehouse.table("t").has_load(f"load/{n}") for n in (0, 1001, 1002)] == [
        1,
        1,
        0,
    ]


def test_view_reflects_only_published_changes(spark, warehouse):
    table = warehouse.table("t", ["id"], partition_by="value")
    table.publish(table.upserting(numbers(spark, [])))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW following AS {table.as_query()}")
    assert spark.table("following").isEmpty()
    table.publish(table.upserting(numbers(spark, [1, 2, 3], 7)))
    draft = table.upserting(
        numbers(spark, [1, 2], 8).withColumn(REMOVED_COLUMN, F.col("id") == 2)
    )
    assert sorted(spark.table("following").collect()) == [(1, 7), (2, 7), (3, 7)]
    table.publish(draft)
    assert sorted(spark.table("following").collect()) == [(1, 8), (3, 7)]
    table.compact()
    assert sorted(spark.table("following").collect()) == [(1, 8), (3, 7)]


def test_prefilter_on_non_key_column_excludes_superseded_rows(strained):
    table = Warehouse(strained).table("t", ["id"])
    table.publish(table.upserting(numbers(strained, [1, 2], 7)))
    table.publish(table.upserting(numbers(strained, [1], 8)))
    prefiltered_df = table.read_near(
        numbers(strained, [0], 7), ["value"], Scratch(strained)
    )
    assert prefiltered_df.collect() == [(2, 7)]


def test_second_concurrent_writer_is_rejected(spark, warehouse):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.publish(first_writer.appending(numbers(spark, [1])))
    with pytest.raises(ConcurrentLoadError):
        second_writer.publish(second_writer.appending(numbers(spark, [2])))
    assert collect_sorted_values(warehouse.table("t").read(), "id") == [1]


def test_upserts_and_compaction_match_dict_semantics(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PARTS", 3)
    rng = Random(0)
    table = warehouse.table("t", ["id"])
    table.publish(table.upserting(numbers(spark, range(16))))
    expected = dict.fromkeys(range(16), 0)
    for value in range(1, 9):
        keys = rng.sample(range(20), 4)
        previous_version = table.head.number
        batch_df = numbers(spark, keys, value).withColumn(
            REMOVED_COLUMN, F.col("id") == keys[0]
        )
        table.publish(table.upserting(batch_df))
        table.merge_small_parts()
        expected |= dict.fromkeys(keys, value)
        del expected[keys[0]]
        assert len(table.head.parts) <= 3
        assert sorted(warehouse.table("t").read().collect()) == sorted(expected.items())
        assert collect_sorted_values(
            table.read(since=previous_version), "id"
        ) == sorted(keys[1:])
    table.compact()
    assert len(table.head.parts) == 1
    assert sorted(table.read().collect()) == sorted(expected.items())


def test_upsert_deletes_all_existing_rows_for_cleared_keys(spark, warehouse):
    table = warehouse.table("t", ["id"])
    table.publish(
        table.upserting(numbers(spark, [1, 2, 3]).union(numbers(spark, [1, 2], 1)))
    )
    cleared_keys_df = numbers(spark, [1, 2]).select("id")
    table.publish(table.upserting(numbers(spark, [1], 9), clearing=cleared_keys_df))
    assert sorted(table.read().collect()) == [(1, 9), (3, 0)]


def test_null_partition_rows_are_rejected_without_overwriting_existing_rows(
    spark, warehouse
):
    table = warehouse.table("t", ["id"], partition_by="value")
    table.publish(table.upserting(numbers(spark, [1, 2], 7)))
    updates = {
        "value": F.expr("IF(id = 1, 8, NULL)"),
        REJECTION_COLUMN: F.expr("IF(id = 2, 'bad', NULL)"),
    }
    draft = table.upserting(numbers(spark, [1, 2]).withColumns(updates))
    table.publish(draft)
    assert sorted(table.read().collect()) == [(1, 8), (2, 7)]
    assert table.set_aside(draft).select("id", REJECTION_COLUMN).collect() == [
        (2, "bad")
    ]


def test_write_task_retries_keep_counts_exact_and_keys_unique(spark, warehouse):
    def fail_once_after_last_batch(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() < 2:
            raise RuntimeError("a made-up loss of the executor")

    df = spark.range(200_000, numPartitions=4).mapInArrow(
        fail_once_after_last_batch, "id bigint"
    )
    table = warehouse.table("t", surrogate_key="key")
    draft = table.appending(with_unique_keys(df, "key", after=0))
    table.publish(draft)
    stats = (
        table.read().agg(F.count("*"), F.count_distinct("key"), F.max("key")).first()
    )
    assert draft.part.rows == 200_000 and stats == (200_000, 200_000, table.last_key)


def test_failure_is_logged_at_every_level_and_dead_lettered_once(warehouse):
    load = Load("broken")
    message = "it's a \\ ${made-up} failure"
    with pytest.raises(ValueError), warehouse.step("job", load), warehouse.step(
        "step", load
    ):
        raise ValueError(message)
    assert get_step_outcomes(warehouse, "broken") == {
        "job": ("Failed", 0),
        "step": ("Failed", 0),
    }
    dead_letters = collect_rows(
        warehouse.dead_letters.read(), "source_table", "payload", "error_message"
    )
    assert dead_letters == {("step", None, message): 1}


def test_dead_letter_write_is_retried_after_concurrent_write(
    spark, warehouse, monkeypatch
):
    stale_table = warehouse.dead_letters.table()
    Warehouse(spark, warehouse.root).dead_letters.file_failure(
        "rival", "1", ValueError(), AS_OF
    )
    table_snapshots = iter([stale_table, stale_table, warehouse.dead_letters.table()])
    monkeypatch.setattr(warehouse.dead_letters, "table", lambda: next(table_snapshots))
    warehouse.dead_letters.file_failure("own", "2", ValueError(), AS_OF)
    assert collect_sorted_values(warehouse.table("dead_letter").read(), "step") == [
        "own",
        "rival",
    ]


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    (checkpoint_dir / "someone-elses").write_text("keep")
    existing_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        materialized = scratch.pin(spark.range(5), top=F.max("id"))
        assert (materialized.size, materialized.metrics["top"]) == (5, 4)
        assert all(
            str(checkpoint_dir) in file for file in materialized.rows.inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_cluster_without_checkpoint_dir_raises_config_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_covering_much_of_table_skips_range_filters_and_second_key_set(
    strained, monkeypatch
):
    table = Warehouse(strained).table("t", ["id"])
    scratch = Scratch(strained)
    table.publish(table.upserting(strained.range(6000).selectExpr("id", "id AS value")))
    table.publish(
        table.upserting(strained.range(500).selectExpr("id", "id + 9000 AS value"))
    )
    key_set = table.keys_of(strained.range(2000).toDF("value"), ["value"], scratch)
    assert table.read().filter(key_set.bounds).count() == 6000
    monkeypatch.setattr(
        scratch, "pin", lambda *_, **__: pytest.fail("keys were written again")
    )
    assert collect_sorted_values(table.read(only=key_set), "id") == list(
        range(500, 2000)
    )


def test_sampled_range_bounds_cover_all_keys(spark):
    rare_key_expr = "concat('B', repeat('x', int(id DIV 200)))"
    keys_df = spark.range(30_000).selectExpr(
        f"IF(id % 200 = 0, {rare_key_expr}, concat('A', id)) AS name"
    )
    bounds = KeySet.bounded(keys_df, ["name"], Scratch(spark), among=10**9).bounds
    assert keys_df.union(spark.sql("SELECT 'C'")).filter(bounds).count() == 30_000
