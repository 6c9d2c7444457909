"""Compare operators with brute-force results on inputs that trigger their skew handling."""

from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import batching, joins, similarity
from millrace.operators.asof import asof_join
from millrace.operators.components import find_connected_components
from millrace.operators.joins import lookup_join
from millrace.operators.keys import with_dense_keys, with_unique_keys
from millrace.operators.narrowing import KeySet
from millrace.operators.ordered import (
    SLICE,
    NextValue,
    LastBefore,
    MaxBefore,
    SumBefore,
    order_with_skew_slices,
)
from millrace.operators.percentiles import exact_percentiles
from millrace.operators.versions import audit_intervals
from millrace.settings import SLICE_ROWS
from millrace.storage.scratch import Scratch
from tests.compare import collect_rows, collect_sorted_values


def timestamp_at_hour(hour: int | None) -> datetime | None:
    return None if hour is None else datetime(2025, 1, 1) + timedelta(hours=hour)


def session_with_partitions(spark, partitions: int):
    """Return a new session with a fixed number of shuffle partitions and no AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_sliced_scan_matches_window_functions(strained):
    rng = Random(0)
    rows = [
        (rng.choice(["hot", "hot", "warm", f"k{n % 300}"]), n, rng.choice([None, 1, 9]))
        for n in range(1200)
    ]
    df = strained.createDataFrame(
        [*rows, ("hot", None, 5)], "key string, place int, value int"
    )
    sliced = order_with_skew_slices(df, ["key"], ["place"], Scratch(strained))
    assert max(collect_rows(sliced.rows, "key", SLICE).values()) < 150

    scanned = sliced.scan(
        total=SumBefore("value"),
        most=MaxBefore("value"),
        last=LastBefore("value"),
        next=NextValue(F.struct("value")),
    )
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "total": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
            "most": F.max("value").over(preceding_window),
            "last": F.last("value", ignorenulls=True).over(preceding_window),
            "next": F.lead(F.struct("value")).over(window),
        }
    )
    assert collect_rows(scanned.rows, *expected_df.columns) == collect_rows(
        expected_df, *expected_df.columns
    )


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_dense_keys_follow_sort_order_regardless_of_partitioning(spark, partitions):
    session = session_with_partitions(spark, partitions)
    names = [f"n{i}" for i in range(500)] + ["", "é", "\U0001f600", "￥"]
    rows = [(name, None) for name in names] + [("kept", 3)]
    df = session.createDataFrame(rows, "name string, id bigint")
    keyed_df = with_dense_keys(df, "id", ["name"], 10, Scratch(session))
    expected = {name: key for key, name in enumerate(sorted(names), start=11)}
    assert dict(keyed_df.collect()) == expected | {"kept": 3}


def test_unique_keys_exceed_last_key_and_preserve_existing_keys(spark):
    df = spark.range(100, numPartitions=5).selectExpr("IF(id = 0, 7L, NULL) AS key")
    keys = collect_sorted_values(with_unique_keys(df, "key", after=50), "key")
    assert keys[0] == 7 and keys[1] > 50 and len(set(keys)) == 100


def test_asof_join_matches_brute_force_for_skewed_and_unskewed_keys(strained):
    rng = Random(1)
    ids = ["busy"] * 30 + [f"quiet{i}" for i in range(30)] + [None]
    changes = [
        (
            rng.choice(ids),
            change_id,
            timestamp_at_hour(rng.choice([None, *range(40)])),
            rng.random() < 0.2,
        )
        for change_id in range(200)
    ]
    rows = [
        (n, rng.choice([*ids, "absent"]), timestamp_at_hour(n % 45 - 2))
        for n in range(400)
    ]

    def get_change_id_as_of(record_id: str | None, time: datetime) -> int | None:
        versions = [
            (ts or datetime.min, n, is_deleted)
            for key, n, ts, is_deleted in changes
            if key == record_id
        ]
        _, change_id, is_deleted = max(
            (v for v in versions if v[0] <= time), default=(None, None, True)
        )
        return None if is_deleted or record_id is None else change_id

    joined_df = asof_join(
        strained.createDataFrame(rows, "row int, id string, time timestamp_ntz"),
        strained.createDataFrame(
            changes + changes[:50],
            "id string, change_id bigint, last_modified timestamp_ntz, is_deleted boolean",
        ),
        on="id",
        at="time",
        row_key=["row"],
        attributes=["change_id"],
    )
    expected = Counter(
        (row_id, get_change_id_as_of(record_id, time))
        for row_id, record_id, time in rows
    )
    assert collect_rows(joined_df, "row", "version.change_id") == expected


@pytest.mark.parametrize(("size", "partitions"), [(1, 3), (7, 8), (40, 1), (10**12, 2)])
def test_plan_batches_matches_sequential_batching(spark, monkeypatch, size, partitions):
    session = session_with_partitions(spark, partitions)
    session.conf.set(SLICE_ROWS, 4)
    monkeypatch.setattr(batching, "RANGE_CHANGES", 100)
    rng = Random(size)
    histogram = []
    expected = Counter()
    for feed, length in [("long", 400), ("short", 3)]:
        time_counts = [
            (timestamp_at_hour(n), rng.choice([1, 1, 1, 2, 5, 90]))
            for n in [None, *range(length)]
        ]
        histogram += [(feed, *row) for row in time_counts]
        batches = [[]]
        for time, frequency in time_counts:
            if len(batches[-1]) >= size:
                batches.append([])
            batches[-1] += [time] * frequency
        for batch_number, batch in enumerate(batches, start=1):
            timestamps = [time for time in batch if time] or [None]
            expected[feed, batch_number, len(batch), timestamps[0], timestamps[-1]] += 1
    histogram_df = session.createDataFrame(
        histogram, "feed string, time timestamp_ntz, frequency bigint"
    )
    batches_df = batching.plan_batches(histogram_df, size)
    assert collect_rows(batches_df, *batches_df.columns) == expected


@pytest.mark.parametrize(
    ("size", "end"), [(1, 0), (2, 10), (3, 10), (4, 30), (30, 290), (99, 490)]
)
def test_find_batch_end_counts_duplicates_once(spark, size, end):
    rows = [(0, timestamp_at_hour(0))] * 100 + [
        (1, timestamp_at_hour(10)),
        (2, timestamp_at_hour(10)),
        (99, None),
    ]
    rows += [
        (change_id, timestamp_at_hour(10 * change_id)) for change_id in range(3, 50)
    ]
    changes_df = spark.createDataFrame(rows, "change_id bigint, time timestamp_ntz")
    assert batching.find_batch_end(changes_df, "time", size) == timestamp_at_hour(end)


def test_connected_components_resolve_chains_of_any_length(strained):
    rng = Random(2)
    nodes = rng.sample(range(1000), 400)
    components = [sorted(nodes[:100]), nodes[100:300], nodes[300:398], nodes[398:]]
    edges = [edge for component in components for edge in zip(component, component[1:])]
    edges += [(node, components[2][5]) for node in components[2]]
    roots_df = find_connected_components(
        strained.createDataFrame(edges, "a int, b int"), Scratch(strained)
    )
    expected = Counter(
        (node, min(component))
        for component in components
        for node in sorted(component)[1:]
    )
    assert collect_rows(roots_df, "node", "root") == expected


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_find_similar_sets_returns_all_matches_when_buckets_are_split(
    strained, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "SPLIT_GAIN", 1)
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 50)
    rng = Random(3)
    sizes = [n % 12 + 1 for n in range(500)]
    samples = {
        (rng.choice("ab"), frozenset(rng.sample(range(14), size))) for size in sizes
    }
    indexed_sets = list(enumerate(samples))
    df = strained.createDataFrame(
        [(set_id, block, list(elements)) for set_id, (block, elements) in indexed_sets],
        "id int, block string, elements array<int>",
    )
    actual = similarity.find_similar_sets(df, threshold, Scratch(strained)).collect()
    expected = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, (block_a, set_a)), (b, (block_b, set_b)) in combinations(
            indexed_sets, 2
        )
        if block_a == block_b and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    assert (
        sorted((min(a, b), max(a, b), jaccard) for a, b, jaccard in actual) == expected
    )


def test_percentiles_are_exact_across_ranges(spark):
    rng = Random(4)
    groups = {
        "wide": [rng.randrange(-(10**6), 10**6) for _ in range(300)],
        "tied": [5] * 50 + [70_000] * 3,
        "alone": [-7],
    }

    def compute_percentile(values: list[int], percent: int) -> Fraction:
        index, weight = divmod(Fraction(percent * (len(values) - 1), 100), 1)
        lower, upper = (sorted(values) * 2)[index : index + 2]
        return lower + (upper - lower) * weight

    rows = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter(values).items()
    ]
    histogram_df = spark.createDataFrame(
        rows, "key string, value bigint, frequency bigint"
    )
    percents = {f"p{percent}": percent for percent in (0, 50, 95, 99, 100)}
    actual = exact_percentiles(histogram_df, ["key"], "value", percents).collect()
    assert {key: list(map(Fraction, values)) for key, *values in actual} == {
        key: [compute_percentile(values, percent) for percent in percents.values()]
        for key, values in groups.items()
    }


def test_interval_audit_distinguishes_overlaps_from_gaps(spark):
    intervals = {
        "sound": [(0, 2), (2, None)],
        "gap": [(0, 1), (2, None)],
        "nested": [(0, 9), (1, 2), (3, 9), (9, None)],
        "two current": [(0, None), (5, None)],
        "closed": [(0, 1)],
    }
    rows = [
        (key, start, timestamp_at_hour(start), timestamp_at_hour(end), end is None)
        for key, spans in intervals.items()
        for start, end in spans
    ]
    schema = """key string, id int,
        valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"""
    audit_df = audit_intervals(
        spark.createDataFrame(rows, schema), ["key"], "id", Scratch(spark)
    )
    assert {key: counts for key, *counts in audit_df.collect()} == {
        "sound": [2, 1, 0, 0, True],
        "gap": [2, 1, 0, 1, False],
        "nested": [4, 1, 2, 0, False],
        "two current": [2, 2, 1, 0, False],
        "closed": [1, 0, 0, 0, False],
    }


@pytest.mark.parametrize("wanted", [5, 50])
def test_key_set_filters_rows_with_and_without_broadcast(strained, wanted):
    df = strained.range(100).selectExpr("nullif(id, 0) AS key", "id")
    key_set = KeySet.of(df.filter(F.col("id") < wanted), ["key"], Scratch(strained))
    assert wanted <= key_set.near(df).count() <= wanted + 2
    assert collect_sorted_values(key_set.keep(df), "id") == list(range(wanted))
    assert collect_sorted_values(key_set.omit(df), "id") == list(range(wanted, 100))


def test_lookup_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])
