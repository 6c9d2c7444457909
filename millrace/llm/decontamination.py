"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.postings import (
    PositionalIndex,
    build_postings,
    build_vocabulary,
    tokenize_words,
)
from millrace.llm.sizing import broadcast_if_small
from millrace.operators.joins import lookup_join
from millrace.storage.scratch import Scratch

WINDOW_WORDS = 10


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of ``window`` words per ``item_id``, as ``terms``.

    An item with a shorter ``text`` yields one window, and an item with no words yields none.
    """
    items = benchmark.select("item_id", tokenize_words("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    exploded = items.withColumn("start", F.explode(starts))
    return exploded.select(
        "item_id", F.slice("words", "start", window).alias("terms")
    ).distinct()


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each document's ``text`` overlaps with the benchmark.

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (the number of words covered by any
    matching window) and ``item_ids`` (the matched benchmark items, as sorted strings).

    Texts are indexed in full; a null or empty text has zero words. Rows with a null or duplicate
    id are evaluated independently. Benchmark rows that share an id count as one item, and rows
    with a null id produce hits but are omitted from ``item_ids``. An empty benchmark produces no
    hits. Other columns in both tables are ignored.

    Args:
        slop: maximum distance of a word from its expected position for a window to still match.
    """
    spark = documents.sparkSession
    with Scratch(spark) as scratch:
        windows = scratch.pin(build_benchmark_windows(benchmark, window)).rows
        distinct_windows = windows.select("terms").distinct()
        phrases = scratch.pin(
            distinct_windows.withColumn("phrase", F.monotonically_increasing_id())
        ).rows
        postings = build_postings(documents, build_vocabulary(phrases, scratch))
        index = PositionalIndex(scratch.pin(postings).rows)
        matches = index.search(phrases, scratch, slop)
        return (
            Scratch(spark)
            .pin(
                _build_contamination_report(
                    index.documents(), matches, phrases, windows
                )
            )
            .rows
        )


def _build_contamination_report(
    documents: DataFrame, matches: DataFrame, phrases: DataFrame, windows: DataFrame
) -> DataFrame:
    phrase_lengths = phrases.select("phrase", F.size("terms").alias("length"))
    hit_positions = lookup_join(
        matches, phrase_lengths, ["phrase"], "inner"
    ).selectExpr("document", "explode(sequence(start, start + length - 1)) AS position")
    positions_by_doc = hit_positions.groupBy("document").agg(
        F.collect_set("position").alias("places")
    )
    phrase_items = lookup_join(windows, phrases, ["terms"], "inner").select(
        "phrase", "item_id"
    )
    matched_items = lookup_join(
        matches.select("document", "phrase").distinct(),
        phrase_items,
        ["phrase"],
        "inner",
    )
    items_by_doc = matched_items.groupBy("document").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    # A match with slop can extend past either end of its document.
    valid_positions = F.filter(
        "places", lambda pos: (pos >= 0) & (pos < F.col("n_words"))
    )
    return (
        documents.join(positions_by_doc, "document", "left")
        .join(items_by_doc, "document", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.coalesce(F.array_size(valid_positions), F.lit(0))
            .cast("bigint")
            .alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows for which ``measure_contamination`` finds no hits, keeping all columns."""
    contaminated = measure_contamination(documents, benchmark, window, slop).filter(
        "n_hit > 0"
    )
    contaminated = contaminated.selectExpr("doc_id AS hit_id", "text_hash AS hit_hash")
    join_condition = documents["doc_id"].eqNullSafe(contaminated["hit_id"])
    join_condition &= F.xxhash64(documents["text"]) == contaminated["hit_hash"]
    return documents.join(
        broadcast_if_small(contaminated, 16 * contaminated.count()),
        join_condition,
        "left_anti",
    )
