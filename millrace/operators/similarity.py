"""Exact set similarity self-join that avoids an all-pairs comparison.

With elements sorted by ascending frequency, two similar sets must have their first common element
within a short prefix of both, their second within a slightly longer one, and so on (prefix and
positional filters: Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
Sets are bucketed by these prefix elements to generate candidate pairs. Oversized buckets are split
by the next common element before comparison, which does not lose any matching pair.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.frames import union_all
from millrace.operators.joins import lookup_join, tiled_join
from millrace.storage.scratch import Scratch

MAX_DEPTH = 4
# Split a bucket if its comparison count exceeds its sub-buckets' entry count by this factor.
SPLIT_GAIN = 16


def character_ngrams(text: Column, width: int) -> Column:
    """Return the sorted distinct n-grams of ``width`` code points."""
    ngram_pattern = F.lit(f"(?s)(?=(.{{{width}}})).")
    return F.sort_array(F.array_distinct(F.regexp_extract_all(text, ngram_pattern, 1)))


def find_similar_sets(
    sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return pairs ``id_a``, ``id_b`` within a block with Jaccard ``similarity`` >= ``threshold``.

    Args:
        sets: rows with a unique ``id``, a blocking key ``block`` and a non-empty array of distinct
            ``elements``. A block must not contain duplicate sets.
        threshold: minimum similarity, strictly between 0 and 1.
    """
    sorted_sets = scratch.pin(_sort_elements_by_frequency(sets)).rows
    entries = _build_bucket_entries(sorted_sets, threshold, scratch)
    total_size = F.col("size_a") + F.col("size_b")
    min_overlap = _ceil_fraction(total_size, threshold / (1 + threshold))

    larger = entries.selectExpr(
        "bucket", "pairs", *_alias_with_suffix("a", "id", "size", "reach")
    )
    smaller = entries.filter("can_be_smaller")
    smaller = smaller.selectExpr(
        "bucket", "pairs", *_alias_with_suffix("b", "id", "size", "reach")
    )
    candidates = (
        tiled_join(larger, smaller, "bucket", "id_a")
        .filter(F.least("reach_a", "reach_b") >= min_overlap)
        .filter("size_b < size_a OR size_b = size_a AND id_b < id_a")
        .select("id_a", "id_b")
        .distinct()
    )
    for side in "ab":
        full_sets = sorted_sets.selectExpr(
            *_alias_with_suffix(side, "id", "block", "size", "elements")
        )
        candidates = lookup_join(candidates, full_sets, [f"id_{side}"], "inner")
    overlap = F.size(F.array_intersect("elements_a", "elements_b"))
    matches = candidates.filter("block_a = block_b").filter(overlap >= min_overlap)
    return matches.select(
        "id_a", "id_b", (overlap / (total_size - overlap)).alias("similarity")
    )


def _alias_with_suffix(side: str, *columns: str) -> list[str]:
    return [f"{column} AS {column}_{side}" for column in columns]


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction``, rounded up."""
    return F.ceil(
        count.cast("bigint") * fraction.numerator / fraction.denominator
    ).cast("int")


def _sort_elements_by_frequency(sets: DataFrame) -> DataFrame:
    exploded = sets.select("id", "block", F.explode("elements").alias("element"))
    with_counts = lookup_join(
        exploded, exploded.groupBy("element").count(), ["element"]
    )
    elements = F.sort_array(F.collect_list(F.struct("count", "element")))["element"]
    sorted_sets = with_counts.groupBy("id", "block").agg(elements.alias("elements"))
    return sorted_sets.withColumn("size", F.size("elements"))


def _build_bucket_entries(
    sorted_sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Assign each set to the buckets used to generate candidate pairs.

    Each entry assumes that the bucket's elements are the first ones the set shares with a match.
    ``reach`` is the maximum overlap under that assumption, and ``ahead`` holds the candidates for
    the next common elements. The smaller set of a pair tolerates fewer unmatched elements.
    """
    size = F.col("size")
    max_overlap = F.col("reach")
    skipped = F.col("pos")
    slack = max_overlap - _ceil_fraction(size, threshold)
    can_be_smaller = max_overlap >= _ceil_fraction(
        size, 2 * threshold / (1 + threshold)
    )
    # Two distinct sets that meet the threshold share at least this many elements.
    depth = min(MAX_DEPTH, ceil(threshold / (1 - threshold)))
    to_split = sorted_sets.withColumn("reach", size).withColumns(
        {"bucket": F.xxhash64("block"), "ahead": F.slice("elements", 1, slack + depth)}
    )
    leaf_entries = []
    for level in range(1, depth + 1):
        entries = to_split.select(
            "*", F.posexplode(F.slice("ahead", 1, slack + 1))
        ).select(
            "id",
            "size",
            (max_overlap - skipped).alias("reach"),
            F.xxhash64("bucket", "col").alias("bucket"),
            F.slice("ahead", skipped + 2, F.size("ahead")).alias("ahead"),
        )
        pair_count = (F.count("*") - 1.0) * F.count_if(can_be_smaller)
        should_split = (pair_count > SPLIT_GAIN * F.sum(slack + 1)) & (level < depth)
        buckets = entries.groupBy("bucket").agg(
            pair_count.alias("pairs"), should_split.alias("split")
        )
        with_stats = lookup_join(
            entries, buckets.filter("pairs > 0"), ["bucket"], "inner"
        )
        materialized = scratch.pin(with_stats, crowded=F.count_if("split"))
        leaf_entries.append(materialized.rows.filter("NOT split"))
        if not materialized.metrics["crowded"]:
            break
        to_split = materialized.rows.filter("split")
    return union_all(leaf_entries).withColumn("can_be_smaller", can_be_smaller)
