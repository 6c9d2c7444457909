"""Document fingerprinting with closed syncmers, using only built-in DataFrame functions.

Based on Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers in
biological sequences" (2021). A k-mer (``k`` consecutive bytes) is an anchor if its first or last
s-mer (``s`` consecutive bytes) has the minimum hash. Selection depends only on the k-mer itself,
so a passage has the same anchors wherever it appears. About 2 in ``k - s + 1`` k-mers are anchors,
and any passage of ``2k - s`` bytes contains at least one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join

# Texts are hashed in overlapping blocks of this many positions to bound memory use on long texts.
BLOCK_BYTES = 4096


def _bind_once(binary_col: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a binary column to a lambda variable so Spark does not copy it on every reference."""
    return F.transform(F.array(binary_col), func)[0]


@dataclass(frozen=True)
class Syncmers:
    """Selects closed syncmers as anchors from the UTF-8 bytes of each full text.

    Methods read the ``text`` and ``keys`` columns and ignore all others. Null text is treated as
    empty, and null keys are treated as regular values. Empty input produces an empty result.
    """

    k: int = 24
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                "inner substrings must be shorter than k-mers, and not empty"
            )

    def anchors(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return one row per anchor: the keys, zero-based byte ``position`` and ``anchor`` hash.

        A first or last s-mer that ties for the minimum qualifies. A text too short to guarantee an
        anchor also gets a whole-text anchor. An empty text yields one row with a null ``anchor``.
        """
        k, s = self.k, self.s
        max_offset, min_length = k - s, 2 * k - s

        def split_into_blocks(data: Column) -> Column:
            last_start = F.greatest(F.length(data) - k + 1, F.lit(1))
            starts = F.sequence(F.lit(1), last_start, F.lit(BLOCK_BYTES))
            return F.transform(
                starts, lambda start: F.substring(data, start, BLOCK_BYTES + k - 1)
            )

        def hash_smers(block: Column) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.length(block) - s + 1, F.lit(1)))
            return F.transform(
                starts, lambda start: F.xxhash64(F.substring(block, start, s))
            )

        block_array = _bind_once(
            F.coalesce("text", F.lit("")).cast("binary"), split_into_blocks
        )
        is_short = F.expr(f"_number = 0 AND length(_block) < {min_length}")
        blocks = documents.select(
            *keys, F.posexplode(block_array).alias("_number", "_block")
        ).select(
            *keys,
            (F.col("_number") * BLOCK_BYTES).alias("_offset"),
            is_short.alias("_is_short"),
            F.when(is_short & (F.length("_block") > 0), F.xxhash64("_block")).alias(
                "_whole"
            ),
            _bind_once(F.col("_block"), hash_smers).alias("_ranks"),
        )
        # A start of -1 is a sentinel for the whole-text anchor of a short text.
        starts = f"sequence(IF(_is_short, -1, 0), greatest(size(_ranks) - {max_offset + 1}, -1))"
        kmers = blocks.withColumn("_start", F.explode(F.expr(starts)))

        def get_smer_hashes(offsets: Sequence[int]) -> list[Column]:
            return [F.get("_ranks", F.col("_start") + offset) for offset in offsets]

        def is_min_at_edge(inner_offsets: Sequence[int]) -> Column:
            offsets = (
                inner_offsets
                if len(inner_offsets) > 1
                else [0, *inner_offsets, max_offset]
            )
            return F.least(*get_smer_hashes([0, max_offset])) <= F.least(
                *get_smer_hashes(offsets)
            )

        # Checking a few inner s-mers first rejects most k-mers. Testing each one separately would
        # make the generated method too large for the JVM to compile.
        is_closed = is_min_at_edge(range(1, max_offset)[:4]) & is_min_at_edge(
            range(1, max_offset)[4:]
        )
        is_whole_text = F.col("_start") < 0
        covering_hashes = get_smer_hashes([*range(0, max_offset, s), max_offset])
        return kmers.filter(is_whole_text | is_closed).select(
            *keys,
            F.expr("_offset + greatest(_start, 0) AS position"),
            F.when(is_whole_text, F.col("_whole"))
            .otherwise(F.xxhash64(*covering_hashes))
            .alias("anchor"),
        )

    def fingerprints(
        self, documents: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the keys and a ``fingerprint``: the sorted, distinct 32-bit anchor hashes.

        Rows with the same keys are treated as one document and their anchors are combined. Input
        that is already partitioned by a subset of the keys is not shuffled again.
        """
        hash32 = F.shiftright("anchor", 32).cast("int").alias("anchor")
        anchors = self.anchors(documents, keys).select(*keys, hash32)
        fingerprint = F.sort_array(F.collect_set("anchor"))
        return anchors.groupBy(*keys).agg(fingerprint.alias("fingerprint"))

    def shared_passages(self, documents: DataFrame, pairs: DataFrame) -> DataFrame:
        """Find the matching byte ranges for each pair of document ids ``a`` and ``b``.

        Returns ``a``, ``b``, ``start_a``, ``start_b`` and ``length`` for every chain of overlapping
        anchors with the same relative offset. An anchor that repeats within a document has an
        ambiguous position, so only anchors that occur once are matched.
        """
        anchors = (
            self.anchors(documents)
            .filter("anchor IS NOT NULL")
            .groupBy("doc_id", "anchor")
        )
        unique_anchors = anchors.agg(
            F.min("position").alias("at"), F.max("position").alias("last")
        )
        unique_anchors = unique_anchors.filter("at = last")
        anchors_a = unique_anchors.selectExpr("doc_id AS a", "anchor", "at")
        anchors_b = unique_anchors.selectExpr("doc_id AS b", "anchor", "at AS at_b")
        matches = lookup_join(
            pairs.select("a", "b").distinct(), anchors_a, ["a"], "inner"
        )
        matches = lookup_join(matches, anchors_b, ["b", "anchor"], "inner").withColumn(
            "shift", F.expr("at_b - at")
        )
        shift_window = Window.partitionBy("a", "b", "shift").orderBy("at")
        is_gap = F.col("at") - F.lag("at").over(shift_window) > self.k
        chained = matches.withColumn("is_gap", is_gap).withColumn(
            "chain", F.count_if("is_gap").over(shift_window)
        )
        chains = chained.groupBy("a", "b", "shift", "chain").agg(
            F.min("at").alias("start_a"), (F.max("at") + self.k).alias("end_a")
        )
        doc_sizes = documents.groupBy(F.col("doc_id").alias("a")).agg(
            F.max(F.octet_length("text")).alias("size")
        )
        return lookup_join(chains, doc_sizes, ["a"], "inner").selectExpr(
            "a",
            "b",
            "start_a",
            "start_a + shift AS start_b",
            "least(end_a, size) - start_a AS length",
        )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(left) + F.size(right) - intersection_size
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string of eight hexadecimal digits per anchor."""
    digits = F.transform(
        fingerprint, lambda anchor: F.lpad(F.hex(anchor + (1 << 31)), 8, "0")
    )
    return F.array_join(digits, "")
