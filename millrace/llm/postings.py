"""A positional inverted index stored as a Parquet table, with join-based phrase search.

Only DataFrame functions are used. Postings are never grouped by term: they are joined on document
and position, so even the most frequent word is distributed across tasks without skew.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.sizing import broadcast_if_small
from millrace.operators.frames import constant_rows
from millrace.operators.joins import lookup_join
from millrace.operators.narrowing import KeySet
from millrace.storage.scratch import MaterializedFrame, Scratch

# A word is a sequence of a-z, digits and non-ASCII characters.
SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Sentinel term appended after a document's last word, so every document appears in the index.
END_TOKEN = ""

_CANDIDATE_KEY = ["phrase", "document", "start"]
# A phrase is probed for its rarest term, then its second rarest, then all others.
_STEPS = 3


def tokenize_words(text: Column | str) -> Column:
    """Split a text into ASCII-lowercased words. A null text produces an empty array.

    All separators are translated to spaces in one pass, since splitting on a space needs no regex.
    """
    normalized = F.translate(
        F.coalesce(text, F.lit("")),
        ascii_uppercase + SEPARATORS,
        ascii_lowercase + " " * len(SEPARATORS),
    )
    return F.array_remove(F.split(normalized, " "), "")


def build_postings(
    documents: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Return one row per word of each ``text``: ``term``, ``document`` and 0-based ``position``.

    Each row of ``documents`` gets a unique ``document`` id, and its ``END_TOKEN`` posting holds
    its ``doc_id`` and ``text_hash``. The ids are only stable once the result has been written.

    Args:
        vocabulary: if given, index only its ``term`` values. See ``build_vocabulary``.
    """
    with_ids = documents.select(
        F.monotonically_increasing_id().alias("document"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    terms = F.posexplode(F.array_append(tokenize_words("text"), END_TOKEN)).alias(
        "position", "term"
    )
    metadata = {
        name: F.when(F.col("term") == END_TOKEN, F.col(name))
        for name in ("doc_id", "text_hash")
    }
    postings = with_ids.select("document", *metadata, terms).withColumns(metadata)
    return (
        postings
        if vocabulary is None
        else lookup_join(postings, vocabulary, ["term"], "left_semi")
    )


def build_vocabulary(phrases: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the terms that must be indexed to search for the given phrases."""
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    end_token = constant_rows(phrases.sparkSession, {"term": F.lit(END_TOKEN)})
    materialized = _pin_with_size(terms.union(end_token), scratch)
    return broadcast_if_small(materialized.rows, materialized.metrics["bytes"])


def _pin_with_size(terms: DataFrame, scratch: Scratch) -> MaterializedFrame:
    return scratch.pin(
        terms, bytes=F.sum(F.octet_length("term") + 8 * len(terms.columns))
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index over the output of ``build_postings``, read back from storage."""

    postings: DataFrame

    def documents(self) -> DataFrame:
        """Return every ``document`` with its ``doc_id``, ``text_hash`` and ``n_words``."""
        return self.postings.filter(F.col("term") == END_TOKEN).selectExpr(
            "document", "doc_id", "text_hash", "CAST(position AS bigint) AS n_words"
        )

    def search(self, phrases: DataFrame, scratch: Scratch, slop: int = 0) -> DataFrame:
        """Find all matches of each phrase, given as a unique ``phrase`` id and a ``terms`` array.

        Each position of a phrase's rarest term, minus the term's offset, is a candidate ``start``
        in a ``document``. It matches if every other term occurs within ``slop`` words of its
        expected position. ``distance`` is the maximum displacement of any term, and 0 for an exact
        match. With slop, a single word can match several occurrences of a term in the phrase.
        """
        plan = _pin_with_size(self._probes(phrases), scratch)

        def get_probes(step: int, *columns: str) -> DataFrame:
            probes = plan.rows.filter(F.col("step") == step).select(*columns).distinct()
            return broadcast_if_small(probes, plan.metrics["bytes"])

        rarest_postings = lookup_join(
            self.postings, get_probes(0, "term", "phrase", "offset"), ["term"], "inner"
        )
        candidates = rarest_postings.selectExpr(
            "phrase", "document", "position - offset AS start", "0 AS distance"
        )
        for step in range(1, _STEPS):
            step_probes = get_probes(step, "phrase", "term", "offset", "needed")
            expected_postings = (
                lookup_join(candidates, step_probes, ["phrase"], "inner")
                .withColumn("shift", F.explode(F.lit(list(range(-slop, slop + 1)))))
                .withColumn("position", F.expr("start + offset + shift"))
            )
            postings = self.postings.select("term", "document", "position")
            if step == 1:
                postings = lookup_join(
                    postings, get_probes(step, "term"), ["term"], "left_semi"
                )
            else:
                # Filter by position: these terms are frequent, but few candidate positions remain.
                postings = KeySet.of(
                    expected_postings, ["document", "position"], scratch
                ).near(postings)
            candidates = scratch.pin(
                _intersect_postings(expected_postings, postings)
            ).rows
        return candidates

    def _probes(self, phrases: DataFrame) -> DataFrame:
        """Assign the terms of each phrase that can match to search steps, rarest first.

        A phrase of one or two terms is padded with its rarest term so it appears in every step.
        """
        frequencies = self.postings.groupBy("term").count()
        terms = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
        term_counts = lookup_join(terms, frequencies, ["term"]).fillna({"count": 0})
        sorted_terms = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
        ranked = (
            term_counts.groupBy("phrase")
            .agg(sorted_terms.alias("terms"))
            .filter("terms[0].count > 0")
        )
        padded = F.concat(
            "terms", F.array_repeat(F.col("terms")[0], _STEPS - F.size("terms"))
        )
        probes = ranked.select("phrase", padded.alias("terms")).select(
            "phrase",
            F.size("terms").alias("size"),
            F.posexplode("terms").alias("rank", "probe"),
        )
        last_step = _STEPS - 1
        return probes.select(
            "phrase",
            "probe.offset",
            "probe.term",
            F.least("rank", F.lit(last_step)).alias("step"),
            F.when(F.col("rank") < last_step, 1)
            .otherwise(F.col("size") - last_step)
            .alias("needed"),
        )


def _intersect_postings(expected_postings: DataFrame, postings: DataFrame) -> DataFrame:
    """Keep the candidates for which every expected term has a posting at an allowed position."""
    hits = expected_postings.join(postings, ["document", "position", "term"])
    nearest_hits = hits.groupBy(*_CANDIDATE_KEY, "needed", "offset").agg(
        F.min(F.greatest("distance", F.abs("shift"))).alias("distance")
    )
    match_counts = nearest_hits.groupBy(*_CANDIDATE_KEY, "needed").agg(
        F.count("*").alias("met"), F.max("distance").alias("distance")
    )
    return match_counts.filter("met = needed").select(*_CANDIDATE_KEY, "distance")
