"""Document scoring with a recurrent language model trained in Spark on the full corpus.

Tokens are ASCII-lowercased words, plus one end token per text. Frequent tokens get their own
symbol in the network. The rest are hashed into buckets by their first two characters, and split
their bucket's probability in proportion to their add-one smoothed counts. Counts are stored in a
table that grows with the corpus.

Training is data parallel. Texts are hash-partitioned into replicas of bounded size, each replica
runs truncated backpropagation from the current weights, and Spark averages the results. Each round
has several times more replicas than the last, so a few rounds cover any corpus exactly once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import batches
from millrace.llm.gru import Gru
from millrace.llm.words import TokenizedTexts, hash_strings, split_words
from millrace.operators.joins import lookup_join
from millrace.storage.scratch import Scratch

# Words are never empty, so this cannot collide with a real word.
END_TOKEN = ""
HASH_BUCKETS = 256
# Longer words are excluded from the vocabulary sent to tasks, which bounds its size.
MAX_VOCAB_WORD_BYTES = 64
ROUND_GROWTH_FACTOR = 8

# Chunk size for counting and inference, large enough to fill the network's parallel sequences.
_CHUNK_BYTES = 8 << 20
# (batch size, learning rate): many small batches at first, then larger ones at a lower rate.
_FIRST_WAVE = (32, 0.02)
_LATER_WAVES = (512, 0.01)
# Weight deltas are quantized to integer multiples of this before averaging.
_WEIGHT_UNIT = 2.0**-24


def _tokens(texts: pa.Array) -> TokenizedTexts:
    words = split_words(pc.ascii_lower(texts))
    text_indices = np.arange(len(texts))
    ends = np.searchsorted(words.owners, text_indices, side="right")
    return TokenizedTexts(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, ends, len(words.distinct)),
        np.insert(words.owners, ends, text_indices),
    )


def _hash_to_buckets(words: pa.Array) -> np.ndarray:
    prefixes = pc.utf8_slice_codeunits(words, 0, 2).dictionary_encode()
    buckets = (hash_strings(prefixes.dictionary) % HASH_BUCKETS).astype(np.int32)
    return buckets[prefixes.indices.to_numpy()]


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary sent to each task: the most frequent words and per-symbol count totals.

    Attributes:
        words: the vocabulary, with the end token first and the rest by descending count.
        counts: the count of each vocabulary word.
        symbols: the symbol id of each hash bucket, followed by those of the top vocabulary words.
        masses: for each symbol, the sum of its words' add-one smoothed counts. Each hash bucket
            also includes one unseen word.
        hashes: the hashes of the vocabulary words in ascending order.
        places: for each hash, the index of its word in ``words``.
    """

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's vocabulary index (-1 if out of vocabulary) and its symbol id."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        indices = np.empty(len(words), np.intp)
        indices[order] = self.places.take(
            np.searchsorted(self.hashes, hashes[order]), mode="clip"
        )
        indices[
            pc.not_equal(self.words.take(indices), words).to_numpy(zero_copy_only=False)
        ] = -1
        has_own_symbol = (indices >= 0) & (indices < len(self.symbols) - HASH_BUCKETS)
        return (
            indices,
            self.symbols[
                np.where(
                    has_own_symbol, indices + HASH_BUCKETS, _hash_to_buckets(words)
                )
            ],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the ``word`` and ``count`` of every training token.

    Attributes:
        n_tokens: the number of training tokens.
        n_distinct: the number of distinct training tokens.
    """

    network: Gru
    lexicon: Lexicon
    counts: DataFrame
    n_tokens: int
    n_distinct: int

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the log10 probability of its full ``text`` as ``score``.

        Also returns ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the
        log10 probability under an add-one smoothed unigram model. A null or empty text is a single
        end token. Rows with a null or duplicate id are scored independently, and other columns
        are ignored.
        """
        texts = documents.select("doc_id", batches.sanitize_text("text").alias("text"))
        partial_scores = _compute_partial_scores(texts, self.network, self.lexicon)
        with_row_ids = partial_scores.withColumn("row", F.monotonically_increasing_id())
        scored = Scratch(documents.sparkSession).pin(with_row_ids).rows
        oov_words = scored.select("row", F.explode("unlisted").alias("word"))
        oov_counts = lookup_join(
            oov_words, self.counts.select("word", "count"), ["word"], "inner"
        )
        oov_totals = oov_counts.groupBy("row").agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("more_log_counts"),
        )
        log_counts = F.col("log_counts") + F.coalesce("more_log_counts", F.lit(0.0))
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        return scored.join(oov_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_chances") - F.col("log_masses")).alias("score"),
        )


def fit_language_model(
    documents: DataFrame,
    hidden_size: int = 16,
    n_symbols: int = 4096,
    n_classes: int = 32,
    listed_words: int = 1 << 18,
    replica_tokens: int = 1_000_000,
) -> LanguageModel:
    """Count tokens and train on every ``text``, independently of the input partitioning.

    Duplicate rows are counted each time, and copies of a text are distributed across replicas by
    ``doc_id``. Empty input produces an untrained model with no known words.

    Args:
        hidden_size: the size of the network's hidden state.
        n_symbols: the number of symbols in the network, including the ``HASH_BUCKETS``.
        n_classes: the number of frequency-based classes the symbols are grouped into.
        listed_words: the number of word counts sent to tasks. The rest are looked up with a join.
        replica_tokens: roughly how many tokens each task trains on before weights are averaged.
    """
    texts = documents.select("doc_id", batches.sanitize_text("text").alias("text"))
    counts = Scratch(documents.sparkSession).pin(
        _count_words(texts), tokens=F.sum("count")
    )
    n_tokens = counts.metrics["tokens"] or 0
    lexicon = _build_lexicon(
        counts.rows, listed_words, max(n_symbols - HASH_BUCKETS, 1)
    )
    network = Gru.untrained(
        lexicon.masses, int(lexicon.symbols[HASH_BUCKETS]), hidden_size, n_classes
    )

    n_replicas = math.ceil(n_tokens / replica_tokens)
    sharded = texts.select("text", F.xxhash64("doc_id", "text").alias("draw"))
    sharded = sharded.withColumn("replica", F.pmod("draw", F.lit(n_replicas)))
    start = 0
    while start < n_replicas:
        stop = min(ROUND_GROWTH_FACTOR * start + 1, n_replicas)
        round_texts = sharded.filter(F.col("replica").between(start, stop - 1))
        hyperparams = _LATER_WAVES if start else _FIRST_WAVE
        network = _train_round(
            round_texts, stop - start, network, lexicon, *hyperparams
        )
        start = stop
    return LanguageModel(network, lexicon, counts.rows, n_tokens, counts.size)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.rebatch_by_text_size(record_batches, _CHUNK_BYTES):
            tokenized = (
                _tokens(batch["text"])
                for batch in batches.rebatch_by_text_size([chunk])
            )
            distinct, counts = zip(
                *((words, np.bincount(codes)) for words, codes, _ in tokenized)
            )
            merged = pa.concat_arrays(distinct).dictionary_encode()
            words = merged.dictionary
            totals = np.bincount(
                merged.indices.to_numpy(), np.concatenate(counts)
            ).astype(np.int64)
            yield pa.record_batch(
                {"word": words, "pool": _hash_to_buckets(words), "n": totals}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word string, pool int, n bigint"
    )
    return partial_counts.groupBy("word", "pool").agg(F.sum("n").alias("count"))


def _build_lexicon(counts: DataFrame, vocab_size: int, n_word_symbols: int) -> Lexicon:
    short_words = counts.filter(F.octet_length("word") <= MAX_VOCAB_WORD_BYTES)
    vocab = (
        short_words.orderBy(F.col("word") != END_TOKEN, F.desc("count"), "word")
        .limit(vocab_size)
        .toArrow()
    )
    words = vocab["word"].combine_chunks()
    totals = vocab["count"].to_numpy()
    bucket_masses = np.ones(HASH_BUCKETS, np.int64)
    for bucket, mass in counts.groupBy("pool").agg(F.sum(F.col("count") + 1)).collect():
        bucket_masses[bucket] += mass
    np.subtract.at(
        bucket_masses,
        vocab["pool"].to_numpy()[:n_word_symbols],
        totals[:n_word_symbols] + 1,
    )
    if not len(words):
        words = pa.array([END_TOKEN])
        totals = np.zeros(1, np.int64)
    masses = np.concatenate([bucket_masses, totals[:n_word_symbols] + 1])
    mass_order = np.argsort(-masses, kind="stable")
    symbols = np.argsort(mass_order).astype(np.min_scalar_type(len(masses)))
    hashes = hash_strings(words)
    return Lexicon(
        words, totals, symbols, masses[mass_order], np.sort(hashes), np.argsort(hashes)
    )


def _train_round(
    texts: DataFrame,
    n_replicas: int,
    network: Gru,
    lexicon: Lexicon,
    batch_size: int,
    learning_rate: float,
) -> Gru:
    """Train each replica on its texts in hash order, then average the resulting weights."""

    def train_replica(shard: pa.Table) -> pa.Table:
        sequences = []
        for batch in batches.rebatch_by_text_size(shard.sort_by("draw").to_batches()):
            words, codes, _ = _tokens(batch["text"])
            sequences.append(lexicon.find(words)[1][codes])
        trained = network.trained(np.concatenate(sequences), batch_size, learning_rate)
        delta = np.rint((trained.parameters - network.parameters) / _WEIGHT_UNIT)
        return pa.Table.from_batches([batches.to_vector_entries(delta)])

    deltas = texts.groupBy("replica").applyInArrow(
        train_replica, batches.VECTOR_ENTRY_SCHEMA
    )
    mean_delta = batches.sum_vectors(deltas, len(network.parameters)) * (
        _WEIGHT_UNIT / n_replicas
    )
    return replace(
        network, parameters=(network.parameters + mean_delta).astype(np.float32)
    )


def _compute_partial_scores(
    texts: DataFrame, network: Gru, lexicon: Lexicon
) -> DataFrame:
    """Compute each text's map-side score components and list its out-of-vocabulary words."""

    def compute_token_stats(batch: pa.Array) -> tuple[pa.RecordBatch, np.ndarray]:
        words, codes, text_indices = _tokens(batch)
        vocab_indices, symbols = lexicon.find(words)
        counts = np.where(vocab_indices >= 0, lexicon.counts[vocab_indices], 0)
        codes, starts = codes.astype(np.intp), np.searchsorted(
            text_indices, np.arange(len(batch))
        )

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(word_values.take(codes), starts)

        oov_words = words.take(codes[(vocab_indices < 0).take(codes)])
        stats = {
            "n_tokens": np.diff(starts, append=len(codes)),
            "n_known": sum_per_text(counts > 0),
            "log_counts": sum_per_text(np.log10(counts + 1)),
            "log_masses": sum_per_text(np.log10(lexicon.masses)[symbols]),
            "unlisted": batches.to_list_array(
                oov_words, sum_per_text(vocab_indices < 0)
            ),
        }
        return pa.record_batch(stats), symbols.take(codes)

    def score_chunk(chunk: pa.Array) -> pa.Array:
        stats, sequences = zip(
            *(
                compute_token_stats(chunk[rows])
                for rows in batches.slice_by_bytes(chunk)
            )
        )
        log_probs = pa.array(
            network.log_likelihoods(np.concatenate(sequences)) / math.log(10)
        )
        return (
            pa.concat_batches(stats)
            .append_column("log_chances", log_probs)
            .to_struct_array()
        )

    schema = """n_tokens bigint, n_known bigint, log_counts double, log_masses double,
        unlisted array<string>, log_chances double"""
    stats = batches.map_texts("text", score_chunk, schema, _CHUNK_BYTES)
    return texts.select("doc_id", stats.alias("sums")).select("doc_id", "sums.*")
