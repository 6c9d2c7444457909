"""Jobs that apply the LLM operators to the tables in a corpus directory.

The directory holds ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text),
each as ``<name>.parquet``. Training jobs hold out a fixed fold of documents for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import sharding
from millrace.llm.byte_bpe import ByteTokenizer, read_ranks
from millrace.llm.chat import rotate_perspectives
from millrace.llm.decontamination import measure_contamination
from millrace.llm.html_text import extract_main_text
from millrace.llm.language import fit_languages
from millrace.llm.language_model import fit_language_model
from millrace.llm.minhash import JaccardMatcher
from millrace.llm.near_duplicates import find_duplicate_groups
from millrace.llm.quality import fit_quality
from millrace.llm.sizing import broadcast_if_small
from millrace.storage.files import TemporaryFolder
from millrace.storage.scratch import Scratch, get_checkpoint_dir

QUALITY_THRESHOLD = 0.7
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` and ``quality`` of each labelled document."""
    valid_labels = labels.select("doc_id", "quality").dropna().distinct()
    valid_labels = broadcast_if_small(valid_labels, 16 * labels.count())
    return documents.select("doc_id", "text").join(valid_labels, "doc_id")


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> ByteTokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return ByteTokenizer(
        read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 75% of the labels and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = fit_quality(get_labelled_texts(documents, labels)).score("text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests to verify both steps."""
    round_trip = load_corpus_tokenizer(tokenizer_dir).round_trip("text")
    tokenized = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("tokens")
    )
    return tokenized.selectExpr(
        "doc_id",
        "length(tokens.packed) DIV 4 AS n_tokens",
        "sha2(tokens.packed, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on 80% of the documents and predict every document's language."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    prediction = fit_languages(documents.filter(~held_out)).identify("text")
    identified = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("nearest")
    )
    return identified.selectExpr(
        "doc_id", "held_out", "nearest.lang AS lang_pred", "nearest.score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 10-gram overlap with the benchmark."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return measure_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a word-bigram Jaccard similarity of at least 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_duplicate_groups(
        documents, JaccardMatcher(shingle_words=2, threshold=0.8)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant, with its loss mask."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 8, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a byte-balanced shard and a position (``slot``) within it.

    Identical texts share a shard unless they would fill half of one. The slot map in ``map_dir``
    is rebalanced and published as its next version. ``law`` records that shards are balanced by
    bytes. ``grown_shard`` (the assignment after adding one shard) is null, because the shard
    cannot be derived from the id alone.
    """
    document_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    records = Scratch(spark).pin(document_stats).rows
    map_store = sharding.SlotMapStore(
        spark, map_dir or TemporaryFolder(spark, get_checkpoint_dir(spark)).path
    )
    current_map = map_store.latest() or sharding.SlotMap(group="text_hash")
    rebalanced_map = current_map.rebalanced(records, shards, F.col("size"))
    map_store.publish(rebalanced_map)
    return sharding.assign_shards(records, rebalanced_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
        f"{rebalanced_map.version} AS map_version",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_language_model(documents.filter(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
