"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Every stage takes a session, the previous stage's output, and the corpus directory. All but the
last only filter rows, preserving every input column regardless of its name. Texts are never
truncated, and every stage accepts an empty DataFrame. Stages that run Python UDFs cap the
session's Arrow batch size with ``limit_arrow_batch_size``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import limit_arrow_batch_size
from millrace.llm.decontamination import remove_contaminated
from millrace.llm.jobs import (
    QUALITY_THRESHOLD,
    read_corpus_table,
    load_corpus_tokenizer,
    get_labelled_texts,
)
from millrace.llm.language import DIMENSIONS, fit_languages
from millrace.llm.near_duplicates import remove_near_duplicates
from millrace.llm.quality import fit_quality
from millrace.storage.scratch import Scratch

# Three standard deviations of the cosine similarity between two unrelated profiles.
MIN_LANGUAGE_SCORE = 3 / DIMENSIONS**0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring rows.

    Null text is scored as an empty string, and duplicate rows get the same result. If the labels
    do not cover both classes, the model cannot discriminate and all rows are kept.
    """
    limit_arrow_batch_size(spark)
    model = fit_quality(
        get_labelled_texts(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return (
        docs.filter(model.score("text") >= QUALITY_THRESHOLD)
        if model.discriminates
        else docs
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a profile for each language in ``lang`` and drop documents that match none of them.

    Null texts and texts without letters are always dropped. Rows with a null ``lang`` are scored
    like any other. If no profile can be fitted, every text containing a letter is kept.
    """
    limit_arrow_batch_size(spark)
    profiles = fit_languages(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(profiles.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their 5-word shingles and keep the lowest id in each.

    Duplicate rows are collapsed. Texts without words and rows with a null id are never clustered.
    """
    limit_arrow_batch_size(spark)
    return remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that shares a 10-word n-gram with a benchmark item, regardless of its id.

    Null and empty texts never match.
    """
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names.

    A null or empty text has no tokens.
    """
    limit_arrow_batch_size(spark)
    encoded_df = docs.withColumn("token_ids", load_corpus_tokenizer().encode("text"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.pin(stage(spark, docs, sf_dir)).rows
    return docs
