"""Tests for language identification."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm.jobs import read_corpus_table, document_languages
from millrace.llm.language import (
    DIMENSIONS,
    bundle_trigrams,
    fit_languages,
    build_letter_vectors,
)
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)


def test_bundle_equals_sum_of_products_of_rotated_letter_vectors():
    def get_bipolar_vector(letter: str, rotations: int) -> np.ndarray:
        bits = np.unpackbits(
            build_letter_vectors(np.array([ord(letter)], np.uint64)).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * rotations)

    def compute_bundle(normalized: str) -> np.ndarray:
        trigrams = zip(normalized, normalized[1:], normalized[2:])
        products = (
            get_bipolar_vector(a, 2)
            * get_bipolar_vector(b, 1)
            * get_bipolar_vector(c, 0)
            for a, b, c in trigrams
        )
        return sum(products, np.zeros(DIMENSIONS))

    long_text = " ".join(generate_prose(1, 100, lang) for lang in SYLLABLES)
    texts = {
        "Aba, 12 abÄ!": " aba abä ",
        "?!": "",
        "x": " x ",
        "": "",
        long_text: f" {long_text} ",
    }
    actual = bundle_trigrams(pa.array(texts), np.arange(len(texts)), len(texts))
    assert (
        actual == [compute_bundle(normalized) for normalized in texts.values()]
    ).all()


def test_accuracy_on_held_out_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    rows = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.98


def test_handles_edge_case_rows_ties_and_long_texts(spark):
    train_rows = [
        (generate_prose(n, lang=lang), lang) for n in range(5) for lang in SYLLABLES
    ] * 2
    train_rows += [(text, "zz") for text, lang in train_rows if lang == "cc"]
    train_rows += [(generate_prose(9), None), (None, "aa"), ("123", "digits")]
    train_df = spark.createDataFrame(train_rows, "text string, lang string").coalesce(2)
    profiles = fit_languages(with_colliding_columns(train_df))
    assert profiles.languages == ["aa", "bb", "cc", "zz"]
    mixed_language_text = (
        f"{generate_prose(7, 2000)} {generate_prose(7, 100_000, 'bb')}"
    )
    texts = [
        generate_prose(7).upper(),
        mixed_language_text,
        generate_prose(7, lang="cc"),
        None,
        "",
        "1 + 2",
        "日本語",
    ]
    predictions = collect_by_doc_id(
        with_colliding_columns(make_documents_df(spark, texts)),
        profiles.identify("text"),
    )
    assert [row.lang for row in predictions[:3]] == ["aa", "bb", "cc"]
    assert (
        all(0.7 < row.score <= 1 for row in predictions[:3])
        and 0 <= predictions[-1].score < 0.1
    )
    assert predictions[3:6] == [("und", 0.0)] * 3


def test_empty_training_set_predicts_undetermined(spark):
    profiles = fit_languages(
        make_documents_df(spark, []).withColumn("lang", F.lit("aa"))
    )
    assert collect_by_doc_id(
        make_documents_df(spark, [generate_prose(1)]), profiles.identify("text")
    ) == [("und", 0.0)]


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="language column"):
        fit_languages(spark.range(5000).selectExpr("'x' AS text", "id AS lang"))
