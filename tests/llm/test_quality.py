"""Tests for the document quality classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.jobs import read_corpus_table, quality_scores
from millrace.llm.quality import fit_hinge, fit_quality, log_count_ratios
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    junk,
    generate_prose,
    with_colliding_columns,
    write_corpus,
)

TEXTS = [junk(n) if n % 4 == 0 else generate_prose(n) for n in range(120)]
LABELS = [int(n % 4 > 0) for n in range(120)]


def test_ratios_are_signed_by_class_and_zero_for_rare_features():
    ratios = log_count_ratios(np.array([[9, 0, 5, 1], [0, 9, 5, 1]]))
    assert ratios == pytest.approx([-np.log(10), np.log(10), 0, 0])


def test_dual_descent_maximizes_margin_and_respects_cost():
    examples = [np.array([0]), np.array([1])]
    signs = np.array([1, -1])
    weights, bias = fit_hinge(examples, signs, np.ones(2), cost=10)
    assert [*weights, bias] == pytest.approx([1, -1, 0], abs=0.03)
    weights, bias = fit_hinge(examples, signs, np.ones(2), cost=0.25)
    assert [*weights, bias] == pytest.approx([0.25, -0.25, 0])


def test_held_out_sample_accuracy_exceeds_95_percent(spark, samples):
    folder = str(samples / "sf0.01")
    scored_df = quality_scores(spark, folder).join(
        read_corpus_table(spark, folder, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.95


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(labels: list[int]) -> list:
        ids = list(range(len(TEXTS)))
        document_data = {"doc_id": ids, "text": TEXTS}
        label_data = {"doc_id": ids, "quality": labels}
        folder = write_corpus(tmp_path, documents=document_data, labels=label_data)
        return sorted(quality_scores(spark, folder).collect())

    baseline = compute_scores(LABELS)
    assert (
        compute_scores([label ^ row.held_out for label, row in zip(LABELS, baseline)])
        == baseline
    )


def test_trains_on_edge_case_rows_and_scores_full_text(spark):
    texts = [*TEXTS, *TEXTS[:9], None, "x", "y"]
    labels = [*LABELS, *LABELS[:9], 0, None, 7]
    train_df = make_documents_df(spark, texts).withColumn(
        "quality", F.get(F.lit(labels), "doc_id")
    )
    model = fit_quality(with_colliding_columns(train_df), sample_rows=80)
    text_with_junk_suffix = f"{generate_prose(1, 30)} {junk(3, 50_000)}"
    unseen_texts = [
        generate_prose(500),
        generate_prose(501, 50_000),
        text_with_junk_suffix,
        *map(junk, (600, 601, 602)),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_by_doc_id(
        with_colliding_columns(make_documents_df(spark, unseen_texts)),
        model.score("text"),
    )
    assert min(scores[:2]) > 0.7 > max(scores[2:6])
    assert scores[6] == scores[7] == scores[8] and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(("good_rows", "share"), [(0, 0.5), (3, 0.8)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, good_rows, share):
    model = fit_quality(
        make_documents_df(spark, TEXTS[:good_rows]).withColumn("quality", F.lit(1))
    )
    assert not model.discriminates
    assert collect_by_doc_id(
        make_documents_df(spark, [None, generate_prose(1)]), model.score("text")
    ) == pytest.approx([share] * 2)
