"""Tests for the GRU network and the language model built on it."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from millrace.llm.gru import Gru
from millrace.llm.jobs import document_likelihoods
from millrace.llm.language_model import fit_language_model
from tests.compare import assert_matches_reference_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)


@pytest.fixture
def network() -> Gru:
    """Return a small GRU with large float64 weights and end-of-sequence token 2."""
    untrained = Gru.untrained(np.arange(9, 0, -1), end=2, width=3, classes=3)
    return replace(
        untrained,
        parameters=np.random.default_rng(1).normal(size=len(untrained.parameters)),
    )


def test_token_probabilities_sum_to_one(network):
    window = np.array([[2] * 9, [5] * 9, range(9)])
    log_probs, _ = network.run(window, np.zeros((3, 9)))
    assert np.exp(log_probs[-1]).sum() == pytest.approx(1)


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = rng.integers(0, 9, (7, 4))
    state = rng.normal(size=(3, 4))
    gradient = np.ones_like(network.parameters)
    network.run(window, state, gradient)

    def compute_loss(delta: np.ndarray) -> float:
        return (
            -replace(network, parameters=network.parameters + delta)
            .run(window, state)[0]
            .sum()
        )

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_windowed_batch_scoring_matches_per_sequence_scoring(network):
    rng = np.random.default_rng(3)
    sequences = [
        [*rng.integers(3, 9, length), 2] for length in (9000, 0, 17, 8000, 1, 2500)
    ]
    expected = [
        network.run(np.array([2, *s])[:, None], np.zeros((3, 1)))[0].sum()
        for s in sequences
    ]
    assert network.log_likelihoods(np.concatenate(sequences)) == pytest.approx(
        expected, abs=1e-8
    )


def test_sample_counts_match_reference_sql_and_gru_beats_unigram_baseline(
    spark, samples
):
    data_dir = str(samples / "sf0.01")
    result_df = document_likelihoods(spark, data_dir)
    assert_matches_reference_sql(document_likelihoods, result_df, data_dir)
    score, base_score = (
        result_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert 0.93 * base_score < score < 0


def test_replica_training_learns_word_order_and_is_partition_invariant(spark):
    rng = Random(0)
    cycle = [f"w{n}" for n in range(12)] * 20
    train_df = make_documents_df(
        spark, [" ".join(cycle[rng.randrange(12) :]) for _ in range(400)]
    )
    test_df = make_documents_df(
        spark, [" ".join(cycle[:48]), " ".join(reversed(cycle[:48]))]
    )
    model = fit_language_model(train_df, replica_tokens=40_000)
    forward_row, reversed_row = sorted(model.score(test_df).collect())
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        forward_row.score > forward_row.base_score / 2
        and reversed_row.score < reversed_row.base_score
    )
    retrained_model = fit_language_model(train_df.repartition(5), replica_tokens=40_000)
    assert (retrained_model.network.parameters == model.network.parameters).all()


def test_counts_are_exact_for_out_of_vocabulary_words_and_edge_case_rows(spark):
    long_word = "z" * 500
    train_df = with_colliding_columns(
        make_documents_df(spark, ["A a a b", f"b c {long_word}", None], [1, 1, None])
    )
    model = fit_language_model(train_df, listed_words=2)
    assert (model.n_tokens, model.n_distinct) == (10, 5)
    texts = [
        f"a B c {long_word} new",
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        "c",
        "c",
    ]
    ids = [*range(len(texts) - 2), None, None]
    scored_df = model.score(
        with_colliding_columns(make_documents_df(spark, texts, ids))
    )
    first_row, null_row, empty_row, *_, long_row = rows = sorted(
        scored_df.filter("doc_id IS NOT NULL").collect()
    )
    assert (first_row.n_tokens, first_row.n_known, long_row.n_tokens) == (6, 5, 30_001)
    assert first_row.base_score == pytest.approx(
        np.log10(4 * 3 * 2 * 2 * 1 * 4 / 16**6)
    )
    assert null_row[1:] == pytest.approx(empty_row[1:])
    assert null_row.base_score == pytest.approx(np.log10(1 / 4))
    assert all(-np.inf < row.score < 0 for row in rows)
    assert scored_df.filter("doc_id IS NULL").select("n_known").collect() == [
        (2,),
        (2,),
    ]


def test_empty_training_set_yields_no_known_tokens(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert collect_by_doc_id(
        model.score(make_documents_df(spark, ["a b"])), "n_known"
    ) == [0]
