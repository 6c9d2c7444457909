"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest

from millrace.llm import near_duplicates
from millrace.llm.jobs import near_duplicate_groups
from millrace.llm.minhash import JaccardMatcher, estimate_similarities
from millrace.llm.near_duplicates import remove_near_duplicates
from tests.compare import assert_matches_reference_sql, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
    write_corpus,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_odd_sketches_estimate_high_similarities_accurately(spark):
    shifts = [0, 10, 50, 111, 200, 1000]
    signature = JaccardMatcher(shingle_words=1).signature
    documents_df = make_documents_df(
        spark, [make_numbered_words("w", shift, 1000 + shift) for shift in shifts]
    )
    *high_similarities, unrelated_similarity = estimate_similarities(
        np.array(collect_by_doc_id(documents_df, signature("text")["sketch"]))
    )[0]
    assert high_similarities == pytest.approx(
        [(1000 - n) / (1000 + n) for n in shifts[:-1]], abs=0.05
    )
    assert high_similarities[0] == 1 and unrelated_similarity < 0.3


def test_sample_groups_match_reference_sql(spark, samples):
    folder = str(samples / "sf0.01")
    assert_matches_reference_sql(
        near_duplicate_groups, near_duplicate_groups(spark, folder), folder
    )


def test_chains_dense_clusters_and_ties_match_reference_sql(
    strained, tmp_path, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 4)
    rng = Random(0)
    base_words = generate_prose(1, 60).split()

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(0, len(base_words), 6), num_edits)
        return " ".join(
            f"new{n}" if n in positions else word for n, word in enumerate(base_words)
        )

    dense_cluster = [make_variant(rng.randint(3, 7)) for _ in range(80)]
    chain = [make_numbered_words("c", start, start + 41) for start in range(0, 48, 4)]
    at_threshold = [
        make_numbered_words(f"t{n}x", 0, stop) for n in range(20) for stop in (9, 11)
    ]
    below_threshold = [
        make_numbered_words("u", 0, 80),
        make_numbered_words("u", 0, 100),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "WORD ",
        "é",
        "É",
        *dense_cluster,
        *chain,
        *at_threshold,
        *below_threshold,
    ]
    texts += [generate_prose(2)] * 80
    ids = rng.sample(range(-500, 500), len(texts))
    folder = write_corpus(tmp_path, documents={"doc_id": ids, "text": texts})
    assert_matches_reference_sql(
        near_duplicate_groups, near_duplicate_groups(strained, folder), folder
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    long_text = generate_prose(1, 100_000)
    other_text = generate_prose(2)
    same_prefix_text = f"{long_text[:200_000]} {generate_prose(3, 60_000)}"
    texts = [
        long_text,
        long_text,
        f"{long_text} end",
        same_prefix_text,
        other_text,
        other_text,
        "alone",
        None,
        None,
    ]
    documents_df = with_colliding_columns(
        make_documents_df(spark, texts, [1, 1, 2, 3, None, None, None, 4, 5])
    )
    deduplicated_df = remove_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == {
        (1,): 1,
        (3,): 1,
        (None,): 2,
        (4,): 1,
        (5,): 1,
    }


def test_rejects_low_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardMatcher(threshold=0.2)
