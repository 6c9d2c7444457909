"""Tests for closed syncmers against a reference implementation."""

import struct
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from millrace.llm.syncmers import (
    BLOCK_BYTES,
    Syncmers,
    fingerprint_to_hex,
    fingerprint_similarity,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)


def spark_hash(data: bytes, seed: int = 42) -> int:
    return int.from_bytes(xxh64_digest(data, seed=seed % 2**64), signed=True)


def chained_hash(hashes: list[int]) -> int:
    return reduce(
        lambda seed, value: spark_hash(struct.pack("<q", value), seed), hashes, 42
    )


def reference_anchors(
    text: str | None, k: int = 24, s: int = 5
) -> set[tuple[int, int | None]]:
    data = (text or "").encode()
    smer_hashes = [
        spark_hash(data[start : start + s]) for start in range(len(data) - s + 1)
    ]
    anchors = {
        (
            start,
            chained_hash(
                [*smer_hashes[start : start + k - s : s], smer_hashes[start + k - s]]
            ),
        )
        for start in range(len(data) - k + 1)
        if min(smer_hashes[start : start + k - s + 1])
        in (smer_hashes[start], smer_hashes[start + k - s])
    }
    return (
        anchors | {(0, spark_hash(data) if data else None)}
        if len(data) < 2 * k - s
        else anchors
    )


@pytest.mark.parametrize(("k", "s"), [(24, 5), (4, 2)])
def test_anchors_match_reference_implementation(spark, k, s):
    long_text = generate_prose(1, 30_000, "bb")
    lengths = [
        k - 1,
        k,
        k + 1,
        2 * k - s,
        *range(BLOCK_BYTES + k - 2, BLOCK_BYTES + k + 2),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "a" * 60,
        "ab" * 40,
        *(generate_prose(2, 2000)[:n] for n in lengths),
    ]
    anchors_df = Syncmers(k, s).anchors(
        with_colliding_columns(make_documents_df(spark, texts))
    )
    expected = {
        (n, *anchor)
        for n, t in enumerate(texts)
        for anchor in reference_anchors(t, k, s)
    }
    assert set(collect_rows(anchors_df, "doc_id", "position", "anchor")) == expected


def test_similarity_reflects_shared_text_regardless_of_position(spark):
    text_a, text_b, text_c = (generate_prose(seed, 400) for seed in range(3))
    texts = [
        f"{text_a} {text_b}",
        f"{text_b} {text_a}",
        f"{text_c} {text_a}",
        text_c,
        None,
    ]
    fingerprints_df = Syncmers().fingerprints(make_documents_df(spark, texts))
    first_fingerprint = F.lit(collect_by_doc_id(fingerprints_df, "fingerprint")[0])
    similarities = collect_by_doc_id(
        fingerprints_df, fingerprint_similarity("fingerprint", first_fingerprint)
    )
    assert similarities == pytest.approx([1, 1, 1 / 3, 0, 0], abs=0.04)


def test_fingerprints_handle_empty_texts_and_duplicate_or_null_ids(spark):
    documents_df = make_documents_df(
        spark, [None, "", "x", "x", "x", "y"], [1, 2, 3, 3, None, None]
    )
    fingerprints_df = Syncmers().fingerprints(documents_df)
    self_similarity = fingerprint_similarity("fingerprint", "fingerprint")
    result_df = fingerprints_df.select(
        "doc_id", F.length(fingerprint_to_hex("fingerprint")), self_similarity
    )
    assert set(result_df.collect()) == {
        (1, 0, 1.0),
        (2, 0, 1.0),
        (3, 8, 1.0),
        (None, 16, 1.0),
    }
    assert Syncmers().fingerprints(make_documents_df(spark, [])).isEmpty()


def test_locates_shared_passage_in_both_documents(spark):
    passage = generate_prose(1, 200)
    texts = [
        f"{generate_prose(2, 50)}#{passage}#{generate_prose(3)}",
        f"{generate_prose(4, 300)}%{passage}",
        "hi",
        "hi",
        None,
    ]
    pairs_df = spark.createDataFrame(
        [(0, 1), (2, 3), (0, 2), (4, 4)], "a bigint, b bigint"
    )
    long_match, short_match = sorted(
        Syncmers().shared_passages(make_documents_df(spark, texts), pairs_df).collect()
    )
    assert (
        texts[0][long_match.start_a :][: long_match.length]
        == texts[1][long_match.start_b :][: long_match.length]
    )
    assert len(passage) - 40 <= long_match.length <= len(passage)
    assert short_match == (2, 3, 0, 0, 2)
