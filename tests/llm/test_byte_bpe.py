"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import os
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from millrace.llm.byte_bpe import SPLIT_PATTERN, ByteTokenizer, read_ranks
from millrace.llm.jobs import (
    VOCABULARY_FILE,
    read_corpus_table,
    load_corpus_tokenizer,
    token_digests,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def expected():
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, expected):
    rng = Random(0)
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> <unk> <s> ▁ Ā",
        "I'll've  it's\n\n  x ",
        "a" * 5000,
    ]
    texts += ["".join(rng.choices("ab 1's\n=-é", k=80)) for _ in range(100)]
    texts += [
        "".join(chr(p) + rng.choice("a.1 ") for p in rng.sample(code_points, 20_000))
    ]
    texts += [generate_prose(1, 300_000), *texts[:8]]
    tokenizer = load_corpus_tokenizer()
    encoded_df = with_colliding_columns(make_documents_df(spark, texts)).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = collect_by_doc_id(encoded_df, F.struct("ids", tokenizer.decode("ids")))
    assert actual == [(expected(text), (text or "").encode()) for text in texts]


def test_merges_by_rank_then_leftmost_and_preserves_whole_tokens(spark):
    tokenizer = ByteTokenizer(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    actual = collect_by_doc_id(
        make_documents_df(spark, ["abc", "aaa", "xyz", "xyzx"]),
        tokenizer.encode("text"),
    )
    assert actual == [[97, 256], [258, 97], [259], [120, 121, 122, 120]]


def test_handles_invalid_ids_malformed_utf8_and_empty_input(spark):
    tokenizer = ByteTokenizer(BYTE_RANKS)
    rows = list(enumerate([None, [], [97, 255], [97, 256], [-1], [None]]))
    df = spark.createDataFrame(rows, "doc_id int, ids array<int>").coalesce(1)
    assert collect_by_doc_id(df, tokenizer.decode("ids")) == [
        b"",
        b"",
        b"a\xff",
        None,
        None,
        None,
    ]
    malformed_utf8 = F.unhex(F.lit("61FF")).cast("string")
    assert collect_by_doc_id(
        make_documents_df(spark, [""]), tokenizer.encode(malformed_utf8)
    ) == [[*"a\ufffd".encode()]]
    assert (
        collect_by_doc_id(make_documents_df(spark, []), tokenizer.encode("text")) == []
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError, match="must"):
        ByteTokenizer(ranks)


def test_sample_digests_match_tiktoken(spark, samples, expected):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = np.array(expected(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    data_dir = str(samples / "sf0.01")
    documents = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert set(token_digests(spark, data_dir).collect()) == {
        compute_digests(*row) for row in documents
    }
