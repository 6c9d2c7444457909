"""Tests for the corpus pipeline stages, each run on the previous stage's output."""

import pyarrow as pa
import pytest

import corpus_pipeline
from millrace.llm.jobs import read_corpus_table, load_corpus_tokenizer
from millrace.storage.scratch import Scratch
from tests.compare import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    junk,
    generate_prose,
    with_colliding_columns,
    write_corpus,
)

BENCHMARK_ITEM = generate_prose(900, 20)
CLEAN_DOCS = [
    (n, generate_prose(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
]
JUNK_DOCS = [(100 + n, junk(n), "aa") for n in range(30)]
CLEAN_DOCS += [
    (200, generate_prose(200), None),
    (201, generate_prose(201, 40_000), "aa"),
    (None, generate_prose(202), "aa"),
]
FOREIGN_LANGUAGE_DOC = (
    300,
    generate_prose(300).translate(str.maketrans("kalomitenrusp", "καλομιτενρυσπ")),
    None,
)
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (400, CLEAN_DOCS[1][1], "bb"),
    (401, f"{CLEAN_DOCS[3][1]} ka", "aa"),
]
CONTAMINATED_DOC = (500, f"{generate_prose(500)} {BENCHMARK_ITEM}", "aa")
ROWS = [
    *CLEAN_DOCS,
    *JUNK_DOCS,
    FOREIGN_LANGUAGE_DOC,
    *DUPLICATE_DOCS,
    CONTAMINATED_DOC,
    (600, None, "aa"),
    (601, "", None),
]


@pytest.fixture
def folder(tmp_path) -> str:
    quality_labels = [
        *((row[0], 1) for row in CLEAN_DOCS[:60]),
        *((row[0], 0) for row in JUNK_DOCS[:20]),
    ]
    quality_labels += [(600, 1), (601, 1), (None, 0), (200, None)]
    return write_corpus(
        tmp_path,
        documents=dict(zip(["doc_id", "text", "lang"], zip(*ROWS))),
        labels=dict(zip(["doc_id", "quality"], zip(*quality_labels))),
        benchmark={"item_id": [1], "text": [BENCHMARK_ITEM]},
    )


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df, dropped_ids = (
        with_colliding_columns(read_corpus_table(spark, folder, "documents")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        output_df = Scratch(spark).pin(stage(spark, docs_df, folder)).rows
        assert name == "tokens" or output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = {
            row[0]
            for row in collect_rows(docs_df, "doc_id")
            - collect_rows(output_df, "doc_id")
        }
        docs_df = output_df
    assert dropped_ids == {
        "quality": {row[0] for row in JUNK_DOCS},
        "language": {300, 600, 601},
        "near_duplicates": {0, 400, 401},
        "decontamination": {500},
        "tokens": set(),
    }
    decoded = load_corpus_tokenizer().decode("token_ids").cast("string")
    assert docs_df.filter(decoded == docs_df["text"]).count() == len(CLEAN_DOCS)


def test_empty_corpus_returns_no_rows(spark, folder, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, folder, name).limit(0).write.parquet(
            str(empty_dir / f"{name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(empty_dir))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["token_ids", "n_tokens"]


def test_filters_without_training_data_keep_all_texts_with_words(spark, folder):
    docs_df = read_corpus_table(spark, folder, "documents").filter("lang IS NULL")
    assert corpus_pipeline.keep_good_quality(spark, docs_df, folder).count() == 3
    assert corpus_pipeline.keep_known_languages(spark, docs_df, folder).count() == 2


def test_arrow_batch_size_is_bounded(spark, folder):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    docs_df = session.range(400, numPartitions=1).selectExpr(
        "repeat('ka ', 10000) AS text"
    )
    encoded_df = corpus_pipeline.encode_tokens(session, docs_df, folder)
    batch_sizes = [
        row.bytes
        for row in encoded_df.select("text")
        .mapInArrow(get_batch_sizes, "bytes long")
        .collect()
    ]
    assert sum(batch_sizes) >= 12_000_000 and max(batch_sizes) < 3 << 20
