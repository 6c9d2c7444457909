"""Tests for the positional index and benchmark contamination detection."""

from random import Random

from millrace.llm.decontamination import measure_contamination, remove_contaminated
from millrace.llm.jobs import benchmark_overlap
from millrace.llm.postings import PositionalIndex, build_postings
from millrace.storage.scratch import Scratch
from tests.compare import assert_matches_reference_sql, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
    write_corpus,
)


def test_sample_overlap_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.001")
    result_df = benchmark_overlap(spark, data_dir)
    assert_matches_reference_sql(benchmark_overlap, result_df, data_dir)
    assert not result_df.filter("contaminated").isEmpty()


def test_edge_case_overlap_matches_reference_sql_without_broadcast_joins(
    strained, tmp_path
):
    rng, item = Random(0), generate_prose(1, 14)
    small_vocab_texts = [
        " ".join(rng.choices("xy", k=rng.randint(1, 40))) for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        item.upper().replace(" ", "_,\n"),
        " ".join(item.split()[:9]),
    ]
    texts += [f"{generate_prose(2, 3000)} {item} {item}", "é é WORD", "x " * 30]
    items = [
        item,
        item,
        None,
        "...",
        "Word",
        "7 8",
        "É é",
        "x " * 12,
        *small_vocab_texts[:9],
    ]
    data_dir = write_corpus(
        tmp_path,
        documents={"doc_id": list(range(len(texts))), "text": texts},
        benchmark={"item_id": [9, 10, *range(len(items) - 3), None], "text": items},
    )
    assert_matches_reference_sql(
        benchmark_overlap, benchmark_overlap(strained, data_dir), data_dir
    )


def test_stored_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = ["the old rare mill", "the old big rare mill", "old the rare mill"]
    texts += ["the old a b rare mill", "the old mill"]
    build_postings(make_documents_df(spark, texts)).write.parquet(
        str(tmp_path / "index")
    )
    index = PositionalIndex(spark.read.parquet(str(tmp_path / "index")))
    queries = [(1, "the old rare mill".split()), (2, ["big"]), (3, ["old", "absent"])]
    phrases_df = spark.createDataFrame(queries, "phrase int, terms array<string>")
    matches_df = index.search(phrases_df, Scratch(spark), slop=1).join(
        index.documents(), "document"
    )
    assert sorted(
        collect_rows(matches_df, "phrase", "doc_id", "start", "distance").elements()
    ) == [
        (1, 0, 0, 0),
        (1, 1, 1, 1),
        (1, 2, 0, 1),
        (2, 1, 2, 0),
    ]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    leaked_text = generate_prose(1, 12)
    clean_text = generate_prose(2)
    texts = [
        f"{generate_prose(3, 100_000)} {leaked_text}",
        clean_text,
        leaked_text,
        clean_text,
        clean_text,
        None,
    ]
    docs_df = with_colliding_columns(
        make_documents_df(spark, texts, [1, 1, None, None, None, 2])
    )
    benchmark_df = with_colliding_columns(
        make_documents_df(spark, [leaked_text]).withColumnRenamed("doc_id", "item_id")
    )
    clean_df = remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_rows(clean_df, "doc_id", "text") == {
        (1, clean_text): 1,
        (None, clean_text): 2,
        (2, None): 1,
    }


def test_empty_benchmark_produces_no_matches(spark):
    benchmark_df = make_documents_df(spark, []).withColumnRenamed("doc_id", "item_id")
    [row] = measure_contamination(
        make_documents_df(spark, ["two words"]), benchmark_df
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (2, 0, [])
