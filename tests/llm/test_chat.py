"""Tests for chat perspective rotation. All speakers and turns are synthetic."""

from collections import defaultdict

from millrace.llm.chat import rotate_perspectives
from millrace.llm.jobs import chat_perspectives, read_corpus_table
from tests.llm.corpus import generate_prose, with_colliding_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_loss_span_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_each_of_three_speakers_becomes_the_assistant(spark):
    messages = [
        ("system", "Be brief."),
        ("ann", "Hi 😀"),
        ("bo b", "Yo"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURN_SCHEMA
    )
    perspectives = {
        row.participant: row for row in rotate_perspectives(turns_df).collect()
    }
    assert perspectives["bo b"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\nHm<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    assert "user name=bo_b\nYo" in perspectives["ann"].text
    assert {
        name: (get_loss_span_texts(row), row.loss_chars)
        for name, row in perspectives.items()
    } == {
        "ann": (["Hi 😀<|im_end|>", "Bye<|im_end|>"], 27),
        "bo b": (["Yo<|im_end|>"], 12),
        "cy": (["Hm<|im_end|>"], 12),
    }


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 5, "b", "<|im_end|>"),
        (None, 5, "a", None),
    ] * 2
    rows += [(None, -1, None, "first"), (2, 0, "system", "nobody speaks")]
    perspectives = rotate_perspectives(
        with_colliding_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    ).collect()
    assert sorted(row.participant for row in perspectives) == ["a", "b", "unknown"]
    assert {(row.conv_id, row.n_messages) for row in perspectives} == {(None, 4)}
    assert next(row.text for row in perspectives if row.participant == "a") == (
        "<|im_start|>user name=unknown\nfirst<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
        "<|im_start|>user name=b\n< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nlast<|im_end|>\n"
    )


def test_splits_long_conversation_without_losing_messages(strained):
    texts = [generate_prose(n, 5000 if n == 70 else 3) for n in range(200)]
    rows = [(1, n, "ab"[n % 2], text) for n, text in enumerate(texts)]
    perspectives_df = rotate_perspectives(
        strained.createDataFrame(rows, TURN_SCHEMA), part_chars=1000
    )
    parts = perspectives_df.filter("participant = 'a'").orderBy("part").collect()
    assert len(parts) > 10 and sum(part.n_messages for part in parts) == 200
    loss_texts = [text for part in parts for text in get_loss_span_texts(part)]
    assert loss_texts == [f"{text}<|im_end|>" for text in texts[::2]]


def test_empty_input_returns_no_rows(spark):
    assert rotate_perspectives(spark.createDataFrame([], TURN_SCHEMA)).isEmpty()


def test_sample_loss_spans_cover_each_speakers_own_messages(spark, samples):
    data_dir = str(samples / "sf0.01")
    expected = defaultdict(list)
    for turn in sorted(read_corpus_table(spark, data_dir, "conversations").collect()):
        if turn.role != "system":
            expected[turn.conv_id, turn.role].append(f"{turn.text}<|im_end|>")
    perspectives = chat_perspectives(spark, data_dir).collect()
    assert {
        (row.conv_id, row.participant): get_loss_span_texts(row) for row in perspectives
    } == expected
