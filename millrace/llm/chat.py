"""Render conversations as ChatML training examples from each participant's perspective."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.narrowing import KeySet
from millrace.operators.ordered import SumBefore, order_with_skew_slices
from millrace.storage.scratch import Scratch

# ChatML message delimiters.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"

PART_CHARS = 1 << 18
# Per-message overhead added to the text length, which also bounds the message count per part.
MESSAGE_OVERHEAD_CHARS = 64

_MESSAGE_ORDER = ["unnumbered", "turn", "speaker"]


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", part_chars: int = PART_CHARS
) -> DataFrame:
    """Render each conversation with each participant as the assistant and the rest as named users.

    ``turns_df`` needs ``conv_id``, ``turn``, ``text`` and the speaker column; others are ignored.
    The 'system' speaker keeps its role and is not a participant, so a system-only conversation
    produces no rows. Neither does an empty input.

    Returns ``conv_id``, ``participant``, ``part``, ``n_messages``, the ChatML ``text``, and its
    loss mask as ``loss_spans`` with total length ``loss_chars``. Each span is a ``[start, end)``
    range of zero-based code points covering one assistant message and its end delimiter.

    Identical rows are deduplicated. Ties on ``turn`` are broken by speaker and then by the SHA-256
    of the text, and null turns sort last. A null speaker becomes 'unknown', null text becomes an
    empty string, and null ids are grouped into one conversation. Delimiters inside a text are
    escaped with a space to prevent message injection.

    Args:
        part_chars: longer conversations are split across rows so no task holds one in full. Splits
            fall on message boundaries, and the parts in order make up the full conversation.
    """
    scratch = Scratch(turns_df.sparkSession)
    messages_df = turns_df.select(
        F.struct("conv_id").alias("conversation"),
        F.isnull("turn").alias("unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce(speaker_col, F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    lengths_df = messages_df.groupBy("conversation").agg(
        F.sum(_message_size()).alias("chars")
    )
    oversized_keys = KeySet.of(
        lengths_df.filter(F.col("chars") > part_chars), ["conversation"], scratch
    )
    parts_df = _whole(oversized_keys.omit(messages_df))
    if oversized_keys.size:
        parts_df = parts_df.unionByName(
            _split_conversations(oversized_keys.keep(messages_df), part_chars, scratch)
        )
    sorted_messages = F.sort_array(F.transform("messages", _message_sort_key))
    perspectives_df = parts_df.select(
        "conversation.conv_id",
        "participant",
        "part",
        F.transform(sorted_messages, _seen).alias("seen"),
    )
    rendered_df = perspectives_df.select(
        "conv_id",
        "participant",
        "part",
        F.size("seen").alias("n_messages"),
        F.array_join(F.transform("seen", _render_message), "").alias("text"),
        _compute_loss_spans("seen").alias("loss_spans"),
    )
    loss_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return rendered_df.withColumn("loss_chars", loss_chars)


def _message_size() -> Column:
    return F.length("text") + MESSAGE_OVERHEAD_CHARS


def _collect_messages() -> Column:
    return F.collect_set(F.struct(*_MESSAGE_ORDER, "text")).alias("messages")


def _whole(messages_df: DataFrame) -> DataFrame:
    """Group single-part conversations in one shuffle, deriving participants from the messages."""
    speakers = F.array_except("messages.speaker", F.lit([SYSTEM_SPEAKER]))
    conversations_df = messages_df.groupBy("conversation").agg(_collect_messages())
    return conversations_df.withColumns(
        {"part": F.expr("0L"), "participant": F.explode(speakers)}
    )


def _split_conversations(
    messages_df: DataFrame, part_chars: int, scratch: Scratch
) -> DataFrame:
    """Split long conversations by cumulative size, computed across tasks for skewed keys."""
    deduped = scratch.pin(
        messages_df.distinct().withColumn("digest", F.sha2("text", 256))
    )
    order_cols = [*_MESSAGE_ORDER, "digest"]
    conversations = order_with_skew_slices(
        deduped.rows, ["conversation"], order_cols, scratch, size=deduped.size
    )
    offsets_df = conversations.scan(before=SumBefore(_message_size())).rows
    by_part = offsets_df.groupBy(
        "conversation", F.expr(f"before DIV {part_chars:d} AS part")
    )
    non_system_df = deduped.rows.filter(F.col("speaker") != SYSTEM_SPEAKER)
    participants_df = non_system_df.selectExpr(
        "conversation", "speaker AS participant"
    ).distinct()
    return lookup_join(
        by_part.agg(_collect_messages()), participants_df, ["conversation"], "inner"
    )


def _message_sort_key(message: Column) -> Column:
    sort_fields = (message[name].alias(name) for name in _MESSAGE_ORDER)
    return F.struct(
        *sort_fields, F.sha2(message["text"], 256), message["text"].alias("text")
    )


def _seen(message: Column) -> Column:
    """Build a message's ChatML header and body from the perspective of the row's participant."""
    is_own = message["speaker"] == F.col("participant")
    speaker_name = F.regexp_replace(message["speaker"], r"[^\p{L}\p{N}_.-]", "_")
    role = (
        F.when(is_own, "assistant")
        .when(message["speaker"] == SYSTEM_SPEAKER, "system")
        .otherwise(F.concat(F.lit("user name="), speaker_name))
    )
    escaped_text = F.regexp_replace(message["text"], r"<(?=\|im_(start|end)\|>)", "< ")
    return F.struct(
        is_own.alias("is_own"),
        F.concat(F.lit(MESSAGE_START), role, F.lit("\n")).alias("header"),
        F.concat(escaped_text, F.lit(MESSAGE_END)).alias("body"),
    )


def _render_message(message: Column) -> Column:
    return F.concat(message["header"], message["body"], F.lit("\n"))


def _compute_loss_spans(messages_col: str) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(message["header"])
        end = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["is_own"], appended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("offset"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans"))
    return F.aggregate(
        messages_col, initial_state, accumulate_spans, lambda acc: acc["spans"]
    )
