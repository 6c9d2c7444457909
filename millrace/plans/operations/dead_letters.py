"""Process dead letters: track retry counts and replay payloads into the staging tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import Feed, get_erp_feeds
from millrace.functions.conditions import is_true, passes_all_checks, all_not_null
from millrace.functions.dates import timestamp_ntz_lit
from millrace.functions.text import concat_key
from millrace.model import DECIMAL, TEXT, TIMESTAMP
from millrace.operators.frames import union_all
from millrace.operators.latest import deduplicate_changes
from millrace.plans.bronze.staging import (
    filter_unstaged,
    stage_table,
    with_load_metadata,
)
from millrace.session import run_concurrently
from millrace.settings import MAX_RETRIES
from millrace.sources.payloads import from_payload, parse_json_fields
from millrace.sources.replay import JobCall
from millrace.storage.scratch import Scratch
from millrace.storage.warehouse import Load, Warehouse

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TIMESTAMP_PREFIX_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)


def increment_retry_counts(
    warehouse: Warehouse, load: Load, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Increment retry counts on unresolved dead letters and close those that reach the limit.

    Only changed rows are written. Returns the updated state of all dead letters, with
    ``retried`` and ``abandoned`` flags. The update is idempotent per load.
    """
    table = warehouse.dead_letters.table()
    now = timestamp_ntz_lit(load.at)
    retry_load_id = f"{load.id}/retry"
    is_pending = (
        F.lit(False) if table.has_load(retry_load_id) else F.isnull("resolved_at")
    )
    retry_count = F.col("retry_count")
    should_retry = (
        is_pending & (retry_count < max_retries) & F.isnotnull("error_message")
    )
    new_retry_count = retry_count + should_retry.cast("int")
    should_abandon = is_pending & (new_retry_count >= max_retries)
    updated_df = table.read().withColumns(
        {
            "retry_count": new_retry_count,
            "last_retry_at": F.when(should_retry, now).otherwise(
                F.col("last_retry_at")
            ),
            "resolved_at": F.when(should_abandon, now).otherwise(F.col("resolved_at")),
            "retried": should_retry,
            "abandoned": should_abandon,
        }
    )
    with warehouse.step("retry_dead_letters", load) as run:
        changed_df = updated_df.filter("retried OR abandoned").drop(
            "retried", "abandoned"
        )
        table.publish(table.upserting(changed_df), retry_load_id)
        run.rows = updated_df.filter("retried").count()
    return updated_df


def retry_dead_letters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Run one retry pass over the dead letters from the landing zone.

    Dead letters that exhaust their retries are closed as abandoned, so the unresolved ones
    remain actionable.
    """
    call = JobCall.open(spark, data_dir, warehouse_dir, load)
    for load, source in call.loads():
        call.warehouse.dead_letters.adopt(source.table("dead_letter"))
        dead_letters_df = increment_retry_counts(call.warehouse, load)
    return dead_letters_df.select(
        "dead_letter_id",
        "source_system",
        "source_table",
        "retry_count",
        "last_retry_at",
        "resolved_at",
        "retried",
        "abandoned",
    )


def _cast_payload_field(name: str, data_type: str) -> Column:
    """Cast a payload field to its column type, returning null if it cannot be parsed."""
    text = F.col(f"texts.{name}")
    if data_type.startswith("decimal"):
        # Prefer the exact decimal parse: a JSON number read as a string goes through a double.
        return F.when(
            text.rlike(_NUMBER_PATTERN),
            F.coalesce(f"numbers.{name}", text.try_cast(data_type)),
        )
    if data_type == TIMESTAMP:
        # Only dead letters written by this warehouse have fractional seconds.
        is_internal_timestamp = F.isnotnull("letter.step") & text.rlike(
            _TIMESTAMP_PREFIX_PATTERN + r"\.[0-9]{6}\z"
        )
        return F.when(
            text.rlike(_TIMESTAMP_PREFIX_PATTERN + r"\z") | is_internal_timestamp,
            text.try_cast(data_type),
        )
    return text if data_type == TEXT else text.try_cast(data_type)


def _parse_dead_letters(dead_letters_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's dead letters into a ``letter`` struct, an ``outcome`` and the feed's columns.

    A missing change id defaults to a negative one derived from the dead letter id, so it cannot
    collide with a real id. Rows this warehouse rejected stay invalid until they pass the checks.
    """
    decimal_fields = [
        f"{name} {data_type}"
        for name, data_type in feed.types.items()
        if data_type.startswith("decimal")
    ]
    parsed_df = dead_letters_df.select(
        F.struct("*").alias("letter"),
        parse_json_fields("payload", feed.types).alias("texts"),
        from_payload("payload", ", ".join(decimal_fields) or "change_id bigint").alias(
            "numbers"
        ),
    )
    columns = {
        name: _cast_payload_field(name, data_type)
        for name, data_type in feed.types.items()
    }
    defaults = {
        "change_id": F.bitwise_not("letter.dead_letter_id"),
        "is_deleted": F.lit(False),
        "extracted_at": F.col("letter.created_at"),
    }
    columns |= {
        name: F.coalesce(columns[name], value) for name, value in defaults.items()
    }
    has_required_fields = all_not_null([*feed.record_key, feed.watermark_column])
    outcome = (
        F.when(F.isnull("texts"), "malformed")
        .when(
            has_required_fields
            & (F.isnull("letter.step") | passes_all_checks(feed.checks)),
            "replayed",
        )
        .otherwise("invalid")
    )
    return (
        parsed_df.withColumns(columns)
        .withColumn("outcome", outcome)
        .drop("texts", "numbers")
    )


def replay_dead_letters(
    warehouse: Warehouse, load: Load, feeds: Sequence[Feed] | None = None
) -> DataFrame:
    """Stage valid payloads and mark their dead letters resolved, leaving the rest unresolved.

    Returns the outcome of each previously unresolved dead letter. Watermarks do not advance. If
    the job fails between staging and resolving, a rerun detects the staged rows by change id.
    """
    feeds, scratch = feeds or get_erp_feeds(), Scratch(warehouse.spark)
    table = warehouse.dead_letters.table()
    unresolved_df = table.read().filter("resolved_at IS NULL")
    feed_name = concat_key(["source_system", "source_table"])
    has_payload = F.isnotnull("payload")
    is_replayed = F.col("outcome") == "replayed"

    def replay_feed(feed: Feed) -> DataFrame:
        feed_df = unresolved_df.filter(has_payload & (feed_name == feed.name))
        parsed_df = scratch.pin(_parse_dead_letters(feed_df, feed)).rows
        staging_table = stage_table(warehouse, feed)
        unstaged_df = filter_unstaged(
            deduplicate_changes(parsed_df.filter(is_replayed)), staging_table, scratch
        )
        staging_table.publish(
            staging_table.appending(with_load_metadata(unstaged_df, feed, load))
        )
        amount = F.col(feed.amount_column) if feed.amount_column else F.lit(None)
        return parsed_df.select(
            "letter",
            "outcome",
            F.when(is_replayed, concat_key(feed.record_key)).alias("record_key"),
            F.when(is_replayed, F.col(feed.watermark_column)).alias("change_time"),
            F.when(is_replayed, amount.cast(DECIMAL)).alias("amount"),
        )

    with warehouse.step("dead_letter_replay", load) as run:
        outcomes_df = union_all(
            run_concurrently(
                warehouse.spark, (partial(replay_feed, feed) for feed in feeds)
            )
        )
        resolved_df = outcomes_df.filter(is_replayed).select("letter.*")
        draft = table.upserting(
            resolved_df.withColumn("resolved_at", timestamp_ntz_lit(load.at))
        )
        table.publish(draft)
        run.rows = draft.part.rows

    is_known_feed = is_true(feed_name.isin([feed.name for feed in feeds]))
    skip_reason = (
        F.when(has_payload, "unknown_source").otherwise("no_payload").alias("outcome")
    )
    skipped_df = unresolved_df.filter(~(has_payload & is_known_feed)).select(
        "dead_letter_id", skip_reason
    )
    detail_columns = ["outcome", "record_key", "change_time", "amount"]
    return union_all(
        [outcomes_df.select("letter.dead_letter_id", *detail_columns), skipped_df]
    )


def dead_letter_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load: Load | None = None,
) -> DataFrame:
    """Replay valid dead-letter payloads from the landing zone into staging.

    Each unresolved dead letter's outcome is 'no_payload', 'unknown_source', 'malformed' (not a
    complete JSON object), 'invalid' (no key or no valid change time) or 'replayed'.
    """
    call = JobCall.open(spark, data_dir, warehouse_dir, load)
    for load, source in call.loads():
        call.warehouse.dead_letters.adopt(source.table("dead_letter"))
        outcomes_df = replay_dead_letters(call.warehouse, load)
    return outcomes_df
