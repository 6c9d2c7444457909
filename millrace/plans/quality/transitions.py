"""Validate document histories against the state transitions their workflows allow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import get_entity_feeds
from millrace.config.workflows import Lifecycle, lifecycles
from millrace.functions.conditions import all_not_null
from millrace.functions.statuses import parse_workflow_state
from millrace.model import ENTITIES
from millrace.operators.frames import union_all
from millrace.operators.ordered import LastBefore, order_with_skew_slices
from millrace.sources.landing import Landing
from millrace.sources.records import RecordSource
from millrace.storage.scratch import Scratch


def _get_state_changes(source: RecordSource, lifecycle: Lifecycle) -> DataFrame:
    entity = ENTITIES[lifecycle.entity]
    has_lines = "line_number" in entity.key
    is_eligible = ~F.col("is_deleted") & all_not_null([*entity.key, "last_modified"])
    changes_df = source.changes(entity).filter(is_eligible)
    return changes_df.select(
        "feed",
        "change_id",
        "source_system",
        F.col("last_modified").alias("change_time"),
        F.col(lifecycle.number_column).alias("document_number"),
        F.lit(has_lines).alias("has_lines"),
        (F.col("line_number") if has_lines else F.lit(0)).alias("line"),
        F.coalesce(parse_workflow_state(lifecycle), F.lit("Other")).alias("to_state"),
    )


def find_invalid_transitions(source: RecordSource) -> DataFrame:
    """Return the changes whose transition from the record's previous state is not allowed.

    An unrecognized status maps to 'Other'. A record may start in any state.
    """
    all_lifecycles = lifecycles().values()
    allowed_transitions = [
        f"{feed.name}>{state}>{next_state}"
        for lifecycle in all_lifecycles
        for feed in get_entity_feeds(lifecycle.entity)
        for state, next_states in lifecycle.transitions.items()
        for next_state in next_states
    ]
    states_df = union_all(
        _get_state_changes(source, lifecycle) for lifecycle in all_lifecycles
    )
    ordered_histories = order_with_skew_slices(
        states_df,
        keys=["document_number", "line", "source_system", "feed"],
        order=["change_time", "change_id"],
        scratch=Scratch(states_df.sparkSession),
        tiebreak="change_id",
    )
    transitions_df = ordered_histories.scan(
        from_state=LastBefore("to_state")
    ).rows.filter("from_state <> to_state")
    return transitions_df.filter(
        ~F.concat_ws(">", "feed", "from_state", "to_state").isin(allowed_transitions)
    ).select(
        "feed",
        "change_id",
        "change_time",
        "source_system",
        "document_number",
        F.when(F.col("has_lines"), F.col("line")).alias("line_number"),
        "from_state",
        "to_state",
    )


def status_transition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit order and purchase histories for status transitions the workflow does not allow."""
    return find_invalid_transitions(Landing(spark, data_dir))
