"""Mapping of source system status codes to workflow states."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.config.workflows import Lifecycle
from millrace.functions.text import decode_code


def parse_workflow_state(lifecycle: Lifecycle) -> Column:
    """Map a row's status to a workflow state using its source system's codes; null if unmapped."""
    status_col = lifecycle.status_column
    state = decode_code(status_col, {name: name for name in lifecycle.transitions})
    for system, codes in lifecycle.notations.items():
        state = F.when(
            F.col("source_system") == system, decode_code(status_col, codes)
        ).otherwise(state)
    return state


def matches_status_exactly(lifecycle: Lifecycle, state: str) -> Column:
    """Return true if a row's status exactly matches its source system's code for the state."""
    status_col = F.col(lifecycle.status_column)
    is_match = status_col == state
    for system, codes in lifecycle.notations.items():
        matches_code = status_col.isin(
            [code for code, mapped_state in codes.items() if mapped_state == state]
        )
        is_match = F.when(F.col("source_system") == system, matches_code).otherwise(
            is_match
        )
    return is_match
