"""Shared fixtures for Spark sessions and input data."""

import os
from pathlib import Path

import pytest

from millrace import settings
from millrace.session import build_session
from millrace.storage.warehouse import Warehouse
from tests.feeds import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")

LOCAL_SESSION_OPTIONS = {
    # Retry a failed task once to mimic cluster behaviour.
    "spark.master": "local[*, 2]",
    "spark.driver.memory": "4g",
    # Tests run many code paths only once, so full JIT optimisation does not pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}

# Force the query plans meant for billions of rows on a few hundred: hot keys are sliced, tables
# are pruned before merges, and automatic broadcast joins are disabled. The time zone has DST
# transitions, which must not affect TIMESTAMP_NTZ values.
LARGE_SCALE_PLAN_OPTIONS = {
    settings.SLICE_ROWS: "4",
    settings.PRUNE_ABOVE_ROWS: "0",
    settings.BROADCAST_KEYS: "20",
    settings.PROBED_VERSIONS: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint_options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))
    }
    session = build_session(
        "millrace-tests", LOCAL_SESSION_OPTIONS | checkpoint_options
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a separate session configured to use the large-scale query plans."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_PLAN_OPTIONS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder with the sample feeds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a landing folder of edge-case data: nulls, ties, duplicates and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
