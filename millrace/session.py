"""Spark session setup and concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A full load has more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "millrace", options: dict | None = None
) -> SparkSession:
    """Get or create a session with AQE enabled; master and sizing come from the environment."""
    settings = SESSION_OPTIONS | (options or {})
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], Any]]) -> list:
    """Run independent actions concurrently and return their results in input order.

    Tasks inherit the caller's job group. If one fails, the error is raised after the tasks
    already running have finished.
    """
    tasks = list(tasks)
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
        return list(pool.map(lambda task: task(), wrapped_tasks))
