"""Intermediate results materialized in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and
gives the planner accurate size statistics.
"""

import tempfile
from threading import Lock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.config import ConfigError
from millrace.storage.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may lack it."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise ConfigError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        checkpoint_dir = context.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def write_measured(
    rows: DataFrame,
    path: str,
    metrics: dict[str, Column],
    partition_by: str | None = None,
    **options: str,
) -> dict[str, Any]:
    """Write rows to a new Parquet directory and return metrics observed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    observed_df.write.options(**options).parquet(path, partitionBy=partition_by)
    return observation.get


class MaterializedFrame(NamedTuple):
    """A DataFrame that can be reread without recomputation, with its row count and metrics."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any]


class Scratch:
    """Stores materialized results until its ``with`` block exits or the application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: TemporaryFolder | None = None
        self._making = Lock()

    def pin(self, rows: DataFrame, **metrics: Column) -> MaterializedFrame:
        with self._making:
            self._folder = self._folder or TemporaryFolder(
                self._spark, get_checkpoint_dir(self._spark)
            )
        path = f"{self._folder.path}/{uuid4().hex}"
        metric_values = write_measured(rows, path, {"size": F.count("*"), **metrics})
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        return MaterializedFrame(materialized_df, metric_values["size"], metric_values)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._folder is not None:
            self._folder.discard()
