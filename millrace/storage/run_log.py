"""The run log: a start record and an end record for every job, layer and step."""

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.storage.files import Folder

SCHEMA = """
    log_id bigint, job_name string, job_id string, start_time timestamp_ntz,
    end_time timestamp_ntz, status string, rows_processed bigint, error_message string,
    created_at timestamp_ntz, load_id string
"""


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    """One execution of a job. The job sets ``rows`` before it ends."""

    job_name: str
    load_id: str
    job_id: str = field(default_factory=lambda: str(uuid4()))
    start_time: datetime = field(default_factory=utc_now)
    rows: int = 0


class RunLog:
    """Stores run records as JSON files, partitioned by the run's start date.

    Records are written without a Spark job, so logging still works on a failing cluster.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    @contextmanager
    def run(self, job_name: str, load_id: str) -> Iterator[Run]:
        run = Run(job_name, load_id)
        self._record(run, "Running")
        try:
            yield run
        except BaseException as error:
            self._record(
                run,
                "Failed" if isinstance(error, Exception) else "Cancelled",
                str(error),
            )
            raise
        self._record(run, "Success")

    def read(self, start_date: date = date.min) -> DataFrame:
        """Return the records of runs that started on or after ``start_date``."""
        days = [day for day in self._folder.names() if day >= start_date.isoformat()]
        return self._spark.read.schema(SCHEMA).json(
            [f"{self._folder.path}/{day}" for day in days]
        )

    def _record(self, run: Run, status: str, error_message: str | None = None) -> None:
        now = utc_now().isoformat()
        record = {
            "log_id": time.time_ns(),
            "job_name": run.job_name,
            "job_id": run.job_id,
            "start_time": run.start_time.isoformat(),
            "end_time": None if status == "Running" else now,
            "status": status,
            "rows_processed": run.rows,
            "error_message": error_message,
            "created_at": now,
            "load_id": run.load_id,
        }
        relative_path = f"{run.start_time.date()}/{run.job_id}-{status}.json"
        self._folder.create(relative_path, json.dumps(record))
