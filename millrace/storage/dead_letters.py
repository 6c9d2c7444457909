"""The dead-letter table for rejected rows and job-level failures."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import timestamp_ntz_lit
from millrace.operators.frames import constant_rows, union_all
from millrace.storage.table import ConcurrentLoadError, Draft, Table

# Columns supplied by the caller; ids, timestamps and the retry count are added on write.
CONTENT_COLUMNS = [
    "source_system",
    "source_table",
    "source_id",
    "payload",
    "error_message",
]


class DeadLetters:
    """A dead-letter table that deduplicates by step and content, making reruns idempotent.

    Unlike the other tables, it supports concurrent appends from multiple writers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._publishing = Lock()

    def table(self) -> Table:
        return Table(self._spark, self._path, key=["fingerprint"])

    def read(self) -> DataFrame:
        return self.table().read()

    def file(
        self, step: str, dead_letters: Sequence[DataFrame], created_at: datetime
    ) -> int:
        """Append the dead letters not yet recorded for this step and return the number added."""
        if not dead_letters:
            return 0
        table = self.table()
        fingerprint = F.sha2(F.to_json(F.array(F.lit(step), *CONTENT_COLUMNS)), 256)
        new_rows = union_all(dead_letters).select(CONTENT_COLUMNS).distinct()
        new_rows = new_rows.withColumns(
            {
                "step": F.lit(step),
                "fingerprint": fingerprint,
                "at": timestamp_ntz_lit(created_at),
            }
        )
        if table.state.get(step):
            existing_fingerprints = (
                table.read().filter(F.col("step") == step).select("fingerprint")
            )
            new_rows = new_rows.join(existing_fingerprints, "fingerprint", "left_anti")
        output_rows = new_rows.selectExpr(
            "shiftrightunsigned(xxhash64(fingerprint), 1) AS dead_letter_id",
            *CONTENT_COLUMNS,
            "at AS created_at",
            "0 AS retry_count",
            "CAST(NULL AS timestamp_ntz) AS last_retry_at",
            "CAST(NULL AS timestamp_ntz) AS resolved_at",
            "step",
            "fingerprint",
        )
        draft = table.appending(output_rows)
        if draft.part.rows:
            draft.state[step] = True
        return self._add(draft)

    def file_failure(
        self, step: str, job_id: str, error: Exception, created_at: datetime
    ) -> None:
        """Record a step-level failure as a dead letter with no payload."""
        values = ["warehouse", step, job_id, None, str(error)]
        columns = {
            name: F.lit(value).cast("string")
            for name, value in zip(CONTENT_COLUMNS, values)
        }
        self.file(step, [constant_rows(self._spark, columns)], created_at)

    def adopt(self, dead_letters: DataFrame) -> int:
        """Import external dead letters, preserving their ids and retry history."""
        table = self.table()
        new_rows = dead_letters.selectExpr(
            "*",
            "CAST(NULL AS string) AS step",
            "CAST(dead_letter_id AS string) AS fingerprint",
        )
        if table.exists:
            new_rows = new_rows.join(table.read(), "fingerprint", "left_anti").select(
                new_rows.columns
            )
        return self._add(table.appending(new_rows))

    def _add(self, draft: Draft) -> int:
        """Commit an append, retrying on write conflicts since appends are independent."""
        while True:
            with self._publishing, suppress(ConcurrentLoadError):
                table = self.table()
                if draft.part.rows or not table.exists:
                    table.merge_small_parts()
                    table.publish(draft)
                return draft.part.rows
