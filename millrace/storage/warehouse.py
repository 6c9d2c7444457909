"""A warehouse: a root directory containing tables, a run log and dead letters."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.session import run_concurrently
from millrace.storage.dead_letters import DeadLetters
from millrace.storage.files import Folder, TemporaryFolder
from millrace.storage.run_log import Run, RunLog, utc_now
from millrace.storage.scratch import Scratch, get_checkpoint_dir
from millrace.storage.table import Draft, Table

logger = logging.getLogger(__name__)

# The last processed commit of each input table, keyed by table name.
TableVersions = dict[str, int]

_DEAD_LETTERED_NOTE = "The failure was filed as a dead letter."


@dataclass(frozen=True)
class Load:
    """The ID and business time of one run. Reuse the ID to restart a failed run."""

    id: str = field(default_factory=lambda: str(uuid4()))
    at: datetime = field(default_factory=utc_now)


class Warehouse:
    """Manages the tables, run log and dead letters under ``root``.

    Without a ``root``, a temporary warehouse is created in the shared checkpoint directory and
    lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root or TemporaryFolder(spark, get_checkpoint_dir(spark)).path
        ).rstrip("/")
        self.run_log = RunLog(spark, f"{self.root}/run_log")
        self.dead_letters = DeadLetters(spark, f"{self.root}/dead_letter")

    def table(self, name: str, key: Sequence[str] = (), **layout: str | None) -> Table:
        """Open a table at its latest commit. Only the name is required for reading."""
        return Table(self.spark, f"{self.root}/{name}", key, **layout)

    def tables(self) -> list[Table]:
        """Return all tables that have at least one commit."""
        candidates = map(self.table, Folder(self.spark, self.root).names())
        return [table for table in candidates if table.exists]

    @contextmanager
    def step(self, name: str, load: Load) -> Iterator[Run]:
        """Log a unit of work. On failure, also write a dead letter and re-raise the error.

        Steps can be nested. Each logs the failure, but only the innermost writes the dead letter.
        """
        with self.run_log.run(name, load.id) as run:
            try:
                yield run
            except Exception as error:
                if _DEAD_LETTERED_NOTE not in getattr(error, "__notes__", ()):
                    self._file_failure(run, error, load)
                raise

    def load_table(
        self,
        table: Table,
        load: Load,
        prepare_draft: Callable[[TableVersions, Scratch], Draft],
        input_versions: TableVersions | None = None,
        rejects: Callable[[TableVersions], list[DataFrame]] | None = None,
    ) -> int:
        """Stage and commit a table load as a logged step, and return the number of rows written.

        ``prepare_draft`` receives the last processed input versions. It is skipped if this load
        is already committed or the table is up to date with ``input_versions``. Dead letters
        from ``rejects`` are written concurrently with the draft, before the commit.
        """
        with self.step(table.name, load) as run, Scratch(self.spark) as scratch:
            last_versions = table.state.get("inputs", {})
            if table.has_load(load.id) or (
                input_versions and input_versions.items() <= last_versions.items()
            ):
                return 0
            table.merge_small_parts()
            tasks = [lambda: prepare_draft(last_versions, scratch)]
            if rejects:
                tasks.append(
                    lambda: self.dead_letters.file(
                        table.name, rejects(last_versions), load.at
                    )
                )
            draft, *rejected_counts = run_concurrently(self.spark, tasks)
            draft.state |= {
                "inputs": last_versions | (input_versions or {}),
                "load_id": load.id,
                "loaded_at": load.at.isoformat(),
                "rows_written": draft.part.rows,
                "rows_rejected": sum(rejected_counts)
                + draft.metrics.get("rejected", 0),
            }
            self.publish(table, draft, load)
            run.rows = draft.part.rows
            return run.rows

    def publish(self, table: Table, draft: Draft, load: Load) -> None:
        """Commit the draft at the end of a step, making its rows and state visible to readers."""
        table.publish(draft, load.id)
        logger.info("load %s wrote %d rows to %s", load.id, draft.part.rows, table.name)

    def store(self, name: str, df: DataFrame, load: Load | None = None) -> DataFrame:
        """Overwrite a derived table as a logged step and return its contents."""
        table = self.table(name)
        self.load_table(table, load or Load(), lambda *_: table.replacing(df))
        return table.read()

    def _file_failure(self, run: Run, error: Exception, load: Load) -> None:
        """Write a dead letter for a failed step.

        The write may fail for the same reason as the step, so its errors are only logged to
        avoid masking the original exception.
        """
        try:
            self.dead_letters.file_failure(run.job_name, run.job_id, error, load.at)
            error.add_note(_DEAD_LETTERED_NOTE)
        except Exception:
            logger.exception("could not file the dead letter of %s", run.job_name)
