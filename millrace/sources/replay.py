"""Load planning for jobs: replay feed history on a new warehouse, then run one load per call."""

from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from millrace.settings import AS_OF
from millrace.sources.landing import Landing
from millrace.storage.files import Folder
from millrace.storage.run_log import utc_now
from millrace.storage.warehouse import Load, Warehouse


def load_number_sql(column: str = "load_id") -> str:
    """Return SQL that extracts the number from a ``JobCall`` load id, or null for other ids."""
    return f"try_cast(regexp_extract({column}, '^([0-9]+)#') AS int)"


@dataclass(frozen=True)
class JobCall:
    """A single invocation of a job that persists tables.

    Attributes:
        load: an explicit load to run. Tables that have already committed its id are skipped.
    """

    landing: Landing
    warehouse: Warehouse
    load: Load | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None,
        load: Load | None,
    ) -> "JobCall":
        return cls(Landing(spark, data_dir), Warehouse(spark, warehouse_dir), load)

    def loads(
        self, *cutoffs: datetime, only_new: bool = False
    ) -> Iterator[tuple[Load, Landing]]:
        """Yield each load to run with the landing source it should read.

        An empty warehouse is backfilled with one load per cutoff, plus a final load at ``AS_OF``
        with no cutoff. An interrupted backfill resumes on the next call with the same load ids.
        Any other warehouse gets a single load of all rows, with a new id and the current time.

        Args:
            only_new: limit each replayed load to the rows extracted since the previous cutoff.
        """
        markers = Folder(self.warehouse.spark, f"{self.warehouse.root}/job_loads")
        completed_loads = [int(name) for name in markers.names() if name.isdigit()]
        load_number = max(completed_loads, default=0) + 1
        if (
            self.load
            or completed_loads
            or not (markers.has("replay") or self._is_empty())
        ):
            yield self.load or Load(
                f"{load_number}#{uuid4()}", max(utc_now(), AS_OF)
            ), self.landing
        else:
            if not markers.has("replay"):
                markers.create("replay", str(uuid4()))
            intervals = zip((None, *cutoffs), (*cutoffs, None))
            for load_number, (start, end) in enumerate(intervals, start=1):
                load = Load(
                    f"{load_number}#{markers.read('replay')}-{end or AS_OF:%F}",
                    end or AS_OF,
                )
                yield load, replace(
                    self.landing, start=start if only_new else None, end=end
                )
        with suppress(FileExistsError):
            markers.create(str(load_number), "")

    def run(
        self, step: Callable, *cutoffs: datetime, only_new: bool = False
    ) -> Warehouse:
        """Call ``step(warehouse, landing, load=load)`` for each load yielded by ``loads``."""
        for load, landing in self.loads(*cutoffs, only_new=only_new):
            step(self.warehouse, landing, load=load)
        return self.warehouse

    def _is_empty(self) -> bool:
        return {table.name for table in self.warehouse.tables()} <= {"dead_letter"}
