"""Recovery test: inject a failure before a publish, restart the load, and report on each step."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import get_entity_feeds
from millrace.model import INVOICE, ORDER
from millrace.operators.frames import constant_rows, union_all
from millrace.plans.bronze.staging import StagingArea, stage_feed, stage_table
from millrace.plans.silver.canonical import merge_records, silver_table
from millrace.sources.landing import Landing
from millrace.storage.table import Draft, Table
from millrace.storage.warehouse import Load, Warehouse


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a failed load."""


class FaultInjectingWarehouse(Warehouse):
    """A warehouse that fails after writing the given table's rows, before publishing them."""

    def __init__(self, spark: SparkSession, root: str | None, table_name: str):
        super().__init__(spark, root)
        self._table_name = table_name

    def publish(self, table: Table, draft: Draft, load: Load) -> None:
        if table.name == self._table_name:
            raise InjectedFailure(f"stopped before publishing {table.name}")
        super().publish(table, draft, load)


class Step(NamedTuple):
    """A load step: callables to load and open one table, and a SQL filter for its current rows."""

    name: str
    run: Callable[[], int]
    table: Callable[[], Table]
    current: str


def build_document_steps(
    warehouse: Warehouse, source: Landing, load: Load
) -> list[Step]:
    """Build the steps that stage each order and invoice feed, then merge the canonical tables."""
    staging_steps = [
        Step(
            feed.name,
            partial(stage_feed, warehouse, source, feed, load),
            partial(stage_table, warehouse, feed),
            "true",
        )
        for feed in get_entity_feeds(ORDER.name, INVOICE.name)
    ]
    merge_steps = [
        Step(
            f"silver_{entity.name}s",
            partial(merge_records, warehouse, StagingArea(warehouse), entity, load),
            partial(silver_table, warehouse, entity),
            "is_current",
        )
        for entity in (ORDER, INVOICE)
    ]
    return staging_steps + merge_steps


def _run_attempt(
    attempt: int, warehouse: Warehouse, source: Landing, load: Load
) -> list[DataFrame]:
    """Run the steps until an injected failure; return each step's status and table snapshot."""
    step_results = []
    for step in build_document_steps(warehouse, source, load):
        start_version = step.table().head.number
        status = "Success"
        try:
            step.run()
        except InjectedFailure:
            status = "Failed"
        count_dfs = [
            constant_rows(warehouse.spark, {"added": F.lit(0), "visible": F.lit(0)})
        ]
        if (table := step.table()).exists:
            count_dfs.append(
                table.read().filter(step.current).selectExpr("1 AS visible")
            )
        if table.last_change > start_version:
            count_dfs.append(
                table.read(since=start_version)
                .filter(step.current)
                .selectExpr("1 AS added")
            )
        step_metadata = {
            "attempt": F.lit(attempt),
            "step": F.lit(step.name),
            "status": F.lit(status),
        }
        step_results.append(union_all(count_dfs).withColumns(step_metadata))
        if status == "Failed":
            break
    return step_results


def restart_failed_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fail_on_table: str = "bronze_sap_sales_orders",
) -> DataFrame:
    """Fail a load between write and publish, restart it, and count added and visible rows per step.

    The two attempts share only the load id and the persisted state.
    """
    landing, load = Landing(spark, data_dir), Load()
    failing_warehouse = FaultInjectingWarehouse(spark, warehouse_dir, fail_on_table)
    step_results = _run_attempt(1, failing_warehouse, landing, load)
    step_results += _run_attempt(
        2, Warehouse(spark, failing_warehouse.root), landing, load
    )
    per_step = union_all(step_results).groupBy("attempt", "step", "status")
    return per_step.agg(
        F.sum("added").alias("rows_added"), F.sum("visible").alias("rows_visible")
    )
