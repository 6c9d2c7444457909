"""The command line: what a scheduler or an operator runs."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import catalog
from millrace.plans.gold.facts import FACTS, SALES
from millrace.plans.loads.jobs import load_warehouse
from millrace.plans.operations.upkeep import (
    Thresholds,
    build_health_reports,
    run_maintenance,
)
from millrace.plans.quality.reconciliation import trace_stored_lineage
from millrace.plans.silver.rebuild import rebuild_silver
from millrace.session import build_session
from millrace.sources.landing import Landing
from millrace.storage.run_log import utc_now
from millrace.storage.scratch import write_measured
from millrace.storage.warehouse import Load, Warehouse
from millrace.streaming import alerts, arrivals, invoices, orders, stock
from millrace.streaming.streams import Streams

STREAMS = {
    "order_staging": orders.start_order_staging,
    "order_upsert": orders.start_order_upsert,
    "invoice_dedup": invoices.start_invoice_dedup,
    "invoice_matching": invoices.start_invoice_matching,
    "stock_levels": stock.start_stock_levels,
    "failure_alerts": alerts.start_failure_alerts,
    "feed_arrivals": arrivals.start_feed_arrivals,
}


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry new changes from the landing folder through bronze, silver and gold."""
    load = Load(options.load_id) if options.load_id else Load()
    print(f"load {load.id} started")
    written = load_warehouse(
        Warehouse(spark, options.warehouse),
        Landing(spark, options.landing),
        load,
        facts=[FACTS[name] for name in options.facts],
        batch_size=options.batch_size,
        years=tuple(options.calendar_years),
        strict=options.strict_watermark,
    )
    print(f"load {load.id} wrote {written} rows")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a stream on the files that have arrived, or keep it running."""
    landing = Landing(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    STREAMS[options.name](
        Streams(landing, warehouse, options.interval)
    ).awaitTermination()


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the canonical orders, invoices and stock readings from the staged payloads."""
    print(
        f"rebuilt {rebuild_silver(Warehouse(spark, options.warehouse), Load())} records"
    )


def _parse_thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(
        *(getattr(options, f.name, f.default) for f in fields(Thresholds))
    )


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Work off dead letters, re-key waiting facts, update statistics and purge watermarks."""
    warehouse = Warehouse(spark, options.warehouse)
    for task, count in run_maintenance(
        warehouse, Load(), _parse_thresholds(options), options.compact
    ).items():
        print(f"{task}: {count}")


def _write_reports(reports: dict[str, DataFrame], options: argparse.Namespace) -> None:
    """Write each report whole as Parquet, and print its size, its place and its first rows."""
    folder = (
        options.output or f"{options.warehouse}/reports/{utc_now():%Y%m%dT%H%M%S%f}"
    )
    for name, report in reports.items():
        size = write_measured(report, f"{folder}/{name}", {"rows": F.count("*")})[
            "rows"
        ]
        print(f"{name}: {size} rows in {folder}/{name}")
        if size:
            report.sparkSession.read.parquet(f"{folder}/{name}").show(truncate=False)


def _health(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the diagnostics of a loaded warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    _write_reports(
        build_health_reports(warehouse, utc_now(), _parse_thresholds(options)), options
    )


def _trace(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write how far some orders, or all, have come, and which layer lost them."""
    landing = Landing(spark, options.landing)
    warehouse = Warehouse(spark, options.warehouse)
    is_asked_for = F.col("order_number").isin(options.orders) | F.lit(
        not options.orders
    )
    _write_reports(
        {
            "lineage": trace_stored_lineage(warehouse, landing, SALES).filter(
                is_asked_for
            )
        },
        options,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job over a landing folder, and write its result or show the first rows."""
    job = catalog.jobs()[options.job]
    given = {
        "warehouse_dir": options.warehouse,
        "load": options.load_id and Load(options.load_id),
    }
    taken = {
        name: given[name]
        for name in inspect.signature(job).parameters
        if given.get(name)
    }
    result = job(spark, options.landing, **taken)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="An ERP warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs with their purposes.")

    def command(action, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return added

    load = command(_load, "landing", "warehouse")
    load.add_argument("--load-id", help="the id of a failed load, to complete it")
    load.add_argument(
        "--facts", nargs="+", choices=FACTS, default=[], help="refresh only these"
    )
    load.add_argument(
        "--batch-size", type=int, help="stage only about this many changes per feed"
    )
    load.add_argument(
        "--calendar-years", type=int, nargs=2, default=[], metavar=("FIRST", "LAST")
    )
    load.add_argument(
        "--strict-watermark", action="store_true", help="leave out late changes"
    )

    stream = command(_stream, "landing", "warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )

    upkeep = command(_maintain, "warehouse")
    upkeep.add_argument(
        "--compact", action="store_true", help="rewrite each table as one folder"
    )

    health = command(_health, "warehouse")
    for threshold in fields(Thresholds):
        acts = threshold.name in ("retention_days", "max_retries")
        for checking in [upkeep] if acts else [upkeep, health]:
            flag = f"--{threshold.name.replace('_', '-')}"
            checking.add_argument(
                flag, type=int, default=threshold.default, help="%(default)s"
            )

    trace = command(_trace, "landing", "warehouse")
    trace.add_argument("orders", nargs="*", metavar="ORDER_NUMBER")
    for reporting in (health, trace):
        reporting.add_argument(
            "--output", metavar="FOLDER", help="instead of WAREHOUSE/reports"
        )

    command(_rebuild, "warehouse")

    run = command(_run, "landing")
    run.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run.add_argument(
        "--warehouse", metavar="FOLDER", help="where to keep the job's tables"
    )
    run.add_argument("--load-id", help="run one load under this id, or complete it")
    run.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result as Parquet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "jobs":
        for name, job in sorted(catalog.jobs().items()):
            print(f"{name:36}{catalog.get_job_description(job)}")
    else:
        options.action(SparkSession.getActiveSession() or build_session(), options)
