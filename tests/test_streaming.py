"""Streaming results are independent of input order, batch boundaries and restarts."""

import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.model import ORDER
from millrace.plans.loads.restart import InjectedFailure
from millrace.sources.landing import Landing
from millrace.storage.warehouse import Warehouse
from millrace.streaming import alerts, arrivals, invoices, orders, stock
from millrace.streaming.streams import Streams
from tests.compare import assert_matches_reference_sql
from tests.feeds import (
    generate_edge_case_tables,
    make_change,
    split_into_random_batches,
    write_tables,
)


class FailAfterCommitWarehouse(Warehouse):
    """Fails right after its first table commit, before the stream can checkpoint the batch."""

    def publish(self, table, staged, load) -> None:
        super().publish(table, staged, load)
        raise InjectedFailure(f"stopped after publishing {table.name}")


def run_until_injected_failure(
    spark, start_query, landing_dir: str, warehouse_dir: str
) -> None:
    with pytest.raises(StreamingQueryException, match="stopped after publishing"):
        start_query(
            Streams(
                Landing(spark, landing_dir),
                FailAfterCommitWarehouse(spark, warehouse_dir),
            )
        ).awaitTermination()


@pytest.mark.parametrize(
    ("job", "start"),
    [
        (orders.stream_silver_order_upsert, orders.start_order_upsert),
        (invoices.stream_dedup_invoices, invoices.start_invoice_dedup),
        (invoices.stream_order_invoice_match, invoices.start_invoice_matching),
        (stock.stream_stock_levels, stock.start_stock_levels),
        (alerts.stream_job_failure_alerts, alerts.start_failure_alerts),
        (arrivals.stream_feed_arrivals, arrivals.start_feed_arrivals),
    ],
)
def test_matches_reference_after_out_of_order_batches_and_crash(
    strained, tmp_path, job, start
):
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    first_batch, second_batch, third_batch = split_into_random_batches(
        generate_edge_case_tables(seed=3), 3
    )
    job(strained, write_tables(landing_dir, first_batch), warehouse_dir)
    run_until_injected_failure(
        strained, start, write_tables(landing_dir, second_batch), warehouse_dir
    )
    assert_matches_reference_sql(
        job,
        job(strained, write_tables(landing_dir, third_batch), warehouse_dir),
        landing_dir,
    )
    rerun_df = job(strained, landing_dir, warehouse_dir)
    assert_matches_reference_sql(job, rerun_df, landing_dir)


def test_bronze_resumes_from_checkpoint_and_ingests_old_files(strained, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "warehouse")
    job = orders.stream_bronze_orders
    first_batch, second_batch = split_into_random_batches(
        generate_edge_case_tables(seed=3), 2
    )
    job(strained, write_tables(landing_dir, first_batch), warehouse_dir)
    ingested_files = set(landing_dir.glob("*/*"))
    write_tables(landing_dir, second_batch)
    old_mtime = time.time() - timedelta(days=400).total_seconds()
    for file in set(landing_dir.glob("*/*")) - ingested_files:
        os.utime(file, (old_mtime, old_mtime))
    for _ in range(2):
        assert_matches_reference_sql(
            job, job(strained, str(landing_dir), warehouse_dir), landing_dir
        )


def test_processes_backlog_in_bounded_batches_and_dead_letters_null_keys(
    spark, warehouse, tmp_path
):
    tables = generate_edge_case_tables(seed=3)
    for batch in split_into_random_batches(tables, 3):
        landing = Landing(spark, write_tables(tmp_path / "landing", batch))
    streams = Streams(landing, warehouse, limits={"maxFilesPerTrigger": "2"})
    query = orders.start_order_upsert(streams)
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    job = orders.stream_silver_order_upsert
    assert_matches_reference_sql(
        job, job(spark, landing.folder, warehouse.root), landing.folder
    )
    null_key_df = landing.changes(ORDER).filter("order_number IS NULL").distinct()
    assert warehouse.dead_letters.read().count() == null_key_df.count() > 0


def test_skewed_order_join_is_distributed_across_tasks(spark, tmp_path):
    ship_times = ["2025-01-01"] * 1500 + ["2025-01-01T13:00"] * 5
    order_changes = [
        make_change(ship_time, order_id="hot", status="Shipped")
        for ship_time in ship_times
    ]
    invoice_changes = [
        make_change("2025-01-01T12:00", order_id="hot", invoice_id="I")
        for _ in range(1500)
    ]
    tables = {"sage_sales_orders": order_changes, "sage_invoices": invoice_changes}
    landing_dir = write_tables(
        tmp_path, tables | {"sap_sales_orders": [], "sap_invoices": []}
    )
    matches_df = invoices.stream_order_invoice_match(spark, landing_dir)
    rows_per_task = [
        row_count
        for _, row_count in matches_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 1500 * 1500 + 5 and max(rows_per_task) < 0.3 * sum(
        rows_per_task
    )
    assert matches_df.filter("invoice_change_id IS NULL").distinct().count() == 5
