"""Tests for approximate aggregates against exact values, and the payment model on held-out invoices."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from statistics import mean

import pytest

from millrace.plans.operations.runs import job_duration_quantiles_approx, job_log_latest
from millrace.plans.quality.profiles import feed_key_profile_approx
from millrace.plans.reports.receivables import (
    invoice_payment_delay_model,
    predict_delays,
)
from millrace.sources.landing import Landing
from tests.compare import run_sql, get_reference_sql, collect_sorted_values
from tests.feeds import at, generate_edge_case_tables, write_tables


@pytest.fixture(params=["sample", "awkward"])
def folder(request, samples, awkward) -> str:
    return str(samples / "sf0.1") if request.param == "sample" else awkward


def test_duration_quantiles_are_within_rank_error(spark, folder):
    durations = defaultdict(list)
    for run in run_sql(get_reference_sql(job_log_latest), folder).to_pylist():
        if run["status"] == "Success" and run["end_time"]:
            durations[run["job_name"]].append(run["duration_ms"])
    estimates = job_duration_quantiles_approx(spark, folder).collect()
    assert sorted(row.job_name for row in estimates) == sorted(durations)
    for job_name, count, min_duration, max_duration, *quantiles in estimates:
        exact_durations = sorted(durations[job_name])
        assert (count, min_duration, max_duration) == (
            len(exact_durations),
            exact_durations[0],
            exact_durations[-1],
        )
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(exact_durations)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                bisect_left(exact_durations, estimate)
                <= (probability + 0.002) * count + 1
            )
            assert (
                bisect_right(exact_durations, estimate)
                >= (probability - 0.002) * count - 1
            )


def test_distinct_key_counts_are_within_five_percent(spark, folder):
    keys = defaultdict(list)
    cumulative_keys = defaultdict(set)
    for row in Landing(spark, folder).deliveries().toArrow().to_pylist():
        keys[row["feed"], row["extracted_at"].date().replace(day=1)].append(
            row["record_key"]
        )
    estimates = sorted(feed_key_profile_approx(spark, folder).collect())
    assert [row[:2] for row in estimates] == sorted(keys)
    for feed, month, row_count, distinct_count, cumulative_distinct_count in estimates:
        distinct_keys = set(keys[feed, month]) - {None}
        cumulative_keys[feed] |= distinct_keys
        assert row_count == len(keys[feed, month])
        assert distinct_count == pytest.approx(len(distinct_keys), rel=0.05, abs=3)
        assert cumulative_distinct_count == pytest.approx(
            len(cumulative_keys[feed]), rel=0.05, abs=3
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_payment_delay_model_beats_customer_mean_on_held_out_invoices(
    spark, samples, scale
):
    folder = str(samples / scale)
    predictions = invoice_payment_delay_model(spark, folder).collect()
    held_out_ids = {row.invoice_id for row in predictions}
    delays_by_customer = defaultdict(list)
    for row in invoice_payment_delay_model(
        spark, folder, train_before=date(1000, 1, 1)
    ).collect():
        assert row.predicted_days == 30
        if row.invoice_id not in held_out_ids and row.actual_days is not None:
            delays_by_customer[row.customer_id].append(row.actual_days)
    global_mean = mean(
        days for delays in delays_by_customer.values() for days in delays
    )
    customer_means = {
        customer: mean(delays)
        for customer, delays in delays_by_customer.items()
        if customer is not None
    }
    paid_invoices = [row for row in predictions if row.actual_days is not None]
    model_mae = mean(abs(row.predicted_days - row.actual_days) for row in paid_invoices)
    baseline_mae = mean(
        abs(customer_means.get(row.customer_id, global_mean) - row.actual_days)
        for row in paid_invoices
    )
    assert model_mae <= baseline_mae
    assert all(0 <= row.predicted_days <= 365 for row in predictions)


def test_large_high_variance_customer_does_not_bias_other_predictions(spark):
    low_variance_rows = [
        (f"c{mean_delay}", mean_delay + jitter)
        for mean_delay in range(10, 90)
        for jitter in (-1, 1)
    ]
    high_variance_rows = [("large", days) for days in (0, 365)] * 500
    train_df = spark.createDataFrame(
        low_variance_rows + high_variance_rows, "customer_id string, actual_days int"
    )
    invoices_df = spark.createDataFrame(
        [("c10",), ("c89",), (None,)], "customer_id string"
    )
    predictions = dict(predict_delays(train_df, invoices_df).collect())
    assert predictions == pytest.approx({"c10": 10, "c89": 89, None: 50}, abs=2)


def test_held_out_payments_do_not_leak_into_predictions(spark, awkward, tmp_path):
    tables = generate_edge_case_tables()
    for row in tables["sage_invoices"]:
        if row["invoice_date"] and row["invoice_date"] >= at("2025-07-01"):
            row["payment_date"] = None
    unpaid_df = invoice_payment_delay_model(spark, write_tables(tmp_path, tables))
    paid_df = invoice_payment_delay_model(spark, awkward)
    assert collect_sorted_values(unpaid_df, "predicted_days") == collect_sorted_values(
        paid_df, "predicted_days"
    )
