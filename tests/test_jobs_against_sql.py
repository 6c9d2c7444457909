"""Tests that each job matches its reference SQL on the sample feeds and on edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace import catalog
from tests.compare import assert_tables_match, run_sql, get_reference_sql

JOBS = catalog.jobs()
JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
SURROGATE_KEYS = {
    "sales_order_key",
    "inventory_key",
    "invoice_key",
    "procurement_key",
    "shipment_key",
}


@pytest.fixture(scope="module")
def results(request, spark, strained, samples, awkward):
    """Run the selected cases in a thread pool and map each to a future of (input folder, result)."""
    inputs = {
        "sample": (spark, str(samples / "sf0.01")),
        "awkward": (strained, awkward),
    }
    tests = request.session.items
    selected_cases = [
        test.callspec.params for test in tests if "results" in test.fixturenames
    ]

    def run_job(name: str, feeds: str):
        session, folder = inputs[feeds]
        return folder, JOBS[name](session, folder).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["feeds"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, name, feeds):
    folder, result = results[name, feeds].result()
    assert result.num_rows > 0
    assert_tables_match(result, run_sql(get_reference_sql(JOBS[name]), folder))
    for key_column in SURROGATE_KEYS.intersection(result.column_names):
        keys = result[key_column].to_pylist()
        assert min(keys) > 0 and len(set(keys)) == len(keys)
