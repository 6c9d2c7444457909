"""Tests for jobs on a warehouse that persists between runs. Expected values are computed by hand."""

import json
from decimal import Decimal

import pytest
from millrace.config.feeds import get_all_feeds
from millrace.model import ORDER
from millrace.plans.bronze.jobs import bronze_load_sage_sales_orders
from millrace.plans.bronze.staging import StagingArea, load_bronze
from millrace.plans.gold.dimensions import (
    calendar_table,
    currency_table,
    load_calendar,
    merge_currencies,
)
from millrace.settings import DOCUMENT_CUTOFF
from millrace.sources.landing import Landing
from millrace.sources.replay import JobCall
from millrace.storage.warehouse import Load
from tests.compare import collect_sorted_values
from tests.feeds import at, make_change, write_tables


@pytest.fixture
def deliver(tmp_path):
    folder = write_tables(tmp_path / "landing", dict.fromkeys(get_all_feeds(), []))
    return lambda **tables: write_tables(folder, tables)


def order(order_number: str, day: str, **values) -> dict:
    return make_change(day, order_id=order_number, order_date=at(day), **values)


def make_party_change(party_type: str, party_name: str, day: str) -> dict:
    return make_change(day, party_type=party_type, party_id="P", party_name=party_name)


def test_rerun_with_same_load_id_adds_no_rows(spark, warehouse, deliver):
    for day in ("2025-01-01", "2025-01-02"):
        folder = deliver(sage_sales_orders=[order(day, day)])
        staged_df = bronze_load_sage_sales_orders(
            spark, folder, warehouse.root, Load("nightly")
        )
        assert collect_sorted_values(staged_df, "order_id") == ["2025-01-01"]


def test_interrupted_replay_resumes_with_same_load_ids(spark, warehouse):
    job_call = JobCall(Landing(spark, "unread"), warehouse)
    interrupted_load, _ = next(job_call.loads(DOCUMENT_CUTOFF))
    warehouse.store("t", spark.range(1), interrupted_load)
    [(first_load, _), (second_load, _)] = job_call.loads(DOCUMENT_CUTOFF)
    [(third_load, landing)] = job_call.loads(DOCUMENT_CUTOFF)
    assert (
        first_load == interrupted_load
        and len({first_load.id, second_load.id, third_load.id}) == 3
        and landing == job_call.landing
    )


def test_future_dated_exchange_rate_applies_from_its_effective_date(
    spark, warehouse, deliver
):
    rate_changes = [
        make_change("2025-01-02", vbeln=rate, waers="EUR", wkurs=rate, audat=at(day))
        for rate, day in [
            ("1.1", "2025-01-01"),
            ("1.5", "2025-01-10"),
            ("9", "2099-01-01"),
        ]
    ]
    feeds = [
        get_all_feeds()[name] for name in ("sage_sales_orders", "sap_sales_orders")
    ]
    load_bronze(
        warehouse, Landing(spark, deliver(sap_sales_orders=rate_changes)), feeds, Load()
    )

    def merge_as_of(day: str) -> tuple:
        rows_written = merge_currencies(
            warehouse, StagingArea(warehouse), Load(at=at(day)), [ORDER]
        )
        [eur_row] = (
            currency_table(warehouse).read().filter("currency_code = 'EUR'").collect()
        )
        return rows_written, eur_row.exchange_rate

    assert merge_as_of("2025-01-05") == (2, Decimal("1.1"))
    assert merge_as_of("2025-02-01") == (2, Decimal("1.5"))
    assert merge_as_of("2025-03-01") == (0, Decimal("1.5"))


def test_calendar_keeps_existing_year_range_when_none_is_specified(warehouse):
    assert load_calendar(warehouse, Load(), (2031, 2032)) == 731
    assert load_calendar(warehouse, Load()) == 0
    assert calendar_table(warehouse).read().count() == 731
