"""Tests for reports, using small synthetic inputs and hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from millrace import catalog
from millrace.config.feeds import get_all_feeds
from tests.feeds import at, make_change, write_tables

JOBS = catalog.jobs()
DAY = "2025-12-31"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns selected columns, with dates and decimals as strings."""

    def format_value(value):
        if isinstance(value, Decimal):
            return f"{value.normalize():f}"
        return value.isoformat() if isinstance(value, date) else value

    def run_job(job: str, columns: str, where: str = "true", **tables) -> list[tuple]:
        landing_dir = write_tables(
            tmp_path / job, dict.fromkeys(get_all_feeds(), []) | tables
        )
        result_df = (
            JOBS[job](spark, landing_dir)
            .filter(where)
            .select(columns.split())
            .sort(columns.split())
        )
        return [tuple(map(format_value, row)) for row in result_df.collect()]

    return run_job


def to_decimals(**values) -> dict:
    return {
        name: None if value is None else Decimal(str(value))
        for name, value in values.items()
    }


def order(order_id: str, order_date: str) -> dict:
    return make_change(
        DAY, order_id=order_id, order_date=at(order_date), customer_id="C"
    )


def line(order_number: str, line_number: int, sku: str = "K", **measures) -> dict:
    key = {
        "source_system": "sage",
        "order_number": order_number,
        "line_number": line_number,
    }
    return make_change(DAY, **key, product_sku=sku, **to_decimals(**measures))


def shipment(shipment_number: str, line_number: int, ship_date: str, quantity) -> dict:
    row = line("A", line_number, quantity_shipped=quantity)
    return row | {
        "shipment_number": shipment_number,
        "order_line_number": line_number,
        "ship_date": at(ship_date),
    }


def invoice(
    invoice_id: str,
    invoice_date: str,
    amount,
    paid_amount=None,
    payment_date: str | None = None,
) -> dict:
    dates = {
        "invoice_date": at(invoice_date),
        "payment_date": payment_date and at(payment_date),
    }
    measures = to_decimals(invoice_amount=amount, paid_amount=paid_amount)
    return make_change(DAY, invoice_id=invoice_id, order_id="A", **dates, **measures)


def make_stock_reading(sku: str, updated_at: str, quantity, unit_cost=None) -> dict:
    measures = to_decimals(
        quantity_on_hand=quantity, quantity_available=quantity, unit_cost=unit_cost
    )
    row = make_change(
        DAY,
        product_sku=sku,
        warehouse_code="W",
        last_updated=at(updated_at),
        **measures,
    )
    return row | {"inventory_id": str(row["change_id"])}


def make_purchase_change(
    po_number: str, modified_at: str, status: str, **measures
) -> dict:
    key = {"source_system": "sage", "po_number": po_number, "line_number": 1}
    attributes = {
        "vendor_id": "V",
        "product_sku": "K",
        "po_date": at("2025-01-01"),
        "status": status,
    }
    return make_change(modified_at, **key, **attributes, **to_decimals(**measures))


def quote(
    order_id: str, currency: str | None, rate: str | None, order_date: str, total=None
) -> dict:
    return make_change(
        DAY,
        vbeln=order_id,
        waers=currency,
        wkurs=rate,
        audat=at(order_date),
        **to_decimals(netwr=total),
    )


def test_order_to_cash_avoids_double_counting_and_rounds_after_summing(run):
    assert (
        run(
            "order_to_cash",
            """order_number invoice_count invoiced_amount paid_amount shipment_count shipped_amount
        days_to_ship days_to_invoice days_to_pay""",
            sage_sales_orders=[
                order("A", "2025-01-10T23:00"),
                order("B", "2025-01-10"),
            ],
            sales_order_lines=[
                line("A", 1, unit_price="0.0001"),
                line("A", 2, unit_price="0.0001"),
            ],
            shipment_lines=[
                shipment("S", 1, "2025-01-11T01:00", 0.5),
                shipment("S", 2, "2025-01-12", 0.5),
                shipment("T", 2, "2025-01-13", 0.5),
            ],
            sage_invoices=[
                invoice("I", "2025-01-08", 10, 4, "2025-02-01"),
                invoice("J", "2025-01-20", -3, 1, "2025-01-21"),
            ],
        )
        == [
            ("A", 2, "7", "5", 2, "0.0002", 1, -2, 22),
            ("B", 0, "0", "0", 0, "0", None, None, None),
        ]
    )


def test_fulfilment_has_four_states(run):
    shipments = [
        ("S", 2, 3),
        ("S", 3, 2),
        ("T", 3, 3),
        ("S", 4, 6),
        ("S", 5, 1),
        ("T", 5, -2),
    ]
    assert run(
        "order_line_fulfilment",
        "line_number quantity_open fulfilment",
        sales_order_lines=[line("A", n, quantity=5 if n else 0) for n in range(6)],
        shipment_lines=[
            shipment(number, line_number, DAY, quantity)
            for number, line_number, quantity in shipments
        ],
    ) == [
        (1, "5", "open"),
        (2, "2", "partial"),
        (3, "0", "complete"),
        (4, "0", "over"),
        (5, "6", "open"),
    ]


def test_fiscal_year_starts_on_july_first(run):
    order_dates = {
        "A": "2024-06-30T23:59",
        "B": "2024-07-01",
        "C": "2025-01-01",
        "D": "2019-12-31",
    }
    assert run(
        "sales_fiscal_rollup",
        "level fiscal_year fiscal_quarter line_count order_count total_amount",
        "level < 3",
        sage_sales_orders=[order(*args) for args in order_dates.items()],
        sales_order_lines=[
            line(order_number, n, line_amount=2**n)
            for n, order_number in enumerate("ABBCD")
        ],
    ) == [
        (0, None, None, 4, 3, "15"),
        (1, 2024, None, 1, 1, "1"),
        (1, 2025, None, 3, 2, "14"),
        (2, 2024, 4, 1, 1, "1"),
        (2, 2025, 1, 2, 1, "6"),
        (2, 2025, 3, 1, 1, "8"),
    ]


def test_weeks_start_on_sunday_and_on_january_first(run):
    assert run(
        "calendar_fact_coverage",
        "full_date day_of_week week_of_year fiscal_year fiscal_quarter inventory_rows",
        "date_key IN (20201231, 20210101, 20210102, 20210103, 20281231)",
        custom_inventory=[
            make_stock_reading(sku, "2021-01-02T12:00", 1) for sku in "KKL"
        ],
    ) == [
        ("2020-12-31", 5, 53, 2021, 2, 0),
        ("2021-01-01", 6, 1, 2021, 3, 0),
        ("2021-01-02", 7, 1, 2021, 3, 2),
        ("2021-01-03", 1, 2, 2021, 3, 0),
        ("2028-12-31", 1, 54, 2029, 2, 0),
    ]


def test_ageing_bucket_bounds_are_inclusive(run):
    invoice_dates = "2026-01-05 2025-12-02 2025-12-01T23:59 2025-11-02 2025-11-01 2025-10-03 2025-10-02"
    unpaid = [invoice(day, day, 2**n) for n, day in enumerate(invoice_dates.split())]
    assert run(
        "receivables_ageing",
        "customer_id open_invoices oldest_invoice_date age_0_30 age_31_60 age_61_90 age_over_90",
        sage_sales_orders=[order("A", DAY)],
        sage_invoices=[
            *unpaid,
            invoice("paid", "2020-01-01", 5, 5),
            invoice("over", DAY, 5, 6),
        ],
    ) == [("C", 7, "2025-10-02", "3", "12", "48", "64")]


def test_month_end_value_forward_fills_readings_and_rounds_per_product(run):
    assert run(
        "inventory_month_end_value",
        "month_end products carried_forward quantity_on_hand inventory_value",
        custom_inventory=[
            make_stock_reading("K", "2025-10-31T23:59", 9, 1),
            make_stock_reading("K", "2025-10-31T23:59", 0.5, "0.0001"),
            make_stock_reading("L", "2025-11-01", 0.5, "0.0001"),
            make_stock_reading("K", "2025-12-05", -1, 1),
        ],
    ) == [
        ("2025-10-31", 1, 0, "0.5", "0.0001"),
        ("2025-11-30", 2, 1, "1", "0.0002"),
        ("2025-12-31", 2, 2, "1", "0.0002"),
    ]


def test_movements_skip_days_whose_last_reading_has_null_quantity(run):
    readings = [(1, 5), (2, 1), (2, 8), (3, 2), (3, None), (4, 8), (9, 0)]
    assert run(
        "inventory_movements",
        "snapshot_date previous_date quantity_change movement",
        custom_inventory=[
            make_stock_reading("K", f"2025-01-0{day}", quantity)
            for day, quantity in readings
        ],
    ) == [
        ("2025-01-01", None, "5", "opening"),
        ("2025-01-02", "2025-01-01", "3", "in"),
        ("2025-01-04", "2025-01-02", "0", "none"),
        ("2025-01-09", "2025-01-04", "-8", "out"),
    ]


def test_shortfalls_use_exclusive_thresholds_and_ignore_future_readings(run):
    thresholds = to_decimals(reorder_point=10, minimum_stock=4)
    readings = [
        make_stock_reading("K", DAY, 4),
        make_stock_reading("K", "2099-01-01", 50),
        make_stock_reading("L", DAY, 10),
    ]
    assert run(
        "reorder_shortfalls",
        "product_sku shortfall below_minimum quantity_on_order",
        product_master=[
            make_change(DAY, product_sku=sku, **thresholds) for sku in "KL"
        ],
        custom_inventory=readings,
        purchase_order_lines=[
            make_purchase_change(
                "P", DAY, " approved", quantity_ordered=7, quantity_received=2
            ),
            make_purchase_change(
                "Q", DAY, "Submitted", quantity_ordered=1, quantity_received=3
            ),
            make_purchase_change("R", DAY, "Draft", quantity_ordered=100),
        ],
    ) == [("K", "6", False, "5")]


NONLINEAR_PURCHASE_HISTORY = [
    make_purchase_change("P", "2025-01-01", "Draft"),
    make_purchase_change("P", "2025-01-02", "submitted "),
    make_purchase_change("P", "2025-01-04", "Received"),
    make_purchase_change("P", "2025-01-05", "Cancelled"),
    make_purchase_change("P", "2025-12-01", "Received"),
    make_purchase_change(
        "P",
        "2025-12-09",
        "Received",
        quantity_ordered=8,
        quantity_received=6,
        line_amount=5,
    ),
    make_purchase_change(
        "Q", "2026-01-03", "Approved", quantity_ordered=90, line_amount=2
    ),
]


def test_vendors_are_scored_on_first_receipts(run):
    columns = "vendor_name currency_code line_count spend received_lines fill_rate avg_lead_days"
    scores = run(
        "vendor_scorecard", columns, purchase_order_lines=NONLINEAR_PURCHASE_HISTORY
    )
    assert scores == [("Unknown", "USD", 2, "7", 1, 0.75, 3.0)]


def test_skipped_and_unknown_states_are_transition_violations(run):
    columns = "change_time from_state to_state"
    assert run(
        "status_transition_violations",
        columns,
        purchase_order_lines=NONLINEAR_PURCHASE_HISTORY * 2,
    ) == [
        ("2025-01-04T00:00:00", "Submitted", "Received"),
        ("2025-01-05T00:00:00", "Received", "Other"),
        ("2025-12-01T00:00:00", "Other", "Received"),
    ]


def test_lifecycle_reports_first_entry_per_state_and_days_in_current_state(run):
    columns = "po_number state approved_at received_at state_since days_in_state"
    assert run(
        "purchase_order_lifecycle",
        columns,
        purchase_order_lines=NONLINEAR_PURCHASE_HISTORY * 2,
    ) == [
        ("P", "Received", None, "2025-01-04T00:00:00", "2025-12-01T00:00:00", 31),
        ("Q", "Approved", "2026-01-03T00:00:00", None, "2026-01-03T00:00:00", -2),
    ]


QUOTES = [
    quote("A", " eur", "0.5", "2025-03-01", "-0.0001"),
    quote("B", "EUR", " 1.25 ", "2025-03-01", 2),
    quote("C", "EUR", "1,3", "2025-04-01", 4),
    quote("D", "EUR", "7", "2026-01-01", 1),
    quote("E", "GBP", "0", "2025-04-01", 1),
    quote("F", "", "3", "2025-04-01", 1),
]


def test_exchange_rate_falls_back_from_order_to_latest_past_quote(run):
    columns = "order_number rate_source amount_usd"
    assert run("orders_in_base_currency", columns, sap_sales_orders=QUOTES) == [
        ("A", "order", "-0.0001"),
        ("B", "order", "2.5"),
        ("C", "latest", "5"),
        ("D", "order", "7"),
        ("E", "none", None),
        ("F", "base", "1"),
    ]


def test_exchange_rate_uses_later_quote_when_timestamps_tie(run):
    columns = "currency_code exchange_rate rate_date"
    rates = run("gold_dim_currency", columns, sap_sales_orders=QUOTES)
    assert rates == [
        ("EUR", "1.25", "2025-03-01"),
        ("GBP", None, None),
        ("USD", "1", "2026-01-01"),
    ]


def test_cross_erp_merge_keeps_latest_order_and_prefers_sage_on_ties(run):
    sage_orders = [
        order("A", DAY),
        make_change("2025-01-01", order_id="B", total_amount=Decimal(2)),
    ]
    assert run(
        "cross_erp_order_merge",
        "order_number source_system sources totals_differ",
        sage_sales_orders=sage_orders,
        sap_sales_orders=QUOTES[:3],
    ) == [
        ("A", "sage", ["sage", "sap"], True),
        ("B", "sap", ["sage", "sap"], False),
        ("C", "sap", ["sap"], False),
    ]


def test_unknown_products_are_aggregated_after_selecting_closing_stock(run):
    readings = [("K", 1, 5), ("X", 1, 1), ("Y", 1, 2), ("X", 3, 10)]
    assert run(
        "product_drill_across",
        "product_sku month quantity_shipped closing_stock",
        product_master=[make_change(DAY, product_sku="K")],
        custom_inventory=[
            make_stock_reading(sku, f"2025-0{month}-09", quantity)
            for sku, month, quantity in readings
        ],
        shipment_lines=[shipment("S", 1, "2025-04-30", 3)],
    ) == [
        (None, "2025-01-01", "0", "3"),
        (None, "2025-03-01", "0", "12"),
        ("K", "2025-01-01", "0", "5"),
        ("K", "2025-04-01", "3", "5"),
    ]


def test_latency_uses_earliest_finishing_run_and_treats_four_hours_as_on_time(run):
    def make_log_entry(log_id: int, job: str, start_hour: int, end_hour: int) -> dict:
        run_times = {
            "start_time": at(f"{DAY}T0{start_hour}"),
            "end_time": at(f"{DAY}T0{end_hour}"),
        }
        return dict(
            run_times, log_id=log_id, job_id=str(log_id), job_name=job, status="Success"
        )

    runs = [("bronze_sage_sales_orders", 1, 9), ("bronze_sage_sales_orders", 2, 3)]
    runs += [
        ("silver_sales_orders", 3, 4),
        ("gold_fact_sales", 4, 5),
        ("gold_fact_sales", 4, 3),
    ]
    change_times = [
        ("00:59:59.5", "01"),
        ("00:59:59", "01"),
        ("00", "00:59"),
        ("02", "02:01"),
    ]
    assert run(
        "order_gold_latency",
        "outcome latency_seconds",
        job_log=[make_log_entry(log_id, *args) for log_id, args in enumerate(runs)],
        sage_sales_orders=[
            make_change(f"{DAY}T{modified}", f"{DAY}T{landed}")
            for modified, landed in change_times
        ],
    ) == [
        ("before_log", None),
        ("late", 14_401),
        ("on_time", 14_400),
        ("pending", None),
    ]
