"""Test data for landing folders. All names, contacts and malformed strings are synthetic."""

import json
import re
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.config.feeds import Feed, get_all_feeds, get_erp_feeds
from millrace.sources.landing import CONTROL_SCHEMAS

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
}
_change_ids = count(1)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Append one Parquet file to each table, filling missing columns with nulls."""
    for name, rows in tables.items():
        schema_ddl = CONTROL_SCHEMAS.get(name) or get_all_feeds()[name].schema
        fields = [field.split() for field in re.split(r",\s+", schema_ddl.strip())]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"{uuid4().hex}.parquet"
        )
    return str(data_dir)


def make_change(changed: str | None, extracted: str | None = None, **values) -> dict:
    """Build a change record for any feed with a new ID. ``extracted`` defaults to ``changed``."""
    watermarks = {
        feed.watermark_column: changed and at(changed)
        for feed in get_all_feeds().values()
    }
    metadata = {
        "change_id": next(_change_ids),
        "extracted_at": at(extracted or changed),
    }
    return {**watermarks, **metadata, "is_deleted": False, **values}


def _make_skewed_ids(prefix: str, num_ids: int) -> list[str | None]:
    """Return an ID pool with near-duplicates, a null and a hot key that makes up a third of it."""
    other_ids = [f"{prefix}{n}" for n in range(1, num_ids)]
    other_ids += [
        f"{prefix.lower()}0",
        f"{prefix}0 ",
        "",
        "Unknown",
        "\U0001f600",
        "￥",
        None,
    ]
    return [f"{prefix}0"] * (len(other_ids) // 2) + other_ids


# Timestamps on and around every cutoff, on a leap day, and in a DST gap.
_TIMESTAMPS = [at(text) for text in """
        2023-12-15T08:00 2024-02-01 2024-02-29T23:59:59.999999 2024-06-30T12:00 2024-12-31T23:45
        2025-01-01 2025-03-09T02:30 2025-06-30T23:59 2025-07-01 2025-07-02T10:00 2025-09-17
        2025-09-30T23:45 2025-10-01 2025-10-03 2025-11-02T01:30 2025-12-02 2025-12-16 2025-12-30
        2025-12-31T23:59 2026-01-01
    """.split()]
_OUTLIER_TIMESTAMPS = [
    at("1900-01-01"),
    at("1969-12-31T23:59:59.5"),
    at("1970-01-01"),
    None,
]
_LAGS = [
    timedelta(seconds=s) for s in (0, 0, -1.5, 0.25, 900, 900.000001, 14_400, 86_400)
]
_LAGS += [timedelta(days=days) for days in (14, 30, 45)]
_AMOUNTS = [
    Decimal(text) for text in "0 0.0005 0.5 1 1 2.5 7 10 10 12.3457 100 250 -3".split()
]
_AMOUNTS += [Decimal("9999999999.9999"), None]
_STATES = "Draft Submitted Confirmed Shipped Shipped Invoiced Approved Received Closed".split()
_JOBS = ["bronze_sap_invoices", "bronze_sage_invoices", "x", "X"]
_NAMES = [
    "Alder Forge Works Ltd",
    " alder  forge works ltd",
    "Alder Forge Works Ltd.",
    "Ab",
    "",
]
_NAMES += [
    'Émile "Gears", SA',
    "émile gears sa",
    "Birch Valve Company",
    "Birch Valve Compan",
    None,
]

_DOMAINS = {
    "order_id vbeln order_number": _make_skewed_ids("O", 30),
    "invoice_id invnum": _make_skewed_ids("I", 50),
    "shipment_number": _make_skewed_ids("S", 15),
    "po_number": _make_skewed_ids("B", 10),
    "inventory_id": _make_skewed_ids("R", 120),
    "customer_id kunnr kunrg party_id vendor_id supplier_id": _make_skewed_ids("P", 14),
    "warehouse_code": _make_skewed_ids("P", 2),
    "product_sku": _make_skewed_ids("K", 8),
    "line_number order_line_number": [1, 1, 1, 2, 2, 0, None],
    "source_system": ["sage"] * 5 + ["sap"] * 5 + ["custom", "legacy", "SAP", None],
    "party_type": ["customer"] * 4 + ["vendor", "location"] * 2 + ["Customer", None],
    "status": [*_STATES, " shipped ", "RECEIVED", "Cancelled", "D", "", None],
    "statu": [*"ABCDDDEFX", " d", "Shipped", "", None],
    "waers currency_code": [
        "USD",
        "EUR",
        "EUR",
        " eur",
        "GBP",
        "JPY",
        "usd ",
        " ",
        "",
        None,
    ],
    "wkurs": [
        "1.1",
        " 0.00000001 ",
        "9999999999.99999999",
        "0",
        "-1",
        "1,2",
        "1.",
        "2\n",
        None,
    ],
    "bstnk address": ["1 Mill Lane", 'say "hi"\\\n\t ', "x" * 501, "é" * 50, "", None],
    "party_name product_name": [*_NAMES, "Unknown"],
    "country": ["DE", "DE", "DE", "de", None],
    "email": [f"desk{n}@example.invalid" for n in range(14)]
    + [" DESK1@example.invalid", "", None],
    "phone": [f"+00 {n}" for n in range(14)] + ["(00) 1", "n/a", None],
}
_VALUES = {
    column: values for columns, values in _DOMAINS.items() for column in columns.split()
}


def _random_value(rng: Random, column: str, dtype: str):
    values_by_type = {
        "timestamp_ntz": [*_TIMESTAMPS, *_OUTLIER_TIMESTAMPS, at("2099-01-01")],
        "decimal(18,4)": _AMOUNTS,
        "string": ["a", "a", "a", "A", "b ", None],
    }
    return rng.choice(_VALUES.get(column) or values_by_type[dtype])


def _generate_changes(rng: Random, feed: Feed, size: int) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(10 * size), size):
        row = {
            column: _random_value(rng, column, dtype)
            for column, dtype in feed.columns.items()
        }
        extracted_at = rng.choice(_TIMESTAMPS)
        is_outlier = rng.random() < 0.1
        changed_at = (
            rng.choice(_OUTLIER_TIMESTAMPS)
            if is_outlier
            else extracted_at - rng.choice(_LAGS)
        )
        row |= {feed.watermark_column: changed_at, "is_deleted": rng.random() < 0.15}
        payload = rng.choice(rows) if rows and rng.random() < 0.1 else row
        rows.append(payload | {"change_id": change_id, "extracted_at": extracted_at})
    return rows + rng.sample(rows, size // 10) + rows[:1] * (size // 2)


def _generate_job_log(rng: Random, size: int) -> list[dict]:
    rows = []
    for log_id in range(size):
        start = rng.choice(_TIMESTAMPS[-5:]) + timedelta(
            microseconds=rng.choice([0, 999])
        )
        end = start + timedelta(
            seconds=rng.choice([-2, 0.0005, 1, 1, 7.0015, 70, 300, 9000])
        )
        rows.append(
            {
                "log_id": log_id,
                "job_name": rng.choice(_JOBS),
                "job_id": rng.choice(_make_skewed_ids("J", 150)) or "none",
                "start_time": start,
                "end_time": rng.choice([end] * 9 + [None]),
                "status": rng.choice(
                    ["Success"] * 5 + ["Failed", "Running", "Cancelled", "ok"]
                ),
                "rows_processed": rng.choice([0, 5, 5, 1000, 2_000_000_000]),
                "error_message": rng.choice(["disk full", "timeout", "", None]),
                "created_at": start + timedelta(minutes=rng.choice([0, 1, 59, 60])),
            }
        )
    return rows


def _generate_dead_letters(rng: Random, size: int) -> list[dict]:
    rows = []
    for dead_letter_id in range(size):
        feed = rng.choice(get_erp_feeds())
        watermarks = ["2025-03-09T02:30:00"] * 6
        watermarks += ["2025-02-30T00:00:00", "2025-03-09 02:30:00", 5, None]
        fields = {
            feed.record_key[0]: rng.choice(["K1", "K2", "K3", "", None]),
            feed.watermark_column: rng.choice(watermarks),
            feed.amount_column: rng.choice([1.00005, -2.5, "3.25", "much", 1e20, None]),
            "extra": {"nested": [1, "}"]},
        }
        payload = json.dumps(fields)
        malformed = [
            payload[:-1],
            f"{payload} and more",
            f"{payload},{payload}",
            f"[{payload}]",
        ]
        malformed += ["null", "", None]
        rows.append(
            {
                "dead_letter_id": dead_letter_id,
                "source_system": rng.choice([feed.source_system] * 8 + ["SAGE", None]),
                "source_table": feed.source_table,
                "payload": rng.choice(
                    [payload] * 14 + [f" {payload}\n", "{}", *malformed]
                ),
                "error_message": rng.choice(["timeout", "", None]),
                "created_at": rng.choice(_TIMESTAMPS),
                "retry_count": rng.randint(-1, 4),
                "resolved_at": rng.choice([None, None, None, _TIMESTAMPS[0]]),
            }
        )
    return rows


def generate_edge_case_tables(seed: int = 1, size: int = 300) -> Tables:
    """Generate all tables from small value pools so ties, nulls and near-duplicates are common."""
    rng = Random(seed)
    tables = {
        name: _generate_changes(rng, feed, size)
        for name, feed in get_all_feeds().items()
    }
    return tables | {
        "job_log": _generate_job_log(rng, size),
        "dead_letter": _generate_dead_letters(rng, size),
    }


def split_into_random_batches(tables: Tables, num_batches: int) -> list[Tables]:
    """Randomly split each table's rows into batches, ignoring timestamp order."""
    shuffled = {
        name: Random(0).sample(rows, len(rows)) for name, rows in tables.items()
    }
    return [
        {name: rows[i::num_batches] for name, rows in shuffled.items()}
        for i in range(num_batches)
    ]
