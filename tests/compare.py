"""Helpers for comparing results with each other and with the jobs' reference SQL."""

from collections import Counter
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from millrace.reference_sql import load_queries
from millrace.storage.warehouse import Warehouse


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or sorted(df.columns)).collect()))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return sorted(row[0] for row in df.select(column).collect())


def get_reference_sql(job: Callable) -> str | None:
    package = import_module(job.__module__.rpartition(".")[0])
    return load_queries(package).get(job.__name__)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        return pa.table(conn.sql(sql))


def _column_types(table: pa.Table) -> list:
    """Return the column types, ignoring list element nullability."""
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def assert_tables_match(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column types and rows match, ignoring extra columns in ``actual``."""
    actual = actual.select(expected.column_names)
    assert _column_types(actual) == _column_types(expected)
    sort_keys = [
        field.name for field in expected.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(), key=lambda row: repr([row[name] for name in sort_keys])
        )

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    expected_rows = [
        {name: approx_if_float(value) for name, value in row.items()}
        for row in sort_rows(expected)
    ]
    assert sort_rows(actual) == expected_rows


def assert_matches_reference_sql(
    job: Callable, result_df: DataFrame, data_dir: str | Path
) -> None:
    assert_tables_match(result_df.toArrow(), run_sql(get_reference_sql(job), data_dir))


def get_step_outcomes(warehouse: Warehouse, load_id: str) -> dict[str, tuple[str, int]]:
    """Return the latest status and processed row count for each step of a load."""
    records = warehouse.run_log.read().orderBy("log_id").collect()
    return {
        r.job_name: (r.status, r.rows_processed)
        for r in records
        if r.load_id == load_id
    }
