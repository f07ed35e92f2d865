"""Helpers for comparing results with DuckDB queries over the same tables."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in sorted order."""
    return collect_sorted_rows(run_sql(data_dir, query))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    result = result.select(list(columns)) if columns else result
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = [tuple(map(_lists_to_tuples, row.values())) for row in table.to_pylist()]
    # Sort by floating-point columns last so that rounding differences do not change the order.
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def collect_sorted_values(result: DataFrame | pa.Table, column: str) -> list:
    """Collect the values of one column in sorted order."""
    return [value for (value,) in collect_sorted_rows(result, column)]


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the query, with a tolerance for floats."""
    expected = run_sql(data_dir, query)
    result = result if isinstance(result, pa.Table) else result.toArrow()
    assert _get_column_types(result) == _get_column_types(expected)
    actual_rows = collect_sorted_rows(result)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _format_type(field.type)) for field in table.schema]


def _format_type(dtype: pa.DataType) -> str:
    return (
        f"list of {_format_type(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _lists_to_tuples(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _sort_key(value: object) -> tuple:
    is_nan = value != value
    return value is not None, is_nan, 0 if is_nan else value


def _with_tolerance(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
    return value
