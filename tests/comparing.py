"""Helpers for comparing Spark results with DuckDB results or inline expected rows."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from changefeed.catalog import get_reference_sql
from changefeed.sources.tables import TABLE_SCHEMAS, table_path


def run_reference_sql(name: str, data_dir: str) -> pyarrow.Table:
    """Run the named reference SQL query against a data folder in DuckDB."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(get_reference_sql(name)).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pyarrow.Table, *columns: str
) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        [_strip_timezone(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same(found: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a relative tolerance."""
    assert _column_types(found) == _column_types(expected)
    actual_rows = collect_sorted_rows(found)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _column_types(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(type(value).__name__, value) for value in floats_last]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    return found == expected
