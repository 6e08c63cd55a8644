"""Order-insensitive row comparisons, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected)), key=_sort_key
    )


def collect_by_key(result: DataFrame | Iterable[dict], key: str) -> dict:
    """Index rows by the ``key`` column, asserting that it is unique."""
    rows = collect_rows(result) if isinstance(result, DataFrame) else list(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert [_normalise_type(field.type) for field in actual.schema] == [
        _normalise_type(field.type) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists contain the same rows, ignoring order."""
    assert len(actual) == len(expected)
    pairs = zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    )
    for actual_row, expected_row in pairs:
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def _normalise_type(dtype: pa.DataType) -> object:
    if pa.types.is_list(dtype):
        return [_normalise_type(dtype.value_type)]
    if pa.types.is_struct(dtype):
        return {field.name: _normalise_type(field.type) for field in dtype}
    return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, float(f"{value:.9g}"))
    return (0,) if value is None else (1, value)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return got.keys() == wanted.keys() and all(
            _values_equal(got[key], wanted[key]) for key in got
        )
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_equal, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
