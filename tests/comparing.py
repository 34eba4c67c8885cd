"""Helpers for comparing Spark results against DuckDB reference results."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.sources.exports import EXPORTED_TABLES


def data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def connect_duckdb(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in EXPORTED_TABLES:
        path = Path(export_dir, f"{table}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{pattern}'")
    return connection


def assert_matches_sql(result_df: DataFrame, export_dir: str, sql: str) -> None:
    """Assert that columns, types and rows (in any order) match, with doubles to nine digits."""
    assert_tables_equal(
        result_df.toArrow(), connect_duckdb(export_dir).sql(sql).to_arrow_table()
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _normalize_type(dtype: pa.DataType) -> object:
    if pa.types.is_timestamp(dtype):
        return "timestamp"
    if pa.types.is_list(dtype):
        return [_normalize_type(dtype.value_type)]
    if pa.types.is_struct(dtype):
        return {field.name: _normalize_type(field.type) for field in dtype}
    return str(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-15)
    return ours == theirs
