"""Helpers for building and checking small test tables. All rows are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake import schemas

DAY = date(2024, 1, 29)


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def jan(day: int) -> date:
    return date(2024, 1, day)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_snapshot(video_id: str, fetch_time: str | None = None, **columns) -> dict:
    """Build a snapshot row whose partition defaults to the date prefix of ``fetch_time``."""
    partition_dt = fetch_time[:10] if fetch_time else DAY.isoformat()
    return {
        "id": video_id,
        "fetch_time": fetch_time,
        "partition_dt": partition_dt,
        **columns,
    }


def make_snapshots_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, schemas.VIDEO_SNAPSHOTS, rows)


def put(
    put_id: int,
    row_key: str,
    put_time: str,
    cells: Mapping | None,
    tag: str | None = None,
) -> dict:
    return {
        "put_id": put_id,
        "row_key": row_key,
        "put_time": utc(put_time),
        "meta": None if tag is None else {"date": row_key[:10], "tag": tag},
        "cells": None if cells is None else list(cells.items()),
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=repr)


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows of ``df`` equal ``expected``, ignoring order."""

    def normalize_row(row: tuple) -> str:
        return repr(
            [
                value.isoformat() if isinstance(value, datetime) else value
                for value in row
            ]
        )

    assert Counter(map(normalize_row, collect_sorted_rows(df))) == Counter(
        map(normalize_row, expected)
    )


def capture_new_files(write: Callable[[], object], directory: Path) -> dict[str, bytes]:
    """Call ``write`` and return the new non-hidden files it creates under ``directory``."""
    existing_files = read_data_files(directory)
    write()
    return {
        name: data
        for name, data in read_data_files(directory).items()
        if name not in existing_files
    }


def read_data_files(directory: Path | str) -> dict[str, bytes]:
    """Return the contents of non-hidden files under ``directory``, keyed by relative path."""
    paths = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*")
        if path.is_file()
    )
    return {
        str(path): (directory / path).read_bytes()
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
