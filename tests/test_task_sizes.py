"""Test that hourly series are partitioned into tasks by series count, without extra shuffles."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas, session
from chartlake.plans.refresh import TrendTables, store_trends
from chartlake.sources.tables import Table
from chartlake.trends.archive import import_archive
from chartlake.trends.lookup import (
    LOOKUP_RESULTS_SCHEMA,
    NO_WAIT_POLICY,
    InterestService,
)
from chartlake.trends.rows import describe_rows
from chartlake.trends.series import pack_trend_rows, count_packed_cells
from chartlake.trends.store import TrendStore
from tests.builders import DAY, assert_rows, make_df, put, utc
from tests.test_physical_plans import get_physical_plan


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(session, "SERIES_PER_TASK", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def rows_per_file(folder) -> list[int]:
    return [pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet")]


def test_large_archive_partition_is_written_by_multiple_tasks(spark, tmp_path):
    day_dir = tmp_path / "archive/2024-01-29"
    day_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({f"tag{n}": [n] * 168 for n in range(200)}), day_dir / "tags1.parquet"
    )
    import_archive(spark, str(day_dir.parent), str(tmp_path / "series"))
    row_counts = rows_per_file(tmp_path / "series")
    assert sum(row_counts) == 200 * 168 and max(row_counts) <= 20 * 168


def count_cell_shuffles(df: DataFrame) -> int:
    exchange_inputs = re.findall(r"\) Exchange\nInput [^\n]*", get_physical_plan(df))
    return sum(
        bool(re.search(r"cells|entry|winner|old|new", line)) for line in exchange_inputs
    )


def test_store_write_shuffles_cells_once(spark, tmp_path, monkeypatch):
    shuffle_counts = []
    original_writer = Table._writer

    def spy_writer(table: Table, df: DataFrame):
        shuffle_counts.append(count_cell_shuffles(df) + table.rebalance)
        return original_writer(table, df)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    store = TrendStore(spark, str(tmp_path))
    puts = [
        put(n, "2024-01-29_a", "2024-01-30", {f"x{n % 2}": str(n)}) for n in range(4)
    ]
    store.replay(make_df(spark, schemas.TREND_PUTS, puts))
    assert shuffle_counts == [1, 1]
    assert describe_rows(store.rows()).first().cells == [("x0", "2"), ("x1", "3")]


def test_skewed_key_is_merged_correctly(spark, tmp_path):
    puts = [
        put(n, "hot", "2024-01-30", {f"x{n % 2}": str(n)}, f"tag {n}")
        for n in range(200)
    ]
    puts += [put(200 + n, "cool", "2024-01-30", {f"x{n}": None}) for n in range(2)]
    store = TrendStore(spark, str(tmp_path))
    store.replay(make_df(spark, schemas.TREND_PUTS, puts))
    assert sorted(
        describe_rows(store.rows()).select("row_key", "meta_tag", "cells").collect()
    ) == [
        ("cool", None, [("x0", None), ("x1", None)]),
        ("hot", "tag 199", [("x0", "198"), ("x1", "199")]),
    ]


def test_large_nightly_refresh_writes_series_with_multiple_tasks(spark, tmp_path):
    hour = utc("2024-01-29 00:00")
    tables = TrendTables(spark, str(tmp_path))
    tags_df = make_df(
        spark, "partition_dt date, tag string", [(DAY, f"tag{n}") for n in range(200)]
    )
    store_trends(
        tables, InterestService(lambda _: [(hour, 1, False)]), NO_WAIT_POLICY, tags_df
    )
    row_counts = rows_per_file(tmp_path / "series/failed=false")
    assert sum(row_counts) == 200 * 168 and max(row_counts) <= 20 * 168


def test_count_packed_cells_matches_packed_row_sizes(spark):
    valid_point = (utc("2024-01-29 00:00"), 1, False)
    late_point = (utc("2024-01-30 00:00"), 1, False)
    points_by_tag = {
        "A": [late_point],
        "a": [valid_point, late_point],
        "B": [valid_point],
        "b": [valid_point] * 2,
        "c": None,
    }
    rows = [
        {"partition_dt": DAY, "tag": tag, "points": points}
        for tag, points in points_by_tag.items()
    ]
    lookup_results_df = make_df(spark, LOOKUP_RESULTS_SCHEMA, rows)
    assert_rows(count_packed_cells(lookup_results_df), [(DAY, 1), (DAY, 1)])
    assert_rows(
        pack_trend_rows(lookup_results_df).select(F.size("cells")), [(1,), (1,)]
    )
