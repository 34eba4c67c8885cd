"""Test that streaming results are independent of batching, arrival order and replays."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from chartlake.crosscheck import load_reference_sql
from chartlake.functions.times import in_hours
from chartlake.sources.exports import EXPORTED_TABLES, read_export
from chartlake.sources.queue import TagQueue
from chartlake.sources.streams import watch_folder
from chartlake.sources.tables import category_table
from chartlake.streaming import arrivals
from chartlake.streaming.counts import HourlyCategoryCounts, WeeklyTagCounts
from chartlake.streaming.stays import ChartSessions
from chartlake.trends.rows import summarize_rows
from chartlake.trends.store import TrendStore
from tests.awkward_export import write_export
from tests.builders import (
    assert_rows,
    read_data_files,
    make_df,
    make_snapshot,
    make_snapshots_df,
    utc,
    capture_new_files,
)
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("export"), seed=11)


@pytest.fixture
def feed(spark, export, tmp_path, stopping) -> Callable:
    """Run a job over a table split randomly into three files, the last one backdated by years.

    The first batch is replayed to simulate a crash just before its checkpoint commit, and the
    second is interrupted mid-write.
    """

    def run(table: str, job: Callable[[DataFrame], None]) -> None:
        rows = pq.read_table(f"{export}/{table}.parquet")
        order = random.Random(4).sample(range(rows.num_rows), rows.num_rows)
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def write_part(part: int) -> Path:
            pq.write_table(rows.take(order[part::3]), landing_dir / f"{part}.parquet")
            return landing_dir / f"{part}.parquet"

        def process_available() -> None:
            job(
                watch_folder(
                    spark, str(landing_dir), EXPORTED_TABLES[table], "parquet", 1
                )
            )

        write_part(0)
        process_available()
        for commit in tmp_path.glob("checkpoint/commits/*"):
            commit.unlink()
        process_available()
        write_part(1)
        with stopping(3):
            process_available()
        os.utime(write_part(2), (1e9, 1e9))
        process_available()

    return run


def assert_matches_streaming_sql(
    result_df: DataFrame, export: str, query_name: str
) -> None:
    assert_matches_sql(result_df, export, load_reference_sql("streaming", query_name))


def test_readings_match_reference_sql(spark, export, feed, tmp_path):
    readings = arrivals.readings_table(spark, f"{tmp_path}/readings")
    paths = {
        "rejects_path": f"{tmp_path}/rejects",
        "checkpoint": f"{tmp_path}/checkpoint",
    }
    feed("chart_pages", partial(arrivals.ingest_readings, readings=readings, **paths))
    assert_matches_streaming_sql(readings.read(), export, "stream_page_ingest")
    rejects_df = spark.read.parquet(paths["rejects_path"]).select("page_id")
    assert rejects_df.count() == rejects_df.distinct().count() >= 8


def make_hourly_snapshots(
    spark, n_videos: int, hours_expr: str, count_expr: str = "id"
) -> DataFrame:
    """Build one snapshot per video for each hour in `hours_expr`, all on the same day."""
    return (
        spark.range(n_videos)
        .selectExpr("id", f"explode({hours_expr}) AS hour")
        .selectExpr(
            "sha2(hex(id), 256) AS id",
            "make_timestamp(2024, 1, 29, hour, 0, 0) AS fetch_time",
            "date'2024-01-29' AS partition_dt",
            "'10' AS category_id",
            *(
                f"bigint({count_expr}) AS {name}_count"
                for name in ("view", "like", "comment")
            ),
        )
    )


def test_readings_write_size_is_independent_of_partition_size(spark, tmp_path):
    bytes_written = []
    for n_videos in (10, 3_000):
        readings = arrivals.readings_table(spark, f"{tmp_path}/{n_videos}")
        arrivals.add_readings(
            readings, make_hourly_snapshots(spark, n_videos, "sequence(0, 20)")
        )
        add_batch = partial(
            arrivals.add_readings,
            readings,
            make_hourly_snapshots(spark, 10, "array(20, 21)", "null"),
        )
        bytes_written.append(
            sum(map(len, capture_new_files(add_batch, tmp_path).values()))
        )
        assert not capture_new_files(add_batch, tmp_path)
    assert bytes_written[1] < 1.1 * bytes_written[0]
    arrivals.add_readings(
        readings, make_hourly_snapshots(spark, 2, "array(20, 21)", "0")
    )
    assert readings.read().filter("view_count = 0").count() == 21 + 2


def test_readings_batch_scans_only_files_for_its_hours(spark, tmp_path, monkeypatch):
    readings = arrivals.readings_table(spark, f"{tmp_path}/readings")
    filters = []
    for hours_expr in ("array(0, 1)", "sequence(2, 19)", "array(20)"):
        readings.append(make_hourly_snapshots(spark, 100, hours_expr))
    monkeypatch.setattr(
        arrivals,
        "in_hours",
        lambda *args: filters.append(in_hours(*args)) or filters[0],
    )
    arrivals.add_readings(readings, make_hourly_snapshots(spark, 5, "array(1, 20, 21)"))
    assert readings.read().count() == 21 * 100 + 5
    filtered_df = readings.read().filter(filters[0])
    assert len(filtered_df.collect()) == 205
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 305


def test_small_batch_recomputes_only_affected_hours(spark, tmp_path):
    categories = category_table(spark, f"{tmp_path}/categories")
    bytes_written = []

    def append_categories(day: str) -> None:
        categories.append(
            make_df(
                spark,
                categories.schema,
                [{"id": "10", "title": "M", "fetch_time": day}],
            )
        )

    def add_batch(n_videos: int, hours_expr: str, batch_id: int) -> None:
        df = make_hourly_snapshots(spark, n_videos, hours_expr)
        counts.add(
            df.select([df[name].cast("string") for name in df.columns]), batch_id
        )

    append_categories("2024-01-29")
    for n_videos in (10, 3_000):
        counts = HourlyCategoryCounts(spark, f"{tmp_path}/{n_videos}", categories.read)
        add_batch(n_videos, "sequence(0, 20)", 0)
        bytes_written.append(
            sum(
                map(
                    len,
                    capture_new_files(
                        partial(add_batch, 5, "array(21)", 1), tmp_path
                    ).values(),
                )
            )
        )
    assert bytes_written[1] < 1.1 * bytes_written[0]
    # Add a sentinel row that would change the result if its hour were recomputed.
    counts.sightings.append(
        counts.sightings.read().orderBy("hour").limit(1).replace(0, 7, "batch")
    )
    append_categories("2024-01-30")
    add_batch(6, "array(21)", 2)
    assert_rows(
        counts.read().groupBy("n_rows", "n_videos").count(),
        [(3000, 3000, 21), (11, 6, 1)],
    )


def test_tag_queue_matches_reference_sql(spark, export, feed, tmp_path):
    queue = TagQueue(spark, f"{tmp_path}/queue")
    job = partial(
        arrivals.queue_new_tags, queue=queue, checkpoint=f"{tmp_path}/checkpoint"
    )
    feed("video_snapshots", job)
    assert_matches_streaming_sql(queue.queued(), export, "stream_tag_queue")


def test_trend_upserts_match_reference_sql(spark, export, feed, tmp_path):
    store = TrendStore(spark, f"{tmp_path}/store")
    feed(
        "trend_puts",
        partial(arrivals.upsert_puts, store=store, checkpoint=f"{tmp_path}/checkpoint"),
    )
    assert_matches_streaming_sql(
        summarize_rows(store.rows()), export, "stream_trend_upserts"
    )


def test_weekly_tag_counts_match_reference_sql(spark, export, feed, tmp_path):
    counts = WeeklyTagCounts(spark, str(tmp_path))
    feed("video_snapshots", counts.follow)
    assert_matches_streaming_sql(counts.read(), export, "stream_weekly_tag_counts")


def test_observations_are_deduplicated_and_counts_are_compacted_periodically(
    spark, tmp_path
):
    counts = WeeklyTagCounts(spark, str(tmp_path), fold_every=2)
    for batch_id in range(3):
        counts.add(make_snapshots_df(spark, make_snapshot("a", tags="x")), batch_id)
    assert counts.sightings.read().count() == 1 and not counts.counts.exists()
    assert {row.counted for row in counts.read().collect()} == {1}
    counts.add(make_snapshots_df(spark, make_snapshot("b", tags="x")), 3)
    assert not counts.gains.partitions()
    assert [row.counted for row in counts.read().collect()] == [2] * 8


def test_snapshots_are_counted_once_late_categories_arrive(spark, tmp_path):
    categories = category_table(spark, f"{tmp_path}/categories")
    counts = HourlyCategoryCounts(
        spark, f"{tmp_path}/hours", partial(categories.read, missing_ok=True)
    )
    counts.add(
        make_snapshots_df(
            spark, make_snapshot("a", "2024-01-28 08:30:00", category_id="10")
        ),
        0,
    )
    assert counts.read().count() == 0
    category_row = {"id": "10", "title": "M", "fetch_time": "2024-01-28"}
    categories.append(make_df(spark, categories.schema, [category_row]))
    counts.add(
        make_snapshots_df(
            spark, make_snapshot("b", "2024-01-29 08:30:00", category_id="10")
        ),
        1,
    )
    assert_rows(counts.read(), [(utc("2024-01-28 08:00"), "M", 1, 1)])


def test_late_row_rewrites_only_affected_session_partitions(spark, tmp_path):
    sessions = ChartSessions(spark, str(tmp_path))
    sessions.add(
        make_snapshots_df(
            spark, *(make_snapshot("a", f"2024-01-{d} 08:00:00") for d in range(10, 29))
        ),
        0,
    )
    files_before = set(read_data_files(tmp_path / "stays"))
    sessions.add(
        make_snapshots_df(
            spark, *(make_snapshot(id, "2024-01-11 09:00:00") for id in "ab")
        ),
        1,
    )
    rewritten_files = files_before - set(read_data_files(tmp_path / "stays"))
    assert [name.partition("/")[0] for name in rewritten_files] == [
        "end_day=2024-01-11"
    ]
    assert sessions.read().count() == 20


def test_hourly_category_counts_use_categories_fetched_after_stream_start(
    spark, tmp_path
):
    categories = category_table(spark, f"{tmp_path}/categories")
    counts = HourlyCategoryCounts(spark, f"{tmp_path}/hours", categories.read)
    for batch_id, day in enumerate(["2024-01-28", "2024-01-29"]):
        category_row = {
            "id": "10",
            "title": f"Music of {day}",
            "fetch_time": f"{day} 00:00:00",
        }
        categories.append(make_df(spark, categories.schema, [category_row]))
        counts.add(
            make_snapshots_df(
                spark, make_snapshot("a", f"{day} 08:30:00", category_id="10")
            ),
            batch_id,
        )
    assert_rows(
        counts.read(),
        [
            (utc(f"{day} 08:00"), f"Music of {day}", 1, 1)
            for day in ("2024-01-28", "2024-01-29")
        ],
    )


def test_hourly_category_counts_match_reference_sql(spark, export, feed, tmp_path):
    read_categories = partial(read_export, spark, export, "category_snapshots")
    counts = HourlyCategoryCounts(spark, str(tmp_path), read_categories)
    feed("video_snapshots", counts.follow)
    assert_matches_streaming_sql(counts.read(), export, "stream_category_hours")


def test_chart_sessions_match_reference_sql(spark, export, feed, tmp_path):
    sessions = ChartSessions(spark, str(tmp_path))
    feed("video_snapshots", sessions.follow)
    assert_matches_streaming_sql(sessions.read(), export, "stream_chart_sessions")


def test_late_row_merges_sessions_at_gap_of_exactly_twelve_hours(spark, tmp_path):
    sessions = ChartSessions(spark, str(tmp_path))
    times = ["2024-01-01 12:00:00", "2024-01-02 12:00:00", "2024-01-03 00:00:00.001"]
    sessions.add(
        make_snapshots_df(spark, *(make_snapshot("a", time) for time in times)), 0
    )
    assert sessions.read().count() == 3
    sessions.add(
        make_snapshots_df(
            spark, make_snapshot("a", "2024-01-02 00:00:00", view_count=4)
        ),
        1,
    )
    first, second, third = map(utc, times)
    assert_rows(
        sessions.read(), [("a", first, second, 3, 4), ("a", third, third, 1, None)]
    )
