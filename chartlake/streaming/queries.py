"""Streaming jobs that process all available files of an export and then stop."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.exports import (
    REPORT_DAY,
    import_queue,
    read_export,
    stream_export,
)
from chartlake.sources.queue import TagQueue
from chartlake.sources.scratch import new_folder
from chartlake.streaming import arrivals
from chartlake.streaming.counts import HourlyCategoryCounts, WeeklyTagCounts
from chartlake.streaming.drain import drain_queue
from chartlake.streaming.stays import ChartSessions
from chartlake.trends.lookup import build_request_keys
from chartlake.trends.rows import summarize_rows
from chartlake.trends.store import TrendStore


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed chart pages and return one counter reading per video and fetch."""
    root = new_folder(spark, "page-stream")
    readings = arrivals.readings_table(spark, f"{root}/readings")
    pages = stream_export(spark, data_dir, "chart_pages")
    arrivals.ingest_readings(pages, readings, f"{root}/rejected", f"{root}/checkpoint")
    return readings.read(missing_ok=True)


def stream_tag_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue new tags from the snapshot stream and return the queued (day, tag) pairs."""
    root = new_folder(spark, "tag-stream")
    queue = TagQueue(spark, f"{root}/queue")
    arrivals.queue_new_tags(
        _stream_snapshots(spark, data_dir), queue, f"{root}/checkpoint"
    )
    return queue.queued()


def drain_tag_queue(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DAY
) -> DataFrame:
    """Drain the queue, writing each item's lookup requests, and return the ledger."""
    queue = import_queue(spark, data_dir)

    def write_requests(items: DataFrame) -> None:
        build_request_keys(items).write.parquet(new_folder(spark, "requests"))

    drain_queue(queue, write_requests, run_date)
    return queue.ledger().select("item", "status", "n_rows", "n_tags", "first_day")


def stream_trend_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of puts into a store and return a summary per row key."""
    root = new_folder(spark, "put-stream")
    store = TrendStore(spark, f"{root}/store")
    arrivals.upsert_puts(
        stream_export(spark, data_dir, "trend_puts"), store, f"{root}/checkpoint"
    )
    return summarize_rows(store.rows())


def stream_weekly_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct videos per tag for each trailing week."""
    counts = WeeklyTagCounts(spark, new_folder(spark, "weekly-tags"))
    counts.follow(_stream_snapshots(spark, data_dir))
    return counts.read()


def stream_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots and distinct videos per fetch hour and category title."""
    read_categories = partial(read_export, spark, data_dir, "category_snapshots")
    counts = HourlyCategoryCounts(
        spark, new_folder(spark, "category-hours"), read_categories
    )
    counts.follow(_stream_snapshots(spark, data_dir))
    return counts.read()


def stream_chart_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each video's chart appearances with a 12-hour inactivity gap."""
    sessions = ChartSessions(spark, new_folder(spark, "chart-stays"))
    sessions.follow(_stream_snapshots(spark, data_dir))
    return sessions.read()


def _stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_export(spark, data_dir, "video_snapshots")
