"""Run the scheduled jobs on an export, replaying recorded responses in place of the live service."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.snapshots import TrailingWindow
from chartlake.plans.backlog import release_quarantined
from chartlake.plans.catch_up import catch_up_nights
from chartlake.plans.publish import publish_charts, publish_reports
from chartlake.plans.queue_tags import backfill_queue, queue_day
from chartlake.plans.refresh import (
    RunFailed,
    TrendTables,
    summarize_day_keys,
    refresh_trends,
    requeue_failed,
    run_nightly_refresh,
)
from chartlake.session import run_concurrently
from chartlake.sources.exports import (
    REPORT_DAY,
    import_queue,
    import_snapshots,
    read_export,
)
from chartlake.sources.queue import TagQueue
from chartlake.sources.scratch import new_folder
from chartlake.sources.tables import category_table
from chartlake.trends.lookup import (
    NO_WAIT_POLICY,
    InterestService,
    enrich_with_trends,
    create_replay_service,
)


def daily_unique_tags(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Enqueue and return one day's distinct tags."""
    queue = TagQueue(spark, new_folder(spark, "queue"))
    return queue_day(import_snapshots(spark, data_dir, day).read([day]), queue, day)


def backfill_tag_queue(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORT_DAY - timedelta(weeks=1),
    last: date = REPORT_DAY,
) -> DataFrame:
    """Enqueue and return the tags in the date range that were missing from the queue."""
    videos = read_export(spark, data_dir, "video_snapshots")
    return backfill_queue(videos, import_queue(spark, data_dir), first, last)


def quarantine_queue_items(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DAY
) -> DataFrame:
    """Quarantine invalid queue items and return their rows."""
    queue = import_queue(spark, data_dir)
    queue.quarantine_damaged(run_date)
    return queue.quarantined()


def release_quarantined_tags(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DAY
) -> DataFrame:
    """Quarantine invalid items, then requeue and return their valid tags missing from the queue."""
    queue = import_queue(spark, data_dir)
    queue.quarantine_damaged(run_date)
    return release_quarantined(queue)


def refresh_tag_trends(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_DAY
) -> DataFrame:
    """Drain the queue and return the stored hourly series, or per-tag failures if the run fails."""
    tables = TrendTables(spark, new_folder(spark, "trends"))
    queue = import_queue(spark, data_dir)
    with suppress(RunFailed):
        refresh_trends(
            queue,
            tables,
            _load_recorded_service(spark, data_dir),
            run_date,
            NO_WAIT_POLICY,
        )
    return tables.series.read()


def requeue_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the queued tags, then requeue the unanswered ones for a later run and return them."""
    tables = TrendTables(spark, new_folder(spark, "trends"))
    queued_df = read_export(spark, data_dir, "tag_queue")
    tables.answers.append(
        enrich_with_trends(
            queued_df, _load_recorded_service(spark, data_dir), NO_WAIT_POLICY
        )
    )
    days = [date.fromisoformat(day) for day in tables.answers.partitions()]
    return requeue_failed(TagQueue(spark, new_folder(spark, "queue")), tables, days)


def nightly_tag_trends_run(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run one nightly refresh on the existing store and return the day's cell counts per row key."""
    tables = TrendTables(spark, new_folder(spark, "trends"))
    tables.store.upsert(read_export(spark, data_dir, "trend_puts"))
    videos = read_export(spark, data_dir, "video_snapshots")
    queue = TagQueue(spark, new_folder(spark, "queue"))
    with suppress(RunFailed):
        run_nightly_refresh(
            videos,
            queue,
            tables,
            _load_recorded_service(spark, data_dir),
            day,
            NO_WAIT_POLICY,
        )
    return summarize_day_keys(tables, day)


def catch_up_trend_nights(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 24),
    last: date = date(2024, 1, 31),
) -> DataFrame:
    """Backfill missed nightly runs on the existing store and return a summary row per day."""
    tables = TrendTables(spark, new_folder(spark, "trends"))
    tables.store.upsert(read_export(spark, data_dir, "trend_puts"))
    videos = read_export(spark, data_dir, "video_snapshots")
    queue = TagQueue(spark, new_folder(spark, "queue"))
    return catch_up_nights(
        videos,
        queue,
        tables,
        _load_recorded_service(spark, data_dir),
        first,
        last,
        NO_WAIT_POLICY,
    )


def publish_weekly_reports(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Publish the nine weekly reports and return their manifest."""
    read = partial(read_export, spark, data_dir)
    return publish_reports(
        read("video_snapshots"),
        read("category_snapshots"),
        read("trend_puts"),
        TrailingWindow(as_of),
        new_folder(spark, "reports"),
    )


def publish_chart_data(
    spark: SparkSession, data_dir: str, day: date = date(2024, 1, 24)
) -> DataFrame:
    """Load the export into lake tables, then publish and return a past day's seven chart datasets."""
    read = partial(read_export, spark, data_dir)
    root = new_folder(spark, "lake")
    categories = category_table(spark, f"{root}/categories")
    store = TrendTables(spark, root).store
    videos, *_ = run_concurrently(
        spark,
        [
            partial(import_snapshots, spark, data_dir),
            partial(categories.append, read("category_snapshots")),
            partial(store.upsert, read("trend_puts")),
        ],
    )
    input_dfs = videos.read(), categories.read(), store.rows(), read("stop_words")
    return publish_charts(*input_dfs, day, f"{root}/reports")


def _load_recorded_service(spark: SparkSession, data_dir: str) -> InterestService:
    return create_replay_service(read_export(spark, data_dir, "interest_responses"))
