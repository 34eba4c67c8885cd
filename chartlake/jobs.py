"""Command-line jobs. Each takes paths and dates, and is safe to rerun.

If a job returns a DataFrame, it is displayed as the job's summary.
"""

from __future__ import annotations

import inspect
import logging
import pkgutil
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.functions.tags import TAG_SEPARATOR
from chartlake.functions.trend_keys import trend_row_key
from chartlake.functions.values import WATCH_URL
from chartlake.lake import ingest, migrate, upkeep
from chartlake.lake.latest import LatestVideoState
from chartlake.lake.validate import validate_snapshots
from chartlake.operators.snapshots import TrailingWindow, filter_date_range, date_range
from chartlake.plans import backlog as salvage
from chartlake.plans import publish as publishing
from chartlake.plans.catch_up import catch_up_nights
from chartlake.plans.queue_tags import backfill_queue, queue_day
from chartlake.plans.refresh import (
    TrendTables,
    refresh_trends,
    requeue_failed,
    run_nightly_refresh,
)
from chartlake.reports import backfill
from chartlake.sources import catalog
from chartlake.sources.exports import EXPORTED_TABLES
from chartlake.sources.queue import TagQueue
from chartlake.sources.report_folders import read_report
from chartlake.sources.streams import watch_folder
from chartlake.sources.tables import category_table, no_rows, snapshot_table
from chartlake.streaming import arrivals
from chartlake.streaming.counts import HourlyCategoryCounts, WeeklyTagCounts
from chartlake.streaming.stays import ChartSessions
from chartlake.trends import archive, wide
from chartlake.trends.lookup import InterestService, create_replay_service
from chartlake.trends.requests import LookupPolicy
from chartlake.trends.rows import unpack_trend_rows
from chartlake.trends.store import rekey_store

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame | None]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def ingest_charts(spark: SparkSession, pages: str, videos: str, rejects: str) -> None:
    """Append landed chart pages to the snapshot table."""
    ingest.ingest_chart_pages(_pages(spark, pages), videos, rejects)


@job
def ingest_categories(
    spark: SparkSession, pages: str, categories: str, rejects: str
) -> None:
    """Append landed category pages to the category table."""
    ingest.ingest_category_pages(_pages(spark, pages), categories, rejects)


@job
def append(spark: SparkSession, staged: str, videos: str) -> DataFrame:
    """Append staged rows that are not already in the snapshot table."""
    return ingest.append_new_snapshots(
        snapshot_table(spark, videos), _read_snapshots(spark, staged)
    )


@job
def migrate_snapshots(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Migrate daily folders of legacy and current files to one table and summarize each folder."""
    return migrate.migrate_day_folders(source, snapshot_table(spark, output)).orderBy(
        "folder"
    )


@job
def migrate_categories(spark: SparkSession, source: str, output: str) -> None:
    """Migrate legacy and current category files to one table with the current schema."""
    row_counts = migrate.migrate_table(source, category_table(spark, output))
    log.info("migrated %d rows", sum(row_counts.values()))


@job
def describe(spark: SparkSession, source: str) -> DataFrame:
    """Show the columns in an ORC table's files, with their types and counts."""
    return upkeep.describe_columns(spark, {source: source})


@job
def list_displaced(spark: SparkSession, source: str, keep_days: int = 7) -> None:
    """Print a table's superseded folders past the retention period, for the retention tool."""
    cutoff_date = datetime.now(UTC).date() - timedelta(days=keep_days)
    for folder in upkeep.list_superseded_folders(spark, source, cutoff_date):
        print(folder)


@job
def register(
    spark: SparkSession,
    videos: str,
    staged: str,
    categories: str,
    database: str = "default",
) -> None:
    """Register the tables and the typed view in the catalog, and discover new partitions."""
    catalog.register_table(f"{database}.videos", snapshot_table(spark, videos))
    catalog.register_table(f"{database}.videos_new", snapshot_table(spark, staged))
    catalog.register_table(f"{database}.categories", category_table(spark, categories))
    catalog.register_typed_view(spark, f"{database}.typed_videos", f"{database}.videos")


@job
def inventory(spark: SparkSession, videos: str) -> DataFrame:
    """Show row, file, byte and empty file counts per partition of the snapshot table."""
    return upkeep.partition_inventory(snapshot_table(spark, videos))


@job
def compact(spark: SparkSession, videos: str, first: date, last: date) -> DataFrame:
    """Compact small files and remove exact duplicates in a date range of the snapshot table."""
    return upkeep.compact(snapshot_table(spark, videos), date_range(first, last))


@job
def validate(
    spark: SparkSession,
    videos: str,
    categories: str,
    output: str,
    quarantine: str,
    first: date,
    last: date,
) -> DataFrame:
    """Split the snapshots in a date range into valid and quarantined rows."""
    snapshots = migrate.read_all_columns(
        snapshot_table(spark, videos), date_range(first, last)
    )
    return validate_snapshots(
        snapshots, category_table(spark, categories).read(), output, quarantine
    )


@job
def merge_state(spark: SparkSession, staged: str, state: str) -> None:
    """Upsert snapshots into the table of each video's latest title and counters."""
    LatestVideoState(spark, state).merge(_read_snapshots(spark, staged))


@job
def queue_tags(spark: SparkSession, videos: str, queue: str, day: date) -> None:
    """Queue a day's distinct tags for lookup."""
    queued = queue_day(
        _read_snapshots(spark, videos, [day]), TagQueue(spark, queue), day
    )
    log.info("queued %d tags for %s", queued.count(), day)


@job
def backfill_tags(
    spark: SparkSession, videos: str, queue: str, first: date, last: date
) -> None:
    """Backfill the queue with missed or late-arriving tags for a date range."""
    snapshots = _read_snapshots(spark, videos, date_range(first, last))
    queued = backfill_queue(snapshots, TagQueue(spark, queue), first, last)
    log.info("queued %d missing tags", queued.count())


@job
def import_backlog(spark: SparkSession, backlog: str, queue: str, day: date) -> None:
    """Import a folder of plain ORC tag datasets into the queue, quarantining unreadable ones."""
    salvage.import_backlog(backlog, TagQueue(spark, queue), day)


@job
def release(spark: SparkSession, queue: str) -> None:
    """Queue the usable tags from quarantined items."""
    log.info(
        "released %d tags", salvage.release_quarantined(TagQueue(spark, queue)).count()
    )


@job
def refresh(
    spark: SparkSession,
    queue: str,
    trends: str,
    service: str,
    day: date,
    pause: float = LookupPolicy.pause_seconds,
    backoff: float = LookupPolicy.backoff_seconds,
    retries: int = LookupPolicy.retries,
    timeout: float = LookupPolicy.timeout_seconds,
) -> None:
    """Look up every queued tag, store its search interest and report the outcomes."""
    policy = LookupPolicy(retries, backoff, pause, timeout_seconds=timeout)
    tables = TrendTables(spark, trends)
    report = refresh_trends(
        TagQueue(spark, queue), tables, _resolve_service(spark, service), day, policy
    )
    log.info("%s", report)


@job
def retry_failed(
    spark: SparkSession, queue: str, trends: str, first: date, last: date
) -> None:
    """Requeue the tags whose lookups failed."""
    days = date_range(first, last)
    queued = requeue_failed(TagQueue(spark, queue), TrendTables(spark, trends), days)
    log.info("queued %d tags again", queued.count())


@job
def nightly(
    spark: SparkSession,
    videos: str,
    queue: str,
    trends: str,
    service: str,
    day: date,
    pause: float = LookupPolicy.pause_seconds,
    backoff: float = LookupPolicy.backoff_seconds,
    retries: int = LookupPolicy.retries,
    timeout: float = LookupPolicy.timeout_seconds,
) -> None:
    """Queue a day's tags, look them up and merge the series into the store."""
    keys = run_nightly_refresh(
        _read_snapshots(spark, videos, [day]),
        TagQueue(spark, queue),
        TrendTables(spark, trends),
        _resolve_service(spark, service),
        day,
        LookupPolicy(retries, backoff, pause, timeout_seconds=timeout),
    )
    log.info("the store holds %d series for %s", keys.count(), day)


@job
def catch_up(
    spark: SparkSession,
    videos: str,
    queue: str,
    trends: str,
    service: str,
    first: date,
    last: date,
    pause: float = LookupPolicy.pause_seconds,
    backoff: float = LookupPolicy.backoff_seconds,
    retries: int = LookupPolicy.retries,
    timeout: float = LookupPolicy.timeout_seconds,
) -> DataFrame:
    """Backfill and summarize missed nightly runs. Raises if any fails, leaving its tags queued."""
    nightly_runs = catch_up_nights(
        _read_snapshots(spark, videos, date_range(first, last)),
        TagQueue(spark, queue),
        TrendTables(spark, trends),
        _resolve_service(spark, service),
        first,
        last,
        LookupPolicy(retries, backoff, pause, timeout_seconds=timeout),
    ).orderBy("as_of")
    if failed_dates := [
        str(run.as_of) for run in nightly_runs.filter("status = 'failed'").collect()
    ]:
        nightly_runs.show(len(date_range(first, last)))
        raise RuntimeError(
            f"these nights failed and stay in the queue: {', '.join(failed_dates)}"
        )
    return nightly_runs


@job
def import_archive(spark: SparkSession, source: str, output: str) -> None:
    """Import archived wide-format trend files with no time column into a long hourly table."""
    log.info(
        "imported %d days",
        len(archive.import_archive(spark, source, output).partitions()),
    )


@job
def rekey(spark: SparkSession, trends: str, output: str) -> None:
    """Copy the keyed store to a new trends folder with the lowercase keys that reports use."""
    source_store, target_store = (
        TrendTables(spark, root).store for root in (trends, output)
    )
    log.info(
        "the new store has %d keys",
        rekey_store(source_store.rows(), source_store.table.path, target_store).count(),
    )


@job
def get_series(
    spark: SparkSession,
    trends: str,
    tags: str,
    first: date,
    last: date,
    output: str = "",
) -> DataFrame | None:
    """Look up hourly series by row key for the given tags and dates, and write or show them."""
    day_tag_pairs = [
        (day, tag)
        for day in date_range(first, last)
        for tag in tags.split(TAG_SEPARATOR)
    ]
    lookups = spark.createDataFrame(day_tag_pairs, "day date, tag string")
    keys = lookups.select(trend_row_key("day", "tag").alias("row_key"))
    series = unpack_trend_rows(TrendTables(spark, trends).store.get(keys))
    return (
        series.write.parquet(output)
        if output
        else series.orderBy("as_of", "tag", "hour")
    )


@job
def export_wide(spark: SparkSession, trends: str, tags: str, output: str) -> DataFrame:
    """Export the stored series for the given tags in wide format, one row per day and hour."""
    trend_rows = TrendTables(spark, trends).store.rows()
    return wide.export_wide(trend_rows, tags.split(TAG_SEPARATOR), output)


@job
def publish(
    spark: SparkSession,
    videos: str,
    categories: str,
    trends: str,
    output: str,
    day: date,
    url_prefix: str = WATCH_URL,
) -> DataFrame:
    """Publish the nine weekly reports for a date and show their manifest."""
    return publishing.publish_reports(
        _read_snapshots(spark, videos),
        category_table(spark, categories).read(),
        _read_weekly_series(spark, trends, day),
        TrailingWindow(day),
        output,
        url_prefix,
    )


@job
def publish_charts(
    spark: SparkSession,
    videos: str,
    categories: str,
    trends: str,
    stop_words: str,
    output: str,
    day: date,
) -> DataFrame:
    """Publish the seven chart datasets for a date and show their row counts."""
    charts = publishing.publish_charts(
        _read_snapshots(spark, videos),
        category_table(spark, categories).read(),
        _read_weekly_series(spark, trends, day),
        _stop_words(spark, stop_words),
        day,
        output,
    )
    return charts.groupBy("chart").count()


@job
def show_report(spark: SparkSession, reports: str, report: str, day: date) -> DataFrame:
    """Show the first rows of a published report."""
    return read_report(spark, reports, day, report)


@job
def backfill_reports(
    spark: SparkSession, videos: str, output: str, first: date, last: date
) -> None:
    """Recompute the top tags and the most charted videos for a range of report dates."""
    report_builders = {
        "top_tags": backfill.top_tags_by_day,
        "popular": backfill.popular_videos_by_day,
    }
    for name, build_report in report_builders.items():
        report = build_report(_read_snapshots(spark, videos), first, last)
        backfill.save_by_day(report, f"{output}/{name}", first, last)


@job
def follow_pages(spark: SparkSession, pages: str, output: str, every: str = "") -> None:
    """Stream incoming chart pages into a table of counter readings."""
    page_stream = watch_folder(spark, pages, schemas.LANDED_PAGES, "parquet")
    readings = arrivals.readings_table(spark, f"{output}/readings")
    arrivals.ingest_readings(
        page_stream, readings, f"{output}/rejected", f"{output}/checkpoint", every
    )


@job
def follow_tags(spark: SparkSession, landing: str, queue: str, every: str = "") -> None:
    """Queue each day's new tags from the snapshot stream."""
    checkpoint = f"{queue}/checkpoint"
    arrivals.queue_new_tags(
        _read_snapshot_stream(spark, landing), TagQueue(spark, queue), checkpoint, every
    )


@job
def follow_puts(spark: SparkSession, puts: str, trends: str, every: str = "") -> None:
    """Upsert a stream of puts into the keyed store."""
    put_stream = watch_folder(spark, puts, schemas.TREND_PUTS, "parquet")
    arrivals.upsert_puts(
        put_stream, TrendTables(spark, trends).store, f"{trends}/checkpoint", every
    )


@job
def follow_tag_counts(
    spark: SparkSession, landing: str, output: str, every: str = ""
) -> None:
    """Update video counts per tag and trailing week from the snapshot stream."""
    WeeklyTagCounts(spark, output).follow(_read_snapshot_stream(spark, landing), every)


@job
def follow_category_hours(
    spark: SparkSession, landing: str, categories: str, output: str, every: str = ""
) -> None:
    """Update counts per fetch hour and category title from the snapshot stream."""
    hourly_counts = HourlyCategoryCounts(
        spark, output, category_table(spark, categories).read
    )
    hourly_counts.follow(_read_snapshot_stream(spark, landing), every)


@job
def follow_stays(
    spark: SparkSession, landing: str, output: str, every: str = ""
) -> None:
    """Update each video's chart sessions from the snapshot stream."""
    ChartSessions(spark, output).follow(_read_snapshot_stream(spark, landing), every)


@job
def query(
    spark: SparkSession, name: str, export: str, output: str = ""
) -> DataFrame | None:
    """Run a query over an export, and write the result as Parquet or show its first rows."""
    result = _resolve_query(name)(spark, export)
    return result.write.parquet(output) if output else result


@job
def analyze(
    spark: SparkSession,
    name: str,
    day: date,
    videos: str = "",
    categories: str = "",
    trends: str = "",
    pages: str = "",
    stop_words: str = "",
    output: str = "",
) -> DataFrame | None:
    """Run a report, analysis or model on the lake as of a given date."""
    readers = {
        "video_snapshots": (
            videos,
            lambda: filter_date_range(_read_snapshots(spark, videos), None, day),
        ),
        "category_snapshots": (
            categories,
            lambda: category_table(spark, categories).read(),
        ),
        "trend_puts": (trends, lambda: TrendTables(spark, trends).store.rows()),
        "chart_pages": (pages, partial(_pages, spark, pages)),
        "stop_words": (stop_words, partial(_stop_words, spark, stop_words)),
        # After migration, the legacy partitions are already in the snapshot table.
        "legacy_snapshots": (
            videos,
            partial(no_rows, spark, EXPORTED_TABLES["legacy_snapshots"]),
        ),
    }
    configured_readers = {
        table: reader for table, (path, reader) in readers.items() if path
    }
    date_args = {
        "week": TrailingWindow(day),
        "as_of": day,
        "day": day,
        "first": day,
        "last": day,
    }
    query_fn = _resolve_query(name)
    query_kwargs = {
        key: date_args[key]
        for key in inspect.signature(query_fn).parameters
        if key in date_args
    }
    result = query_fn(spark, configured_readers, **query_kwargs)
    return result.write.parquet(output) if output else result


def _resolve_query(name: str) -> Callable[..., DataFrame]:
    package, _, function_name = name.partition(".")
    return pkgutil.resolve_name(f"chartlake.{package}.queries:{function_name}")


def _read_weekly_series(spark: SparkSession, trends: str, day: date) -> DataFrame:
    return TrendTables(spark, trends).store.rows(
        date_range(TrailingWindow(day).first, day)
    )


def _stop_words(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STOP_WORDS).parquet(path)


def _read_snapshots(
    spark: SparkSession, path: str, days: list[date] | None = None
) -> DataFrame:
    return snapshot_table(spark, path).read(days)


def _read_snapshot_stream(spark: SparkSession, path: str) -> DataFrame:
    return watch_folder(spark, path, schemas.VIDEO_SNAPSHOTS)


def _pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LANDED_PAGES).parquet(path)


def _resolve_service(spark: SparkSession, name: str) -> InterestService:
    if "/" in name:
        return create_replay_service(
            spark.read.schema(schemas.INTEREST_RESPONSES).parquet(name)
        )
    return pkgutil.resolve_name(name)
