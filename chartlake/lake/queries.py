"""Lake jobs run against an export. Each writes its tables to new paths in the shared folder."""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake import schemas
from chartlake.lake import ingest, migrate, pages, upkeep, validate
from chartlake.lake.latest import LatestVideoState
from chartlake.operators.snapshots import typed_videos
from chartlake.session import run_concurrently
from chartlake.sources import catalog
from chartlake.sources.exports import export_path, import_snapshots, read_export
from chartlake.sources.scratch import new_folder
from chartlake.sources.tables import category_table, parquet_table, snapshot_table

LANGUAGE_SUMMARY_SQL = """
    SELECT default_audio_language AS language,
           count(*) AS n_rows,
           count(DISTINCT id) AS n_videos,
           max(coalesce(array_size(tags), 0)) AS max_tags,
           min(published_at) AS first_published
    FROM (SELECT * FROM stored_videos UNION ALL SELECT * FROM staged_videos)
    WHERE partition_dt BETWEEN :first_day AND :last_day
    GROUP BY default_audio_language
"""


def ingest_chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed chart pages and return the resulting snapshot rows."""
    root = new_folder(spark, "chart-ingest")
    raw_pages = read_export(spark, data_dir, "chart_pages")
    return ingest.ingest_chart_pages(
        raw_pages, f"{root}/videos", f"{root}/rejected"
    ).read()


def ingest_category_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed category pages and return the resulting category rows."""
    root = new_folder(spark, "category-ingest")
    raw_pages = read_export(spark, data_dir, "category_pages")
    return ingest.ingest_category_pages(
        raw_pages, f"{root}/categories", f"{root}/rejected"
    ).read()


def rejected_chart_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected chart pages with their rejection reasons."""
    parsed_pages = pages.parse_pages(read_export(spark, data_dir, "chart_pages"))
    return pages.rejected_pages(parsed_pages).drop("payload")


def append_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged batch and return row counts per partition before and after."""
    batch = read_export(spark, data_dir, "staged_snapshots")
    return ingest.append_new_snapshots(import_snapshots(spark, data_dir), batch)


def register_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three tables and return row and ID counts per partition via the catalog."""
    root = new_folder(spark, "tables")
    database = _create_database(spark)
    tables = {
        "videos": snapshot_table(spark, f"{root}/videos"),
        "videos_new": snapshot_table(spark, f"{root}/videos_new"),
        "categories": category_table(spark, f"{root}/categories"),
    }

    def register_and_load(name: str, export_name: str) -> None:
        catalog.register_table(f"{database}.{name}", tables[name])
        tables[name].append(read_export(spark, data_dir, export_name))
        # Register the table again to discover the newly written partitions.
        catalog.register_table(f"{database}.{name}", tables[name])

    export_names = ["video_snapshots", "staged_snapshots", "category_snapshots"]
    run_concurrently(
        spark, [partial(register_and_load, *pair) for pair in zip(tables, export_names)]
    )
    return upkeep.catalog_inventory(
        spark, {name: f"{database}.{name}" for name in tables}
    )


def typed_video_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots through the typed view."""
    database = _create_database(spark)
    path = export_path(data_dir, "video_snapshots")
    export_table = parquet_table(spark, path, schemas.VIDEO_SNAPSHOTS)
    catalog.register_table(f"{database}.videos", export_table)
    catalog.register_typed_view(spark, f"{database}.typed_videos", f"{database}.videos")
    return spark.table(f"{database}.typed_videos")


def sql_over_chart_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = LANGUAGE_SUMMARY_SQL,
    first_day: date = date(2024, 1, 22),
    last_day: date = date(2024, 1, 31),
) -> DataFrame:
    """Run a SQL query against the typed views ``stored_videos`` and ``staged_videos``."""
    views = {
        "stored_videos": typed_videos(read_export(spark, data_dir, "video_snapshots")),
        "staged_videos": typed_videos(read_export(spark, data_dir, "staged_snapshots")),
    }
    sql_params = {"first_day": first_day, "last_day": last_day}
    return catalog.sql_over_views(spark, views, statement, sql_params)


def list_partition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and byte counts per partition of the snapshot table."""
    return upkeep.partition_inventory(import_snapshots(spark, data_dir)).drop(
        "n_empty_files"
    )


def compact_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per partition before and after compaction removes exact duplicates."""
    return upkeep.compact(import_snapshots(spark, data_dir, rebalance=False))


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run basic data quality checks on the snapshots and return the violations per day."""
    root = new_folder(spark, "validation")
    return validate.validate_snapshots(
        read_export(spark, data_dir, "video_snapshots"),
        read_export(spark, data_dir, "category_snapshots"),
        f"{root}/valid",
        f"{root}/quarantine",
    )


def reconcile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each legacy partition against the current table."""
    return migrate.reconcile(
        read_export(spark, data_dir, "legacy_snapshots"),
        read_export(spark, data_dir, "video_snapshots"),
    )


def merge_latest_video_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest title and counters after upserting the staged batch."""
    state = LatestVideoState(spark, new_folder(spark, "video-state"))
    state.merge(read_export(spark, data_dir, "video_snapshots"))
    state.merge(read_export(spark, data_dir, "staged_snapshots"))
    return state.read()


def _create_database(spark: SparkSession) -> str:
    name = f"chartlake_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, new_folder(spark, "database"))
    return name
