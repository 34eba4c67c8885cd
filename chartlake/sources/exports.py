"""Read an export: a directory with one Parquet dataset per table, named ``<table>.parquet``.

Each package's ``queries`` module runs directly against such a directory. Most queries also accept
a :class:`Lake`, in which case they read the stored tables instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.operators.snapshots import TrailingWindow, filter_date_range
from chartlake.sources.files import Files
from chartlake.sources.queue import TagQueue
from chartlake.sources.scratch import new_folder
from chartlake.sources.streams import watch_folder
from chartlake.sources.tables import Table, snapshot_table

# Default report date for queries over an export.
REPORT_DAY = date(2024, 1, 29)
REPORT_WEEK = TrailingWindow(REPORT_DAY)

type Lake = Mapping[str, Callable[[], DataFrame]]
"""Reader functions for tables stored outside an export, keyed by export table name."""


def _lowercase_field_names(schema: StructType) -> StructType:
    """Lowercase field names to match exports, whose source catalog lowercases camelCase names."""
    return schemas.struct_of(**{field.name.lower(): field.dataType for field in schema})


EXPORTED_TABLES = {
    "video_snapshots": schemas.VIDEO_SNAPSHOTS,
    "staged_snapshots": schemas.VIDEO_SNAPSHOTS,
    "legacy_snapshots": _lowercase_field_names(schemas.LEGACY_SNAPSHOTS),
    "legacy_categories": _lowercase_field_names(schemas.LEGACY_CATEGORIES),
    "stop_words": schemas.STOP_WORDS,
    "category_snapshots": schemas.CATEGORY_SNAPSHOTS,
    "chart_pages": schemas.LANDED_PAGES,
    "category_pages": schemas.LANDED_PAGES,
    "tag_queue": schemas.QUEUE_ITEMS,
    "interest_responses": schemas.INTEREST_RESPONSES,
    "trend_puts": schemas.TREND_PUTS,
}


def export_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str | Lake, table: str) -> DataFrame:
    if isinstance(data_dir, Mapping):
        if table not in data_dir:
            raise ValueError(
                f"this query reads {table}, and no folder was given for that"
            )
        return data_dir[table]()
    return spark.read.schema(EXPORTED_TABLES[table]).parquet(
        export_path(data_dir, table)
    )


def stream_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an exported table as a file stream."""
    if not Files(spark, data_dir).exists(export_path(data_dir, table)):
        raise FileNotFoundError(export_path(data_dir, table))
    # The braces make the path a glob pattern, which can match either a single file or a directory.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    return watch_folder(spark, pattern, EXPORTED_TABLES[table], "parquet")


def import_snapshots(
    spark: SparkSession, data_dir: str, day: date | None = None, rebalance: bool = True
) -> Table:
    """Load all exported snapshots, or a single day, as is into a new date-partitioned ORC table.

    Without ``rebalance``, each task writes one file per date it holds, like separate appends.
    """
    target_table = snapshot_table(spark, new_folder(spark, "videos"))
    snapshots = filter_date_range(
        read_export(spark, data_dir, "video_snapshots"), day, day
    )
    (target_table if rebalance else target_table.without_rebalance()).append(snapshots)
    return target_table


def import_queue(spark: SparkSession, data_dir: str) -> TagQueue:
    """Load the exported backlog, unchanged, into a new queue as pending items."""
    queue = TagQueue(spark, new_folder(spark, "queue"))
    queue.put(read_export(spark, data_dir, "tag_queue"))
    return queue
