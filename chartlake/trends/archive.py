"""Import a legacy archive of wide-format trend files into the long-format hourly series.

The archive has one folder per day, containing one Parquet dataset per lookup run::

    <yyyy-MM-dd>/tags<number>.parquet

A dataset has one column per tag and no time column. Its rows, read in file name order, are the
hours of the week that ends on the folder's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.times import DAY_PATTERN, parse_date
from chartlake.functions.trend_keys import PERIOD_HOURS, period_hours
from chartlake.session import estimate_num_tasks
from chartlake.sources.files import Files, require_disjoint_paths
from chartlake.sources.listing import list_files
from chartlake.sources.scratch import scratch
from chartlake.sources.tables import Table, parquet_table
from chartlake.trends.series import SERIES_SCHEMA
from chartlake.trends.wide import read_tag_columns

ARCHIVED_SERIES_SCHEMA = schemas.struct_of(
    **{f.name: f.dataType for f in SERIES_SCHEMA if f.name != "failed"}
)

_DATASET_PATTERN = rf"^({DAY_PATTERN})/tags(\d{{1,38}})\.parquet\z"
_MAX_REPORTED_ERRORS = 10


class ArchiveError(RuntimeError):
    """Raised when the archive contains a dataset whose values cannot be mapped to hours."""


def import_archive(spark: SparkSession, archive_path: str, target_path: str) -> Table:
    """Write the archive to ``target_path`` as Parquet partitioned by day, 168 rows per day and tag.

    Tags are the lowercased column names, and missing values have a null ``interest``. If a tag is in
    several datasets for a day, only the highest-numbered one is used, because their scales differ.

    Nothing is written if any dataset is misnamed, is unreadable or does not have 168 rows. The
    archive is never modified, and a rerun overwrites the partitions written by an earlier run.
    """
    require_disjoint_paths(spark, archive_path, target_path)
    table = parquet_table(
        spark, target_path, ARCHIVED_SERIES_SCHEMA, "as_of"
    ).without_rebalance()
    with scratch(spark) as materialize:
        chunks = materialize(
            read_tag_columns(spark, archive_path).withColumn(
                "dataset", _extract_dataset("file")
            )
        )
        if (
            errors := _find_invalid_datasets(spark, archive_path, chunks)
            .orderBy("dataset")
            .take(_MAX_REPORTED_ERRORS)
        ):
            raise ArchiveError(
                "; ".join(f"{archive_path}/{name} {reason}" for name, reason in errors)
            )
        num_tasks = estimate_num_tasks(
            spark, chunks.filter(F.col("first_row") == 0).count()
        )
        table.replace(
            _hours(
                _get_latest_series(
                    _merge_column_chunks(_repartition_by_tag_range(chunks, num_tasks))
                )
            )
        )
    return table


def _extract_dataset(path_col: str) -> Column:
    return F.substring_index(path_col, "/", 2).alias("dataset")


def _parse_dataset_date() -> Column:
    return parse_date(F.regexp_extract("dataset", _DATASET_PATTERN, 1))


def _repartition_by_tag_range(chunks: DataFrame, num_tasks: int) -> DataFrame:
    """Range-partition by day and tag so large days span tasks. This is the cells' only shuffle."""
    keyed = chunks.withColumns({"as_of": _parse_dataset_date(), "name": F.lower("tag")})
    return keyed.repartitionByRange(num_tasks, "as_of", "name")


def _merge_column_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate the chunks into one ordered ``cells`` array per ``dataset`` and ``tag``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("file", "first_row", "cells")))
    by_column = chunks.groupBy("as_of", "name", "dataset", "tag")
    return by_column.agg(F.flatten(sorted_chunks.cells).alias("cells"))


def _find_invalid_datasets(
    spark: SparkSession, archive_path: str, chunks: DataFrame
) -> DataFrame:
    """Return each ``dataset`` that cannot be imported, including empty folders, with the reason."""
    folders = [
        (name,)
        for name in Files(spark, archive_path).matching(archive_path, "[!_.]*/*")
    ]
    datasets = list_files(spark, archive_path).select(_extract_dataset("path"))
    datasets = datasets.union(spark.createDataFrame(folders, "dataset string"))
    n_cells = F.size("cells")
    row_counts = chunks.groupBy("dataset", "file").agg(
        F.max(F.col("first_row") + n_cells).alias("n_rows")
    )
    cell_counts = chunks.groupBy("dataset", "tag").agg(F.sum(n_cells).alias("n_cells"))
    sizes = (
        row_counts.unionByName(cell_counts, allowMissingColumns=True)
        .unionByName(datasets, allowMissingColumns=True)
        .groupBy("dataset")
        .agg(
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.min("n_cells").alias("shortest"),
        )
    )
    row_count_message = F.format_string(f"has %d rows and not {PERIOD_HOURS}", "n_rows")
    reason = (
        F.when(
            _parse_dataset_date().isNull(), "is not named <day>/tags<number>.parquet"
        )
        .when(F.col("n_rows") != PERIOD_HOURS, row_count_message)
        .when(
            F.col("shortest") != PERIOD_HOURS, "has files that differ in their columns"
        )
    )
    return sizes.select("dataset", reason.alias("fault")).dropna()


def _get_latest_series(weekly_series: DataFrame) -> DataFrame:
    """Keep the latest run's series per day and tag, breaking ties by the spelling that sorts first."""
    run_desc = -F.regexp_extract("dataset", _DATASET_PATTERN, 2).cast("decimal(38, 0)")
    by_tag = weekly_series.groupBy("as_of", "name")
    return by_tag.agg(F.min_by("cells", F.struct(run_desc, "tag")).alias("cells"))


def _hours(weekly_series: DataFrame) -> DataFrame:
    cells = F.arrays_zip(
        period_hours("as_of").alias("hour"), F.col("cells").alias("interest")
    )
    sorted_series = weekly_series.sortWithinPartitions("as_of", "name")
    return sorted_series.select("as_of", F.col("name").alias("tag"), F.inline(cells))
