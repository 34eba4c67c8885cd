"""Inventory and compaction utilities for snapshot tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.values import quoted
from chartlake.lake.migrate import read_all_columns
from chartlake.sources.files import Files
from chartlake.sources.listing import list_files
from chartlake.sources.scratch import materialize, scratch
from chartlake.sources.tables import (
    Partition,
    Table,
    no_rows,
    read_orc_with_inferred_schema,
)

# Columns that distinguish the legacy and current schemas, mapped to their non-null count aliases.
_COVERAGE_COLUMNS = {
    "title": "with_title",
    "tags": "with_tags",
    "category_id": "with_category",
    "view_count": "with_views",
}

_COLUMN_SUMMARY_SCHEMA = schemas.struct_of(
    **dict.fromkeys(["table_name", "column_name", "data_type"], schemas.STRING),
    **dict.fromkeys(["n_rows", "n_values"], schemas.LONG),
)


def list_table_files(table: Table) -> DataFrame:
    """Return ``partition_dt``, ``path`` and ``length`` for each data file, including empty ones.

    No files are opened. Success markers, checksums and hidden files are excluded. Files outside
    a partition directory have a null ``partition_dt``.
    """
    partition_dt = F.nullif(
        F.regexp_extract("path", "^partition_dt=([^/]*)/", 1), F.lit("")
    )
    full_path = F.concat(F.lit(f"{table.path}/"), "path")
    files = list_files(table.spark, table.path)
    return files.select(
        partition_dt.alias("partition_dt"), full_path.alias("path"), "length"
    )


def partition_inventory(table: Table) -> DataFrame:
    """Count the rows, data files, bytes and empty files in each partition.

    Scans silently skip empty files, although they usually indicate data loss.
    """
    row_counts = table.read().groupBy("partition_dt").agg(F.count("*").alias("n_rows"))
    file_stats = (
        list_table_files(table)
        .groupBy("partition_dt")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.count_if(F.col("length") == 0).alias("n_empty_files"),
        )
    )
    return row_counts.join(file_stats, "partition_dt", "right").fillna({"n_rows": 0})


def column_coverage(table: Table) -> DataFrame:
    """Count non-null values in the coverage columns per partition, using the current schema.

    Legacy files lack some of these columns, so the counts show which partitions need migration.
    """
    non_null_counts = [
        F.count(column).alias(alias) for column, alias in _COVERAGE_COLUMNS.items()
    ]
    return (
        table.read().groupBy("partition_dt").agg(*_count_aggregates(), *non_null_counts)
    )


def catalog_inventory(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Count rows and distinct ids per partition for a mapping of labels to catalog table names.

    An unpartitioned table yields one row with a null ``partition_dt``.
    """

    def count_by_partition(label: str, table_name: str) -> DataFrame:
        df = spark.table(table_name)
        keys = [column for column in df.columns if column == "partition_dt"]
        return (
            df.groupBy(keys)
            .agg(*_count_aggregates())
            .withColumn("table_name", F.lit(label))
        )

    table_counts = [count_by_partition(label, name) for label, name in tables.items()]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_counts
    )
    return combined.select("table_name", "partition_dt", "n_rows", "n_ids")


def describe_columns(spark: SparkSession, table_paths: Mapping[str, str]) -> DataFrame:
    """Return the type and non-null count of each stored column in the given ORC tables.

    ``table_paths`` maps table names to paths. A table with no files has no columns to report.
    """

    def describe_table(table_name: str, path: str) -> DataFrame:
        df, partition_cols = read_orc_with_inferred_schema(spark, path)
        if not df.columns:
            return no_rows(spark, _COLUMN_SUMMARY_SCHEMA)
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit("partition" if column in partition_cols else dtype).alias(
                    "data_type"
                ),
                F.count("*").alias("n_rows"),
                F.count(quoted(column)).alias("n_values"),
            )
            for column, dtype in df.dtypes
        ]
        summary = df.agg(F.array(column_stats).alias("columns"))
        return summary.select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return reduce(
        DataFrame.unionByName, [describe_table(*entry) for entry in table_paths.items()]
    )


def list_superseded_folders(
    spark: SparkSession, root: str, cutoff_date: date
) -> list[str]:
    """List folders superseded by table rewrites before ``cutoff_date``. No reader needs them."""
    names = Files(spark, root).entries(f"{root}/_replaced")
    return [
        f"{root}/_replaced/{name}" for name in names if name < f"{cutoff_date:%Y%m%d}"
    ]


def compact(table: Table, partitions: Collection[Partition] | None = None) -> DataFrame:
    """Drop exact duplicates and compact partitions into as few files as their size allows.

    Defaults to all partitions. All values are preserved: legacy columns take their current names,
    and undeclared columns are retained and included in deduplication. Returns ``rows_before``,
    ``rows_after`` and ``n_videos`` per partition.
    """
    table.recover()
    partitions = table.partitions() if partitions is None else partitions
    with scratch(table.spark) as materializer:
        df = read_all_columns(table, partitions)
        before = materializer(
            df.groupBy("partition_dt").agg(F.count("*").alias("rows_before"))
        )
        replace(table, schema=df.schema).replace(df.distinct())
        compacted = table.read_partitions(partitions)
        after = compacted.groupBy("partition_dt").agg(
            *_count_aggregates("rows_after", "n_videos")
        )
        return materialize(before.join(after, "partition_dt"))


def _count_aggregates(
    rows_alias: str = "n_rows", ids_alias: str = "n_ids"
) -> list[Column]:
    return [F.count("*").alias(rows_alias), F.count_distinct("id").alias(ids_alias)]
