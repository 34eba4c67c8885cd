"""Migration from the legacy camelCase schema to the current schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from chartlake import schemas
from chartlake.functions.values import quoted, row_digest
from chartlake.operators.checksums import checksums, find_mismatched_columns
from chartlake.operators.tally import ObservedMetrics
from chartlake.schemas import camel_case
from chartlake.session import run_concurrently
from chartlake.sources.files import Files, literal_path, require_disjoint_paths
from chartlake.sources.listing import (
    FILE_PATH_COLUMN,
    STRICT_READ_OPTIONS,
    entry_name,
    list_files,
    stored_schema,
)
from chartlake.sources.tables import Partition, Table

_PARTITION_COLUMN = "partition_dt"
# Maps each declared type to the stored types that can be read as that type losslessly.
_LOSSLESS_READ_TYPES = {
    IntegralType: IntegralType,
    StringType: (StringType, IntegralType, DateType),
}


class MigrationError(RuntimeError):
    """Raised when a source file cannot be read or the migrated table does not match its source."""


def with_legacy_fields(schema: StructType) -> StructType:
    """Add the legacy column names to ``schema`` so one scan can read legacy and current files."""
    renamed_fields = [
        field
        for field in schema
        if "_" in field.name and field.name != _PARTITION_COLUMN
    ]
    return StructType(
        schema.fields
        + [
            StructField(camel_case(field.name), field.dataType)
            for field in renamed_fields
        ]
    )


def extra_fields(source_schema: StructType, schema: StructType) -> list[StructField]:
    """Return the source fields that match no current or legacy column name in ``schema``."""
    known_names = {name.lower() for name in with_legacy_fields(schema).names}
    return [field for field in source_schema if field.name.lower() not in known_names]


def build_read_schema(source_schema: StructType, schema: StructType) -> StructType:
    """Build a schema that reads every column of ``source_schema`` losslessly in one scan.

    A scan silently rounds fractions and nulls out text when reading them as integers. It also
    formats booleans and timestamps read as strings differently from what the jobs expect.
    Checksums cannot detect these coercions, so such files are rejected.
    """
    declared_schema = with_legacy_fields(schema)
    compatible_types = {
        field.name.lower(): stored_types
        for declared_type, stored_types in _LOSSLESS_READ_TYPES.items()
        for field in declared_schema
        if isinstance(field.dataType, declared_type) and field.name != _PARTITION_COLUMN
    }
    for field in source_schema:
        if not isinstance(
            field.dataType, compatible_types.get(field.name.lower(), object)
        ):
            raise MigrationError(
                f"the files hold {field.name} as {field.dataType.simpleString()}"
            )
    return StructType(declared_schema.fields + extra_fields(source_schema, schema))


def normalize_columns(
    df: DataFrame, schema: StructType = schemas.VIDEO_SNAPSHOTS
) -> DataFrame:
    """Conform legacy, current or mixed rows to ``schema`` without changing their values.

    Each column is coalesced from its current and legacy names, and is null if the input has
    neither. Extra columns are passed through unchanged after the declared ones.
    """
    declared_columns = [
        F.coalesce(*_resolve_column_aliases(df, field)).alias(field.name)
        for field in schema
    ]
    return df.select(
        *declared_columns,
        *(quoted(field.name) for field in extra_fields(df.schema, schema)),
    )


def read_all_columns(table: Table, days: Collection[Partition]) -> DataFrame:
    """Read every stored column of the given partitions, from both legacy and current files.

    Legacy columns get their current names, and extra columns follow the declared ones. Files
    whose column types conflict in anything but width are rejected.
    """
    read_schema = build_read_schema(table.stored_schema(days), table.schema)
    df = replace(table, schema=read_schema).read(days, missing_ok=True)
    return normalize_columns(df, table.schema)


def migrate_table(source_path: str, target: Table) -> dict[str, int]:
    """Migrate the ORC table at ``source_path``, with legacy, current or mixed files, to ``target``.

    Partition folders may be named ``partition_dt=<day>`` or just ``<day>``, and extra columns are
    preserved. The values are scanned once and written without a shuffle, since the source is
    already partitioned by day. The source is never modified, and a rerun overwrites earlier output.

    Source column checksums are collected during the write. The output is published only if the
    written files have the same checksums and each partition's row count matches its source folders.
    A data file that is empty, corrupt or outside a partition folder is also an error. Returns the
    row count per source folder; an unpartitioned source counts as one folder with an empty name.
    """
    spark = target.spark
    by_day = bool(target.partition_by)
    require_disjoint_paths(spark, source_path, target.path)
    folders = _list_source_folders(source_path, target)
    require_readable = partial(
        _require_readable, spark, source_path, folders if by_day else None
    )
    _, source_counts, source_schema = run_concurrently(
        spark,
        [
            require_readable,
            partial(_count_rows_by_folder, spark, source_path, by_day),
            partial(stored_schema, spark, [source_path], "orc"),
        ],
    )
    undeclared_fields = extra_fields(source_schema, target.schema)
    declared_fields = [
        field for field in target.schema if field.name != _PARTITION_COLUMN
    ]
    source_df = _scan(
        spark,
        source_path,
        build_read_schema(source_schema, StructType(declared_fields)),
    )
    folder = entry_name(spark, source_path, FILE_PATH_COLUMN, decode=False)
    partition_key = F.col(_PARTITION_COLUMN) if by_day else F.lit("")
    if by_day:
        source_df = source_df.withColumn(
            _PARTITION_COLUMN, F.substring_index(folder, "=", -1)
        )

    source_columns = {
        field.name: _resolve_column_aliases(source_df, field)
        for field in declared_fields
    }
    source_columns |= {
        field.name: [F.col(quoted(field.name))] for field in undeclared_fields
    }
    source_metrics = ObservedMetrics(
        source_df, sums=checksums(source_columns, partition_key)
    )

    def verify(written_df: DataFrame) -> None:
        target_checksums = checksums(
            {name: [F.col(quoted(name))] for name in source_columns}, partition_key
        )
        partition_stats = (
            written_df.groupBy(partition_key)
            .agg(F.count("*"), target_checksums)
            .collect()
        )
        count_diffs = Counter({day: n_rows for day, n_rows, _ in partition_stats})
        for name, n_rows in source_counts.items():
            count_diffs[_partition_value(name)] -= n_rows
        if mismatches := sorted(day for day, n_rows in count_diffs.items() if n_rows):
            raise MigrationError(
                f"the copy of {source_path} differs in its rows: {mismatches}"
            )
        if mismatches := find_mismatched_columns(
            source_columns,
            [source_metrics["sums"]],
            [row[2] for row in partition_stats],
        ):
            raise MigrationError(
                f"the copy of {source_path} differs in the values of {mismatches}"
            )

    extended_target = replace(
        target,
        schema=StructType(target.schema.fields + undeclared_fields),
        rebalance=False,
    )
    extended_target.replace(
        normalize_columns(source_metrics.rows, target.schema), verify=verify
    )
    return dict.fromkeys(folders, 0) | source_counts


def migrate_day_folders(source_path: str, target: Table) -> DataFrame:
    """Run :func:`migrate_table` and return target partition statistics per source ``folder``."""
    folder_counts = [
        (name, _partition_value(name), n)
        for name, n in migrate_table(source_path, target).items()
    ]
    schema = "folder string, partition_dt string, source_rows long"
    folders = target.spark.createDataFrame(folder_counts, schema)
    count_exprs = {
        "day_rows": F.count("*"),
        "n_videos": F.count_distinct("id"),
        "with_title": F.count("title"),
        "with_fetch_time": F.count("fetch_time"),
    }
    partition_stats = (
        target.read()
        .groupBy("partition_dt")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("view_count").alias("peak_views"),
        )
    )
    summary = folders.join(partition_stats, "partition_dt", "left").fillna(
        0, list(count_exprs)
    )
    return summary.select(*folders.columns, *count_exprs, "peak_views")


def reconcile(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Count the current table's matched, missing and extra rows for each legacy partition.

    Rows are compared on every column except the title, which the legacy schema lacks. Duplicates
    count: a row that appears three times in one table and twice in the other is matched twice.
    """
    compared_columns = [
        name for name in schemas.VIDEO_SNAPSHOTS.names if name != "title"
    ]

    def hash_rows(df: DataFrame, is_legacy: int) -> DataFrame:
        digest = row_digest(compared_columns).alias("digest")
        return df.select("partition_dt", digest, F.lit(is_legacy).alias("old"))

    # Collect the dates (only one per partition) to enable partition pruning on the current table.
    legacy_dates = [
        row[0] for row in legacy.select("partition_dt").distinct().collect()
    ]
    digest_counts = (
        hash_rows(normalize_columns(legacy), 1)
        .unionByName(
            hash_rows(current.filter(F.col("partition_dt").isin(legacy_dates)), 0)
        )
        .groupBy("partition_dt", "digest")
        .agg(F.sum("old").alias("legacy"), F.sum(1 - F.col("old")).alias("current"))
    )
    daily_counts = digest_counts.groupBy("partition_dt").agg(
        F.sum("legacy").alias("legacy_rows"),
        F.sum("current").alias("current_rows"),
        F.sum(F.least("legacy", "current")).alias("matched_rows"),
    )
    return daily_counts.withColumns(
        {
            "missing_rows": F.col("legacy_rows") - F.col("matched_rows"),
            "extra_rows": F.col("current_rows") - F.col("matched_rows"),
        }
    )


def _resolve_column_aliases(df: DataFrame, field: StructField) -> list[Column]:
    """Return the field's current and legacy columns cast to its type, or a typed null if absent."""
    aliases = field.name.lower(), camel_case(field.name).lower()
    matching_columns = [
        F.col(quoted(name)) for name in df.columns if name.lower() in aliases
    ]
    return [column.cast(field.dataType) for column in matching_columns or [F.lit(None)]]


def _partition_value(folder: str) -> str:
    return folder.removeprefix("partition_dt=")


def _is_day_folder(folder: str) -> bool:
    try:
        return date.fromisoformat(
            _partition_value(folder)
        ).isoformat() == _partition_value(folder)
    except ValueError:
        return False


def _list_source_folders(root: str, target: Table) -> list[str]:
    """List source partition folders. Raises on an unfinished rewrite or target-only partitions."""
    files = Files(target.spark, root)
    if files.exists(f"{root}/_pending"):
        raise MigrationError(
            f"a rewrite of {root} was cut short; run that job again first"
        )
    if not target.partition_by:
        return [""]
    folders = list(filter(_is_day_folder, files.entries(root)))
    if unexpected_partitions := sorted(
        set(target.partitions()) - set(map(_partition_value, folders))
    ):
        raise MigrationError(
            f"{target.path} holds days that {root} does not: {unexpected_partitions}"
        )
    return folders


def _require_readable(
    spark: SparkSession, root: str, day_folders: list[str] | None
) -> None:
    """Raise if a data file is empty (a scan would skip it) or outside the given ``day_folders``."""
    error_reason = F.when(F.col("length") == 0, "is empty")
    if day_folders is not None:
        is_misplaced = ~F.regexp_extract("path", "^([^/]*)/", 1).isin(day_folders)
        error_reason = error_reason.when(is_misplaced, "lies in no day folder")
    if (
        invalid_file := list_files(spark, root)
        .select("path", error_reason.alias("fault"))
        .dropna()
        .first()
    ):
        raise MigrationError(f"{root}/{invalid_file.path} {invalid_file.fault}")


def _count_rows_by_folder(
    spark: SparkSession, root: str, by_day: bool
) -> dict[str, int]:
    """Count rows per folder without reading any columns, parsing each file path only once."""
    file_row_counts = (
        _scan(spark, root, StructType())
        .groupBy(F.col(FILE_PATH_COLUMN).alias("file"))
        .count()
    )
    folder = entry_name(spark, root, "file") if by_day else F.lit("")
    return dict(file_row_counts.groupBy(folder).sum("count").collect())


def _scan(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return spark.read.load(
        literal_path(root),
        "orc",
        schema,
        recursiveFileLookup=True,
        **STRICT_READ_OPTIONS,
    )
