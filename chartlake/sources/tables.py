"""File-based ORC and Parquet tables with explicit schemas."""

from __future__ import annotations

import secrets
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.functions.values import quoted
from chartlake.sources.files import Files, literal_path
from chartlake.sources.listing import STRICT_READ_OPTIONS, list_files, stored_schema
from chartlake.sources.swap import finish_swap, pending_folder, replacing

Partition = str | date

_BATCH_MARKER = "_last_batch"

# Hadoop commits all completed task output found under this attempt ID, which defaults to 0.
# An append that reused a killed append's ID would also commit its output, duplicating rows.
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class Table:
    """A table stored as a plain directory with Hive-style partitions, readable by any engine.

    :meth:`replace` and :meth:`merge` rewrite whole partitions of the first ``partition_by`` column.
    Files are sorted by ``sort_by`` so that their statistics enable data skipping.
    With ``rebalance``, small partitions are written as one file and skewed ones are split.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "orc"
    compression: str = "none"
    rebalance: bool = True

    def without_rebalance(self) -> Table:
        """Return this table configured to write without the rebalance shuffle."""
        return replace(self, rebalance=False)

    def exists(self) -> bool:
        return Files(self.spark, self.path).exists(self.path)

    def read(
        self, partitions: Collection[Partition] | None = None, missing_ok: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing the others.

        Columns missing from a file are null. Partitions that an interrupted writer committed but
        did not move are read from the pending directory. Corrupt or missing files raise an error
        even if the session ignores them, since a rewrite would otherwise drop their rows.
        """
        if not self.exists():
            if missing_ok:
                return no_rows(self.spark, self.schema)
            raise FileNotFoundError(self.path)
        folders = self._folders()
        if partitions is None and all(
            base == self.path for base, _ in folders.values()
        ):
            return self._scan([self.path])
        selected = (
            folders.keys()
            if partitions is None
            else {str(value) for value in partitions}
        )
        paths_by_base = defaultdict(list)
        for base, name in (
            folders[value] for value in sorted(selected) if value in folders
        ):
            paths_by_base[base].append(f"{base}/{name}")
        dfs = [
            self._scan(paths, basePath=base) for base, paths in paths_by_base.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else no_rows(self.spark, self.schema)
        )

    def stored_schema(self, partitions: Collection[Partition]) -> StructType:
        """Infer the merged schema of the given partitions from their file footers."""
        selected = {str(value) for value in partitions}
        folders = self._folders()
        paths = [
            "/".join(folder) for value, folder in folders.items() if value in selected
        ]
        return stored_schema(self.spark, paths, self.format)

    def recover(self) -> None:
        """Complete any swap committed by an interrupted writer. Runs before every write."""
        finish_swap(self.spark, self.path)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read partitions for the table's writer, ignoring any that do not exist.

        Recovery runs first so that it cannot move files after they have been listed.
        """
        self.recover()
        return self.read(partitions, missing_ok=True)

    def partitions(self) -> list[str]:
        """Return the sorted partition values, parsed from the directory names."""
        return sorted(self._folders())

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``df``, bounded by the partition count."""
        return sorted(
            row[0] for row in df.select(self.partition_by[0]).distinct().collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not atomic, so callers must first check for rows already written."""
        self.recover()
        attempt_options = {_ATTEMPT_SETTING: 1 + secrets.randbelow(2**31 - 1)}
        self._writer(df).save(self.path, mode="append", **attempt_options)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        batch_id: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the partitions present in ``df``, leaving the others untouched.

        ``df`` may be derived from this table. Any of ``partitions`` with no rows in ``df`` are
        dropped. A streaming ``batch_id`` is committed with the data, for :meth:`holds_batch`.
        An unpartitioned table is replaced entirely, by a swap in its parent directory. ``verify``
        is called on the staged data before the commit; if it raises, the table is unchanged.
        """

        def write_and_verify(path: str) -> None:
            self._writer(df).save(path)
            if verify:
                verify(self._scan([path]))

        fs = Files(self.spark, self.path)
        if not self.partition_by:
            parent, _, name = fs.qualified(self.path).rpartition("/")
            with replacing(self.spark, parent) as staging:
                write_and_verify(f"{staging}/{name}")
            return
        with replacing(self.spark, self.path) as staging:
            write_and_verify(staging)
            for value in partitions:
                fs.make_folder(f"{staging}/{self.partition_by[0]}={value}")
            if batch_id is not None:
                fs.make_folder(f"{staging}/{_BATCH_MARKER}/{batch_id}")

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions present in ``df``, applying ``merge_fn`` to existing and new rows.

        ``df`` is evaluated more than once, so materialize it first if it is expensive to compute.
        """
        affected_partitions = self.partitions_of(df) if self.partitions() else []
        if affected_partitions:
            df = self.read_partitions(affected_partitions).unionByName(df)
        self.replace(merge_fn(df), affected_partitions, batch_id)

    def last_batch(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        fs = Files(self.spark, self.path)
        base_paths = (pending_folder(self.path), self.path)
        batch_ids = (
            int(name)
            for base in base_paths
            for name in fs.entries(f"{base}/{_BATCH_MARKER}")
        )
        return next(batch_ids, -1)

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last committed batch and must be skipped on replay."""
        self.recover()
        return self.last_batch() == batch_id

    @property
    def _columns(self) -> list[str]:
        return [quoted(name) for name in self.schema.names]

    def _folders(self) -> dict[str, tuple[str, str]]:
        """Map partition values to (base path, directory name), preferring pending partitions."""
        fs = Files(self.spark, self.path)
        return {
            unquote(name.partition("=")[2]): (base, name)
            for base in (self.path, pending_folder(self.path))
            for name in fs.entries(base)
            if "=" in name
        }

    def _scan(self, paths: list[str], **options: str) -> DataFrame:
        df = self.spark.read.load(
            paths, self.format, self.schema, **STRICT_READ_OPTIONS, **options
        )
        return df.select(self._columns)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(self._columns)
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.format(self.format).option("compression", self.compression)
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def snapshot_table(
    spark: SparkSession, path: str, schema: StructType = schemas.VIDEO_SNAPSHOTS
) -> Table:
    """The chart history: uncompressed ORC in ``partition_dt=<day>`` folders."""
    return Table(spark, path, schema, partition_by=["partition_dt"], sort_by=["id"])


def category_table(
    spark: SparkSession, path: str, schema: StructType = schemas.CATEGORY_SNAPSHOTS
) -> Table:
    """Return the category history table: uncompressed ORC, unpartitioned."""
    return Table(spark, path, schema)


def parquet_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_column: str | None = None,
    sort_by: Sequence[str] = (),
) -> Table:
    """Return a zstd-compressed Parquet table, the format used for all derived data."""
    partition_by = [partition_column] if partition_column else []
    return Table(spark, path, schema, partition_by, sort_by, "parquet", "zstd")


def read_orc_with_inferred_schema(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[str]]:
    """Read an ORC table and return it with the partition columns found in its directory names.

    The schema is merged across all files. An empty or corrupt file raises an error.
    """
    partition_keys = F.regexp_extract_all("path", F.lit("([^/=]*)=[^/]*/"))
    n_files, empty_file, layouts = (
        list_files(spark, path)
        .agg(
            F.count("*"),
            F.min(F.when(F.col("length") == 0, F.col("path"))),
            F.collect_set(partition_keys),
        )
        .first()
    )
    if empty_file is not None:
        raise OSError(f"the data file {path}/{empty_file} is empty")
    if not n_files:
        return no_rows(spark, StructType()), []
    schema = stored_schema(spark, [path], "orc")
    df = spark.read.load(literal_path(path), "orc", schema, **STRICT_READ_OPTIONS)
    return df, sorted({unquote(key) for layout in layouts for key in layout})


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)
