"""Helpers for running Arrow batch functions on executors and materializing intermediate results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import chartlake
from chartlake.llm.arrays import sizes_to_offsets, run_bounds
from chartlake.sources.scratch import Materializer, new_folder, scratch

# Target bytes of text per batch. A batch function's working arrays are tens of times larger.
BATCH_BYTES = 4 << 20

_STEP_SETTINGS = {
    # Each step is materialized as a table, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as UTF-8 bytes, dropping null ids. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    return texts.where(F.col("doc_id").isNotNull())


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    size_col: str | None = None,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to each batch of rows.

    Batches are split at roughly ``limit`` bytes of ``size_col``, which holds either the data or its
    size in bytes. Without ``size_col``, ``limit`` is a row count. Rows are never split.
    """
    return map_partitions(
        df, lambda batches: map(func, batches), schema, size_col, limit
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str | StructType,
    size_col: str | None = None,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Like :func:`map_batches`, but ``func`` takes an iterator and can keep state across batches."""
    arrow_schema = _arrow_output_schema(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in _split_batch(batch, size_col, limit)
        )
        for columns in func(sub_batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_column(
    spark: SparkSession,
    func: Callable[[pa.RecordBatch], Sequence],
    result_type: str,
    *input_cols: Column | str,
) -> Column:
    """Compute a column by applying ``func`` to batches of ``input_cols`` in an Arrow UDF.

    Batches are split by the byte size of the first input. Non-input columns never leave the JVM.
    """
    arrow_schema = _arrow_output_schema(spark, f"result {result_type}")

    def process_columns(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        results = [
            _to_arrow_table([func(sub_batch)], arrow_schema)
            for sub_batch in _split_batch(batch, "0", BATCH_BYTES)
        ]
        return pa.concat_tables([arrow_schema.empty_table(), *results])[
            "result"
        ].combine_chunks()

    return F.arrow_udf(process_columns, result_type)(*input_cols)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must choose keys that bound the group size."""
    arrow_schema = _arrow_output_schema(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: _to_arrow_table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each cogroup that has rows in ``left``. Group sizes must be bounded."""
    arrow_schema = _arrow_output_schema(left.sparkSession, schema)

    def process_cogroup(left_group, right_group):
        return (
            _to_arrow_table(func(left_group, right_group), arrow_schema)
            if len(left_group)
            else arrow_schema.empty_table()
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes results in shared scratch storage until the block exits."""
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    try:
        for key, value in _STEP_SETTINGS.items():
            spark.conf.set(key, value)
        with scratch(spark) as materialize_step:
            yield materialize_step
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def bounded_sample(
    df: DataFrame, key: str, limit: int, seed: str = "sample"
) -> DataFrame:
    """Deterministically sample at most ``limit`` rows for model fitting by hashing a unique key."""
    key_hash = F.xxhash64(key, F.lit(seed))
    stride = max(df.count() // limit, 1)
    return df.where(F.pmod(key_hash, F.lit(stride)) == 0).orderBy(key_hash).limit(limit)


def estimate_num_partitions(
    spark: SparkSession, total_size: int, target_size: int
) -> int:
    """Return the partition count for ``target_size``, at least ``spark.sql.shuffle.partitions``."""
    return max(
        -(-total_size // target_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.length("text"))).first()[0] or 0


def repartition_by_index(
    df: DataFrame, partition_id: Column | str, num_partitions: int
) -> DataFrame:
    """Repartition by consecutive partition ids so that each id gets its own task.

    Hash partitioning would send several ids to one task and leave other tasks empty.
    """
    return df.repartitionById(num_partitions, partition_id)


def hash_partition_id(num_partitions: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to an id below ``num_partitions``, so retried tasks route rows identically."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")


def _split_batch(
    batch: pa.RecordBatch, size_col: str | None, limit: int
) -> list[pa.RecordBatch]:
    if size_col is None:
        return [batch[start : start + limit] for start in range(0, len(batch), limit)]
    column = batch[size_col]
    sizes = column if pa.types.is_integer(column.type) else pc.binary_length(column)
    bounds = run_bounds(sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit)
    return [batch[start:end] for start, end in pairwise(bounds)]


def _to_arrow_table(columns: Sequence, arrow_schema: pa.Schema) -> pa.Table:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array | pa.ChunkedArray)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.Table.from_arrays(arrays, schema=arrow_schema)


def _arrow_output_schema(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    _ship_library(spark, spark.sparkContext.applicationId)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


@cache
def _ship_library(spark: SparkSession, application: str) -> None:
    """Zip and distribute this package so executors can import it wherever it is installed."""
    package_dir = Path(chartlake.__file__).parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_folder(spark, 'library')}.zip")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    stream.write(archive.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
