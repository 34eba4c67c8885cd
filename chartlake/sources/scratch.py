"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.files import Files, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame backed by the written files.

    This truncates the lineage and gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins. The files are retained because the caller may read them later.
    """
    return _written(df.sparkSession, df, new_folder(df.sparkSession, "result"))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose files are deleted when the context exits."""
    root = shared_folder(spark)
    with Files(spark, root).temporary_folder(root, "scratch") as temp_dir:
        yield lambda df: _written(spark, df, f"{temp_dir}/{unique_name()}")


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
