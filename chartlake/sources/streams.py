"""Streaming file sources and checkpointed micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark ignores new files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str = "orc",
    files_per_batch: int = 10_000,
    **options: str,
) -> DataFrame:
    """Stream all existing and newly arriving files in ``path``, regardless of file age."""
    return spark.readStream.load(
        path,
        format,
        schema,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        **options,
    )


def run_batches(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> None:
    """Run a streaming query, calling ``batch_handler`` with each micro-batch and its batch ID.

    By default this returns once all available data is processed; with a ``trigger_interval`` such
    as ``"5 minutes"`` it keeps running. A restart may replay the last batch, so ``batch_handler``
    must be idempotent. Its exceptions are re-raised unwrapped so that callers can catch them.
    """
    handler_errors = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_handler(batch_df, batch_id)
        except Exception as error:
            handler_errors.append(error)
            raise

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if handler_errors:
            raise handler_errors[-1] from handler_errors[-1].__cause__
        raise
    finally:
        query.stop()
