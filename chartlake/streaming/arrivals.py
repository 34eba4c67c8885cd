"""Streaming jobs that ingest pages, tags and puts into their tables.

Each job takes a streaming DataFrame and a ``checkpoint`` directory. It stops once all available
data is processed, unless ``every`` sets a trigger interval to keep it running.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.times import (
    HOUR_SECONDS,
    in_hours,
    parse_date,
    parse_timestamp,
    time_bucket,
)
from chartlake.lake.ingest import set_pages_aside
from chartlake.lake.pages import chart_rows, parse_pages, clear_accepted_payloads
from chartlake.operators.snapshots import counter_peaks, distinct_day_tags
from chartlake.operators.tally import ObservedMetrics
from chartlake.session import run_concurrently
from chartlake.sources.queue import TagQueue
from chartlake.sources.scratch import scratch
from chartlake.sources.streams import run_batches
from chartlake.sources.tables import Table, parquet_table
from chartlake.trends.store import TrendStore

COUNTER_READINGS_SCHEMA = schemas.struct_of(
    id=schemas.STRING,
    fetch_time=schemas.TIMESTAMP,
    partition_dt=schemas.DATE,
    **dict.fromkeys(schemas.COUNTERS, schemas.LONG),
)
_KEY_COLUMNS = ["id", "fetch_time", "partition_dt"]


def readings_table(spark: SparkSession, path: str) -> Table:
    return parquet_table(
        spark, path, COUNTER_READINGS_SCHEMA, "partition_dt", ["fetch_time", "id"]
    )


def add_readings(readings: Table, rows: DataFrame) -> None:
    """Idempotently upsert ``rows`` into ``readings``, keeping the maximum of each counter.

    New readings are appended, so each file covers a short time range and file statistics let the
    scan skip those outside the hours in ``rows``. A day partition is rewritten only if a stored
    counter increases, which requires two conflicting pages with the same fetch time.
    """
    with scratch(readings.spark) as materialize:
        hours = F.collect_set(time_bucket("fetch_time", HOUR_SECONDS))
        observed = ObservedMetrics(
            _aggregate_max_counters(rows),
            days=F.collect_set("partition_dt"),
            hours=hours,
        )
        new_df = materialize(observed.rows)
        if existing_days := set(map(str, observed["days"])) & set(
            readings.partitions()
        ):
            stored_counters = F.struct(*schemas.COUNTERS).alias("was")
            stored_df = readings.read_partitions(existing_days).filter(
                in_hours("fetch_time", observed["hours"])
            )
            new_df = materialize(
                new_df.join(
                    stored_df.select(*_KEY_COLUMNS, stored_counters),
                    _KEY_COLUMNS,
                    "left",
                )
            )
            max_counters = [
                F.greatest(name, f"was.{name}").alias(name) for name in schemas.COUNTERS
            ]
            updates_df = new_df.filter(F.struct(max_counters) != F.col("was")).drop(
                "was"
            )
            if not updates_df.isEmpty():
                readings.merge(updates_df, _aggregate_max_counters)
            new_df = new_df.filter(F.col("was").isNull())
        readings.append(new_df)


def ingest_readings(
    pages: DataFrame,
    readings: Table,
    rejects_path: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Ingest one reading per video and fetch time from chart pages, quarantining invalid pages.

    Each counter keeps its maximum for that fetch time, so duplicate pages have no effect.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch(readings.spark) as materialize:
            parsed_df = materialize(clear_accepted_payloads(parse_pages(batch_df)))
            chart_df = chart_rows(parsed_df).withColumns(
                {
                    "fetch_time": parse_timestamp("fetch_time"),
                    "partition_dt": parse_date(),
                }
            )
            run_concurrently(
                readings.spark,
                [
                    partial(add_readings, readings, chart_df),
                    partial(set_pages_aside, parsed_df, rejects_path),
                ],
            )

    run_batches(pages, process_batch, checkpoint, every)


def queue_new_tags(
    snapshots: DataFrame, queue: TagQueue, checkpoint: str, every: str | None = None
) -> None:
    """Enqueue each (day, tag) pair when first seen. Late rows go under their original day."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        queue.add_missing(distinct_day_tags(batch_df), "stream")

    run_batches(
        snapshots.select("partition_dt", "tags"), process_batch, checkpoint, every
    )


def upsert_puts(
    puts: DataFrame, store: TrendStore, checkpoint: str, every: str | None = None
) -> None:
    """Upsert puts into the keyed store, tolerating duplicates and out-of-order arrival."""
    run_batches(puts, lambda batch_df, _: store.upsert(batch_df), checkpoint, every)


def _aggregate_max_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy(_KEY_COLUMNS).agg(*counter_peaks(*schemas.COUNTERS))
