"""Idempotent appends to the snapshot tables, safe to rerun after an interrupted job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.values import row_digest
from chartlake.lake import pages as landed
from chartlake.session import run_concurrently
from chartlake.sources.scratch import materialize, scratch
from chartlake.sources.tables import (
    Table,
    category_table,
    parquet_table,
    snapshot_table,
)

_PAGE_ID_SCHEMA = schemas.struct_of(page_id=schemas.LONG)


def ingest_chart_pages(pages: DataFrame, path: str, rejects_path: str) -> Table:
    """Append rows from chart pages to the snapshot table at ``path``; see :func:`_ingest`."""
    table = snapshot_table(pages.sparkSession, path, landed.INGESTED_SNAPSHOT_SCHEMA)
    _ingest(pages, landed.chart_rows, table, rejects_path)
    return table


def ingest_category_pages(pages: DataFrame, path: str, rejects_path: str) -> Table:
    """Append rows from category pages to the category table at ``path``."""
    table = category_table(pages.sparkSession, path, landed.INGESTED_CATEGORY_SCHEMA)
    _ingest(pages, landed.category_rows, table, rejects_path)
    return table


def set_pages_aside(opened: DataFrame, rejects_path: str) -> None:
    """Quarantine pages rejected during parsing with their reason, skipping those already stored."""
    rejects_table = parquet_table(
        opened.sparkSession, rejects_path, landed.REJECTED_PAGE_SCHEMA
    )
    existing_ids = rejects_table.read(missing_ok=True).select("page_id")
    rejects_table.append(
        landed.rejected_pages(opened).join(existing_ids, "page_id", "left_anti")
    )


def append_new_snapshots(table: Table, batch: DataFrame) -> DataFrame:
    """Deduplicate ``batch`` and append the rows that are not already in the table.

    Deduplication reads only the partitions in the batch, and only those with new rows are written.
    Returns ``rows_before``, ``rows_added`` and ``rows_after`` for every partition of the table.
    """
    digest = row_digest(table.schema.names).alias("digest")
    existing_digests = (
        table.read_partitions(table.partitions_of(batch)).select(digest).distinct()
    )
    deduplicated = batch.select(table.schema.names).distinct().select("*", digest)
    with scratch(table.spark) as materialize_temp:
        counts_before = materialize_temp(
            _count_rows_per_day(table.read(missing_ok=True), "rows_before")
        )
        new_rows = materialize_temp(
            deduplicated.join(existing_digests, "digest", "left_anti")
        )
        table.append(new_rows)
        counts = (
            _count_rows_per_day(table.read(), "rows_after")
            .join(counts_before, "partition_dt", "left")
            .join(_count_rows_per_day(new_rows, "rows_added"), "partition_dt", "left")
        )
        return materialize(
            counts.fillna(0).select(
                "partition_dt", "rows_before", "rows_added", "rows_after"
            )
        )


def _count_rows_per_day(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("partition_dt").agg(F.count("*").alias(count_column))


def _ingest(
    pages: DataFrame,
    extract_rows: Callable[[DataFrame], DataFrame],
    table: Table,
    rejects_path: str,
) -> None:
    """Append the pages' rows to ``table`` and quarantine the rejected pages.

    Processed page IDs are recorded last, and a rerun skips those pages. Pages from an interrupted
    run are not recorded, so they are parsed again and only their missing positions are appended.
    """
    spark = table.spark
    processed_table = parquet_table(
        spark, f"{table.path}/_ingested/pages", _PAGE_ID_SCHEMA
    )
    with scratch(spark) as materialize_temp:
        pending_pages = pages.join(
            processed_table.read(missing_ok=True), "page_id", "left_anti"
        )
        if processed_table.exists():
            # Page IDs increase with arrival, so this lower bound lets the scan skip old payloads.
            min_page_id = pending_pages.agg(F.min("page_id")).first()[0]
            pending_pages = pending_pages.filter(F.col("page_id") >= F.lit(min_page_id))
        parsed_pages = materialize_temp(
            landed.clear_accepted_payloads(landed.parse_pages(pending_pages))
        )
        existing_keys = _read_matching_partitions(table, parsed_pages).select(
            "page_id", "position"
        )
        new_rows = extract_rows(parsed_pages).join(
            existing_keys, ["page_id", "position"], "left_anti"
        )
        run_concurrently(
            spark,
            [
                partial(table.append, new_rows),
                partial(set_pages_aside, parsed_pages, rejects_path),
            ],
        )
        processed_table.append(parsed_pages.select("page_id"))


def _read_matching_partitions(table: Table, pages: DataFrame) -> DataFrame:
    if not table.partition_by or not table.exists():
        return table.read(missing_ok=True)
    fetch_dates = pages.select(
        landed.fetch_day().cast("string").alias("partition_dt")
    ).dropna()
    return table.read_partitions(table.partitions_of(fetch_dates))
