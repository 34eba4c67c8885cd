"""Search-interest queries over an export, using its recorded responses instead of the live service."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chartlake.functions.trend_keys import trend_row_key
from chartlake.sources.exports import REPORT_DAY, export_path, read_export
from chartlake.sources.scratch import materialize, new_folder
from chartlake.trends import lookup, rows, series
from chartlake.trends.store import TrendStore, rekey_store

WIDE_TAGS = ("music", "live", "hip hop", "gaming", "how to")


def trend_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeframe, sanitized tag, row key and hour labels for each queued tag."""
    return lookup.build_request_keys(read_export(spark, data_dir, "tag_queue"))


def lookup_tag_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each queued tag, with retries, and summarize the results."""
    service = lookup.create_replay_service(
        read_export(spark, data_dir, "interest_responses")
    )
    queued_tags = read_export(spark, data_dir, "tag_queue")
    results = lookup.enrich_with_trends(queued_tags, service, lookup.NO_WAIT_POLICY)
    return materialize(lookup.summarize_lookup_results(results))


def lookup_retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of the recorded lookups by attempt number."""
    return lookup.summarize_attempts(read_export(spark, data_dir, "interest_responses"))


def pack_trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the recorded results into keyed rows with one string cell per hour."""
    results = lookup.get_recorded_results(
        read_export(spark, data_dir, "interest_responses")
    )
    return series.pack_trend_rows(results).drop("source_tag", "points")


def upsert_trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the write log into a new store batch by batch and describe the resulting rows."""
    store = TrendStore(spark, new_folder(spark, "trend-store"))
    store.replay(_read_trend_puts(spark, data_dir))
    return rows.describe_rows(store.rows())


def get_trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored cells for the row keys of all queued tags."""
    keys = read_export(spark, data_dir, "tag_queue").select(
        trend_row_key("partition_dt", "tag").alias("row_key")
    )
    return rows.explode_value_cells(
        rows.get_trend_rows(_read_trend_puts(spark, data_dir), keys)
    )


def unpack_trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the whole store into a long-format table of day, name, hour and interest."""
    return rows.unpack_trend_rows(_read_trend_puts(spark, data_dir))


def export_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole store as binary cells, for loading into a wide-column store."""
    return rows.to_byte_cells(_read_trend_puts(spark, data_dir))


def rekey_trend_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store with lowercase row keys."""
    target = TrendStore(spark, new_folder(spark, "trend-store"))
    return rekey_store(
        _read_trend_puts(spark, data_dir), export_path(data_dir, "trend_puts"), target
    )


def _read_trend_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "trend_puts")
