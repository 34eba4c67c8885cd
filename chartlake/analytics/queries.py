"""Entry points for running the analytics queries against an export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import daily, fetches, sketches, tag_network, totals
from chartlake.lake.migrate import normalize_columns
from chartlake.operators.snapshots import TrailingWindow
from chartlake.sources.exports import REPORT_DAY, REPORT_WEEK, read_export
from chartlake.sources.scratch import new_folder


def daily_counter_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's daily counters and their gains since its previous day on the chart."""
    return daily.daily_counter_gains(_read_snapshots(spark, data_dir))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's streaks of consecutive chart days across legacy and current snapshots."""
    return daily.chart_runs(_read_full_history(spark, data_dir))


def daily_chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos that entered, stayed on, returned to and left the chart each day."""
    return daily.daily_turnover(_read_snapshots(spark, data_dir))


def video_tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that each video added or removed since its previous day on the chart."""
    return daily.tag_changes(_read_snapshots(spark, data_dir))


def counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches where a video's view count was below its earlier peak."""
    return fetches.counter_regressions(_read_snapshots(spark, data_dir))


def video_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's titles with their validity periods."""
    return fetches.title_history(_read_snapshots(spark, data_dir))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of more than an hour between chart fetches."""
    return fetches.fetch_outages(_read_full_history(spark, data_dir))


def time_to_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-category quantiles of the time from publication to first chart appearance."""
    return fetches.time_to_chart(_read_snapshots(spark, data_dir))


def chart_rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's best and mean position on the landed pages."""
    return fetches.chart_positions(read_export(spark, data_dir, "chart_pages"))


def channel_leaderboard(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Rank all of the week's channels by their number of charting videos."""
    return totals.channel_leaderboard(_read_snapshots(spark, data_dir), week)


def category_language_totals(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Aggregate the week's videos, views and like rate by category and language, with subtotals."""
    return totals.category_language_totals(_read_snapshots(spark, data_dir), week)


def rising_tags(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the top 100 tags by week-over-week gain in video count."""
    return totals.rising_tags(_read_snapshots(spark, data_dir), as_of)


def approx_weekly_tag_reach(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Estimate each tag's distinct video count for the week from stored daily sketches."""
    table = sketches.sketch_table(spark, new_folder(spark, "tag-sketches"))
    table.replace(
        sketches.daily_tag_sketches(week.rows(_read_snapshots(spark, data_dir)))
    )
    return sketches.estimate_tag_reach(table.read(), week)


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of views, likes and comments."""
    return sketches.estimate_counter_quantiles(_read_snapshots(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that account for roughly 0.5% or more of occurrences in the full history."""
    return sketches.estimate_frequent_tags(_read_full_history(spark, data_dir))


def tag_pairs(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the tag pairs that co-occur in the week's videos."""
    return tag_network.tag_pairs(week.rows(_read_snapshots(spark, data_dir)))


def tag_centrality(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Compute each tag's centrality in the week's co-occurrence graph."""
    return tag_network.tag_centrality(week.rows(_read_snapshots(spark, data_dir)))


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster strongly co-occurring tags into connected components."""
    return tag_network.tag_families(_read_snapshots(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of two to four tags."""
    return tag_network.frequent_tag_sets(_read_snapshots(spark, data_dir))


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "video_snapshots")


def _read_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    legacy = normalize_columns(read_export(spark, data_dir, "legacy_snapshots"))
    return _read_snapshots(spark, data_dir).unionByName(legacy)
