"""Report queries over an export. Published reports are written to storage and read back."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.ranking import descending_order
from chartlake.operators.snapshots import TrailingWindow
from chartlake.reports import backfill, categories, tags, videos
from chartlake.sources.exports import REPORT_DAY, REPORT_WEEK, read_export
from chartlake.sources.report_folders import write_report
from chartlake.sources.scratch import new_folder, scratch

BACKFILL_FROM = REPORT_DAY - timedelta(weeks=3)


def popular_videos(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the top ten videos by chart appearances, with titles and URLs."""
    report = videos.popular_videos(_read_snapshots(spark, data_dir), week)
    return _save_report(report, week, "popular_movies").orderBy(
        descending_order("counted", "id", "title")
    )


def tag_cloud_text(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return each snapshot's tags as input text for the word cloud."""
    return _save_report(
        tags.tag_cloud_text(_read_snapshots(spark, data_dir), week), week, "tags_wc"
    )


def tag_word_weights(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return word frequencies for the week's tags."""
    return tags.tag_word_weights(_read_snapshots(spark, data_dir), week)


def tag_cloud_words(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the top 200 words for the word cloud, with their relative sizes."""
    weights = tags.tag_word_weights(
        read_export(spark, data_dir, "video_snapshots"), week, ()
    )
    return tags.select_cloud_words(weights, read_export(spark, data_dir, "stop_words"))


def weekly_tag_stats(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return each tag's video count and last-seen date for the week."""
    return tags.tag_stats(_read_snapshots(spark, data_dir), week)


def top_tags(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the top ten tags by video count."""
    report = tags.top_tags(weekly_tag_stats(spark, data_dir, week))
    return _save_report(report, week, "tags_popular").orderBy(
        descending_order("counted", "tag")
    )


def top_tag_trends(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return hourly search interest for the top three tags."""
    stats = weekly_tag_stats(spark, data_dir, week)
    report = tags.top_tag_trends(
        stats, read_export(spark, data_dir, "trend_puts"), week
    )
    return _save_report(report, week, "tags_trends")


def tags_per_video(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the number of tags per video."""
    return _save_report(
        tags.tags_per_video(_read_snapshots(spark, data_dir), week), week, "tags_usage"
    )


def tag_count_histogram(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the share of videos per tag-count bin, using a bin width of five."""
    return tags.tag_count_histogram(_read_snapshots(spark, data_dir), week)


def category_popularity(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the number of charting videos per category title."""
    report = categories.category_popularity(
        *_read_snapshots_and_categories(spark, data_dir), week
    )
    return _save_report(report, week, "categories").orderBy(
        descending_order("number_of_videos", "category")
    )


def top_viewed_series(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the week's view counts for the five most viewed videos of all time."""
    return _leader_series(
        spark, data_dir, week, "view_count", videos.viewed_series, "viewes"
    )


def top_liked_series(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the week's like counts for the five most liked videos of all time."""
    return _leader_series(
        spark, data_dir, week, "like_count", videos.liked_series, "likes"
    )


def top_commented_series(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the week's comment counts for the five most commented videos of all time."""
    return _leader_series(
        spark, data_dir, week, "comment_count", videos.commented_series, "comments"
    )


def leader_chart_points(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return hourly data points for the top videos' view, like and comment line charts."""
    snapshots = _read_snapshots(spark, data_dir)
    return videos.chart_points(snapshots, week, videos.counter_leaders(snapshots, week))


def video_peak_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's all-time appearance count and peak counters, ranked by views."""
    return videos.video_peaks(_read_snapshots(spark, data_dir))


def top_tags_per_category(
    spark: SparkSession, data_dir: str, week: TrailingWindow = REPORT_WEEK
) -> DataFrame:
    """Return the ten most used tags for each category title."""
    return categories.top_tags_per_category(
        *_read_snapshots_and_categories(spark, data_dir), week
    )


def category_match_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots that the category report drops because no same-day category matches."""
    return categories.category_match_gaps(
        *_read_snapshots_and_categories(spark, data_dir)
    )


def category_as_of_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots and videos per day, grouped by the category title as of fetch time."""
    return categories.daily_counts_as_of_fetch(
        *_read_snapshots_and_categories(spark, data_dir)
    )


def backfill_top_tags(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FROM,
    last: date = REPORT_DAY,
) -> DataFrame:
    """Backfill the top ten tags for each report date in the range."""
    report = backfill.top_tags_by_day(_read_snapshots(spark, data_dir), first, last)
    return backfill.save_by_day(report, new_folder(spark, "top-tags"), first, last)


def backfill_popular_videos(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FROM,
    last: date = REPORT_DAY,
) -> DataFrame:
    """Backfill the ten most charted videos for each report date in the range."""
    report = backfill.popular_videos_by_day(
        _read_snapshots(spark, data_dir), first, last
    )
    return backfill.save_by_day(
        report, new_folder(spark, "popular-videos"), first, last
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "video_snapshots")


def _read_snapshots_and_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_snapshots(spark, data_dir), read_export(
        spark, data_dir, "category_snapshots"
    )


def _save_report(
    report: DataFrame, week: TrailingWindow, report_name: str
) -> DataFrame:
    return write_report(
        report, new_folder(report.sparkSession, "reports"), week.as_of, report_name
    )


def _leader_series(
    spark: SparkSession,
    data_dir: str,
    week: TrailingWindow,
    counter: str,
    build_series: Callable[[DataFrame, TrailingWindow, videos.Leaders], DataFrame],
    report_name: str,
) -> DataFrame:
    snapshots = _read_snapshots(spark, data_dir)
    with scratch(spark) as materializer:
        leaders = videos.counter_leaders(snapshots, week, [counter], keep=materializer)
        return _save_report(build_series(snapshots, week, leaders), week, report_name)
