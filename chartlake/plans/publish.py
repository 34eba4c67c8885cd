"""Publish the nine weekly reports and the seven chart datasets for a given day."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.values import WATCH_URL
from chartlake.operators.ranking import top_k
from chartlake.operators.snapshots import TrailingWindow
from chartlake.reports import tags
from chartlake.reports.categories import category_popularity
from chartlake.reports.videos import (
    chart_points,
    commented_series,
    counter_leaders,
    liked_series,
    popular_videos,
    viewed_series,
)
from chartlake.schemas import COUNTERS
from chartlake.session import run_concurrently
from chartlake.sources.report_folders import report_path, write_reports
from chartlake.sources.scratch import scratch

_TOP_TAGS = 10


def publish_reports(
    videos: DataFrame,
    categories: DataFrame,
    trend_rows: DataFrame,
    window: TrailingWindow,
    root: str,
    url_prefix: str = WATCH_URL,
) -> DataFrame:
    """Write the nine reports to the day's directory and return each one's ``path`` and ``n_rows``.

    The three rankings are computed once, concurrently, and shared across reports. The week's
    snapshots are not cached, since each report scans only the few columns it needs.
    """
    spark = videos.sparkSession
    with scratch(spark) as persist:
        popular_df, top_tags_df, leaders = run_concurrently(
            spark,
            [
                partial(popular_videos, videos, window, url_prefix=url_prefix),
                partial(
                    persist,
                    top_k(tags.tag_stats(videos, window), "counted", _TOP_TAGS, "tag"),
                ),
                partial(counter_leaders, videos, window, keep=persist),
            ],
        )
        # Downstream consumers depend on these report names, including the misspelled "viewes".
        reports = {
            "popular_movies": popular_df,
            "tags_wc": tags.tag_cloud_text(videos, window),
            "tags_popular": tags.top_tags(top_tags_df, _TOP_TAGS),
            "tags_trends": tags.top_tag_trends(top_tags_df, trend_rows, window),
            "tags_usage": tags.tags_per_video(videos, window),
            "categories": category_popularity(videos, categories, window),
            "viewes": viewed_series(videos, window, leaders),
            "likes": liked_series(videos, window, leaders),
            "comments": commented_series(videos, window, leaders),
        }
        saved = write_reports(spark, reports, root, window.as_of)
    manifest_dfs = [
        report_df.agg(
            F.lit(name).alias("report"),
            F.lit(report_path(window.as_of, name)).alias("path"),
            F.count("*").alias("n_rows"),
        )
        for name, report_df in saved.items()
    ]
    return reduce(DataFrame.unionByName, manifest_dfs)


def publish_charts(
    videos: DataFrame,
    categories: DataFrame,
    trend_rows: DataFrame,
    stop_words: DataFrame,
    day: date,
    root: str,
) -> DataFrame:
    """Write each chart's data to ``chart_<name>`` in the day's directory and return the saved rows.

    Each row has a ``label`` and a ``value``, plus an ``id`` and an ``hour`` where applicable.
    Later snapshots are ignored, so charts for a past day are point-in-time correct.
    """
    spark = videos.sparkSession
    window = TrailingWindow(day, until=day)
    with scratch(spark) as persist:
        trends_df, leaders = run_concurrently(
            spark,
            [
                partial(
                    tags.top_tag_trends,
                    tags.tag_stats(videos, window),
                    trend_rows,
                    window,
                ),
                partial(counter_leaders, videos, window, keep=persist),
            ],
        )
        words_df = tags.select_cloud_words(
            tags.tag_word_weights(videos, window, ()), stop_words
        )
        usage_df = tags.tag_count_histogram(videos, window)
        popularity_df = category_popularity(videos, categories, window)
        points_df = persist(chart_points(videos, window, leaders))
        charts = {
            "words": _to_chart_rows(words_df, "word", "relative_size"),
            "tag_trends": _to_chart_rows(trends_df, "tag", "interest"),
            "tag_usage": _to_chart_rows(usage_df, "bin_start", "proportion"),
            "categories": _to_chart_rows(popularity_df, "category", "number_of_videos"),
        }
        for counter in COUNTERS:
            series_df = points_df.filter(F.col("counter") == counter)
            charts[counter] = _to_chart_rows(series_df, "title", "mean_value")
        saved = write_reports(
            spark, {f"chart_{name}": df for name, df in charts.items()}, root, day
        )
    chart_dfs = [
        saved[f"chart_{name}"].select(F.lit(name).alias("chart"), "*")
        for name in charts
    ]
    return reduce(DataFrame.unionByName, chart_dfs)


def _to_chart_rows(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    def get_column_or_null(name: str, data_type: str) -> Column:
        return (
            (F.col(name) if name in df.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    return df.select(
        F.col(label_col).cast("string").alias("label"),
        get_column_or_null("id", "string"),
        get_column_or_null("hour", "timestamp"),
        F.col(value_col).cast("double").alias("value"),
    )
