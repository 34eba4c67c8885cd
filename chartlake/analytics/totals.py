"""Weekly totals by channel, category and language, and week-over-week tag growth."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import parse_date
from chartlake.operators.ranking import descending_order, rank_by_count
from chartlake.operators.snapshots import (
    TrailingWindow,
    filter_date_range,
    explode_tags,
)
from chartlake.sources.scratch import materialize

# Aggregation level labels, indexed by the cube's grouping id.
_GROUPING_LEVELS = ("both", "category", "language", "total")


def channel_leaderboard(videos: DataFrame, window: TrailingWindow) -> DataFrame:
    """Rank all channels by charting video count, using their latest titles. Ties share a rank.

    ``total_views`` is the sum of each video's peak view count.
    """
    title_date = F.when(F.col("channel_title").isNotNull(), F.col("day"))
    channels = (
        window.rows(videos)
        .dropna(subset="channel_id")
        .groupBy("channel_id", "id", "channel_title")
        .agg(
            F.count("*").alias("rows"),
            F.max("view_count").alias("views"),
            F.max(parse_date()).alias("day"),
        )
        .groupBy("channel_id", "id")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("views").alias("views"),
            F.max(F.struct(title_date.alias("day"), "channel_title")).alias("name"),
        )
        .groupBy("channel_id")
        .agg(
            F.max("name")["channel_title"].alias("channel_title"),
            F.count("*").alias("n_videos"),
            F.sum("rows").alias("appearances"),
            F.sum("views").alias("total_views"),
        )
    )
    return rank_by_count(materialize(channels), "n_videos")


def category_language_totals(videos: DataFrame, window: TrailingWindow) -> DataFrame:
    """Aggregate videos, views and like rate by category and audio language.

    Subtotals are identified by ``level``. Each video is counted once, using its minimum category
    and language and its peak counters.
    """
    per_video = (
        window.rows(videos)
        .groupBy("id", "category_id", "default_audio_language")
        .agg(F.max("view_count").alias("views"), F.max("like_count").alias("likes"))
        .groupBy("id")
        .agg(
            F.min("category_id").alias("category_id"),
            F.min(F.lower("default_audio_language")).alias("language"),
            F.max("views").alias("views"),
            F.max("likes").alias("likes"),
        )
    )
    has_rate = F.col("likes").isNotNull() & (F.col("views") > 0)
    like_rate = F.sum(F.when(has_rate, F.col("likes"))) / F.sum(
        F.when(has_rate, F.col("views"))
    )
    # An all-null row makes the cube emit a grand total for empty input without affecting counts.
    placeholder_row = videos.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("id")
    )
    return (
        per_video.unionByName(placeholder_row, allowMissingColumns=True)
        .cube("category_id", "language")
        .agg(
            F.get(F.lit(list(_GROUPING_LEVELS)), F.grouping_id().cast("int")).alias(
                "level"
            ),
            F.count("id").alias("n_videos"),
            F.sum("views").alias("views"),
            like_rate.alias("like_rate"),
        )
        .filter((F.col("n_videos") > 0) | (F.col("level") == "total"))
        .select("level", "category_id", "language", "n_videos", "views", "like_rate")
    )


def rising_tags(videos: DataFrame, as_of: date, k: int = 100) -> DataFrame:
    """Return the top ``k`` non-empty tags by week-over-week gain in video count.

    Weeks are trailing seven-day windows. On a tie, the lower prior-week count ranks first.
    """
    snapshots = filter_date_range(videos, as_of - timedelta(days=13), as_of)
    is_current_week = parse_date() > as_of - timedelta(days=7)
    tag_strings = snapshots.groupBy("id", "tags").agg(
        F.bool_or(is_current_week).alias("now"),
        F.bool_or(~is_current_week).alias("before"),
    )
    gains = (
        explode_tags(tag_strings, keep_empty=False)
        .groupBy("tag", "id")
        .agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
        .groupBy("tag")
        .agg(
            F.count_if("now").alias("this_week"),
            F.count_if("before").alias("last_week"),
        )
        .withColumn("gain", F.col("this_week") - F.col("last_week"))
    )
    sort_order = descending_order("gain", "last_week", "tag")
    top_tags = gains.filter(F.col("gain") > 0).orderBy(sort_order).limit(k)
    return top_tags.select(
        F.row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )
