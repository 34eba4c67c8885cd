"""Category reports. Grouping by title combines category ids that share a title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import parse_date
from chartlake.operators.joins import as_of_join
from chartlake.operators.ranking import descending_order, top_k_per_group
from chartlake.operators.snapshots import (
    TrailingWindow,
    daily_category_titles,
    explode_tags,
    join_same_day_category,
    mark_known_category,
    parse_fetch_time,
)


def category_popularity(
    videos: DataFrame, categories: DataFrame, window: TrailingWindow
) -> DataFrame:
    """Count distinct videos per same-day category title, sorted by count descending."""
    daily_videos = (
        window.rows(videos).select("id", "category_id", "partition_dt").distinct()
    )
    return (
        join_same_day_category(daily_videos, categories)
        .groupBy("category")
        .agg(F.count_distinct("id").alias("number_of_videos"))
        .orderBy(descending_order("number_of_videos", "category"))
    )


def top_tags_per_category(
    videos: DataFrame, categories: DataFrame, window: TrailingWindow, k: int = 10
) -> DataFrame:
    """Return the top ``k`` non-empty tags by video count for each same-day category title."""
    daily_videos = (
        window.rows(videos)
        .select("id", "category_id", "partition_dt", "tags")
        .distinct()
    )
    categorized = join_same_day_category(
        daily_videos, categories.dropna(subset="title")
    )
    counts = (
        explode_tags(
            categorized.select("category", "id", "tags").distinct(), keep_empty=False
        )
        .groupBy("category", "tag")
        .agg(F.count_distinct("id").alias("counted"))
    )
    ranked = top_k_per_group(counts, ["category"], "counted", k, "tag")
    return ranked.select("category", "place", "tag", "counted")


def category_match_gaps(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Count snapshots and videos with no same-day category match, per day and category id.

    The ``reason`` is ``no_category``, ``unknown_id`` or ``not_fetched`` (on that day).
    """
    join_keys = ["partition_dt", "category_id"]
    counts = videos.groupBy(*join_keys).agg(
        F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_videos")
    )
    unmatched = counts.join(
        daily_category_titles(categories).select(join_keys).distinct(),
        join_keys,
        "left_anti",
    )
    reason = (
        F.when(F.col("category_id").isNull(), "no_category")
        .when(~F.col("known_category"), "unknown_id")
        .otherwise("not_fetched")
    )
    return mark_known_category(unmatched, categories).select(
        parse_date().alias("partition_dt"),
        "category_id",
        reason.alias("reason"),
        "n_rows",
        "n_videos",
    )


def daily_counts_as_of_fetch(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Count snapshots and videos per day and category title, using an as-of join on fetch time.

    Unlike the same-day join, this keeps snapshots from days without a category fetch.
    """
    titles = (
        parse_fetch_time(categories.dropna(subset="title"))
        .groupBy(F.col("id").alias("category_id"), "fetch_time")
        .agg(F.min("title").alias("category"))
    )
    snapshots = parse_fetch_time(
        videos.select("id", "category_id", "fetch_time", "partition_dt")
    )
    return (
        as_of_join(snapshots, titles, "category_id", "fetch_time", "category")
        .groupBy(parse_date().alias("partition_dt"), "category")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("id").alias("n_videos"))
    )
