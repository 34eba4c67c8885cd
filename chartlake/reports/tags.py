"""Tag reports. Tags are lowercased but not trimmed for comparison, and empty tags are counted."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.tags import (
    distinct_tags,
    lowercase_tags,
    join_tags,
    sanitize_tag,
    tag_count,
)
from chartlake.functions.times import parse_date
from chartlake.functions.trend_keys import row_key
from chartlake.operators.distributions import histogram, term_frequencies
from chartlake.operators.ranking import top_k
from chartlake.operators.snapshots import TrailingWindow, explode_tags
from chartlake.trends.rows import unpack_trend_rows, filter_by_keys
from chartlake.trends.series import align_on_shared_hours

STOP_WORDS = ("a", "and", "of", "the")


def tag_stats(videos: DataFrame, window: TrailingWindow) -> DataFrame:
    """Return each tag's distinct video count (``counted``) and last-seen date (``last_day``)."""
    video_tags = (
        window.rows(videos)
        .groupBy("id", "tags")
        .agg(F.max(parse_date()).alias("last_day"))
    )
    return (
        explode_tags(video_tags)
        .groupBy("tag")
        .agg(
            F.count_distinct("id").alias("counted"), F.max("last_day").alias("last_day")
        )
    )


def top_tags(stats: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags by video count from the output of :func:`tag_stats`."""
    return top_k(stats, "counted", k, "tag").select("tag", "counted")


def top_tag_trends(
    stats: DataFrame, trend_rows: DataFrame, window: TrailingWindow, k: int = 3
) -> DataFrame:
    """Return time-aligned hourly search interest for the top ``k`` tags from :func:`tag_stats`.

    Uses the series stored for each tag's last-seen date, capped at the report date because later
    dates have not been looked up yet.
    """
    row_keys = (
        top_k(stats, "counted", k, "tag")
        .groupBy(sanitize_tag("tag").alias("name"))
        .agg(F.least(F.max("last_day"), F.lit(window.as_of)).alias("day"))
        .select(row_key("day", "name"))
    )
    matched_rows = filter_by_keys(trend_rows, [key for (key,) in row_keys.collect()])
    return align_on_shared_hours(unpack_trend_rows(matched_rows))


def tag_cloud_text(videos: DataFrame, window: TrailingWindow) -> DataFrame:
    """Return each snapshot's tags as an array (``tag``) and deduplicated text (``tags_new``)."""
    return window.rows(videos).select(
        "id",
        lowercase_tags().alias("tag"),
        join_tags(distinct_tags(), " ").alias("tags_new"),
    )


def tag_word_weights(
    videos: DataFrame, window: TrailingWindow, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Compute word cloud weights as the frequency of each word in :func:`tag_cloud_text`."""
    tag_string_counts = window.rows(videos).groupBy("tags").count()
    return term_frequencies(
        tag_string_counts, join_tags(distinct_tags(), " "), stop_words, weight="count"
    )


def select_cloud_words(
    weights: DataFrame, stop_words: DataFrame, k: int = 200
) -> DataFrame:
    """Select the top ``k`` words from :func:`tag_word_weights`, with a ``relative_size`` up to 1.

    Strips possessive suffixes, then drops numbers and the ``word`` values of ``stop_words``
    (case-insensitive). A plural is merged into its singular if the singular is still present.
    """
    lowercase_stop_words = stop_words.select(F.lower("word").alias("stop"))
    base_word = F.regexp_replace("term", "'s$", "")
    words = (
        weights.groupBy(base_word.alias("word"))
        .agg(F.sum("weight").alias("weight"))
        .filter(~F.col("word").rlike(r"^\d+$"))
        .join(lowercase_stop_words, F.col("word") == F.col("stop"), "left_anti")
    )
    plural_to_singular = words.filter(~F.col("word").endswith("s")).select(
        F.concat("word", F.lit("s")).alias("word"), F.col("word").alias("singular")
    )
    merged = (
        words.join(plural_to_singular, "word", "left")
        .groupBy(F.coalesce("singular", "word").alias("word"))
        .agg(F.sum("weight").alias("weight"))
    )
    max_weight = F.max("weight").over(Window.partitionBy())
    top_words = top_k(merged, "weight", k, "word")
    return top_words.withColumn("relative_size", F.col("weight") / max_weight)


def tags_per_video(videos: DataFrame, window: TrailingWindow) -> DataFrame:
    """Return each video's ``number_of_tags``, with one row per distinct count if it changed."""
    return (
        window.rows(videos).select("id", tag_count().alias("number_of_tags")).distinct()
    )


def tag_count_histogram(
    videos: DataFrame, window: TrailingWindow, bin_width: int = 5
) -> DataFrame:
    return histogram(tags_per_video(videos, window), "number_of_tags", bin_width)
