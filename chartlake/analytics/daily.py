"""Day-over-day video metrics.

Snapshots are first aggregated to one row per video and day, so each video's window partition is
bounded by the number of days, regardless of how often the video was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlake.functions.times import parse_date
from chartlake.operators.joins import lookup_join
from chartlake.operators.snapshots import counter_peaks, explode_tags

_GAIN_COLUMNS = {"views": "view_gain", "likes": "like_gain", "comments": "comment_gain"}


def aggregate_by_video_day(videos: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``id`` and ``partition_dt``, parsing the latter as a date."""
    dated_videos = videos.withColumn("partition_dt", parse_date())
    if not aggregates:
        return dated_videos.select("id", "partition_dt").distinct()
    return dated_videos.groupBy("id", "partition_dt").agg(*aggregates)


def video_day_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("partition_dt")


def days_since_previous() -> Column:
    """Return the days since the video last charted, or null on its first day.

    Expects the output of :func:`aggregate_by_video_day`.
    """
    return F.datediff("partition_dt", _lag("partition_dt"))


def charts_next_day() -> Column:
    """Return whether the video also charts on the next calendar day.

    Expects the output of :func:`aggregate_by_video_day`.
    """
    return (
        F.lead("partition_dt")
        .over(video_day_window())
        .eqNullSafe(F.date_add("partition_dt", 1))
    )


def daily_counter_gains(videos: DataFrame) -> DataFrame:
    """Return each video's daily peak counters and gains since its ``previous_day`` on the chart."""
    return aggregate_by_video_day(videos, *counter_peaks(*_GAIN_COLUMNS)).select(
        "id",
        "partition_dt",
        _lag("partition_dt").alias("previous_day"),
        *_GAIN_COLUMNS,
        *(
            (F.col(counter) - _lag(counter)).alias(gain_col)
            for counter, gain_col in _GAIN_COLUMNS.items()
        ),
    )


def chart_runs(videos: DataFrame) -> DataFrame:
    """Return each video's streaks of consecutive days on the chart, numbered from 1."""
    return (
        aggregate_by_video_day(videos, F.max("view_count").alias("views"))
        .withColumn("begins", ~days_since_previous().eqNullSafe(1))
        .withColumn(
            "run_number", F.count_if("begins").over(video_day_window()).cast("int")
        )
        .groupBy("id", "run_number")
        .agg(
            F.min("partition_dt").alias("first_day"),
            F.max("partition_dt").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.max("views").alias("peak_views"),
        )
    )


def daily_turnover(videos: DataFrame) -> DataFrame:
    """Count the videos that entered, stayed on, returned to and left the chart each day."""
    arrival_type = (
        F.when(days_since_previous().isNull(), "n_new")
        .when(days_since_previous() == 1, "n_stayed")
        .otherwise("n_returned")
    )
    # A video that is absent the next day also emits an exit event, dated that next day.
    events = F.array(
        F.struct(F.col("partition_dt").alias("day"), F.col("arrival").alias("event")),
        F.struct(
            F.date_add("partition_dt", 1).alias("day"),
            F.when(~F.col("stays"), "n_left").alias("event"),
        ),
    )
    event_types = ["n_new", "n_stayed", "n_returned", "n_left"]
    return (
        aggregate_by_video_day(videos)
        .withColumns({"arrival": arrival_type, "stays": charts_next_day()})
        .select(F.inline(events))
        .groupBy(F.col("day").alias("partition_dt"))
        .agg(
            F.count_if(F.col("event") != "n_left").alias("n_videos"),
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in event_types
            ),
        )
        .filter(F.col("n_videos") > 0)
    )


def tag_changes(videos: DataFrame) -> DataFrame:
    """Return the non-empty tags that each video ``added`` or ``removed`` since it last charted."""
    tag_strings = videos.select(
        "id",
        parse_date().alias("partition_dt"),
        F.ifnull("tags", F.lit("")).alias("tags"),
    ).distinct()
    # Most days have a single, unchanged tag string, so filter them out before splitting.
    single_tag_string = F.when(F.count("*") == 1, F.max("tags"))
    candidate_days = (
        aggregate_by_video_day(tag_strings, single_tag_string.alias("text"))
        .select(
            "id",
            "partition_dt",
            _lag("partition_dt").alias("previous_day"),
            (F.col("text") == _lag("text")).alias("unchanged"),
        )
        .filter(
            F.col("previous_day").isNotNull() & ~F.ifnull("unchanged", F.lit(False))
        )
    )
    comparison_days = candidate_days.select(
        "id",
        "partition_dt",
        "previous_day",
        F.explode(F.array("previous_day", "partition_dt")).alias("day"),
    )
    joined = lookup_join(
        tag_strings.withColumnRenamed("partition_dt", "day"),
        comparison_days,
        ["id", "day"],
    )
    is_current_day = F.col("day") == F.col("partition_dt")
    return (
        explode_tags(joined, keep_empty=False)
        .groupBy("id", "partition_dt", "tag", "previous_day")
        .agg(
            F.bool_or(is_current_day).alias("now"),
            F.bool_or(~is_current_day).alias("before"),
        )
        .filter(F.col("now") != F.col("before"))
        .select(
            "id",
            "partition_dt",
            "tag",
            F.when(F.col("now"), "added").otherwise("removed").alias("edit"),
            "previous_day",
        )
    )


def _lag(col_name: str) -> Column:
    return F.lag(col_name).over(video_day_window())
