"""Video reports: the most charted videos and counter time series for the all-time leaders.

Each report first ranks all videos and collects the top ``k`` ids. The ids are then pushed down as
a filter to the next scan, which enables data skipping on a table sorted by id.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import hour_start, parse_timestamp
from chartlake.functions.values import WATCH_URL, video_url
from chartlake.operators.joins import lookup_join
from chartlake.operators.ranking import (
    descending_order,
    number_rows,
    top_k,
    top_k_per_group,
)
from chartlake.operators.snapshots import (
    TrailingWindow,
    counter_peaks,
    parse_fetch_time,
)
from chartlake.schemas import COUNTERS
from chartlake.sources.scratch import Materializer, materialize

# Limits on the series rows produced per task and on the size of the broadcast titles.
ROWS_PER_TASK = 2_000_000
_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class Leaders:
    """The top video ``ids`` by peak value per counter, and their non-empty historical ``titles``.

    ``series_rows`` maps each id to its output row count: rows in the window times number of titles.
    """

    ids: Mapping[str, Sequence[str]]
    titles: DataFrame
    series_rows: Mapping[str, int]


def filter_valid_titles(videos: DataFrame) -> DataFrame:
    """Keep rows whose title is long enough to display in a ranking (more than one character)."""
    return videos.filter(F.length("title") > 1)


def popular_videos(
    videos: DataFrame, window: TrailingWindow, k: int = 10, url_prefix: str = WATCH_URL
) -> DataFrame:
    """Return the top ``k`` videos by chart appearances, descending, one row per distinct title.

    Ranking happens before title filtering, so an untitled video still counts toward ``k``.
    """
    snapshots = window.rows(videos)
    top_rows = top_k(snapshots.groupBy("id").count(), "count", k, "id").collect()
    title_counts = (
        _filter_by_ids(snapshots, [row.id for row in top_rows])
        .groupBy("id", "title")
        .count()
    )
    with_totals = title_counts.withColumn(
        "counted", F.sum("count").over(Window.partitionBy("id"))
    )
    return (
        filter_valid_titles(with_totals)
        .select("id", "title", "counted", video_url("id", url_prefix).alias("url"))
        .orderBy(descending_order("counted", "id", "title"))
    )


def video_peaks(videos: DataFrame) -> DataFrame:
    """Return each video's appearance count, peak counters and ``view_rank`` by peak views."""
    peaks = videos.groupBy("id").agg(
        F.count("*").alias("appearances"),
        *counter_peaks("peak_views", "peak_likes", "peak_comments"),
    )
    return number_rows(peaks, descending_order("peak_views", "id"), "view_rank")


def counter_leaders(
    videos: DataFrame,
    window: TrailingWindow,
    counters: Sequence[str] = COUNTERS,
    k: int = 5,
    keep: Materializer = materialize,
) -> Leaders:
    """Find the top ``k`` videos by all-time peak value for each counter.

    Peaks for all requested counters are computed in a single pass over the history.
    """
    history = window.history(videos)
    peaks = history.groupBy("id").agg(
        F.count_if(F.col("partition_dt") >= window.first.isoformat()).alias(
            "in_window"
        ),
        *(F.max(name).alias(name) for name in counters),
    )
    unpivoted = peaks.unpivot(["id", "in_window"], list(counters), "counter", "peak")
    top_rows = top_k_per_group(unpivoted, ["counter"], "peak", k, "id").collect()
    titles = _filter_by_ids(history, [row.id for row in top_rows]).filter(
        F.col("title") != ""
    )
    titles = keep(titles.select("id", "title").distinct())
    title_stats = (
        titles.groupBy("id")
        .agg(F.count("*"), F.sum(F.octet_length("title") + 64))
        .collect()
    )
    n_titles = {id: count for id, count, _ in title_stats}
    return Leaders(
        {
            name: [row.id for row in top_rows if row.counter == name]
            for name in counters
        },
        (
            F.broadcast(titles)
            if sum(size for *_, size in title_stats) <= _BROADCAST_BYTES
            else titles
        ),
        {row.id: row.in_window * n_titles.get(row.id, 1) for row in top_rows},
    )


def viewed_series(
    videos: DataFrame, window: TrailingWindow, leaders: Leaders
) -> DataFrame:
    """Return the window's view counts for the most viewed videos. Titles fall back to the id."""
    series = _counter_series(videos, window, leaders, "view_count", "left")
    return series.select(
        F.coalesce("title", "id").alias("title"), "fetch_time", "view_count"
    )


def liked_series(
    videos: DataFrame, window: TrailingWindow, leaders: Leaders
) -> DataFrame:
    """Return the window's like counts for the most liked videos, except untitled ones."""
    return _counter_series(videos, window, leaders, "like_count", "inner")


def commented_series(
    videos: DataFrame, window: TrailingWindow, leaders: Leaders
) -> DataFrame:
    """Return the window's comment counts for the most commented videos, except untitled ones."""
    return _counter_series(videos, window, leaders, "comment_count", "inner")


def chart_points(
    videos: DataFrame, window: TrailingWindow, leaders: Leaders
) -> DataFrame:
    """Downsample the leaders' series to one point per ``counter``, ``id``, ``title`` and ``hour``.

    The raw series have one row per fetch, far too many to plot on a line chart. Each point holds
    the count, minimum, mean and maximum of its readings.
    """
    snapshots = _filter_by_ids(
        window.rows(videos), [id for ids in leaders.ids.values() for id in ids]
    )
    masked_counters = {
        name: F.when(F.col("id").isin(ids), F.col(name))
        for name, ids in leaders.ids.items()
    }
    points = (
        parse_fetch_time(snapshots.withColumns(masked_counters))
        .unpivot(
            ["id", hour_start("fetch_time").alias("hour")],
            list(masked_counters),
            "counter",
            "reading",
        )
        .dropna(subset="reading")
        .groupBy("counter", "id", "hour")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("reading").alias("low"),
            F.avg("reading").alias("mean_value"),
            F.max("reading").alias("high"),
        )
    )
    title = F.coalesce("title", "id").alias("title")
    return (
        points.join(leaders.titles, "id", "left")
        .filter(F.col("title").isNotNull() | (F.col("counter") == "view_count"))
        .select(
            "counter", "id", title, "hour", "n_readings", "low", "mean_value", "high"
        )
    )


def _filter_by_ids(videos: DataFrame, ids: Sequence[str]) -> DataFrame:
    return videos.filter(F.col("id").isin(list(ids)))


def _counter_series(
    videos: DataFrame,
    window: TrailingWindow,
    leaders: Leaders,
    counter: str,
    join_type: str,
) -> DataFrame:
    """Join the leaders' readings to their titles. ``join_type`` keeps or drops untitled videos.

    A hot video's rows are concentrated in a few files, so large series are repartitioned
    round-robin before the join fans them out to one row per title.
    """
    readings = _filter_by_ids(window.rows(videos), leaders.ids[counter]).select(
        "id", parse_timestamp("fetch_time").alias("fetch_time"), counter
    )
    n_partitions = math.ceil(
        sum(leaders.series_rows[id] for id in leaders.ids[counter]) / ROWS_PER_TASK
    )
    if n_partitions > 1:
        readings = readings.repartition(n_partitions)
    with_titles = lookup_join(readings, leaders.titles, "id", join_type)
    return with_titles.select("id", "title", "fetch_time", counter)
