"""Backfill reports for a range of past dates in a single pass.

Results are point-in-time: each report date uses a trailing window that ends on that date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import age_in_days, parse_date
from chartlake.operators.ranking import top_k_per_group
from chartlake.operators.snapshots import filter_date_range, date_range, explode_tags
from chartlake.operators.trailing import (
    count_per_window,
    merge_bitmasks,
    with_window_bitmask,
)
from chartlake.reports.videos import filter_valid_titles
from chartlake.sources.scratch import materialize
from chartlake.sources.tables import parquet_table


def top_tags_by_day(
    videos: DataFrame, first: date, last: date, k: int = 10, days: int = 7
) -> DataFrame:
    """Return the top ``k`` tags by video count per ``as_of`` date, with their rank in ``place``."""
    snapshots = filter_date_range(videos, first - timedelta(days=days), last)
    tag_bitmasks = merge_bitmasks(
        with_window_bitmask(snapshots.select("id", "tags", "partition_dt"), days),
        "id",
        "tags",
    )
    counts = count_per_window(
        merge_bitmasks(explode_tags(tag_bitmasks), "id", "tag"), "tag"
    )
    ranked = top_k_per_group(
        counts.filter(F.col("as_of").between(first, last)),
        ["as_of"],
        "counted",
        k,
        "tag",
    )
    return ranked.select("as_of", "place", "tag", "counted")


def popular_videos_by_day(
    videos: DataFrame, first: date, last: date, k: int = 10, days: int = 7
) -> DataFrame:
    """Return the ``k`` most charted videos per ``as_of`` date, one row per title in its window."""
    snapshots = filter_date_range(
        videos, first - timedelta(days=days), last
    ).withColumn("day", parse_date())
    report_days = F.sequence(
        F.greatest("day", F.lit(first)), F.least(F.date_add("day", days), F.lit(last))
    )
    counts = (
        snapshots.groupBy("id", "day")
        .count()
        .withColumn("as_of", F.explode(report_days))
        .groupBy("as_of", "id")
        .agg(F.sum("count").alias("counted"))
    )
    # Small enough to broadcast: at most k rows per report date.
    top_videos = F.broadcast(
        materialize(top_k_per_group(counts, ["as_of"], "counted", k, "id"))
    )
    titles = (
        filter_valid_titles(snapshots)
        .join(top_videos, "id", "left_semi")
        .select("id", "day", "title")
    )
    return (
        titles.distinct()
        .join(top_videos, "id")
        .filter(age_in_days("as_of", "day").between(0, days))
        .select("as_of", "id", "title", "place", "counted")
        .distinct()
    )


def save_by_day(report: DataFrame, path: str, first: date, last: date) -> DataFrame:
    """Write the report partitioned by ``as_of`` and return the rows read back from storage.

    Overwrites exactly the partitions from ``first`` to ``last``, including those with no new rows.
    """
    table = parquet_table(
        report.sparkSession, path, report.schema, "as_of", sort_by=["place"]
    )
    days = date_range(first, last)
    table.replace(report, days)
    return table.read_partitions(days)
