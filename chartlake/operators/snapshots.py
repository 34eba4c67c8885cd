"""Basic snapshot table transforms: type casts, date filters, tag explosion and category joins."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.tags import TAG_SEPARATOR, distinct_tags, split_tags
from chartlake.functions.times import (
    parse_date,
    parse_timestamp,
    timestamp_sql,
    utc_date,
)
from chartlake.functions.values import with_pushdown_barrier
from chartlake.operators.joins import lookup_join
from chartlake.schemas import COUNTERS, VIDEO_SNAPSHOTS

_CONVERSIONS = {
    "published_at": timestamp_sql("published_at"),
    "tags": f"split(tags, '{TAG_SEPARATOR}')",
    "fetch_time": timestamp_sql("fetch_time"),
    "partition_dt": "try_cast(partition_dt AS DATE)",
}

# The select list of the typed view, written as SQL so that it can be stored in a catalog.
TYPED_COLUMNS = [
    f"{_CONVERSIONS.get(name, name)} AS {name}" for name in VIDEO_SNAPSHOTS.names
]


def typed_videos(videos: DataFrame) -> DataFrame:
    """Parse the timestamp, date and tag array columns. Malformed values become null."""
    return videos.selectExpr(*TYPED_COLUMNS)


def filter_date_range(
    df: DataFrame, first: date | None, last: date | None
) -> DataFrame:
    """Filter to ``partition_dt`` from ``first`` to ``last`` inclusive; None means unbounded.

    The column is compared without a cast, which allows partition pruning and predicate pushdown.
    """
    if first is not None:
        df = df.filter(F.col("partition_dt") >= first.isoformat())
    if last is not None:
        df = df.filter(F.col("partition_dt") <= last.isoformat())
    return df


def date_range(first: date, last: date) -> list[date]:
    """Return every date from ``first`` to ``last`` inclusive."""
    if last < first:
        raise ValueError(f"the range ends on {last}, before it begins on {first}")
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


@dataclass(frozen=True)
class TrailingWindow:
    """The date range covered by a report for ``as_of``.

    The window looks back ``days`` days (eight days inclusive by default) and also includes any
    data stored for later dates. Set ``until`` to read the table as of the end of that day.
    """

    as_of: date
    days: int = 7
    until: date | None = None

    @property
    def first(self) -> date:
        return self.as_of - timedelta(days=self.days)

    def rows(self, df: DataFrame) -> DataFrame:
        return filter_date_range(df, self.first, self.until)

    def history(self, df: DataFrame) -> DataFrame:
        """Return the rows in the window and all earlier rows."""
        return filter_date_range(df, None, self.until)


def parse_fetch_time(snapshots: DataFrame) -> DataFrame:
    """Parse ``fetch_time`` as a timestamp, dropping rows where it is null or malformed."""
    parsed_df = snapshots.withColumn(
        "fetch_time", with_pushdown_barrier(parse_timestamp("fetch_time"))
    )
    return parsed_df.filter(F.col("fetch_time").isNotNull())


def explode_tags(
    df: DataFrame, fold_case: bool = True, keep_empty: bool = True
) -> DataFrame:
    """Explode the ``tags`` string into one row per distinct ``tag``. Nulls produce no rows.

    A video's tags repeat in every snapshot, so callers should deduplicate the input first.
    """
    tags = distinct_tags() if fold_case else F.array_distinct(split_tags())
    if not keep_empty:
        tags = F.array_remove(tags, "")
    return df.withColumn("tag", F.explode(tags)).drop("tags")


def video_tags(videos: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct (``id``, ``tag``) pairs, with tags lowercased and empty tags removed."""
    tag_strings_df = videos.select("id", *extra_cols, "tags").distinct()
    return explode_tags(tag_strings_df, keep_empty=False).distinct()


def distinct_day_tags(videos: DataFrame) -> DataFrame:
    """Return the distinct (``partition_dt``, ``tag``) pairs, preserving case."""
    tag_strings_df = videos.select(
        parse_date().alias("partition_dt"), "tags"
    ).distinct()
    return explode_tags(tag_strings_df, fold_case=False).distinct()


def counter_peaks(*aliases: str) -> list[Column]:
    """Return max aggregates for views, likes and comments, with the given aliases."""
    return [
        F.max(counter).alias(alias)
        for counter, alias in zip(COUNTERS, aliases, strict=True)
    ]


def daily_category_titles(categories: DataFrame) -> DataFrame:
    """Return the distinct titles per fetch date as (``category_id``, ``partition_dt``, ``category``)."""
    return categories.select(
        F.col("id").alias("category_id"),
        utc_date(parse_timestamp("fetch_time")).cast("string").alias("partition_dt"),
        F.col("title").alias("category"),
    ).distinct()


def join_same_day_category(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Join the category titles fetched on the same day as ``category``, one row per matching title.

    There is no fallback to another day: unmatched rows are dropped.
    """
    return lookup_join(
        videos, daily_category_titles(categories), ["category_id", "partition_dt"]
    )


def mark_known_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``known_category``: whether the ``category_id`` was in the category list on any day."""
    known_ids_df = categories.select(
        F.col("id").alias("category_id"), F.lit(True).alias("known_category")
    )
    joined_df = lookup_join(df, known_ids_df.distinct(), "category_id", "left")
    return joined_df.select(
        *df.columns, F.col("known_category").isNotNull().alias("known_category")
    )
