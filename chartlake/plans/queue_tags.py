"""Enqueue the tags of charting videos for lookup."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.snapshots import filter_date_range, distinct_day_tags
from chartlake.sources.queue import TagQueue


def queue_day(videos: DataFrame, queue: TagQueue, day: date) -> DataFrame:
    """Enqueue a day's distinct tags as one item, preserving case, and return the saved rows.

    Only that day of ``videos`` is read. A rerun overwrites only that day's item.
    """
    item = f"tags_{day}.orc"
    queue.put(
        distinct_day_tags(filter_date_range(videos, day, day)).withColumn(
            "item", F.lit(item)
        ),
        [item],
    )
    return queue.pending.read([item]).select("partition_dt", "tag")


def backfill_queue(
    videos: DataFrame, queue: TagQueue, first: date, last: date
) -> DataFrame:
    """Enqueue missed or late-arriving tags in the date range as new items and return them."""
    return queue.add_missing(
        distinct_day_tags(filter_date_range(videos, first, last)), "backfill"
    )
