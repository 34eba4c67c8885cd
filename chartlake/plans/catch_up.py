"""Backfill missed nightly lookup runs."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.snapshots import (
    filter_date_range,
    distinct_day_tags,
    date_range,
)
from chartlake.plans.refresh import RunFailed, TrendTables, refresh_trends
from chartlake.sources.queue import TagQueue
from chartlake.sources.scratch import materialize, scratch
from chartlake.trends.lookup import InterestService
from chartlake.trends.requests import LookupPolicy
from chartlake.trends.series import count_packed_cells

log = logging.getLogger(__name__)

_DAY_TAG_KEYS = ["partition_dt", "tag"]
_COUNT_COLUMNS = [
    "n_tags",
    "n_answered",
    "rows_written",
    "cells_written",
    "stored_cells",
    "open_tags",
]


def catch_up_nights(
    videos: DataFrame,
    queue: TagQueue,
    tables: TrendTables,
    service: InterestService,
    first: date,
    last: date,
    policy: LookupPolicy = LookupPolicy(),
) -> DataFrame:
    """Enqueue and look up the tags from ``first`` to ``last``, and return a summary row per day.

    A day's ``status`` is ``idle`` if it has no tags, ``failed`` if no tag was answered or an outage
    interrupted it, and ``done`` otherwise. A failed day does not modify stored series or block
    other days; its tags stay queued for a later run.

    Each row also has ``n_tags`` and ``n_answered``, ``rows_written`` and ``cells_written`` (derived
    from the responses), and ``stored_cells`` and ``open_tags`` (read back from storage).

    All days are processed in the same few Spark jobs, regardless of the range. A rerun enqueues no
    duplicates and retries only the tags that are still open.
    """
    if first > last:
        raise ValueError(f"the range begins on {first}, after its end on {last}")
    with scratch(queue.spark) as persist:
        tags_df = persist(distinct_day_tags(filter_date_range(videos, first, last)))
        queue.add_missing(tags_df, "catch-up")
        try:
            log.info(
                "%s",
                refresh_trends(queue, tables, service, last, policy, mark_open=False),
            )
        except RunFailed as exc:
            log.error("%s", exc)
        return materialize(
            _summarize_nightly_runs(tags_df, queue, tables, date_range(first, last))
        )


def _summarize_nightly_runs(
    tags_df: DataFrame, queue: TagQueue, tables: TrendTables, days: list[date]
) -> DataFrame:
    answered_df = tables.answered(days)
    pending_df = queue.pending.read(missing_ok=True)
    one = F.lit(1)
    cells_written = F.col("n_cells")
    stored_cells = F.array_size("cells.reading")
    date_spine = F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1])))
    metric_sources = [
        (
            queue.spark.range(1, numPartitions=1).select(date_spine.alias("day")),
            "day",
            {},
        ),
        (tags_df, "partition_dt", {"n_tags": one}),
        (
            answered_df.join(tags_df, _DAY_TAG_KEYS, "left_semi"),
            "partition_dt",
            {"n_answered": one},
        ),
        (
            count_packed_cells(answered_df),
            "partition_dt",
            {"rows_written": one, "cells_written": cells_written},
        ),
        (tables.store.rows_of_days(days), "key_day", {"stored_cells": stored_cells}),
        (
            pending_df.select(_DAY_TAG_KEYS).distinct(),
            "partition_dt",
            {"open_tags": one},
        ),
    ]
    metric_dfs = (
        df.withColumns({"as_of": F.to_date(date_col), **metrics}).select(
            "as_of", *metrics
        )
        for df, date_col, metrics in metric_sources
    )
    summary_df = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .filter(F.col("as_of").between(days[0], days[-1]))
        .groupBy("as_of")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    is_failed = (F.col("n_answered") == 0) | (F.col("open_tags") > 0)
    status = (
        F.when(F.col("n_tags") == 0, "idle").when(is_failed, "failed").otherwise("done")
    )
    return summary_df.select("as_of", status.alias("status"), *_COUNT_COLUMNS)
