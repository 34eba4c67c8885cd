"""Look up the queued tags and store their search interest."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.trend_keys import trend_row_key
from chartlake.operators.joins import lookup_join
from chartlake.operators.tally import ObservedMetrics
from chartlake.plans.queue_tags import queue_day
from chartlake.session import run_concurrently, estimate_num_tasks
from chartlake.sources.queue import TagQueue
from chartlake.sources.scratch import Materializer, scratch
from chartlake.sources.tables import parquet_table
from chartlake.streaming.drain import ITEM_OUTCOMES, ItemsPostponedError, drain_queue
from chartlake.trends.lookup import (
    LOOKUP_RESULTS_SCHEMA,
    InterestService,
    enrich_with_trends,
    split_into_batches,
    get_probe_requests,
)
from chartlake.trends.requests import LookupPolicy, Outage
from chartlake.trends.series import SeriesTable, pack_trend_rows
from chartlake.trends.store import TrendStore

log = logging.getLogger(__name__)

_DAY_TAG_KEYS = ["partition_dt", "tag"]
_ANSWERED_OUTCOMES = ["ok", "empty"]
_OUTCOMES = [*_ANSWERED_OUTCOMES, "failed", "unanswered", "postponed"]


@dataclass
class RunReport:
    """Lookup metrics for a run, collected while its rows are written.

    ``counts`` holds the total ``tags``, those already ``known`` from an earlier run, the rest by
    outcome, and the store's ``rows_written`` and ``cells_written``. ``open_days`` are the days
    deferred to a later run, and ``outage`` is the error that indicated a service outage.
    ``items`` counts the queue items by outcome.
    """

    counts: Counter[str] = field(default_factory=Counter)
    open_days: set[date] = field(default_factory=set)
    outage: str | None = None
    items: Counter[str] = field(default_factory=Counter)

    def add(self, other: RunReport) -> None:
        self.counts.update(other.counts)
        self.items.update(other.items)
        self.open_days |= other.open_days
        self.outage = self.outage or other.outage

    @property
    def n_answered(self) -> int:
        return sum(self.counts[name] for name in ("known", *_ANSWERED_OUTCOMES))

    def __str__(self) -> str:
        names = ("tags", "known", *_OUTCOMES, "rows_written", "cells_written")
        counts = ", ".join(f"{name} {self.counts[name]}" for name in names)
        open_days = ", ".join(map(str, sorted(self.open_days))) or "none"
        items = ", ".join(f"{name} {self.items[name]}" for name in ITEM_OUTCOMES)
        return f"{counts}; open nights: {open_days}; items: {items}"


class RunFailed(Outage):
    """Raised on a service outage or a day with no answered tags. Unfinished work stays queued."""

    def __init__(self, report: RunReport):
        super().__init__(
            f"{report.outage or 'a night of which no tag was answered'} ({report})"
        )
        self.report = report


class TrendTables:
    """The lookup output tables under one root directory.

    ``answers`` logs each raw lookup result. ``series`` (hourly rows by day) and ``store`` (keyed
    rows) are both derived from that log, so they can be rebuilt without calling the service again.
    """

    def __init__(self, spark: SparkSession, root: str):
        # Results are written by the tasks that fetched them, avoiding a shuffle.
        answers = parquet_table(
            spark, f"{root}/answers", LOOKUP_RESULTS_SCHEMA, "partition_dt"
        )
        self.answers = answers.without_rebalance()
        self.series = SeriesTable(spark, f"{root}/series")
        self.store = TrendStore(spark, f"{root}/store")

    def answered(self, days: list[date]) -> DataFrame:
        """Return ``partition_dt``, ``tag`` and ``points`` for the tags the service has answered.

        An answered tag is never requested again for the same day, so it has exactly one row.
        """
        results_df = self.answers.read_partitions(days)
        return results_df.filter(F.col("outcome").isin(_ANSWERED_OUTCOMES)).select(
            *_DAY_TAG_KEYS, "points"
        )

    def logged_days(self) -> set[date]:
        """Return the days with at least one logged lookup."""
        return set(map(date.fromisoformat, self.answers.partitions()))

    def unanswered(self, days: list[date]) -> DataFrame:
        """Return ``partition_dt`` and ``tag`` for the tags whose lookups have all failed."""
        return self._never(_ANSWERED_OUTCOMES, days)

    def without_points(self, days: list[date]) -> DataFrame:
        """Return ``partition_dt`` and ``tag`` for the tags with no response or an empty one."""
        return self._never(["ok"], days)

    def _never(self, outcomes: list[str], days: list[date]) -> DataFrame:
        return (
            self.answers.read_partitions(days)
            .groupBy(_DAY_TAG_KEYS)
            .agg(F.bool_or(F.col("outcome").isin(outcomes)).alias("happened"))
            .filter(~F.col("happened"))
            .select(_DAY_TAG_KEYS)
        )


def store_trends(
    tables: TrendTables,
    service: InterestService,
    policy: LookupPolicy,
    tags_df: DataFrame,
    mark_open: bool = True,
) -> RunReport:
    """Look up each (``partition_dt``, ``tag``) pair and write to the series table and the store.

    Tags already answered for that day are not requested again. A day stays open, with no series
    written yet, if an outage interrupted it or none of its tags has ever been answered.
    If ``mark_open`` is set, an open day's unanswered tags are still marked as failed.
    """
    spark, report = tags_df.sparkSession, RunReport()
    with scratch(spark) as persist:
        aggregates = {"n": F.count("*"), "days": F.collect_set("partition_dt")}
        metrics = ObservedMetrics(
            tags_df.select(_DAY_TAG_KEYS).distinct(), **aggregates
        )
        day_tags_df = persist(metrics.rows)
        days = sorted(metrics["days"])
        answered_df = tables.answered(days)
        days_with_other_tags = tables.answers.partitions_of(
            answered_df.join(day_tags_df, _DAY_TAG_KEYS, "left_anti")
        )
        pending_df = day_tags_df.join(answered_df, _DAY_TAG_KEYS, "left_anti")
        pending_df = persist(pending_df) if policy.pause_seconds else pending_df
        unanswered_days = set(days) - _run_lookups(
            tables, service, policy, pending_df, days, report
        )
        report.counts.update(
            known=metrics["n"] - report.counts.total(), tags=metrics["n"]
        )
        if unanswered_days:
            unanswered_days -= set(
                tables.answers.partitions_of(tables.answered(sorted(unanswered_days)))
            )
        report.open_days |= unanswered_days

        completed_days = [day for day in days if day not in report.open_days]
        days_to_mark = days if mark_open else completed_days
        # Joining shuffles the points, so join only the days that also have results for other tags.
        queued_only_df = tables.answered(
            [day for day in completed_days if day not in days_with_other_tags]
        )
        mixed_df = tables.answered(
            [day for day in completed_days if day in days_with_other_tags]
        )
        queued_results_df = queued_only_df.unionByName(
            mixed_df.join(day_tags_df, _DAY_TAG_KEYS, "left_semi")
        )
        candidates_df = queued_only_df.unionByName(
            _find_answers_sharing_row_key(day_tags_df, mixed_df)
        )
        # The write sorts one row per hour of each series, so scale the tasks with the series count.
        num_tasks = estimate_num_tasks(
            spark, report.counts["ok"] + report.counts["known"]
        )
        *_, write_counts = run_concurrently(
            spark,
            [
                partial(
                    tables.series.add,
                    queued_results_df.repartition(num_tasks, *_DAY_TAG_KEYS),
                    completed_days,
                ),
                partial(
                    tables.series.mark_failed,
                    tables.without_points(days_to_mark),
                    days_to_mark,
                ),
                partial(
                    _put_rows, tables.store, candidates_df, completed_days, persist
                ),
            ],
        )
    report.counts.update(write_counts)
    return report


def refresh_trends(
    queue: TagQueue,
    tables: TrendTables,
    service: InterestService,
    run_date: date,
    policy: LookupPolicy = LookupPolicy(),
    mark_open: bool = True,
) -> RunReport:
    """Drain the queue into ``tables``, completing an item only after its series and store writes.

    Items for a day that stays open remain pending, and all items do if none of their tags was
    answered. A run with no answered tags or a service outage raises ``RunFailed`` after the
    remaining results are stored. Storage errors are raised immediately.
    """
    run_report = RunReport()

    def process_batch(items_df: DataFrame) -> None:
        batch_report = store_trends(tables, service, policy, items_df, mark_open)
        run_report.add(batch_report)
        if batch_report.open_days or not batch_report.n_answered:
            if batch_report.n_answered:
                items_df = items_df.filter(
                    F.col("partition_dt").isin(*batch_report.open_days)
                )
            raise ItemsPostponedError(
                [item for (item,) in items_df.select("item").distinct().collect()]
            )

    run_report.items = drain_queue(queue, process_batch, run_date)
    if run_report.outage or (run_report.counts["tags"] and not run_report.n_answered):
        raise RunFailed(run_report)
    return run_report


def requeue_failed(queue: TagQueue, tables: TrendTables, days: list[date]) -> DataFrame:
    """Requeue and return the given days' unanswered tags that are not already pending."""
    return queue.add_missing(tables.unanswered(days), "retry", again=True)


def run_nightly_refresh(
    videos: DataFrame,
    queue: TagQueue,
    tables: TrendTables,
    service: InterestService,
    day: date,
    policy: LookupPolicy = LookupPolicy(),
) -> DataFrame:
    """Enqueue the day's tags, drain the queue and return the result of :func:`summarize_day_keys`.

    The run fails if ``day`` stays open, even if the backlog was processed successfully.
    """
    queue_day(videos, queue, day)
    report = refresh_trends(queue, tables, service, day, policy)
    if day in report.open_days:
        raise RunFailed(report)
    log.info("%s", report)
    return summarize_day_keys(tables, day)


def summarize_day_keys(tables: TrendTables, day: date) -> DataFrame:
    """Return ``total_cells`` for each of the day's row keys that has at least one cell.

    ``source_tag`` is the tag whose lookup was written to the key; ``new_cells`` counts its cells.
    """
    written_df = pack_trend_rows(tables.answered([day])).select(
        "row_key", "source_tag", F.array_size("cells").alias("new_cells")
    )
    stored_df = tables.store.rows_of_days([day]).select(
        "row_key", F.array_size("cells").cast("long").alias("total_cells")
    )
    return (
        stored_df.filter(F.col("total_cells") > 0)
        .join(written_df, "row_key", "left")
        .select(
            "row_key",
            "source_tag",
            F.zeroifnull("new_cells").cast("long").alias("new_cells"),
            "total_cells",
        )
    )


def _run_lookups(
    tables: TrendTables,
    service: InterestService,
    policy: LookupPolicy,
    day_tags_df: DataFrame,
    days: list[date],
    report: RunReport,
) -> set[date]:
    """Run the lookups in batches, log each batch's results and return the days with a response.

    Each batch gets a previously answered request as a probe for each of its days and for the latest
    other logged day. Losing access since then is thus treated as an outage, not as a tag failure.
    """
    logged_days = tables.logged_days()
    probes = {}
    answered_days = set()
    days_to_load = logged_days.intersection(days).union(
        sorted(logged_days.difference(days))[-1:]
    )
    for batch_df in split_into_batches(day_tags_df, policy):
        if days_to_load:
            probes |= get_probe_requests(
                tables.answers.read_partitions(days_to_load), service, policy
            )
        if report.open_days:
            is_open = F.col("partition_dt").isin(*report.open_days)
            report.counts["postponed"] += batch_df.filter(is_open).count()
            batch_df = batch_df.filter(~is_open)
        results_df = enrich_with_trends(
            batch_df, service, policy, postpone=True, proven=probes.values()
        )
        answered_days |= _log_answers(tables, results_df, report)
        days_to_load = answered_days - probes.keys()
    return answered_days


def _log_answers(
    tables: TrendTables, results_df: DataFrame, report: RunReport
) -> set[date]:
    """Append the results, add their outcomes to ``report`` and return the days with a response."""

    def collect_days_with(*outcomes: str) -> Column:
        return F.collect_set(
            F.when(F.col("outcome").isin(*outcomes), F.col("partition_dt"))
        )

    metrics = ObservedMetrics(
        results_df,
        **{outcome: F.count_if(F.col("outcome") == outcome) for outcome in _OUTCOMES},
        answered_days=collect_days_with(*_ANSWERED_OUTCOMES),
        open_days=collect_days_with("postponed"),
        outage=F.max(F.when(F.col("outcome") == "postponed", F.col("error"))),
    )
    tables.answers.append(metrics.rows)
    counts = Counter({outcome: metrics[outcome] for outcome in _OUTCOMES})
    report.add(RunReport(counts, set(metrics["open_days"]), metrics["outage"]))
    return set(metrics["answered_days"])


def _find_answers_sharing_row_key(
    day_tags_df: DataFrame, answered_df: DataFrame
) -> DataFrame:
    # Any tag that normalizes to an affected row key is a candidate for it, regardless of queue item.
    row_key = trend_row_key("partition_dt", "tag").alias("row_key")
    affected_keys_df = day_tags_df.select(row_key).distinct()
    return lookup_join(
        answered_df.select("*", row_key), affected_keys_df, "row_key", "left_semi"
    ).drop("row_key")


def _put_rows(
    store: TrendStore, rivals: DataFrame, days: list[date], keep: Materializer
) -> dict[str, int]:
    n_cells = F.size("points.ts")
    aggregates = {
        "rows_written": F.count("*"),
        "cells_written": F.zeroifnull(F.sum(n_cells)),
    }
    # Drop the cells here because the store rebuilds them after its shuffle.
    metrics = ObservedMetrics(pack_trend_rows(rivals).drop("cells"), **aggregates)
    store.put(keep(metrics.rows), [str(day) for day in days])
    return {name: metrics[name] for name in aggregates}
