"""Fetch a week of hourly interest per tag from a search-interest service."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chartlake import schemas
from chartlake.functions.tags import sanitize_tag
from chartlake.functions.trend_keys import (
    hour_label,
    parse_timeframe_day,
    period_end_hour,
    period_start_hour,
    format_timeframe,
    trend_row_key,
)
from chartlake.session import estimate_num_tasks
from chartlake.trends.requests import (
    Fetch,
    LookupPolicy,
    Request,
    ask_all,
    get_request_contexts,
    replay,
)

# The result of one lookup. The outcome is ok, empty (no points), failed, unanswered or postponed.
LOOKUP_RESULTS_SCHEMA = schemas.struct_of(
    partition_dt=schemas.DATE,
    tag=schemas.STRING,
    outcome=schemas.STRING,
    attempt=schemas.INT,
    points=ArrayType(schemas.POINT),
    error=schemas.STRING,
)

# Recorded responses have no rate limit and cannot hang.
NO_WAIT_POLICY = LookupPolicy(backoff_seconds=0, pause_seconds=0, timeout_seconds=0)

_SUCCESS_STATUS = 200
_THROTTLED_STATUS = 429


@dataclass(frozen=True)
class InterestService:
    """A source of search-interest data.

    ``fetch`` runs on the executors, takes one :class:`Request` and returns its points. It raises an
    ``OSError`` such as a timeout if there is no response, ``ThrottledError`` if it is rate limited,
    and any other exception for an error response. ``attach`` may first join a ``context`` column to
    the requests, for a service that needs data too large to serialize with a task.
    """

    fetch: Fetch
    attach: Callable[[DataFrame, LookupPolicy], DataFrame] | None = None


def create_replay_service(responses: DataFrame) -> InterestService:
    """Create a service that replays recorded responses, for reruns that must not consume quota."""
    count_successes = cache(responses.filter(F.col("status") == _SUCCESS_STATUS).count)

    def attach_context(requests: DataFrame, policy: LookupPolicy) -> DataFrame:
        # Small enough to broadcast: there is one timeframe per requested day.
        timeframes = F.broadcast(requests.select("timeframe").distinct())
        attempts = _filter_attempts(responses, policy.attempts).join(
            timeframes, "timeframe", "left_semi"
        )
        context = F.when(
            F.count("response_id") > 0, F.struct(_first_success().alias("answer"))
        )
        num_tasks = estimate_num_tasks(responses.sparkSession, count_successes())
        # Combine requests and attempts with a union and one aggregation. A join would shuffle the
        # points a second time, or broadcast them because of their small size on disk.
        return (
            requests.unionByName(attempts, allowMissingColumns=True)
            .repartition(num_tasks, "tag", "timeframe")
            .groupBy("tag", "timeframe")
            .agg(F.max("partition_dt").alias("partition_dt"), context.alias("context"))
            .dropna(subset="partition_dt")
        )

    return InterestService(replay, attach_context)


def get_recorded_results(
    responses: DataFrame, max_attempts: int = LookupPolicy().attempts
) -> DataFrame:
    """Return ``partition_dt``, ``tag`` and ``points`` for each weekly request with a recorded success."""
    successes = _filter_attempts(responses, max_attempts).filter(
        F.col("status") == _SUCCESS_STATUS
    )
    return (
        successes.withColumn("partition_dt", parse_timeframe_day("timeframe"))
        .repartition(
            estimate_num_tasks(responses.sparkSession, successes.count()),
            "partition_dt",
            "tag",
        )
        .groupBy("partition_dt", "tag")
        .agg(_first_success()["points"].alias("points"))
        .dropna()
    )


def build_pending_requests(tags: DataFrame) -> DataFrame:
    """Return the distinct non-null (``partition_dt``, ``tag``) pairs with the ``timeframe`` to request."""
    pairs = tags.select("partition_dt", "tag").dropna().distinct()
    return pairs.withColumn("timeframe", format_timeframe("partition_dt"))


def build_request_keys(tags: DataFrame) -> DataFrame:
    """Return each request with the sanitized tag, row key and hour labels for its result."""
    return build_pending_requests(tags).withColumns(
        {
            "safe_tag": sanitize_tag("tag"),
            "row_key": trend_row_key("partition_dt", "tag"),
            "first_label": hour_label(period_start_hour("partition_dt")),
            "last_label": hour_label(period_end_hour("partition_dt")),
        }
    )


def enrich_with_trends(
    tags: DataFrame,
    service: InterestService,
    policy: LookupPolicy = LookupPolicy(),
    postpone: bool = False,
    proven: Iterable[Request] = (),
) -> DataFrame:
    """Look up each distinct (``partition_dt``, ``tag``), returning one ``LOOKUP_RESULTS_SCHEMA`` row each.

    A failed lookup is reported in its row and does not stop the others. If probes show that the
    service itself is down, the job fails with an ``Outage``. With ``postpone`` it keeps the results
    so far instead, and marks the remaining tags as postponed. A service that rejects every tag from
    the start is only considered down if it also rejects a probe from :func:`get_probe_requests`.

    Every action on the result calls the service again, so write it once and work from the copy.
    """
    requests = build_pending_requests(tags)
    if service.attach:
        requests = service.attach(requests, policy)
    # Requests without context are so small that Spark would coalesce them into one task. Repartition
    # by tag alone, as Spark may optimize away a repartition on the preceding aggregation's keys.
    if policy.pause_seconds:
        requests = requests.repartition(policy.lanes, "tag")
    elif not service.attach:
        requests = requests.repartition(
            tags.sparkSession.sparkContext.defaultParallelism, "tag"
        )
    fetch_partition = partial(ask_all, service.fetch, policy, postpone, list(proven))
    return requests.mapInArrow(fetch_partition, LOOKUP_RESULTS_SCHEMA)


def get_probe_requests(
    results: DataFrame, service: InterestService, policy: LookupPolicy
) -> dict[date, Request]:
    """Return one previously successful request, if any, per day of the lookup results, in date order."""
    successes_by_day = results.dropna(subset="attempt").groupBy("partition_dt")
    selected = successes_by_day.agg(
        F.max(F.struct("outcome", "tag", "attempt")).alias("chosen")
    )
    probes = selected.select("partition_dt", "chosen.tag", "chosen.attempt").toArrow()
    if not len(probes):
        return {}
    attempt_by_day = dict(
        zip(probes["partition_dt"].to_pylist(), probes["attempt"].to_pylist())
    )
    requests = build_pending_requests(results.sparkSession.createDataFrame(probes))
    if service.attach:
        requests = service.attach(requests, policy)
    table = requests.toArrow().sort_by("partition_dt")
    columns = (table[name].to_pylist() for name in ("partition_dt", "tag", "timeframe"))
    return {
        day: Request(tag, timeframe, attempt_by_day[day], context)
        for day, tag, timeframe, context in zip(*columns, get_request_contexts(table))
    }


def split_into_batches(tags: DataFrame, policy: LookupPolicy) -> Iterator[DataFrame]:
    """Split ``tags`` into batches that each take about ``save_every_seconds`` to look up."""
    estimated_seconds = (
        policy.pause_seconds * tags.count() if policy.pause_seconds else 0
    )
    num_batches = max(math.ceil(estimated_seconds / policy.save_every_seconds), 1)
    for batch_index in range(num_batches):
        yield tags.filter(
            F.pmod(F.xxhash64("partition_dt", "tag"), num_batches) == batch_index
        )


def summarize_lookup_results(results: DataFrame) -> DataFrame:
    """Summarize each lookup result, replacing its points with their count and peak interest."""
    return results.select(
        "partition_dt",
        "tag",
        "outcome",
        "attempt",
        F.zeroifnull(F.array_size("points")).alias("n_points"),
        F.array_max("points.interest").alias("peak"),
    )


def summarize_attempts(responses: DataFrame) -> DataFrame:
    """Count the recorded calls, their outcomes and first successes per ``attempt`` number.

    ``won`` counts the requests that first succeeded on that attempt. Every attempt adds a delay, so
    this shows how many retries are worthwhile.
    """
    status = F.col("status")
    attempt_counts = responses.groupBy("attempt").agg(
        F.count("*").alias("tries"),
        F.count_if(status == _SUCCESS_STATUS).alias("succeeded"),
        F.count_if(status == _THROTTLED_STATUS).alias("throttled"),
        F.count_if(status.isNull()).alias("unanswered"),
    )
    first_success_counts = (
        responses.filter(status == _SUCCESS_STATUS)
        .groupBy("keyword", "timeframe")
        .agg(F.min("attempt").alias("attempt"))
        .groupBy("attempt")
        .agg(F.count("*").alias("won"))
    )
    return attempt_counts.join(first_success_counts, "attempt", "left").fillna(
        {"won": 0}
    )


def _filter_attempts(responses: DataFrame, max_attempts: int) -> DataFrame:
    return responses.filter(F.col("attempt") <= max_attempts).withColumnRenamed(
        "keyword", "tag"
    )


def _first_success() -> Column:
    """Return the ``attempt`` and ``points`` of a request's earliest logged success, or null."""
    success_id = F.when(F.col("status") == _SUCCESS_STATUS, F.col("response_id"))
    return F.min_by(F.struct("attempt", "points"), success_id)
