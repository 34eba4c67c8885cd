"""Executor-side lookup logic: per-tag requests with rate limiting and retries.

This module has no other chartlake imports and is pickled by value with the tasks, so the library
does not need to be installed on the executors.
"""

from __future__ import annotations

import math
import sys
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, wait
from dataclasses import dataclass, replace
from threading import Thread
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext, cloudpickle

ARROW_POINTS_TYPE = pa.list_(
    pa.struct(
        [
            ("ts", pa.timestamp("us", "UTC")),
            ("interest", pa.int32()),
            ("is_partial", pa.bool_()),
        ]
    )
)
_EMPTY_POINTS = pa.array([], ARROW_POINTS_TYPE.value_type)


@dataclass(frozen=True)
class LookupPolicy:
    """Retry, rate limit, circuit breaker and timeout settings for lookups.

    A failed attempt is retried up to ``retries`` times, with exponential backoff starting at
    ``backoff_seconds``. Requests are spaced ``pause_seconds`` apart across the whole cluster.
    ``lanes`` concurrent tasks share that rate limit, so one tag's backoff does not block the
    others. Results are checkpointed about every ``save_every_seconds``, which bounds the work lost
    to a node failure.

    After ``trip_after`` consecutive tags fail, a lane's circuit breaker trips and probes the
    service with a known-good tag: the last successful one, or else ``probe_tag``. It probes up to
    ``probes`` times, continuing the exponential backoff, before declaring an outage.

    An attempt times out after ``timeout_seconds``; 0 disables the timeout. A retry-after delay from
    the service is honored up to ``longest_wait_seconds``; a longer one ends the run.
    """

    retries: int = 5
    backoff_seconds: float = 1.0
    pause_seconds: float = 12.0
    lanes: int = 4
    save_every_seconds: float = 3_600.0
    trip_after: int = 3
    probes: int = 4
    probe_tag: str = "news"
    timeout_seconds: float = 60.0
    longest_wait_seconds: float = 900.0

    @property
    def attempts(self) -> int:
        return self.retries + 1

    def back_off(self, num_failures: int) -> None:
        """Sleep for the exponential backoff delay after ``num_failures`` consecutive failures."""
        if num_failures and self.backoff_seconds:
            time.sleep(self.backoff_seconds * 2 ** (num_failures - 1))


@dataclass(frozen=True)
class Request:
    """A single attempt to fetch a raw tag. ``context`` is optional data attached by the service."""

    tag: str
    timeframe: str
    attempt: int
    context: pa.Scalar | None = None


class NoResponseError(Exception):
    """The service has no response for this request. Not retryable."""


class Refused(Exception):
    """The service returned an error response for this request."""


class Outage(Exception):
    """The service is down for all tags. The run fails unless it recovers during probing."""


class ThrottledError(Outage):
    """The service is throttling all requests; none should be sent for ``retry_after`` seconds."""

    def __init__(self, retry_after: float = 0.0):
        super().__init__(retry_after)
        self.retry_after = retry_after

    def __str__(self) -> str:
        return f"too many requests, retry after {self.retry_after:g} s"


# Errors that mean no response was received. OSError covers timeouts and connection errors.
_TRANSPORT_ERRORS = (OSError, Outage)


class LookupResult(NamedTuple):
    """The result for one tag. ``got_through`` is false if the last attempt got no response."""

    outcome: str
    attempt: int | None = None
    points: pa.Array | None = None
    error: str | None = None
    got_through: bool = True


# Points are (ts, interest, is_partial) tuples, mappings with those keys, or an Arrow array of them.
Points = Sequence[tuple | Mapping] | pa.Array | None
Fetch = Callable[[Request], Points]


def wait_for_rate_limit_slot(lane: int, num_lanes: int, slot_seconds: float) -> None:
    """Sleep until this lane's next rate limit slot.

    Wall-clock time is divided into slots of ``slot_seconds``, assigned to lanes round-robin. This
    spaces out requests without coordination between tasks, subject to clock skew.
    """
    if slot_seconds > 0:
        now = time.time()
        cycle = math.floor((now / slot_seconds - lane) / num_lanes) + 1
        time.sleep(max((cycle * num_lanes + lane) * slot_seconds - now, 0.0))


def fetch_with_timeout(
    timeout_seconds: float, fetch: Fetch, request: Request
) -> Points:
    """Call ``fetch``, raising ``TimeoutError`` on timeout so a hung call cannot block a lane.

    A timed-out call cannot be cancelled. Its thread is abandoned and its response is ignored.
    """
    if not timeout_seconds:
        return fetch(request)
    future = Future()

    def run_fetch() -> None:
        try:
            future.set_result(fetch(request))
        except BaseException as exc:
            future.set_exception(exc)

    Thread(target=run_fetch, daemon=True).start()
    if wait([future], timeout_seconds).not_done:
        raise TimeoutError(f"no reply within {timeout_seconds:g} s")
    return future.result()


def fetch_with_retries(
    fetch: Fetch, policy: LookupPolicy, lane: int, request: Request
) -> LookupResult:
    """Send ``request``, retrying until it succeeds or the retries are exhausted.

    Errors are returned in the result, not raised. The outcome is ``postponed`` if the service's
    retry-after delay exceeds the policy's limit.
    """
    for num_failures in range(policy.attempts):
        policy.back_off(num_failures)
        wait_for_rate_limit_slot(lane, policy.lanes, policy.pause_seconds)
        try:
            points = _validate_points(
                fetch_with_timeout(policy.timeout_seconds, fetch, request)
            )
        except NoResponseError:
            return LookupResult("unanswered")
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            got_response = not isinstance(exc, _TRANSPORT_ERRORS)
            if isinstance(exc, ThrottledError) and exc.retry_after > 0:
                if exc.retry_after > policy.longest_wait_seconds:
                    return LookupResult("postponed", error=error, got_through=False)
                time.sleep(exc.retry_after)
        else:
            return LookupResult(
                "ok" if len(points) else "empty", request.attempt, points
            )
        request = replace(request, attempt=request.attempt + 1)
    return LookupResult("failed", error=error, got_through=got_response)


class CircuitBreaker:
    """Per-lane circuit breaker that avoids wasting request quota during an outage.

    Only a probe with another tag can distinguish a tag-specific failure from an outage. The service
    is considered down if the probe gets no response, or if it rejects a request that previously
    succeeded, as when an API key expires. It may also be missing a single period, so each timeframe
    is checked separately, but the recovery backoff is only incurred once.

    ``proven`` holds requests that succeeded before the lane started. Without them, an already
    expired API key would be indistinguishable from a run of bad tags.
    """

    def __init__(
        self,
        fetch: Fetch,
        policy: LookupPolicy,
        lane: int,
        proven: Sequence[Request] = (),
    ):
        self.fetch = fetch
        self.policy = policy
        self.lane = lane
        self.probe_tag = proven[-1].tag if proven else policy.probe_tag
        self.probe_context: pa.Scalar | None = None
        self.last_answered = {request.timeframe: request for request in proven}
        self.outage: str | None = None
        self.shut_out = False

    def ask_about(
        self, timeframe: str, tags: Mapping[str, pa.Scalar | None]
    ) -> dict[str, LookupResult]:
        """Look up each tag with its context. Tags affected by an outage are ``postponed``."""
        results = {}
        failed_tags = []
        requeued_tags = set()
        # Until a lookup succeeds, probes use the first tag's context, as some services require one.
        self.probe_context = next(iter(tags.values()), None)
        pending = deque(tags if not self.outage or self._probe(timeframe) else ())
        while pending and not self.outage:
            tag = pending.popleft()
            result = results[tag] = self._ask(
                Request(tag, timeframe, 1, tags[tag]), self.policy
            )
            rejected = result.outcome == "failed" and self.last_answered
            failed_tags = (
                [*failed_tags, tag] if rejected or not result.got_through else []
            )
            if failed_tags and (
                len(failed_tags) >= self.policy.trip_after or not pending or self.outage
            ):
                if not self._probe(timeframe):
                    self._await_recovery(timeframe)
                    for failed_tag in (
                        failed_tags if self.outage else set(failed_tags) - requeued_tags
                    ):
                        del results[failed_tag]
                        pending.append(failed_tag)
                    requeued_tags.update(failed_tags)
                failed_tags = []
        return (
            dict.fromkeys(tags, LookupResult("postponed", error=self.outage)) | results
        )

    def _ask(self, request: Request, policy: LookupPolicy) -> LookupResult:
        result = fetch_with_retries(self.fetch, policy, self.lane, request)
        if result.attempt:
            self.probe_tag = request.tag
            self.last_answered[request.timeframe] = replace(
                request, attempt=result.attempt
            )
        if result.outcome == "postponed":
            self.outage, self.shut_out = result.error, True
        return result

    def _probe(self, timeframe: str) -> bool:
        if self.shut_out:
            return False
        known_good = self.last_answered.get(timeframe)
        no_retry_policy = replace(self.policy, retries=0)
        request = known_good or Request(
            self.probe_tag, timeframe, 1, self.probe_context
        )
        result = self._ask(request, no_retry_policy)
        rejected = result.outcome == "failed" and result.got_through
        if rejected and self.last_answered and not (known_good or self.outage):
            # Probe the latest successful timeframe to check whether only this one is unavailable.
            known_good = self.last_answered[max(self.last_answered)]
            result = self._ask(known_good, no_retry_policy)
        # Once a previously working service is down, an error response does not count as recovery.
        must_succeed = known_good or (self.outage and self.last_answered)
        is_healthy = result.got_through and not (
            must_succeed and result.outcome == "failed"
        )
        self.outage = None if is_healthy else result.error
        return is_healthy

    def _await_recovery(self, timeframe: str) -> None:
        for failed_probes in range(1, self.policy.probes):
            if self.shut_out:
                return
            self.policy.back_off(self.policy.retries + failed_probes)
            if self._probe(timeframe):
                return


def ask_all(
    fetch: Fetch,
    policy: LookupPolicy,
    postpone: bool,
    proven: Sequence[Request],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Look up all requests in a partition. An outage raises unless ``postpone`` is set."""
    breaker = CircuitBreaker(
        fetch, policy, TaskContext.get().partitionId() % policy.lanes, proven
    )
    for batch in filter(len, batches):
        requests = list(zip(batch["timeframe"].to_pylist(), batch["tag"].to_pylist()))
        tags_by_timeframe, results = defaultdict(dict), {}
        for (timeframe, tag), context in zip(requests, get_request_contexts(batch)):
            tags_by_timeframe[timeframe][tag] = context
        for timeframe, tags in tags_by_timeframe.items():
            results[timeframe] = breaker.ask_about(timeframe, tags)
            if breaker.outage and not postpone:
                raise Outage(breaker.outage)
        outcomes, attempts, points, errors, _ = zip(
            *(results[tf][tag] for tf, tag in requests)
        )
        yield pa.record_batch(
            {
                "partition_dt": batch["partition_dt"],
                "tag": batch["tag"],
                "outcome": pa.array(outcomes, pa.string()),
                "attempt": pa.array(attempts, pa.int32()),
                "points": _to_list_array(points),
                "error": pa.array(errors, pa.string()),
            }
        )


def get_request_contexts(
    requests: pa.RecordBatch | pa.Table,
) -> Sequence[pa.Scalar | None]:
    """Return the ``context`` column, or ``None`` for each request if the column is absent."""
    return (
        requests["context"]
        if "context" in requests.schema.names
        else [None] * len(requests)
    )


def replay(request: Request) -> pa.Array | None:
    """Replay the response recorded in the request's context, failing until the recorded attempt."""
    if not request.context.is_valid:
        raise NoResponseError(request.tag)
    response = request.context["answer"]
    if not response.is_valid or request.attempt < response["attempt"].as_py():
        raise Refused(f"try {request.attempt} did not succeed")
    return response["points"].values


def _validate_points(points: Points) -> pa.Array:
    if points is None or len(points) == 0:
        return _EMPTY_POINTS
    points = pa.array(points, ARROW_POINTS_TYPE.value_type)
    timestamps = points.field("ts")
    if timestamps.null_count or len(timestamps.unique()) < len(timestamps):
        raise ValueError("every point needs a time of its own")
    return points


def _to_list_array(series: Sequence[pa.Array | None]) -> pa.Array:
    arrays = [_EMPTY_POINTS if points is None else points for points in series]
    offsets = [0]
    for points in arrays:
        offsets.append(offsets[-1] + len(points))
    return pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(arrays), ARROW_POINTS_TYPE
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
