"""Outages and nights without answers. Every service here is made up for the tests."""

from __future__ import annotations

import time
from dataclasses import replace
from datetime import datetime
from functools import partial

import pytest

from chartlake.plans.catch_up import catch_up_nights
from chartlake.plans.refresh import (
    RunFailed,
    TrendTables,
    refresh_trends,
    run_nightly_refresh,
)
from chartlake.sources.queue import TagQueue
from chartlake.trends import requests
from chartlake.trends.lookup import NO_WAIT_POLICY, InterestService, enrich_with_trends
from chartlake.trends.requests import (
    CircuitBreaker,
    LookupPolicy,
    Refused,
    Request,
    ThrottledError,
)
from chartlake.trends.store import TrendStore
from tests.builders import (
    DAY,
    assert_rows,
    make_df,
    jan,
    collect_sorted_rows,
    make_snapshot,
    make_snapshots_df,
)

NO_RETRY_POLICY = LookupPolicy(retries=0, backoff_seconds=0, pause_seconds=0)
WEEK = "2024-01-23T00 2024-01-29T23"
WEEK_BEFORE = "2024-01-22T00 2024-01-28T23"


def service(
    times_out=lambda request: False, refuses=lambda request: False
) -> InterestService:
    """It answers with the first hour of the week, or with no point for the tag ``rare``."""

    def fetch(request):
        if times_out(request):
            raise TimeoutError("no reply")
        if refuses(request) or request.tag == "refused":
            raise Refused("status 400")
        start = datetime.fromisoformat(request.timeframe[:10] + "T00:00Z")
        return [] if request.tag == "rare" else [(start, 50, False)]

    return InterestService(fetch)


def outcomes(
    times_out, tags: str, policy: LookupPolicy = NO_RETRY_POLICY, proven=()
) -> tuple[list[str], list[str]]:
    """One lane's outcomes and requests. ``times_out`` gets each request's tag and number."""
    asked = []

    def noted(request) -> bool:
        asked.append(request.tag)
        return times_out(request.tag, len(asked))

    breaker = CircuitBreaker(service(noted).fetch, policy, 0, proven)
    answers = breaker.ask_about(WEEK, dict.fromkeys(tags))
    return [answers[tag].outcome for tag in tags], asked


def make_error_injector(error: Exception, when):
    """A ``times_out`` that raises another error in place of the time-out."""

    def fault(*about) -> bool:
        if when(*about):
            raise error
        return False

    return fault


@pytest.fixture
def tables(spark, tmp_path) -> TrendTables:
    return TrendTables(spark, str(tmp_path / "trends"))


@pytest.fixture
def queue(spark, tmp_path) -> TagQueue:
    return TagQueue(spark, str(tmp_path / "queue"))


def enqueue_items(queue: TagQueue, **items: tuple) -> None:
    rows = [(item, day, tag) for item, (day, *tags) in items.items() for tag in tags]
    queue.put(make_df(queue.spark, "item string, partition_dt date, tag string", rows))


def test_one_bad_tag_among_good_ones_costs_no_probe():
    assert outcomes(lambda tag, _: tag == "b", "abc") == (
        ["ok", "failed", "ok"],
        [*"abc"],
    )


def test_bad_tags_in_a_row_are_told_from_an_outage_by_a_tag_that_worked():
    found, asked = outcomes(lambda tag, _: tag in "bcde", "abcde")
    assert found == ["ok"] + ["failed"] * 4 and asked == [*"abcdaea"]


def test_an_outage_costs_a_few_requests_however_many_tags_wait(monkeypatch):
    waits = []
    monkeypatch.setattr(requests.time, "sleep", waits.append)
    found, asked = outcomes(
        lambda *_: True, "abcdefghij", LookupPolicy(pause_seconds=0)
    )
    assert found == ["postponed"] * 10 and asked == sorted("abc" * 6) + ["news"] * 4
    assert waits == [1, 2, 4, 8, 16] * 3 + [32, 64, 128]


def test_the_victims_of_a_passing_outage_are_asked_for_again():
    found, asked = outcomes(lambda _, number: 2 <= number <= 6, "abcde")
    assert (
        found == ["ok"] * 5
        and asked[:8] == [*"abcdaaae"]
        and sorted(asked[8:]) == [*"bcd"]
    )


def test_a_tag_that_brings_the_service_down_is_given_up_on():
    down_until = [0]

    def times_out(tag: str, number: int) -> bool:
        down_until[0] = number + 1 if tag == "b" else down_until[0]
        return number <= down_until[0]

    assert outcomes(times_out, "ab") == (["ok", "failed"], [*"abaabaa"])


def test_a_service_that_refuses_what_it_answered_before_is_down():
    expired = make_error_injector(Refused("status 403"), lambda _, number: number > 2)
    assert outcomes(expired, "abcdefgh") == (
        ["ok"] * 2 + ["postponed"] * 6,
        [*"abcdebbbb"],
    )


@pytest.mark.parametrize("period, probes", [(WEEK, 4), (WEEK_BEFORE, 5)])
def test_access_that_ended_before_the_lane_began_costs_a_few_requests(period, probes):
    expired = make_error_injector(Refused("status 403"), lambda *_: True)
    found, asked = outcomes(expired, "abcdefgh", proven=[Request("z", period, 1)])
    assert found == ["postponed"] * 8 and asked == [*"abc"] + ["z"] * probes


@pytest.mark.parametrize("lacking, last", [(WEEK, "failed"), (WEEK_BEFORE, "ok")])
def test_a_service_that_lacks_one_period_is_not_down(lacking, last):
    picky = service(
        refuses=lambda request: request.timeframe == lacking or request.tag in "abc"
    )
    breaker = CircuitBreaker(
        picky.fetch, NO_RETRY_POLICY, 0, [Request("z", WEEK_BEFORE, 1)]
    )
    answers = breaker.ask_about(WEEK, dict.fromkeys("abcd"))
    assert [answer.outcome for answer in answers.values()] == ["failed"] * 3 + [last]


def test_a_refusing_service_costs_the_next_period_one_probe():
    asked = []
    expired = service(
        refuses=lambda request: asked.append(request.tag) or len(asked) > 1
    )
    breaker = CircuitBreaker(expired.fetch, NO_RETRY_POLICY, 0)
    breaker.ask_about(WEEK, dict.fromkeys("ab"))
    later = breaker.ask_about(WEEK_BEFORE, dict.fromkeys("cdef"))
    assert {answer.outcome for answer in later.values()} == {"postponed"} and asked == [
        *"abaaaaa"
    ]


def test_refused_tags_are_at_fault_while_an_answered_one_still_works():
    picky = make_error_injector(Refused("status 400"), lambda tag, _: tag not in "dh")
    found, asked = outcomes(picky, "abcdefgh")
    assert found == (["failed"] * 3 + ["ok"]) * 2 and asked == [*"abcdefgdh"]


def test_a_probe_repeats_the_try_that_was_answered():
    recording = service(
        refuses=lambda request: request.tag != "a" or request.attempt < 3
    )
    answers = CircuitBreaker(recording.fetch, NO_WAIT_POLICY, 0).ask_about(
        WEEK, dict.fromkeys("abcd")
    )
    assert [answer[:2] for answer in answers.values()] == [("ok", 3)] + [
        ("failed", None)
    ] * 3


def test_throttling_blames_no_tag():
    found, asked = outcomes(
        make_error_injector(ThrottledError(), lambda *_: True), "abcdefgh"
    )
    assert found == ["postponed"] * 8 and asked == [*"abc"] + ["news"] * 4


def test_a_short_wait_that_the_service_asks_for_is_kept(monkeypatch):
    waits = []
    monkeypatch.setattr(requests.time, "sleep", waits.append)
    busy = make_error_injector(ThrottledError(90), lambda _, number: number == 2)
    assert outcomes(busy, "abc", NO_WAIT_POLICY) == (
        ["ok"] * 3,
        [*"abbc"],
    ) and waits == [90]


@pytest.mark.parametrize("last", [2, 3, 5, 6])
def test_a_spent_quota_ends_the_lane_without_another_request(last):
    asked = []

    def times_out(request) -> bool:
        asked.append(request.tag)
        if len(asked) == last:
            raise ThrottledError(86_400)
        return len(asked) > 1

    breaker = CircuitBreaker(service(times_out).fetch, NO_RETRY_POLICY, 0)
    weeks = [
        breaker.ask_about(week, dict.fromkeys("abcde")) for week in (WEEK, WEEK_BEFORE)
    ]
    assert [a.outcome for week in weeks for a in week.values()] == ["ok"] + [
        "postponed"
    ] * 9
    assert len(asked) == last and "retry after 86400 s" in breaker.outage


def test_a_hung_request_times_out_and_holds_up_no_other(spark):
    hanging = service(lambda request: request.tag == "hung" and time.sleep(600))
    rows = [(DAY, "hung"), (DAY, "refused"), (DAY, "x")]
    tags = make_df(spark, "partition_dt date, tag string", rows)
    answers = enrich_with_trends(
        tags, hanging, replace(NO_RETRY_POLICY, timeout_seconds=2)
    )
    assert collect_sorted_rows(answers, "tag", "outcome", "error") == [
        ("hung", "failed", "TimeoutError: no reply within 2 s"),
        ("refused", "failed", "Refused: status 400"),
        ("x", "ok", None),
    ]


def test_time_outs_on_every_tag_are_an_outage_and_on_one_tag_are_not(spark):
    tags = make_df(
        spark, "partition_dt date, tag string", [(DAY, "slow"), (DAY, "music")]
    )
    answers = enrich_with_trends(
        tags, service(lambda request: request.tag == "slow"), NO_WAIT_POLICY
    )
    assert collect_sorted_rows(answers, "tag", "outcome") == [
        ("music", "ok"),
        ("slow", "failed"),
    ]
    with pytest.raises(Exception, match="Outage: TimeoutError: no reply"):
        enrich_with_trends(tags, service(lambda _: True), NO_WAIT_POLICY).collect()


def test_a_run_reports_its_outcomes_without_a_scan_for_them(queue, tables, monkeypatch):
    enqueue_items(queue, first=(DAY, "music"))
    refresh_trends(queue, tables, service(), DAY, NO_WAIT_POLICY)
    enqueue_items(
        queue, a=(DAY, "music", "Music", "rare", "refused"), b=(jan(28), "live", "live")
    )
    enqueue_items(queue, damaged=(DAY, None))
    monkeypatch.setattr(type(queue.ledger()), "count", None)
    report = refresh_trends(queue, tables, service(), DAY, NO_WAIT_POLICY)
    expected = dict(
        tags=5, known=1, ok=2, empty=1, failed=1, rows_written=2, cells_written=2
    )
    assert +report.counts == expected and not report.open_days and not report.outage
    assert str(report).endswith("items: done 2, quarantined 1, postponed 0")


@pytest.mark.parametrize(
    "fault, message", [("times_out", "no reply"), ("refuses", "no tag was")]
)
def test_a_run_without_any_answer_fails_and_a_later_one_makes_up_for_it(
    queue, tables, fault, message
):
    enqueue_items(queue, a=(DAY, "music", "live"), b=(jan(28), "music"))
    with pytest.raises(RunFailed, match=message) as failure:
        refresh_trends(
            queue, tables, service(**{fault: lambda _: True}), DAY, NO_WAIT_POLICY
        )
    assert failure.value.report.open_days == {jan(28), DAY}
    assert failure.value.report.items == {"postponed": 2}
    assert (
        queue.pending_folders() == ["item=a", "item=b"]
        and tables.store.rows().count() == 0
    )
    assert (
        refresh_trends(queue, tables, service(), DAY, NO_WAIT_POLICY).counts["ok"] == 3
    )
    assert_rows(tables.series.read().groupBy("failed").count(), [(False, 3 * 168)])
    assert not queue.pending_folders()


@pytest.mark.parametrize("fault", ["times_out", "refuses"])
def test_the_answers_before_an_outage_are_kept(queue, tables, tmp_path, fault):
    log = tmp_path / "requests"

    def after_three(request) -> bool:
        with log.open("a") as file:
            file.write(".")
        return log.stat().st_size > 3

    paced = LookupPolicy(0, 0, pause_seconds=0.01, lanes=1, save_every_seconds=0.06)
    enqueue_items(queue, a=(DAY, *"abcdefghijkl"))
    with pytest.raises(RunFailed) as failure:
        refresh_trends(queue, tables, service(**{fault: after_three}), DAY, paced)
    assert +failure.value.report.counts == dict(tags=12, ok=3, postponed=9)
    report = refresh_trends(queue, tables, service(), DAY, NO_WAIT_POLICY)
    assert (report.counts["known"], report.counts["ok"]) == (3, 9)
    assert (
        tables.series.read().count() == 12 * 168 and tables.store.rows().count() == 12
    )


def test_access_that_ends_between_two_runs_costs_no_tag(queue, tables):
    enqueue_items(queue, early=(DAY, "music"))
    refresh_trends(queue, tables, service(), DAY, NO_WAIT_POLICY)
    expired = service(refuses=lambda _: True)
    enqueue_items(queue, next=(jan(30), *"abcdef"))
    with pytest.raises(RunFailed, match="status 400") as failure:
        refresh_trends(queue, tables, expired, DAY, NO_WAIT_POLICY)
    assert +failure.value.report.counts == dict(tags=6, postponed=6)
    enqueue_items(queue, late=(DAY, "music", "live"))
    with pytest.raises(RunFailed, match="status 400"):
        refresh_trends(queue, tables, expired, DAY, NO_WAIT_POLICY)
    assert queue.pending_folders() == ["item=late", "item=next"]


def test_access_that_ends_between_two_instalments_costs_no_tag(queue, tables, tmp_path):
    saved = tmp_path / "trends" / "answers" / f"partition_dt={DAY}"
    paced = LookupPolicy(0, 0, pause_seconds=0.01, lanes=1, save_every_seconds=0.06)
    enqueue_items(queue, a=(DAY, *"abcdefghijkl"))
    with pytest.raises(RunFailed, match="status 400") as failure:
        refresh_trends(
            queue, tables, service(refuses=lambda _: saved.exists()), DAY, paced
        )
    counts = failure.value.report.counts
    assert 0 < counts["ok"] == 12 - counts["postponed"] and queue.pending_folders() == [
        "item=a"
    ]


def test_a_request_from_the_log_is_repeated_with_its_own_context_and_try(queue, tables):
    def attach(requests, _):
        return requests.selectExpr("*", "upper(tag) AS context")

    def refuses(request) -> bool:
        return request.context.as_py() != request.tag.upper() or request.attempt < 3

    signed = replace(service(refuses=refuses), attach=attach)
    enqueue_items(queue, early=(DAY, "music"))
    refresh_trends(queue, tables, signed, DAY, NO_WAIT_POLICY)
    enqueue_items(queue, late=(DAY, "music", "refused"))
    report = refresh_trends(queue, tables, signed, DAY, NO_WAIT_POLICY)
    assert (report.counts["failed"], report.outage, queue.pending_folders()) == (
        1,
        None,
        [],
    )


def test_a_tag_that_never_works_is_retired_along_with_the_next_good_night(
    queue, tables
):
    enqueue_items(queue, night=(jan(28), "music", "refused"))
    refresh_trends(queue, tables, service(), DAY, NO_WAIT_POLICY)
    enqueue_items(
        queue,
        retry=(jan(28), "refused"),
        next=(DAY, "music"),
        dead=(jan(27), "refused"),
    )
    assert refresh_trends(queue, tables, service(), DAY, NO_WAIT_POLICY).open_days == {
        jan(27)
    }
    assert queue.pending_folders() == ["item=dead"]


def test_a_good_backlog_does_not_hide_that_the_night_itself_failed(
    spark, queue, tables
):
    enqueue_items(queue, backlog=(jan(28), "music"))
    videos = make_snapshots_df(spark, make_snapshot("v", tags="refused"))
    with pytest.raises(RunFailed, match=f"open nights: {DAY}"):
        run_nightly_refresh(videos, queue, tables, service(), DAY, NO_WAIT_POLICY)
    assert queue.pending_folders() == [f"item=tags_{DAY}.orc"]


def test_failed_nights_hold_up_no_other_and_are_made_up_for_later(
    spark, queue, tables, stopping
):
    tags = "music;Music;rare;refused"
    videos = make_snapshots_df(
        spark,
        *(make_snapshot("v", f"2024-01-{d}", tags=tags) for d in (25, 26, 27, 29)),
    )
    catch_up = partial(catch_up_nights, videos, queue, tables, first=jan(26), last=DAY)
    patchy = service(
        times_out=lambda request: request.timeframe.endswith("26T23"),
        refuses=lambda request: request.timeframe.endswith("27T23"),
    )
    with stopping(1, TrendStore, "put"):
        catch_up(patchy, policy=NO_WAIT_POLICY)
    done = ("done", 4, 3, 1, 1, 1, 0)
    failed = ("failed", 4, 0, 0, 0, 0, 4)
    others = [(jan(28), "idle", 0, 0, 0, 0, 0, 0), (DAY, *done)]
    nights = catch_up(patchy, policy=NO_WAIT_POLICY)
    assert_rows(nights, [(jan(26), *failed), (jan(27), *failed), *others])
    assert_rows(tables.series.read().groupBy("as_of").count(), [(DAY, 2 * 168 + 2)])
    assert_rows(
        catch_up(service(), policy=NO_WAIT_POLICY),
        [(jan(26), *done), (jan(27), *done), *others],
    )
    assert queue.done_items().count() == 12 and queue.ledger().count() == 3
    assert tables.series.read().count() == 3 * (2 * 168 + 2)
