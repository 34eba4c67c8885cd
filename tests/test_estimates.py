"""Test that sketches stay within their error bounds and models beat baselines on held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.analytics import queries as analytics
from chartlake.analytics import sketches
from chartlake.crosscheck import load_reference_sql
from chartlake.models import queries as models
from chartlake.models.categories import predict_categories
from chartlake.models.survival import predict_survival
from chartlake.models.topics import discover_topics
from chartlake.operators.snapshots import TrailingWindow
from chartlake.operators.tally import ObservedMetrics
from chartlake.sources.exports import read_export
from tests.builders import (
    DAY,
    assert_rows,
    jan,
    put,
    collect_sorted_rows,
    make_snapshot,
    make_snapshots_df,
    utc,
)
from tests.comparing import data_dir, connect_duckdb


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


def run_sql(folder: str, statement: str) -> list[tuple]:
    return connect_duckdb(folder).sql(statement).fetchall()


def make_hourly_put(n: int, name: str, values) -> dict:
    hours = (utc("2024-01-23") + timedelta(hours=h) for h in range(168))
    return put(
        n,
        f"{DAY}_{name}",
        "2024-01-30",
        {f"value:{h:%Y-%m-%d_%H}": v for h, v in zip(hours, values)},
    )


def test_tag_reach_covers_every_tag(spark, folder):
    exact = {
        tag: stats
        for tag, *stats in run_sql(
            folder, load_reference_sql("reports", "weekly_tag_stats")
        )
    }
    actual = collect_sorted_rows(analytics.approx_weekly_tag_reach(spark, folder))
    assert sorted(tag for tag, *_ in actual) == sorted(exact)
    for tag, estimate, last_day in actual:
        assert [estimate, last_day] == [
            pytest.approx(exact[tag][0], rel=0.05, abs=2),
            exact[tag][1],
        ]


def test_daily_sketches_have_bounded_size_and_count_distinct_videos(spark):
    videos_df = spark.range(600_000).selectExpr(
        "string(id DIV 3) AS id",
        "'Hot;hot' AS tags",
        "concat('2024-01-2', 5 + id % 3) AS partition_dt",
    )
    sketches_df = sketches.daily_tag_sketches(videos_df)
    assert sketches_df.agg(F.max(F.length("videos"))).first()[0] < 17_000
    assert sketches.estimate_tag_reach(
        sketches_df, TrailingWindow(DAY)
    ).first().est_videos == pytest.approx(2e5, rel=0.03)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    exact = {
        (day, counter): values
        for counter in schemas.COUNTERS
        for day, values in run_sql(
            folder,
            f"SELECT partition_dt::DATE, list({counter} ORDER BY {counter}) FROM video_snapshots "
            f"WHERE {counter} IS NOT NULL GROUP BY ALL",
        )
    }
    actual = collect_sorted_rows(analytics.approx_counter_quantiles(spark, folder))
    assert {row[:2] for row in actual} == set(exact)
    for day, counter, n, *estimates in actual:
        values, tolerance = exact[day, counter], 0.01 * n + 1
        assert n == len(values) and estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank - tolerance <= q * n <= max_rank + tolerance


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n = 500_000
    extra_tags_sql = """CASE WHEN id % 3 = 0 THEN ';Hot;hot' WHEN id % 97 = 1 THEN ';'
                    WHEN id % 131 = 2 THEN ';no' ELSE '' END"""
    videos_df = spark.range(n, numPartitions=8).selectExpr(
        f"concat('rare ', id, {extra_tags_sql}) AS tags"
    )
    counts = Counter(
        "hot" if i % 3 == 0 else "" if i % 97 == 1 else "no" if i % 131 == 2 else None
        for i in range(n)
    )
    total = 2 * n - counts.pop(None)
    assert counts[""] >= 0.005 * total and counts["no"] < 0.004 * total
    assert collect_sorted_rows(sketches.estimate_frequent_tags(videos_df)) == [
        (tag, pytest.approx(counts[tag], abs=0.001 * total), total)
        for tag in ("", "hot")
    ]


def test_category_model_beats_majority_class_baseline(spark, folder):
    labels_sql = (
        "SELECT id, min(nullif(category_id, '')), min(partition_dt) >= '2024-01-22'"
    )
    videos = run_sql(folder, f"{labels_sql} FROM video_snapshots GROUP BY id")
    majority_class = Counter(
        label for _, label, is_new in videos if label and not is_new
    ).most_common(1)[0][0]
    predicted = dict(collect_sorted_rows(models.predict_video_category(spark, folder)))
    assert set(predicted) == {video_id for video_id, _, is_new in videos if is_new}
    true_labels = {
        video_id: label for video_id, label, is_new in videos if is_new and label
    }
    accuracy = np.mean(
        [predicted[video_id] == label for video_id, label in true_labels.items()]
    )
    assert (
        accuracy
        >= np.mean([label == majority_class for label in true_labels.values()]) + 0.25
    )


def test_category_model_ignores_holdout_labels_and_falls_back_to_majority_class(spark):
    training = [("a", "1", "x"), ("b", "1", None), ("c", "2", "Y;;"), ("d", "", "y")]
    holdout = [("e", "1", "y"), ("f", "2", "never seen"), ("g", None, None)]
    rows = [
        make_snapshot(video_id, day, category_id=label, tags=tags)
        for day, videos in (("2024-01-01", training), ("2024-01-22", holdout))
        for video_id, label, tags in videos
    ]
    assert_rows(
        predict_categories(make_snapshots_df(spark, *rows), jan(22)), zip("efg", "211")
    )
    assert_rows(
        predict_categories(make_snapshots_df(spark, *rows[4:]), jan(22)),
        [(video_id, None) for video_id in "efg"],
    )


def test_survival_model_meets_auc_threshold_without_data_leakage(spark, folder):
    days_by_video = defaultdict(set)
    for video_id, day in run_sql(
        folder, "SELECT DISTINCT id, partition_dt::DATE FROM video_snapshots"
    ):
        days_by_video[video_id].add(day)
    actual = collect_sorted_rows(models.predict_chart_survival(spark, folder))
    assert {video_id: n for video_id, n, _ in actual} == {
        video_id: len(days - {jan(30)})
        for video_id, days in days_by_video.items()
        if DAY in days
    }
    positive_scores, negative_scores = (
        [
            p
            for video_id, _, p in actual
            if (jan(30) in days_by_video[video_id]) == label
        ]
        for label in (True, False)
    )
    assert (
        np.mean(
            [
                (pos > neg) + (pos == neg) / 2
                for pos in positive_scores
                for neg in negative_scores
            ]
        )
        >= 0.75
    )
    history_df = read_export(spark, folder, "video_snapshots").filter(
        "partition_dt < '2024-01-30'"
    )
    assert [
        p for *_, p in collect_sorted_rows(predict_survival(history_df, DAY))
    ] == pytest.approx([p for *_, p in actual])


def test_survival_model_runs_in_session_with_observed_metrics(spark):
    ObservedMetrics(spark.range(1), n=F.count("*")).rows.collect()
    appearances = [
        ("stays", 27),
        ("stays", 28),
        ("stays", 29),
        ("goes", 27),
        ("new", 29),
    ]
    videos_df = make_snapshots_df(
        spark,
        *(make_snapshot(video_id, str(jan(day))) for video_id, day in appearances),
    )
    probabilities = dict(
        collect_sorted_rows(predict_survival(videos_df, DAY), "id", "probability")
    )
    assert 0 < probabilities["new"] < probabilities["stays"] <= 1


def test_survival_probability_defaults_to_half_without_training_data(spark):
    assert_rows(
        predict_survival(make_snapshots_df(spark, make_snapshot("a")), DAY),
        [("a", 1, 0.5)],
    )


def test_topics_separate_two_vocabularies(spark):
    rng = np.random.default_rng(1)
    vocabularies = {
        "m": "guitar drums bass vocals live band".split(),
        "g": "boss quest level loot raid map".split(),
    }
    rows = [
        make_snapshot(
            f"{topic}{n}", tags=";".join(rng.choice(vocabulary, 5)).title() + ";the"
        )
        for topic, vocabulary in vocabularies.items()
        for n in range(40)
    ]
    actual = collect_sorted_rows(
        discover_topics(
            make_snapshots_df(spark, *rows, make_snapshot("untagged")),
            k=2,
            words_per_topic=6,
        )
    )
    assert len(actual) == 2 * 81
    for video_id, _, topic_weight, top_words in actual:
        if video_id == "untagged":
            assert topic_weight == 0.5
        else:
            assert (topic_weight > 0.5) == (
                set(top_words) == set(vocabularies[video_id[0]])
            )
    assert (
        discover_topics(
            make_snapshots_df(spark, make_snapshot("untagged")), k=2
        ).count()
        == 2
    )
