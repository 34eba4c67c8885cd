"""Test the analytics on a snapshot history small enough to verify by hand."""

from __future__ import annotations

import pytest

from chartlake.analytics import daily, fetches, tag_network
from chartlake.models.topics import discover_topics
from tests.builders import (
    assert_rows,
    jan,
    collect_sorted_rows,
    make_snapshot,
    make_snapshots_df,
    utc,
)


@pytest.fixture(scope="module")
def history(spark):
    return make_snapshots_df(
        spark,
        make_snapshot(
            "a", "2024-01-01 08:00:00", title="One", tags="x;y", view_count=10
        ),
        make_snapshot(
            "a", "2024-01-02 08:00:00", title="Two", tags="Y;z", view_count=30
        ),
        make_snapshot(
            "a", "2024-01-04 08:00:00", title="One", tags="y;z", view_count=20
        ),
        make_snapshot("b", "2024-01-02 08:30:00", title="B", tags="x;y", view_count=5),
    )


def test_missing_day_ends_streak(history):
    streaks = collect_sorted_rows(
        daily.chart_runs(history), "id", "first_day", "last_day"
    )
    assert streaks == [
        ("a", jan(1), jan(2)),
        ("a", jan(4), jan(4)),
        ("b", jan(2), jan(2)),
    ]


def test_counter_decrease_is_flagged_as_regression(history):
    assert_rows(
        fetches.counter_regressions(history), [("a", utc("2024-01-04 08:00"), 20, 30)]
    )


def test_reverted_title_starts_new_period(history):
    periods_df = fetches.title_history(history).filter("id = 'a'")
    assert collect_sorted_rows(periods_df, "title") == [("One",), ("One",), ("Two",)]


def test_tag_changes_are_case_insensitive(history):
    assert collect_sorted_rows(daily.tag_changes(history), "id", "tag") == [
        ("a", "x"),
        ("a", "z"),
    ]


def test_tag_pairs_clusters_and_centrality(history):
    assert_rows(tag_network.tag_pairs(history), [("x", "y", 2, 2, 2, 1.0)])
    assert_rows(tag_network.tag_families(history), [("x", "x", 2), ("y", "x", 2)])
    centrality_rows = collect_sorted_rows(
        tag_network.tag_centrality(history, iterations=1, damping=1.0)
    )
    assert [row[:2] for row in centrality_rows] == [("x", 2), ("y", 2), ("z", 2)]
    assert [row[2] for row in centrality_rows] == pytest.approx(
        [7 / 18, 7 / 18, 4 / 18]
    )


def test_avoids_pair_explosion_when_two_videos_share_many_tags(spark):
    shared_tags = ";".join(f"t{n:05}" for n in range(20_000))
    tags_by_video = {"a": f"{shared_tags};own", "b": shared_tags, "c": "own;c"}
    rows = [
        make_snapshot(video_id, tags=tags) for video_id, tags in tags_by_video.items()
    ]
    history_df = make_snapshots_df(spark, *rows)
    link_counts_df = (
        tag_network.tag_centrality(history_df, iterations=1).groupBy("n_links").count()
    )
    assert_rows(link_counts_df, [(20_000, 20_000), (20_001, 1), (1, 1)])
    clusters_df = (
        tag_network.tag_families(history_df).groupBy("family", "family_size").count()
    )
    assert_rows(clusters_df, [("t00000", 20_000, 20_000)])


def test_avoids_pair_explosion_when_each_shared_tag_has_another_video(spark):
    tags = [f"t{n:05}" for n in range(20_000)]
    rows = [make_snapshot(video_id, tags=";".join(tags)) for video_id in "ab"]
    history_df = make_snapshots_df(
        spark, *rows, *(make_snapshot(tag, tags=f"{tag};own {tag}") for tag in tags)
    )
    link_counts_df = (
        tag_network.tag_centrality(history_df, iterations=1).groupBy("n_links").count()
    )
    assert_rows(link_counts_df, [(20_000, 20_000), (1, 20_000)])
    clusters_df = (
        tag_network.tag_families(history_df).groupBy("family", "family_size").count()
    )
    assert_rows(clusters_df, [("t00000", 20_000, 20_000)])


def test_topics_include_terms_used_by_only_one_video(spark):
    topics_df = discover_topics(
        make_snapshots_df(spark, make_snapshot("a", tags="alone")), k=1
    )
    assert_rows(topics_df, [("a", 0, 1.0, ["alone"])])
