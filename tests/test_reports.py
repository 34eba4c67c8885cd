"""Test the weekly reports against hand-computed results for eight synthetic snapshots."""

from __future__ import annotations

import pytest

from chartlake import schemas
from chartlake.operators.snapshots import TrailingWindow
from chartlake.plans.publish import publish_reports
from chartlake.plans.queries import publish_weekly_reports
from chartlake.reports import backfill, categories, queries, tags, videos
from chartlake.sources import report_folders
from tests.builders import (
    DAY,
    assert_rows,
    read_data_files,
    make_df,
    jan,
    put,
    collect_sorted_rows,
    make_snapshots_df,
    utc,
)

WEEK = TrailingWindow(DAY)

COLUMNS = "id title tags category_id view_count like_count comment_count fetch_time partition_dt"
ROWS = [
    (
        "a",
        "Alpha",
        "Music;music;hip hop",
        "10",
        100,
        10,
        1,
        "2024-01-22 08:00:00",
        "2024-01-22",
    ),
    (
        "a",
        "Alpha",
        "Music;music;hip hop",
        "10",
        200,
        20,
        2,
        "2024-01-29 08:00:00",
        "2024-01-29",
    ),
    ("a", "Alpha 2", "Music", "10", 300, 30, 3, "2024-01-30 08:00:00", "2024-01-30"),
    ("b", None, None, "20", 500, 50, 5, "2024-01-29 08:00:00", "2024-01-29"),
    ("c", "X", "", None, 50, None, None, "2024-01-29 09:00:00", "2024-01-29"),
    (
        "d",
        "Old hit",
        "retro",
        "10",
        3_000_000_000,
        900,
        90,
        "2024-01-21 08:00:00",
        "2024-01-21",
    ),
    ("e", "Echo", "a;;b;", "20", 40, 4, 0, "not a time", "2024-01-28"),
    (
        "f",
        "Żółć",
        "hip hop;hip_hop",
        "30",
        30,
        3,
        7,
        "2024-01-29 10:00:00",
        "2024-01-29",
    ),
]
CATEGORIES = [
    ("10", "Music", "2024-01-22 00:00:00"),
    ("10", "Music", "2024-01-29 00:00:00"),
    ("10", "Music", "2024-01-29 12:00:00"),
    ("20", "Gaming", "2024-01-27 00:00:00"),
    ("20", "Gaming", "2024-01-29 00:00:00"),
    ("30", "Music", "2024-01-29 00:00:00"),
]
PUTS = [
    put(
        1,
        "2024-01-29_hip_hop",
        "2024-01-30",
        {"value:2024-01-29_00": "5", "value:unknown": "9"},
    ),
    put(2, "2024-01-29_", "2024-01-30", {"value:2024-01-29_01": "7"}),
    put(3, "2024-01-28_hip_hop", "2024-01-30", {"value:2024-01-28_00": "1"}),
]


@pytest.fixture(scope="module")
def history(spark):
    return make_snapshots_df(spark, *(dict(zip(COLUMNS.split(), row)) for row in ROWS))


@pytest.fixture(scope="module")
def category_list(spark):
    return make_df(spark, "id string, title string, fetch_time string", CATEGORIES)


@pytest.fixture(scope="module")
def puts(spark):
    return make_df(spark, schemas.TREND_PUTS, PUTS)


def test_popular_videos_are_ordered_and_listed_once_per_title(history):
    report_df = videos.popular_videos(history, WEEK, url_prefix="u/")
    assert [tuple(row) for row in report_df.collect()] == [
        ("a", "Alpha", 3, "u/a"),
        ("a", "Alpha 2", 3, "u/a"),
        ("e", "Echo", 1, "u/e"),
        ("f", "Żółć", 1, "u/f"),
    ]


def test_untitled_videos_count_toward_top_k(history):
    assert collect_sorted_rows(videos.popular_videos(history, WEEK, k=3), "id") == [
        ("a",),
        ("a",),
    ]


def test_tag_stats_count_videos_and_include_empty_tag(history):
    assert_rows(
        tags.tag_stats(history, WEEK),
        [
            ("", 2, jan(29)),
            ("hip hop", 2, jan(29)),
            ("a", 1, jan(28)),
            ("b", 1, jan(28)),
            ("hip_hop", 1, jan(29)),
            ("music", 1, jan(30)),
        ],
    )


def test_top_tag_trends_share_one_time_axis(history, puts):
    first = utc("2024-01-29 00:00")
    second = utc("2024-01-29 01:00")
    assert_rows(
        tags.top_tag_trends(tags.tag_stats(history, WEEK), puts, WEEK),
        [
            (first, "hip_hop", 5),
            (second, "hip_hop", None),
            (first, "", None),
            (second, "", 7),
        ],
    )


def test_word_weights_count_every_snapshot(history):
    weights = dict(collect_sorted_rows(tags.tag_word_weights(history, WEEK)))
    assert weights == {"music": 3, "hip": 3, "hop": 3, "hip_hop": 1, "b": 1}


def test_cloud_words_normalize_plurals_and_possessives_and_drop_numbers(spark):
    terms = {
        "cat": 1,
        "cats": 2,
        "cat's": 1,
        "news": 2,
        "bas": 1,
        "bass": 1,
        "2024": 9,
        "the's": 9,
    }
    weights_df = make_df(
        spark, "term string, weight long", [*terms.items(), ("how", 9), ("let's", 3)]
    )
    stop_words_df = make_df(spark, "word string", [("HOW",), ("the",), ("let's",)])
    words_df = tags.select_cloud_words(weights_df, stop_words_df, k=4)
    assert_rows(
        words_df,
        [("cat", 4, 1.0), ("let", 3, 0.75), ("news", 2, 0.5), ("bas", 1, 0.25)],
    )


def test_tags_per_video_lists_each_distinct_count(history):
    assert_rows(tags.tags_per_video(history, WEEK), zip("aabcef", [1, 3, 0, 1, 4, 2]))


def test_category_join_requires_same_fetch_date(history, category_list):
    report_df = categories.category_popularity(history, category_list, WEEK)
    assert [tuple(row) for row in report_df.collect()] == [("Music", 2), ("Gaming", 1)]
    assert_rows(
        categories.category_match_gaps(history, category_list).filter(
            "partition_dt > '2024-01-27'"
        ),
        [
            (jan(28), "20", "not_fetched", 1, 1),
            (jan(29), None, "no_category", 1, 1),
            (jan(30), "10", "not_fetched", 1, 1),
        ],
    )


def test_top_videos_use_full_history_and_only_view_series_includes_untitled(history):
    top_videos = videos.counter_leaders(history, WEEK)
    titles = [
        title
        for title, in collect_sorted_rows(
            videos.viewed_series(history, WEEK, top_videos), "title"
        )
    ]
    assert sorted(titles) == ["Alpha"] * 3 + ["Alpha 2"] * 3 + ["Echo", "X", "b"]
    for series_fn in (videos.liked_series, videos.commented_series):
        assert (
            "".join(
                id
                for id, in collect_sorted_rows(
                    series_fn(history, WEEK, top_videos), "id"
                )
            )
            == "aaaaaaef"
        )


def test_backfill_overwrites_only_its_date_range(history, tmp_path):
    def run_backfill(df, start_date, end_date):
        return backfill.save_by_day(
            backfill.top_tags_by_day(df, start_date, end_date),
            str(tmp_path),
            start_date,
            end_date,
        )

    assert ("retro",) in collect_sorted_rows(
        run_backfill(history, jan(27), jan(29)), "tag"
    )
    files_before = read_data_files(tmp_path)
    assert run_backfill(history.limit(0), jan(28), jan(29)).count() == 0
    assert read_data_files(tmp_path) == {
        n: data for n, data in files_before.items() if "2024-01-27" in n
    }


def test_republishing_overwrites_only_that_day(
    history, category_list, puts, tmp_path, stopping
):
    def publish(df, as_of):
        manifest = publish_reports(
            df, category_list, puts, TrailingWindow(as_of), str(tmp_path)
        )
        return {
            report: (path, n_rows)
            for report, path, n_rows in collect_sorted_rows(manifest)
        }

    other_day_dir = tmp_path / "20240128"
    report_folders.write_report(history, str(tmp_path), jan(28), "likes")
    files_before = read_data_files(other_day_dir)
    assert {n for _, n in publish(history.limit(0), DAY).values()} == {0}
    with stopping(5):
        publish(history, DAY)
    row_counts = {
        "popular_movies": 4,
        "tags_wc": 7,
        "tags_popular": 6,
        "tags_trends": 4,
        "tags_usage": 6,
    }
    row_counts |= {"categories": 2, "viewes": 9, "likes": 8, "comments": 8}
    assert publish(history, DAY) == {
        name: (f"20240129/{name}.orc", n) for name, n in row_counts.items()
    }
    assert read_data_files(other_day_dir) == files_before
