from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartlake.functions import tags, times, trend_keys, values
from tests.builders import DAY, make_df, jan, utc


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def any_time_zone(request, configure):
    configure({"spark.sql.session.timeZone": request.param})


def evaluate_column(spark, column, inputs, data_type="string"):
    """Evaluate a column expression for each input value, supplied as column ``x``."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return df.select(column).toArrow().column(0).to_pylist()


def test_iso_timestamps_default_to_utc(spark, any_time_zone):
    expected = {
        "2024-01-29 08:00:00": utc("2024-01-29 08:00"),
        "2024-01-29T08:00:00Z": utc("2024-01-29 08:00"),
        "2024-01-29T08:00:00.123Z": utc("2024-01-29 08:00:00.123"),
        "2024-01-29T00:30:00+01:00": utc("2024-01-28 23:30"),
        "2024-03-10 02:30:00": utc("2024-03-10 02:30"),
        "2024-01-29T08:00Z": utc("2024-01-29 08:00"),
        "2024-01-29T09:00+01:00": utc("2024-01-29 08:00"),
        "2024-01-29 08:00": utc("2024-01-29 08:00"),
        "2024-01-29": utc("2024-01-29"),
    }
    assert evaluate_column(spark, times.parse_timestamp("x"), expected) == list(
        expected.values()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_timestamps_parse_to_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    inputs = [
        None,
        "",
        "unknown",
        "29/01/2024 08:00",
        "2024-13-41 25:61:00",
        "2024",
        "10:00:00",
    ]
    assert set(
        evaluate_column(
            spark, times.parse_timestamp("x"), inputs + ["epoch", "2024-02-30"]
        )
    ) == {None}


def test_days_and_hours_are_utc(spark, any_time_zone):
    timestamps = [utc("2024-01-29 23:59:59.999"), utc("1969-12-31 23:30")]
    assert evaluate_column(
        spark, times.utc_date("x").cast("string"), timestamps, "timestamp"
    ) == [
        "2024-01-29",
        "1969-12-31",
    ]
    assert evaluate_column(spark, times.utc_hour("x"), timestamps, "timestamp") == [
        23,
        23,
    ]
    assert evaluate_column(spark, times.hour_start("x"), timestamps, "timestamp")[
        0
    ] == utc("2024-01-29 23:00")


def test_whole_seconds_between_rounds_down(spark):
    start = F.lit(utc("2024-01-01 00:00:01"))
    end_times = [utc("2024-01-01 00:00:02.999"), utc("2024-01-01 00:00:00.5")]
    assert evaluate_column(
        spark, times.whole_seconds_between(start, "x"), end_times, "timestamp"
    ) == [1, -1]


def test_tag_parsing_preserves_empty_tokens_and_whitespace(spark):
    inputs = ["A;;b;a", "", "a; ", None]
    assert evaluate_column(spark, tags.split_tags("x"), inputs) == [
        ["A", "", "b", "a"],
        [""],
        ["a", " "],
        None,
    ]
    assert evaluate_column(spark, tags.tag_count("x"), inputs) == [4, 1, 2, 0]
    joined = tags.join_tags(tags.distinct_tags("x"), " ")
    assert evaluate_column(spark, joined, inputs) == ["a  b", "", "a  ", None]


def test_tokenization_supports_unicode_and_preserves_inner_apostrophes(spark):
    assert evaluate_column(
        spark, tags.words("x"), ["'tis rock'n'roll, vol._2 музыка 🔥"]
    ) == [["tis", "rock'n'roll", "vol", "_2", "музыка"]]


def test_series_names_are_sanitized(spark):
    raw_tags = ["a b,c;{d}(e)\nf\tg=h", "Żółć.Ż", "(),"]
    assert evaluate_column(spark, tags.sanitize_tag("x"), raw_tags) == [
        "a_bcde_f__g-h",
        "Żółć.Ż",
        "",
    ]
    assert evaluate_column(
        spark, trend_keys.trend_row_key(F.lit(DAY), "x"), raw_tags[1:]
    ) == [
        "2024-01-29_żółć.ż",
        "2024-01-29_",
    ]


def test_period_has_168_hours_and_labels_round_trip(spark, any_time_zone):
    dst_week_end = jan(29).replace(month=3, day=12)
    hours = evaluate_column(
        spark, trend_keys.period_hours("x"), [dst_week_end], "date"
    )[0]
    assert (len(hours), hours[0], hours[-1]) == (
        168,
        utc("2024-03-06"),
        utc("2024-03-12 23:00"),
    )
    labels = evaluate_column(spark, trend_keys.hour_label("x"), hours, "timestamp")
    assert labels[7] == "value:2024-03-06_07"
    assert evaluate_column(spark, trend_keys.parse_hour_label("x"), labels) == hours


def test_timeframe_must_span_full_week(spark):
    assert evaluate_column(spark, trend_keys.format_timeframe("x"), [DAY], "date") == [
        "2024-01-23T00 2024-01-29T23"
    ]
    inputs = ["2024-01-23T00 2024-01-29T23", "2024-01-24T00 2024-01-29T23", "today 5-y"]
    assert evaluate_column(spark, trend_keys.parse_timeframe_day("x"), inputs) == [
        DAY,
        None,
        None,
    ]


def test_malformed_labels_interest_values_and_keys_parse_to_null(spark):
    labels = [
        "value:unknown",
        "value:2024-01-29_24",
        "value:2024-02-30_01",
        "value:2024-01-29_01\n",
    ]
    assert set(evaluate_column(spark, trend_keys.parse_hour_label("x"), labels)) == {
        None
    }
    interest_values = ["007", "nan", "<1", "", "1000", "-5", "5\n", None]
    assert (
        evaluate_column(spark, trend_keys.parse_interest("x"), interest_values)
        == [7] + [None] * 7
    )
    keys = ["2024-01-29_a_b", "2024-01-29", "2024-02-30_a"]
    assert evaluate_column(spark, trend_keys.key_day("x"), keys) == [DAY, None, None]
    assert evaluate_column(spark, trend_keys.parse_key_name("x"), keys[:1]) == ["a_b"]


def test_parse_counter_accepts_up_to_18_digits(spark):
    inputs = ["0", "9" * 18, "9" * 19, "1,204", "-1", "n/a", ""]
    assert (
        evaluate_column(spark, values.parse_counter(F.col("x")), inputs)
        == [0, 10**18 - 1] + [None] * 5
    )


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("null", "a"),
        ('a","y":"b', None),
        ("a", "b"),
    ]
    digests_df = make_df(spark, "x string, y string", rows * 2).select(
        values.row_digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(rows)
