"""Tests that compare the generic operators with brute-force results on random, skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.operators import distributions, joins, ranking, running, trailing
from chartlake.operators.factors import factorize
from chartlake.operators.snapshots import TrailingWindow, date_range
from chartlake.sources.scratch import scratch
from tests.builders import DAY, assert_rows, make_df, jan, collect_sorted_rows, utc

KEYS = ["hot"] * 5 + ["a", "b", None]


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_trailing_window_spans_eight_days_and_is_open_ended_by_default(spark):
    days_df = make_df(
        spark, "partition_dt string", [(f"2024-01-{d}",) for d in (21, 22, 29, 30)]
    )
    assert collect_sorted_rows(TrailingWindow(DAY).rows(days_df)) == [
        ("2024-01-22",),
        ("2024-01-29",),
        ("2024-01-30",),
    ]
    bounded_window = TrailingWindow(DAY, until=DAY)
    assert (
        bounded_window.rows(days_df).count() == 2
        and bounded_window.history(days_df).count() == 3
    )


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        date_range(jan(2), jan(1))


def test_rows_are_numbered_across_partitions(spark, rng, many_partitions):
    rows = [(n, rng.choice([None, 0, 0, 0, rng.randint(-5, 99)])) for n in range(500)]
    sort_order = ranking.descending_order("value", "id")
    numbered_df = ranking.number_rows(
        make_df(spark, "id int, value int", rows), sort_order, "n"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert_rows(numbered_df, [(*row, n) for n, row in enumerate(sorted_rows, 1)])


def test_equal_counts_have_same_rank(spark):
    counts_df = make_df(spark, "id string, n long", zip("abcde", [5, 9, 5, 1, 9]))
    ranked_df = ranking.rank_by_count(counts_df, "n")
    assert collect_sorted_rows(ranked_df, "id", "place") == list(
        zip("abcde", [3, 1, 3, 5, 1])
    )


def test_top_k_breaks_ties_and_puts_nulls_last(spark):
    df = make_df(
        spark,
        "g int, id string, n int",
        [(1, "b", 2), (1, "a", 2), (1, "c", None), (2, "d", None)],
    )
    assert [row.id for row in ranking.top_k(df, "n", 3, "id").collect()] == [
        "a",
        "b",
        "c",
    ]
    top_per_group_df = ranking.top_k_per_group(df, ["g"], "n", 1, "id")
    assert collect_sorted_rows(top_per_group_df, "id", "place") == [("a", 1), ("d", 1)]


def test_running_aggregates_carry_across_buckets(spark, rng):
    rows = [
        (rng.choice(KEYS), t, rng.choice([None, rng.randint(-9, 99)]))
        for t in range(-50, 150)
    ]
    df = make_df(spark, "key string, t int, value long", rows)
    args = (df, ["key"], "t", F.floor(F.col("t") / 7), "value", "result")

    def get_preceding_values(key, t):
        return [v for k, row_t, v in rows if k == key and row_t < t and v is not None]

    expected_max_rows = [
        (*row, max(get_preceding_values(*row[:2]), default=None)) for row in rows
    ]
    assert_rows(running.with_preceding_max(*args), expected_max_rows)
    assert_rows(
        running.with_preceding_sum(*args),
        [(*row, sum(get_preceding_values(*row[:2]))) for row in rows],
    )


def test_quantiles_are_exact(spark, rng):
    rows = [
        (rng.choice(KEYS), rng.choice([0, rng.randint(0, 500)])) for _ in range(300)
    ] + [("one", 4)]
    probabilities = {
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "top": Fraction(1),
    }
    quantiles_df = distributions.exact_quantiles(
        make_df(spark, "k string, v long", rows), ["k"], "v", probabilities, 20
    )
    values_by_key = {key: sorted(v for k, v in rows if k == key) for key, _ in rows}
    assert_rows(
        quantiles_df,
        [
            (
                key,
                len(values),
                *(
                    values[math.ceil(q * len(values)) - 1]
                    for q in probabilities.values()
                ),
            )
            for key, values in values_by_key.items()
        ],
    )


def test_histogram_bins_include_their_lower_edge(spark):
    df = make_df(spark, "v int", [(v,) for v in (-1, 0, 4, 5, None)])
    assert_rows(
        distributions.histogram(df, "v"), [(-5, 1, 0.25), (0, 2, 0.5), (5, 1, 0.25)]
    )


def test_as_of_join_uses_latest_value_at_or_before_timestamp(spark, rng):
    def make_random_timestamp(max_steps):
        return utc("2024-01-10") + timedelta(
            hours=6 * rng.randint(-max_steps, max_steps)
        )

    versions = {
        (rng.choice(["hot", "a"]), make_random_timestamp(20)): rng.choice(
            ["x", "y", None]
        )
        for _ in range(40)
    }
    rows = [(rng.choice(KEYS), make_random_timestamp(30)) for _ in range(200)]
    joined_df = joins.as_of_join(
        make_df(spark, "key string, t timestamp", rows),
        make_df(
            spark,
            "key string, t timestamp, v string",
            [(*version_key, v) for version_key, v in versions.items()],
        ),
        *("key", "t", "v"),
    )

    def get_value_as_of(key, t):
        candidates = [
            version_key
            for version_key in versions
            if version_key[0] == key and version_key[1] <= t
        ]
        return versions[max(candidates)] if candidates else None

    assert_rows(joined_df, [(*row, get_value_as_of(*row)) for row in rows])


@pytest.mark.parametrize("days", [0, 7, 130])
def test_trailing_counts_span_block_boundaries(spark, rng, days):
    start = date(1969, 11, 1)
    rows = [
        (rng.choice(KEYS), rng.randint(0, 5), start + timedelta(rng.randint(0, 150)))
        for _ in range(60)
    ]
    df = make_df(spark, "key string, id int, partition_dt date", rows)
    merged_df = trailing.merge_bitmasks(
        trailing.with_window_bitmask(df, days), "key", "id"
    )
    window_members = {
        (day + timedelta(n), key, id) for key, id, day in rows for n in range(days + 1)
    }
    expected = Counter(row[:2] for row in window_members)
    assert_rows(
        trailing.count_per_window(merged_df, "key"),
        [(*key, n) for key, n in expected.items()],
    )


def test_factorization_reconstructs_block_diagonal_matrix(spark):
    matrix = np.zeros((9, 7))
    matrix[:5, :3] = np.outer([1, 2, 3, 4, 9], [1, 5, 2])
    matrix[5:, 3:] = np.outer([7, 1, 1, 2], [3, 1, 4, 1])
    entries = [
        (int(r), f"c{c}", float(value))
        for (r, c), value in np.ndenumerate(matrix)
        if value
    ]
    with scratch(spark) as materialize:
        factor_dfs = factorize(
            make_df(spark, "r int, c string, value double", entries),
            2,
            3,
            1,
            materialize,
        )
        row_factors, col_factors = (
            np.array([factors for _, factors in collect_sorted_rows(df)])
            for df in factor_dfs
        )
    assert row_factors.min() >= 0 and col_factors.min() >= 0
    assert row_factors @ col_factors.T == pytest.approx(matrix, abs=1e-6)
