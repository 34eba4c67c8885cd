"""Test co-occurrence and graph operators against brute-force implementations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest

from chartlake.operators.baskets import Baskets
from chartlake.operators.graphs import basket_page_rank, connected_components
from chartlake.operators.itemsets import frequent_itemsets
from chartlake.sources.scratch import materialize
from tests.builders import assert_rows, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def sets() -> list[set[str]]:
    """Return two large baskets, duplicate baskets, small ones with a hot item, and a singleton."""
    rng = random.Random(5)
    items = [f"t{n:02}" for n in range(40)]
    small_baskets = [
        set(rng.sample(items, rng.randint(1, 6))) | {"hot"} for _ in range(25)
    ]
    duplicate_baskets = [{"t01", "t02", "t03", "t04", "t05"}] * 12
    return [
        set(items) | {"only here"},
        set(items[15:]),
        *duplicate_baskets,
        *small_baskets,
        {"loner"},
    ]


@pytest.fixture(scope="module")
def pairs(spark, sets):
    return make_df(
        spark,
        "id int, tag string",
        [(n, tag) for n, tags in enumerate(sets) for tag in tags],
    )


@pytest.fixture(scope="module")
def baskets(pairs):
    return Baskets.encode(pairs, materialize, tile=4)


@pytest.fixture(scope="module")
def names(baskets) -> dict[int, str]:
    return dict(collect_sorted_rows(baskets.items, "item", "name"))


@pytest.mark.parametrize(
    "min_count, min_jaccard", [(2, 0), (3, 0), (2, Fraction(1, 3))]
)
def test_pair_counts(sets, baskets, names, min_count, min_jaccard):
    support = Counter(tag for tags in sets for tag in tags)
    pair_counts = Counter(
        frozenset(pair) for tags in sets for pair in combinations(tags, 2)
    )
    expected = {
        pair: n
        for pair, n in pair_counts.items()
        if n >= min_count
        and Fraction(n, sum(support[tag] for tag in pair) - n) >= min_jaccard
    }
    actual = collect_sorted_rows(baskets.pair_counts(min_count, Fraction(min_jaccard)))
    assert len(actual) == len(expected)
    assert {frozenset((names[a], names[b])): n for a, b, n in actual} == expected


def test_partner_counts(sets, baskets, names):
    expected = Counter(
        a for a, _ in {pair for tags in sets for pair in permutations(tags, 2)}
    )
    assert {
        names[item]: n for item, n in collect_sorted_rows(baskets.partner_counts())
    } == expected


@pytest.mark.parametrize(
    "seed, min_jaccard", [(1, Fraction(1, 2)), (2, Fraction(2, 5))]
)
def test_grouping_equivalent_items_preserves_partner_counts_and_components(
    spark, seed, min_jaccard
):
    rng = random.Random(seed)
    blocks = [set(range(start, start + 4)) for start in range(0, 120, 4)]
    sets = [set().union(*rng.sample(blocks, rng.choice([2, 3, 7]))) for _ in range(14)]
    sets += [set(rng.sample(range(130), rng.randint(1, 3))) for _ in range(50)] * 2
    support = Counter(item for items in sets for item in items)
    pair_counts = Counter(pair for items in sets for pair in permutations(items, 2))
    memberships_df = make_df(
        spark,
        "id int, item int",
        [(n, i) for n, items in enumerate(sets) for i in items],
    )
    baskets = Baskets.encode(memberships_df, materialize, tile=4)
    grouped = baskets.with_twins(materialize)
    names = dict(collect_sorted_rows(baskets.items, "item", "name"))

    def find_components(edges) -> set[frozenset]:
        components = set()
        for edge in map(frozenset, edges):
            overlapping = {component for component in components if component & edge}
            components = components - overlapping | {edge.union(*overlapping)}
        return {component for component in components if len(component) > 1}

    partner_counts = {
        names[item]: n for item, n in collect_sorted_rows(grouped.partner_counts())
    }
    assert partner_counts == Counter(item for item, _ in pair_counts)
    expected = find_components(
        (a, b)
        for (a, b), n in pair_counts.items()
        if n >= 2 and n >= min_jaccard * (support[a] + support[b] - n)
    )
    edges = collect_sorted_rows(grouped.spanning_links(2, min_jaccard))
    assert (
        len(expected) > 10
        and find_components((names[a], names[b]) for a, b in edges) == expected
    )


def test_large_basket_is_not_expanded_into_pairs(spark):
    large_df = spark.range(200_000).selectExpr("-1L AS id", "id AS tag")
    small_df = spark.range(1_000).selectExpr("id DIV 2 AS id", "id AS tag")
    baskets = Baskets.encode(large_df.union(small_df), materialize)
    assert baskets.pair_counts().count() == 500
    assert collect_sorted_rows(
        baskets.partner_counts().groupBy("partners").count()
    ) == [(199_999, 200_000)]


@pytest.mark.parametrize("lane_rows", [3, 1000])
def test_page_rank_matches_power_iteration_on_edge_list(
    sets, baskets, names, lane_rows
):
    edges = Counter(pair for tags in sets for pair in permutations(tags, 2))
    out_weight = Counter()
    for (source, _), n in edges.items():
        out_weight[source] += n
    scores = dict.fromkeys(out_weight, 1 / len(out_weight))
    for _ in range(5):
        contributions = defaultdict(float)
        for (source, target), n in edges.items():
            contributions[target] += scores[source] * n / out_weight[source]
        scores = {
            tag: 0.15 / len(out_weight) + 0.85 * contributions[tag]
            for tag in out_weight
        }
    actual = collect_sorted_rows(
        basket_page_rank(baskets.members, materialize, 5, lane_rows=lane_rows)
    )
    assert {names[item]: score for item, score in actual} == pytest.approx(
        scores, rel=1e-12
    )


def test_page_rank_does_not_shuffle_cached_memberships(baskets, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    basket_page_rank(baskets.members, capture_plan_and_materialize, iterations=1)
    nodes = re.findall(r"\+- (SortMergeJoin|Exchange|InMemoryTableScan)", plans[-1])
    scan_parents = [
        parent for parent, node in pairwise(nodes) if node == "InMemoryTableScan"
    ]
    assert scan_parents == ["SortMergeJoin"] * 2


def test_frequent_itemsets(sets, pairs):
    counts = Counter(
        c
        for tags in sets
        for size in (2, 3, 4)
        for c in combinations(sorted(tags), size)
    )
    actual = collect_sorted_rows(frequent_itemsets(pairs, 3, 4, materialize))
    assert sorted((tuple(sorted(items)), n) for items, n in actual) == sorted(
        (items, n) for items, n in counts.items() if n >= 3
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1000 + n, 1100) for n in range(50)]
    edges = [*zip(chain, chain[1:]), *star, *star, (2000, 2000)]
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), materialize
    )
    assert_rows(
        components_df,
        [(n, 0) for n in chain] + [(n, 1000) for n in [*range(1000, 1050), 1100]],
    )
