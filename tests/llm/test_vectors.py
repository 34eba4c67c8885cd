"""Test the range join and the permutation index against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chartlake.llm.permutation_index import Pivots, _Shard, build_index
from chartlake.llm.range_join import (
    assign_cells,
    near_duplicate_vectors,
    select_pivot_points,
)
from chartlake.llm.vectors import normalize_rows
from tests.builders import make_df
from tests.llm.corpus import collect_by_id, make_embeddings_df, connected_component_ids


def make_invalid_vectors(length: int) -> list:
    padding = [1.0] * (length - 1)
    return [
        None,
        [],
        [0.0] * length,
        [None, *padding],
        [np.nan, *padding],
        [-np.inf, *padding],
    ]


def round_to_float32(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("length, tile_rows", [(4, 40), (32, 25), (32, 1024)])
def test_near_duplicate_links_match_brute_force(spark, length, tile_rows):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(30, length))
    vectors = centroids[rng.integers(0, 30, 500) // rng.integers(1, 9, 500)]
    vectors = (vectors + 0.15 * rng.normal(size=vectors.shape)) * rng.uniform(
        0.1, 9, (500, 1)
    )
    vectors = round_to_float32(np.vstack([vectors, vectors[[3] * 60]]))
    labels = [*rng.integers(0, 2, 500).tolist(), *[0, 1, None] * 20]
    same_label = np.equal.outer(*[np.array(labels, float)] * 2)
    adjacency = (
        (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98)
        & same_label
        & ~np.eye(len(vectors), dtype=bool)
    )
    edge_cases = [*make_invalid_vectors(length) * 2, [1.0, 2.0], [2.0, 4.0]]
    result_df = near_duplicate_vectors(
        make_embeddings_df(
            spark, [*vectors, *edge_cases], labels + [0] * len(edge_cases)
        ),
        tile_rows=tile_rows,
    )
    last_id = len(vectors) + len(edge_cases) - 1
    component_ids = connected_component_ids(
        last_id + 1, [*zip(*np.nonzero(adjacency)), (last_id - 1, last_id)]
    )
    link_counts = [*adjacency.sum(axis=1), *[0] * (len(edge_cases) - 2), 1, 1]
    expected = [
        (n, root, root == i)
        for i, (n, root) in enumerate(zip(link_counts, component_ids))
    ]
    assert collect_by_id(result_df, "n_links", "component_id", "kept") == expected


def test_cell_assignment_has_low_replication_factor():
    points = normalize_rows(np.random.default_rng(0).normal(size=(2000, 4)))
    assert assign_cells(points, points[:40], 0.05)[1].sum() < 2 * len(points)


def make_clustered_vectors(seed: int, length: int, cluster_size: int) -> np.ndarray:
    """Generate a dense cluster, increasingly sparse points around it, and random outliers."""
    rng = np.random.default_rng(seed)
    noise_scales = np.concatenate(
        [[0.02] * cluster_size, rng.uniform(0.05, 0.8, 150), [50] * 150]
    )
    noise = (
        normalize_rows(rng.normal(size=(len(noise_scales), length)))
        * noise_scales[:, None]
    )
    return round_to_float32(rng.permutation(np.eye(length)[0] + noise))


@pytest.mark.parametrize("length", [3, 32])
def test_dense_cluster_and_nearby_points_match_brute_force(spark, length):
    vectors = make_clustered_vectors(length, length, 700)
    vectors = np.vstack([vectors, vectors[:40]])
    labels = np.arange(len(vectors)) % 7 // 6
    adjacency = (
        normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, vectors, labels.tolist()), tile_rows=64
    )
    component_ids = connected_component_ids(
        len(vectors), zip(*np.nonzero(np.triu(adjacency)))
    )
    assert collect_by_id(result_df, "n_links", "component_id") == list(
        zip(adjacency.sum(axis=1) - 1, component_ids)
    )


def test_dense_near_duplicate_cluster_skips_pairwise_comparison():
    points = normalize_rows(make_clustered_vectors(0, 32, 20_000))
    in_core = assign_cells(points, select_pivot_points(points[:4096], 512, 0.2), 0.2)[2]
    assert in_core.sum() >= 20_000


def test_recall_on_vectors_of_unequal_norm(spark):
    rng = np.random.default_rng(1)
    vectors = round_to_float32(
        rng.normal(size=(6000, 24)) * rng.uniform(0.7, 1.3, (6000, 1))
    )
    embeddings_df = make_embeddings_df(
        spark, [*vectors, *make_invalid_vectors(24), [1.0, 2.0]]
    )
    index = build_index(embeddings_df, shard_rows=2000).tuned()
    queries_df = embeddings_df.filter("vec_id % 40 = 0 or vec_id >= 6000")
    neighbours_by_query = defaultdict(list)
    for row in index.search(queries_df).orderBy("query_id", "rank").collect():
        assert row.rank == len(neighbours_by_query[row.query_id]) + 1
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
        neighbours_by_query[row.query_id].append(row.vec_id)
    assert list(neighbours_by_query) == list(range(0, 6000, 40))
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        exact_ranking = [
            n for n in np.argsort(-(vectors @ vectors[query_id])) if n != query_id
        ]
        assert len(neighbours) == 20 and neighbours == sorted(
            neighbours, key=exact_ranking.index
        )
        hits += len(set(exact_ranking[:20]) & set(neighbours))
    assert hits / (20 * len(neighbours_by_query)) >= 0.93 and index.rerank_share < 0.5
    assert index.recall(queries_df) == pytest.approx(
        hits / (20 * len(neighbours_by_query))
    )


def test_footrule_distance_sums_absolute_pivot_rank_differences():
    rng = np.random.default_rng(4)
    permutations = [rng.permutation(20)[:6].tolist() for _ in range(30)]
    postings = {
        "vec_id": range(30),
        "embedding": [[1.0]] * 30,
        "pivots": permutations,
        "file": [0] * 30,
    }
    shard = _Shard(Pivots(np.zeros((20, 2)), 1.0, 0, 6), pa.table(postings))
    ranks = np.array(
        [
            [[*permutation, pivot].index(pivot) for pivot in range(20)]
            for permutation in permutations
        ]
    )
    distances = shard.footrule(np.array(permutations[0]), np.arange(30))
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def test_search_handles_mixed_vector_dimensions(spark):
    rng = np.random.default_rng(2)
    vectors = [
        round_to_float32(rng.normal(size=length))
        for length in [6] * 700 + [9] * 600 + [3] * 30 + [1]
    ]
    embeddings_df = make_embeddings_df(spark, vectors)
    results = (
        build_index(embeddings_df)
        .tuned(k=5)
        .search(embeddings_df.filter("vec_id % 5 = 0"), k=5)
        .collect()
    )
    for length, query_ids in {
        6: range(0, 700, 5),
        9: range(700, 1300, 5),
        3: [1300, 1325],
    }.items():
        expected_pairs = set()
        for query_id in query_ids:
            candidates = [
                n
                for n, vector in enumerate(vectors)
                if len(vector) == length and n != query_id
            ]
            expected_pairs |= {
                (query_id, n)
                for n in sorted(
                    candidates, key=lambda n: -vectors[n] @ vectors[query_id]
                )[:5]
            }
        assert len(
            expected_pairs & {(row.query_id, row.vec_id) for row in results}
        ) >= 0.9 * len(expected_pairs)


def test_query_probes_only_shards_for_its_pivots(spark):
    rng = np.random.default_rng(3)
    vectors = normalize_rows(
        rng.normal(size=(100, 16)).repeat(60, 0) + 0.3 * rng.normal(size=(6000, 16))
    )
    index = build_index(make_embeddings_df(spark, vectors), shard_rows=200).tuned()
    queries_df = index.entries.select("vec_id", "embedding").filter("vec_id % 60 = 0")
    shard_sizes = [
        n
        for _, n in index.files.postings(index.entries)
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(shard_sizes) == 90 and max(shard_sizes) < 250
    assert (
        index.files.visits(queries_df, index.probes).count()
        < 100 * len(shard_sizes) / 8
    )
    actual_pairs = {
        (row.query_id, row.vec_id) for row in index.search(queries_df).collect()
    }
    expected_pairs = {
        (q, n)
        for q in range(0, 6000, 60)
        for n in np.argsort(-vectors @ vectors[q])[1:21]
    }
    assert len(actual_pairs & expected_pairs) >= 0.93 * len(expected_pairs)


def test_handles_multiple_vectors_per_id(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [0.0, 2.0], 7),
        (2, [1.0, 0.0], 0),
        (3, [0.0, 3.0], 7),
    ]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<float>, label int", rows
    )
    neighbours_df = build_index(embeddings_df).search(
        embeddings_df.filter("vec_id = 1")
    )
    assert sorted(neighbours_df.collect()) == [(1, 1, 3, 6.0), (1, 2, 2, 0.0)]
    expected = [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert sorted(near_duplicate_vectors(embeddings_df).collect()) == expected


def test_search_breaks_ties_by_lowest_id_and_returns_all_when_fewer_than_k(spark):
    embeddings_df = make_embeddings_df(spark, [[1.0, 1.0]] * 300 + [[2.0, 2.0]])
    neighbours_df = (
        build_index(embeddings_df, shard_rows=150)
        .tuned()
        .search(embeddings_df.filter("vec_id = 1"), k=4)
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        300,
        0,
        2,
        3,
    ]
    small_df = make_embeddings_df(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 3.0]])
    assert build_index(small_df).tuned().search(small_df).count() == 6


@pytest.mark.parametrize("vectors", [[], make_invalid_vectors(2), [[1.0, 2.0]]])
def test_no_matches_with_fewer_than_two_valid_vectors(spark, vectors):
    embeddings_df = make_embeddings_df(spark, vectors)
    assert build_index(embeddings_df).tuned().search(embeddings_df).count() == 0
    assert collect_by_id(near_duplicate_vectors(embeddings_df), "n_links", "kept") == [
        (0, True)
    ] * len(vectors)
