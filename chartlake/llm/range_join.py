"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, cosine similarity >= t is equivalent to distance <= r = sqrt(2 - 2t). A vector's
home cell is the Voronoi cell of its nearest pivot. By the triangle inequality it can be within r of
a vector in another cell only if that cell's pivot is at most 2r farther than its own, and only if
it lies within r of the hyperplane bisecting the two. It is replicated to such cells if their index
is below its home cell's, so each pair is compared in exactly one cell and cells join independently.

Vectors within r/2 of their pivot and out of range of all other cells form their cell's *core*. By
the same inequality any two of them are linked, so their links are counted without pairwise
comparisons. Dense clusters of near-duplicates get a pivot at their centroid to exploit this.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.llm import vectors
from chartlake.llm.linking import in_tile_pairs, find_component_roots
from chartlake.llm.tasks import (
    bounded_sample,
    hash_partition_id,
    map_batches,
    map_groups,
    steps,
)
from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer, materialize

# Ensures that rounding errors can only add a replica, never drop one.
_TOLERANCE = 1e-6
_BATCH_ROWS = 2048
# Minimum number of sampled vectors within the radius of one of them to form a dense cluster.
_MIN_CLUSTER_SIZE = 8
_CELL_KEYS = ["label", "length", "cell"]


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    tile_rows: int = 1024,
    max_pivots: int = 512,
    sample_rows: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``embeddings`` row.

    Two vectors of the same ``label`` and length are linked if their cosine similarity, in double
    precision, is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and that row is ``kept``. Identical vectors are all linked to each other. Rows with a
    null label, or a vector that is null, zero or has a null or non-finite element, have no links.

    Duplicate rows count as one vector and each receives its result. If an id has several valid
    vectors, the smallest by label and value is used for all its rows. Rows with a null id are
    dropped, other columns are ignored, and empty input produces empty output. Pivots come from at
    most ``sample_rows`` vectors; neither the pivots nor the tile size affect the result.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    rows = rows.dropna(subset="vec_id")
    is_valid = F.col("label").isNotNull() & vectors.is_valid_vector("embedding")
    with steps(embeddings.sparkSession) as keep:
        rows = _with_canonical_vectors(rows, is_valid, keep)
        deduplicated = keep(
            rows.filter(is_valid)
            .groupBy("label", "embedding")
            .agg(
                F.min("vec_id").alias("first"),
                F.count_distinct("vec_id").alias("copies"),
            )
        )
        radius = (2 - 2 * threshold) ** 0.5
        pivots = _choose_pivots(
            bounded_sample(deduplicated, "first", sample_rows), max_pivots, radius
        )
        replicated = _replicate_to_cells(deduplicated, pivots, radius, tile_rows, keep)
        matches = keep(
            _join_cells(replicated, threshold, tile_rows, keep).union(
                _core_links(replicated)
            )
        )
        link_counts = matches.groupBy("first").agg(F.sum("links").alias("links"))
        roots = connected_components(matches.select("first", "root"), keep).toDF(
            "first", "root"
        )
        vector_results = deduplicated.join(link_counts, "first", "left").join(
            roots, "first", "left"
        )
        component_id = F.coalesce("root", "first", "vec_id")
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        return materialize(
            lookup_join(rows, vector_results, ["label", "embedding"], "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _with_canonical_vectors(
    rows: DataFrame, is_valid: Column, keep: Materializer
) -> DataFrame:
    """Replace each row's ``label`` and ``embedding`` with the canonical values for its id."""
    if rows.groupBy("vec_id").count().filter(F.col("count") > 1).isEmpty():
        return rows
    min_valid = F.min(F.when(is_valid, F.struct("label", "embedding"))).alias("chosen")
    canonical = lookup_join(
        rows.select("vec_id"), rows.groupBy("vec_id").agg(min_valid), "vec_id"
    )
    return keep(canonical.select("vec_id", "chosen.*"))


def _choose_pivots(
    sample: DataFrame, max_pivots: int, radius: float
) -> dict[int, np.ndarray]:
    """Select pivots for each vector length in the sample."""
    by_length = defaultdict(list)
    for row in sample.select("embedding").collect():
        by_length[len(row.embedding)].append(row.embedding)
    return {
        length: select_pivot_points(
            vectors.normalize_rows(np.array(rows)), max_pivots, radius
        )
        for length, rows in by_length.items()
    }


def select_pivot_points(
    points: np.ndarray, max_pivots: int, radius: float
) -> np.ndarray:
    """Select dense cluster centroids, largest first, then add points by farthest-first traversal.

    Other pivots stay three radii away from a centroid, so that no cell boundary is near its core.
    """

    def is_within(distance: float, centres: np.ndarray) -> np.ndarray:
        return vectors.squared_distances(points, np.atleast_2d(centres)) <= distance**2

    blocks = np.array_split(points, -(-len(points) // 256))
    n_neighbours = np.concatenate(
        [is_within(radius, block).sum(axis=0) for block in blocks]
    )
    centroids = []
    eligible = np.ones(len(points), bool)
    for i in np.argsort(-n_neighbours, kind="stable")[
        : np.count_nonzero(n_neighbours >= _MIN_CLUSTER_SIZE)
    ]:
        if eligible[i]:
            centroids.append(points[is_within(radius, points[i])[:, 0]].mean(axis=0))
            eligible &= ~is_within(3 * radius, centroids[-1])[:, 0]
    return vectors.farthest_first(points[eligible], max_pivots, centroids)


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's home cell, a mask of its assigned cells, and whether it is in a core."""
    sq_dists = vectors.squared_distances(points, pivots)
    home_cell = sq_dists.argmin(axis=1)
    home_sq_dist = sq_dists[np.arange(len(points)), home_cell][:, None]
    pivot_dists = np.sqrt(vectors.squared_distances(pivots, pivots))[home_cell]
    in_range = np.sqrt(sq_dists) <= np.sqrt(home_sq_dist) + 2 * radius + _TOLERANCE
    near_boundary = sq_dists - home_sq_dist <= 2 * radius * pivot_dists + _TOLERANCE
    is_candidate = in_range & near_boundary
    in_core = (np.sqrt(home_sq_dist[:, 0]) <= radius / 2 - _TOLERANCE) & (
        is_candidate.sum(axis=1) == 1
    )
    return (
        home_cell,
        is_candidate & (np.arange(len(pivots)) <= home_cell[:, None]),
        in_core,
    )


def _replicate_to_cells(
    deduplicated: DataFrame,
    pivots: dict[int, np.ndarray],
    radius: float,
    tile_rows: int,
    keep: Materializer,
) -> DataFrame:
    """Emit one row per vector and assigned cell. Each label uses one pivot per tile of vectors.

    A core vector is treated as a replica in its own cell, so it is compared with all vectors that
    are ``at_home`` there.
    """
    cell_counts = deduplicated.groupBy("label").agg(
        F.ceil(F.count("*") / tile_rows).alias("cells")
    )
    sized = lookup_join(deduplicated, cell_counts, "label").withColumn(
        "length", F.size("embedding")
    )

    def replicate_batch(batch: pa.RecordBatch) -> list:
        group_keys = np.stack(
            [batch["length"].to_numpy(), batch["cells"].to_numpy()], axis=1
        )
        assignments = []
        for length, n_cells in np.unique(group_keys, axis=0):
            group_idx = np.flatnonzero((group_keys == (length, n_cells)).all(axis=1))
            points = vectors.normalize_rows(
                vectors.to_matrix(batch["embedding"].take(group_idx))
            )
            group_pivots = pivots.get(length, np.zeros((1, length)))[:n_cells]
            home_cell, cell_mask, in_core = assign_cells(points, group_pivots, radius)
            row, cell = np.nonzero(cell_mask)
            assignments.append(
                [
                    group_idx[row],
                    cell,
                    (cell == home_cell[row]) & ~in_core[row],
                    in_core[row],
                ]
            )
        row_idx, *cell_cols = map(np.concatenate, zip(*assignments))
        return [*batch.take(row_idx).columns, *cell_cols]

    cell_fields = StructType.fromDDL("cell int, at_home boolean, in_core boolean")
    schema = StructType([*sized.schema, *cell_fields])
    return keep(
        map_batches(sized, replicate_batch, schema, limit=_BATCH_ROWS).drop("cells")
    )


def _core_links(replicated: DataFrame) -> DataFrame:
    """Return each core vector's link count within its core, and the core's smallest id as root."""
    members = replicated.filter("in_core").select(*_CELL_KEYS, "first", "copies")
    cores = members.groupBy(*_CELL_KEYS).agg(
        F.sum("copies").alias("size"), F.min("first").alias("root")
    )
    n_links = (F.col("size") - F.col("copies")).alias("links")
    return lookup_join(members, cores, _CELL_KEYS).select("first", n_links, "root")


def _join_cells(
    replicated: DataFrame, threshold: float, tile_rows: int, keep: Materializer
) -> DataFrame:
    """Return each linked vector's link count and local component root, per tile pair."""
    tile_counts = replicated.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count_if("at_home") / tile_rows).cast("int").alias("homes"),
        F.ceil(F.count_if(~F.col("at_home")) / tile_rows).cast("int").alias("guests"),
    )
    with_counts = lookup_join(
        replicated, keep(tile_counts.filter(F.col("homes") > 0)), _CELL_KEYS
    )
    tile = F.when(
        F.col("at_home"), hash_partition_id(F.col("homes"), "first")
    ).otherwise(F.col("homes") + hash_partition_id(F.col("guests"), "first"))
    paired = in_tile_pairs(
        with_counts, tile, F.col("homes"), F.col("homes") + F.col("guests")
    )

    def join_tile_pair(rows: pa.Table) -> list:
        points = vectors.normalize_rows(vectors.to_matrix(rows["embedding"]))
        ids, copies, tiles = (
            rows[name].to_numpy() for name in ("first", "copies", "tile")
        )
        low_idx, high_idx = (
            np.flatnonzero(tiles == rows[side][0].as_py()) for side in ("low", "high")
        )
        adjacency = np.zeros((len(ids), len(ids)), bool)
        adjacency[np.ix_(low_idx, high_idx)] = (
            points[low_idx] @ points[high_idx].T >= threshold
        )
        np.fill_diagonal(adjacency, False)
        linked = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
        adjacency = adjacency[np.ix_(linked, linked)]
        adjacency = adjacency | adjacency.T
        roots = find_component_roots(
            linked, lambda node, candidates: adjacency[node, candidates]
        )
        return [ids[linked], adjacency @ copies[linked], ids[linked[roots]]]

    group_keys = [*_CELL_KEYS, "low", "high"]
    tiled = paired.select(*group_keys, "tile", "first", "copies", "embedding")
    return map_groups(
        tiled, group_keys, join_tile_pair, "first long, links long, root long"
    )
