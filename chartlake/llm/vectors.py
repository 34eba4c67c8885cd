"""Helpers for validating embedding columns and processing them as matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.llm.arrays import flatten_lists


def is_valid_vector(vector_col: str) -> Column:
    """Return false for vectors that are null, empty, all zero, or have a null or non-finite value."""
    all_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return (
        flatten_lists(vectors)[0]
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norm_sums = (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * left @ right.T, 0)


def farthest_first(
    points: np.ndarray, max_centers: int, first: list[np.ndarray]
) -> np.ndarray:
    """Select up to ``max_centers`` centers by farthest-first traversal, starting with ``first``."""
    centers = first[:max_centers] or [points[0]]
    min_sq_distances = squared_distances(points, np.array(centers)).min(axis=1)
    while len(centers) < max_centers and min_sq_distances.max(initial=0) > 1e-12:
        centers.append(points[min_sq_distances.argmax()])
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centers[-1]) ** 2).sum(axis=1)
        )
    return np.array(centers)
