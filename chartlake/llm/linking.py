"""Compare the members of a group in bounded-size tiles, without materializing every pair."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_tile_pairs(
    rows: DataFrame, tile: Column, active_tiles: Column, tiles: Column
) -> DataFrame:
    """Replicate each row for every tile pair (``low`` <= ``high``) that includes its ``tile``.

    The first ``active_tiles`` tiles are paired with themselves and all later tiles. The remaining
    tiles are paired only with active tiles.
    """
    last_tile = F.when(F.col("tile") < active_tiles, tiles).otherwise(active_tiles) - 1
    other_tile = F.explode(F.sequence(F.lit(0), last_tile))
    paired_df = rows.withColumn("tile", tile).withColumn("other", other_tile)
    pair_columns = {
        "low": F.least("tile", "other"),
        "high": F.greatest("tile", "other"),
    }
    return paired_df.withColumns(pair_columns).drop("other")


def find_component_roots(
    labels: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return, for each member, the lowest index in its connected component.

    ``is_linked(node, others)`` returns a mask of the ``others`` that have an edge to ``node``.
    Members with equal ``labels`` are already connected. Members are compared only until they are
    connected, so a group of duplicates takes one comparison per member.
    """
    roots = np.arange(len(labels))
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = []
        reached = labels[unvisited] == labels[unvisited[0]]
        while True:
            roots[unvisited[reached]] = root
            frontier += unvisited[reached].tolist()
            unvisited = unvisited[~reached]
            if not frontier or not len(unvisited):
                break
            reached = is_linked(frontier.pop(), unvisited)
            if reached.any() and not reached.all():
                reached = np.isin(labels[unvisited], labels[unvisited[reached]])
    return roots
