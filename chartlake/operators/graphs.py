"""Iterative algorithms on graphs with 64-bit node ids, checkpointed to the shared directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer

# PageRank iterations between checkpoints. A longer interval would slow down query planning.
_ITERATIONS_PER_WRITE = 4


def connected_components(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Map each ``node`` in two-column ``edges`` to ``root``, the smallest node in its component.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). This converges in few steps even for long
    chains, never increases the edge count and never collects a component in one task.
    """
    node_cols = edges.columns
    links = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    links = keep(links.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(links):
        links = keep(_small_star(_large_star(links)))
    leaves = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return leaves.union(leaves.select("root", "root").distinct())


def _min_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return links.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(links, _min_neighbours(links, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(links, _min_neighbours(links, "high"), "high")
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def basket_page_rank(
    members: DataFrame,
    keep: Materializer,
    iterations: int = 20,
    damping: float = 0.85,
    lane_rows: int = 100_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item``, with items linked by their shared baskets.

    ``members`` is ``Baskets.members``. The edges are quadratic in basket size and are never
    materialized. Each item contributes its score per unit of edge weight to its baskets and
    receives the other items' contributions, so an iteration is linear in the number of memberships.

    Memberships are partitioned once by item and once by basket, after which only scores are
    shuffled. Each item or basket key is salted with one bucket (``lane``) per ``lane_rows``
    memberships, which does not affect the scores.
    """
    items = keep(
        members.groupBy("item").agg(
            F.sum(F.col("size") - 1).alias("weight"), F.count("*").alias("baskets")
        )
    )
    n_items = max(items.count(), 1)

    def count_salts(row_count: Column, key: str) -> Column:
        return F.ceil(row_count / lane_rows).cast("int").alias(f"{key}_lanes")

    # Add a synthetic basket per item to cancel out the item's contributions to its own score.
    self_baskets = items.select(
        (-1 - F.col("item")).alias("basket"),
        "item",
        (-F.col("baskets")).alias("sign"),
        count_salts(F.lit(1), "basket"),
    )
    shared_baskets = members.select(
        "basket", "item", F.lit(1).alias("sign"), count_salts(F.col("size"), "basket")
    )
    item_salts = count_salts(F.col("baskets"), "item")
    share = F.col("sign") / F.col("weight")
    flows = keep(
        lookup_join(shared_baskets.unionByName(self_baskets), items, "item").select(
            "basket", "basket_lanes", "item", item_salts, share.alias("share")
        )
    )
    basket_sum = F.sum(F.col("share") * F.col("score")).alias("pot")
    new_score = ((1 - damping) / n_items + damping * F.sum("pot")).alias("score")
    scores = items.select("item", item_salts, F.lit(1 / n_items).alias("score"))
    with _cache_by_salted_key(flows, "item") as by_item, _cache_by_salted_key(
        flows, "basket"
    ) as by_basket:
        for remaining in reversed(range(iterations)):
            sums = (
                _salted_join(by_item, scores, "item")
                .groupBy("basket", "basket_lanes")
                .agg(basket_sum)
            )
            scores = (
                _salted_join(by_basket, sums, "basket")
                .groupBy("item", "item_lanes")
                .agg(new_score)
            )
            if remaining % _ITERATIONS_PER_WRITE == 0:
                scores = keep(scores)
    return scores.select("item", "score")


@contextmanager
def _cache_by_salted_key(flows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Cache ``flows`` partitioned by ``key`` and salt. Lost partitions are reread from storage."""
    salt = F.pmod(F.xxhash64("item", "basket"), F.col(f"{key}_lanes")).cast("int")
    salted = (
        flows.withColumn("lane", salt).drop(f"{key}_lanes").repartition(key, "lane")
    )
    cached = salted.sortWithinPartitions(key, "lane").persist()
    try:
        # Spark only knows a cache's partitioning once it is materialized.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _salted_join(salted: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Replicate each key's value across its salts and join without shuffling ``salted``."""
    salt = F.explode(F.sequence(F.lit(0), F.col(f"{key}_lanes") - 1))
    return salted.join(
        values.withColumn("lane", salt).drop(f"{key}_lanes"), [key, "lane"]
    )
