"""Frequent itemset mining by pattern growth, with a maximum itemset size.

MLlib's FP-growth has no size limit: three videos that share a hundred tags would make it enumerate
2^100 itemsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer


def frequent_itemsets(
    pairs: DataFrame, min_support: int, max_size: int, keep: Materializer
) -> DataFrame:
    """Return ``items`` and ``support`` for every frequent itemset of 2 to ``max_size`` items.

    ``pairs`` holds distinct (basket, item) rows. Only frequent items are collected for each basket.
    If ``min_support`` is a fraction s of the baskets, there are at most (mean basket size) / s
    frequent items, regardless of the size of the dataset or the basket.

    Each candidate row is a frequent ``prefix`` with the ``tail`` of items that may extend it in
    some baskets. Duplicate rows are merged at every level, and an item stays in a tail only while
    it is frequent with that prefix. Items are sorted by ascending support, so the most frequent
    ones have the shortest tails.
    """
    pairs = pairs.toDF("basket", "item")
    frequent_items = pairs.groupBy("item").count().filter(F.col("count") >= min_support)
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))
    members = lookup_join(pairs, frequent_items, "item")
    baskets = members.groupBy("basket").agg(sorted_items["item"].alias("tail"))
    candidates = baskets.select(
        F.slice("tail", 1, 0).alias("prefix"),
        "tail",
        F.lit(1).cast("long").alias("baskets"),
    )
    levels = []
    for _ in range(2, max_size + 1):
        if levels:
            candidates = _prune_candidates(candidates, levels[-1])
        candidates = keep(_extend_prefixes(candidates))
        levels.append(keep(_frequent_extensions(candidates, min_support)))
    itemsets = reduce(DataFrame.unionByName, levels)
    return itemsets.select(
        F.array_append("prefix", F.col("item")).alias("items"), "support"
    )


def _extend_prefixes(candidates: DataFrame) -> DataFrame:
    """Extend each prefix by each item in its tail, using the subsequent items as the new tail."""
    exploded = candidates.select("*", F.posexplode("tail").alias("position", "item"))
    new_tail = F.slice("tail", F.col("position") + 2, F.array_size("tail"))
    return (
        exploded.filter(F.col("position") < F.array_size("tail") - 1)
        .groupBy(
            F.array_append("prefix", F.col("item")).alias("prefix"),
            new_tail.alias("tail"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _frequent_extensions(candidates: DataFrame, min_support: int) -> DataFrame:
    return (
        candidates.select("prefix", F.explode("tail").alias("item"), "baskets")
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("support"))
        .filter(F.col("support") >= min_support)
    )


def _prune_candidates(candidates: DataFrame, extensions: DataFrame) -> DataFrame:
    allowed = extensions.groupBy("prefix").agg(F.collect_list("item").alias("allowed"))
    return lookup_join(
        candidates, allowed.filter(F.array_size("allowed") > 1), "prefix"
    ).select("prefix", F.array_intersect("tail", "allowed").alias("tail"), "baskets")
