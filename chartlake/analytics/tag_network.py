"""Tag co-occurrence analysis.

A video's tag set is the union of the non-empty, lowercased tags in all its rows, with no size cap.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.tags import join_tags
from chartlake.operators.baskets import Baskets
from chartlake.operators.graphs import basket_page_rank, connected_components
from chartlake.operators.itemsets import frequent_itemsets
from chartlake.operators.joins import lookup_join
from chartlake.operators.snapshots import video_tags
from chartlake.session import run_concurrently
from chartlake.sources.scratch import materialize, scratch


def tag_pairs(videos: DataFrame, min_videos: int = 2) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_videos`` videos, with their ``lift``."""
    with scratch(videos.sparkSession) as keep:
        occurrences = keep(video_tags(videos))
        n_tagged_videos = occurrences.select("id").distinct().count()
        baskets = Baskets.encode(occurrences, keep, min_videos)
        pairs = _join_item_support(baskets.pair_counts(min_videos), baskets)
        tag_a = F.least("one", "other")
        tag_b = F.greatest("one", "other")
        support_product = tag_a["support"].cast("double") * tag_b["support"]
        return materialize(
            pairs.select(
                tag_a["name"].alias("tag_a"),
                tag_b["name"].alias("tag_b"),
                F.col("together").alias("n_both"),
                tag_a["support"].alias("n_a"),
                tag_b["support"].alias("n_b"),
                (
                    F.col("together").cast("double") * n_tagged_videos / support_product
                ).alias("lift"),
            )
        )


def tag_families(
    videos: DataFrame, min_videos: int = 2, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each linked ``tag`` to a connected component (``family``), with the component's size.

    Two tags are linked if they co-occur in at least ``min_videos`` videos and their Jaccard
    similarity is at least ``min_jaccard``. Each component is named after its smallest tag.
    """
    with scratch(videos.sparkSession) as keep:
        baskets = Baskets.encode(keep(video_tags(videos)), keep, min_videos)
        edges = baskets.with_twins(keep).spanning_links(min_videos, min_jaccard)
        vertices = (
            connected_components(edges, keep)
            .toDF("item", "root")
            .join(baskets.items, "item")
        )
        components = vertices.groupBy("root").agg(
            F.min("name").alias("family"), F.count("*").alias("family_size")
        )
        members = lookup_join(vertices, components, "root")
        return materialize(
            members.select(F.col("name").alias("tag"), "family", "family_size")
        )


def tag_centrality(
    videos: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each tag's degree and PageRank ``score``; the scores sum to 1.

    Each edge is weighted by the number of videos that have both tags.
    """
    with scratch(videos.sparkSession) as keep:
        baskets = Baskets.encode(keep(video_tags(videos)), keep)
        scores, degrees = run_concurrently(
            videos.sparkSession,
            [
                partial(basket_page_rank, baskets.members, keep, iterations, damping),
                lambda: keep(baskets.with_twins(keep).partner_counts()),
            ],
        )
        tag_metrics = scores.join(degrees, "item").join(baskets.items, "item")
        n_links = F.col("partners").alias("n_links")
        return materialize(
            tag_metrics.select(F.col("name").alias("tag"), n_links, "score")
        )


def frequent_tag_sets(
    videos: DataFrame,
    min_share: Fraction = Fraction(1, 500),
    min_videos: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Return the frequent itemsets of 2 to ``max_size`` tags.

    An itemset must occur in at least ``min_videos`` videos and ``min_share`` of all tagged videos.
    """
    with scratch(videos.sparkSession) as keep:
        occurrences = keep(video_tags(videos))
        n_tagged_videos = occurrences.select("id").distinct().count()
        min_support = max(min_videos, math.ceil(n_tagged_videos * min_share))
        itemsets = frequent_itemsets(occurrences, min_support, max_size, keep)
        return materialize(
            itemsets.select(
                join_tags(F.sort_array("items")).alias("tag_set"),
                F.array_size("items").alias("set_size"),
                F.col("support").alias("n_videos"),
            )
        )


def _join_item_support(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    """Add (name, support) structs: ``one`` for ``item`` and ``other`` for ``partner``."""
    for join_key, alias in (("item", "one"), ("partner", "other")):
        item_info = F.struct("name", "support").alias(alias)
        pairs = lookup_join(
            pairs,
            baskets.items.select(F.col("item").alias(join_key), item_info),
            join_key,
        )
    return pairs
