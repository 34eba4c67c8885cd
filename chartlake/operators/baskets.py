"""Item co-occurrence in baskets, used here for tags in videos.

Generating all pairs in a basket is quadratic, and one basket may contain a large share of all
items. Pair generation therefore skips each item's largest basket, its anchor, if that is large. The
anchor's contribution is recovered by checking whether it contains the partners found in other
baskets. The results are exact, because a partner found only in the anchor shares just one basket
with the item.

Two baskets that share many items would still be expanded into pairs once. Items in exactly the same
large baskets form an equivalence class, and results that do not need a row per pair can be computed
from one representative per class.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer

# Baskets up to this size are self-joined directly. Larger ones that need a self-join are split into
# tiles of about this many partners to distribute the work across the cluster.
TILE_SIZE = 64


def group_equivalent_items(pairs: DataFrame) -> DataFrame:
    """Group items that occur in exactly the same baskets, given distinct (basket, item) pairs.

    Returns each item's ``name``, the smallest item in its class (``first``), the class size
    (``twins``) and its basket count (``support``). A set of baskets is identified by its size and
    a 128-bit digest.
    """
    digest_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "owner")) for seed in (1, 2)]
    items = (
        pairs.toDF("owner", "name")
        .groupBy("name")
        .agg(F.struct(F.count("*").alias("support"), *digest_parts).alias("baskets"))
    )
    classes = items.groupBy("baskets").agg(
        F.min("name").alias("first"), F.count("*").alias("twins")
    )
    item_classes = lookup_join(items, classes, "baskets")
    return item_classes.select("name", "first", "twins", "baskets.support")


@dataclass(frozen=True)
class Baskets:
    """Baskets and items encoded as 64-bit ids to reduce shuffle size.

    ``items`` has ``item``, ``name`` and ``support`` (the basket count). Item ids increase with
    support. ``members`` has ``basket``, ``size``, ``item`` and ``support``.
    """

    items: DataFrame
    members: DataFrame
    tile: int = TILE_SIZE

    @classmethod
    def encode(
        cls,
        pairs: DataFrame,
        keep: Materializer,
        min_support: int = 1,
        tile: int = TILE_SIZE,
    ) -> Baskets:
        """Encode distinct (basket, item) pairs.

        Items below ``min_support`` are dropped, as are baskets left with a single item.
        """
        pairs = pairs.toDF("owner", "name")
        supports = pairs.groupBy("name").agg(F.count("*").alias("support"))
        items = keep(
            supports.filter(F.col("support") >= min_support)
            .orderBy("support", "name")
            .withColumn("item", F.monotonically_increasing_id())
        )
        encoded = lookup_join(pairs, items, "name")
        baskets = keep(
            encoded.groupBy("owner")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
            .withColumn("basket", F.monotonically_increasing_id())
        )
        members = lookup_join(encoded, baskets, "owner").select(
            "basket", "size", "item", "support"
        )
        return cls(items, keep(members), tile)

    def pair_counts(
        self, min_count: int = 2, min_jaccard: Fraction = Fraction(0)
    ) -> DataFrame:
        """Return ``item``, ``partner`` and ``together`` for pairs in ``min_count`` or more baskets.

        ``item`` is the less frequent of the two. Pairs must also reach a Jaccard similarity of
        ``min_jaccard``; those whose supports differ too much for that are pruned before counting.
        """
        if min_count < 2:
            raise ValueError(
                "pairs that share a single basket cannot be listed without pairing it"
            )
        qualifies = partial(
            _meets_link_thresholds, min_count=min_count, min_jaccard=min_jaccard
        )
        pairs = self._meetings().filter(
            (F.col("item") < F.col("partner")) & qualifies(F.col("support"))
        )
        counts = pairs.groupBy(
            "item", "support", "anchor", "partner", "partner_support"
        ).count()
        candidates = counts.filter(
            qualifies(F.col("count") + F.col("anchor").isNotNull().cast("int"))
        )
        return (
            self._probe_anchors(candidates)
            .withColumn("together", F.col("count") + F.col("in_anchor").cast("int"))
            .filter(qualifies(F.col("together")))
            .select("item", "partner", "together")
        )

    def partner_counts(self, weights: DataFrame | None = None) -> DataFrame:
        """Return each ``item`` with ``partners``, its number of distinct co-occurring items.

        If ``weights`` is given, each partner ``item`` contributes its ``weight`` instead of 1.
        """
        if weights is None:
            weights = self.items.select("item", F.lit(1).alias("weight"))
        pairs = self._meetings().filter(F.col("item") != F.col("partner"))
        probed = self._probe_anchors(
            pairs.select("item", "anchor", "partner").distinct()
        )
        outside_anchor = lookup_join(
            probed.filter(~F.col("in_anchor")),
            weights.toDF("partner", "weight"),
            "partner",
        )
        by_anchor = (
            self._large().join(weights, "item").groupBy(F.col("basket").alias("anchor"))
        )
        anchor_weights = lookup_join(
            self._anchors().join(weights, "item"),
            by_anchor.agg(F.sum("weight").alias("load")),
            "anchor",
        )
        return (
            outside_anchor.select("item", "weight")
            .union(anchor_weights.select("item", F.col("load") - F.col("weight")))
            .groupBy("item")
            .agg(F.sum("weight").alias("partners"))
        )

    def shared(self, pairs: DataFrame) -> DataFrame:
        """Count shared baskets as ``both`` for distinct pairs with ``item`` < ``partner``."""
        matches = self._meetings().filter(F.col("item") < F.col("partner"))
        counts = pairs.join(
            matches.groupBy("item", "partner").count(), ["item", "partner"], "left"
        )
        probed = self._probe_anchors(
            lookup_join(counts, self._anchors(), "item", "left")
        )
        shared_count = F.zeroifnull("count") + F.col("in_anchor").cast("int")
        return probed.select("item", "partner", shared_count.alias("both"))

    def with_twins(self, keep: Materializer) -> EquivalenceClassBaskets:
        """Collapse equivalent items in the large baskets to one representative per class."""
        classes = group_equivalent_items(self._large().select("basket", "item"))
        classes = keep(classes.toDF("item", "first", "twins", "n_large"))
        representatives = classes.filter(F.col("item") == F.col("first")).select("item")
        rep_members = lookup_join(
            self._large().drop("size"), representatives, "item", "left_semi"
        )
        sizes = rep_members.groupBy("basket").agg(F.count("*").alias("size"))
        large = replace(self, members=keep(lookup_join(rep_members, sizes, "basket")))
        small = replace(self, members=self.members.filter(F.col("size") <= self.tile))
        pairs = small._meetings().filter(F.col("item") < F.col("partner"))
        pair_counts = pairs.groupBy(
            "item", "support", "partner", "partner_support"
        ).count()
        return EquivalenceClassBaskets(classes, large, pair_counts, keep)

    def _large(self) -> DataFrame:
        return self.members.filter(F.col("size") > self.tile)

    def _anchors(self) -> DataFrame:
        largest = F.max(F.struct("size", "basket"))
        return self._large().groupBy("item").agg(largest["basket"].alias("anchor"))

    def _meetings(self) -> DataFrame:
        """Return a row per ``item`` and ``partner`` co-occurrence outside the item's ``anchor``."""
        n_tiles = F.ceil(F.col("size") / self.tile)
        replicated_items = (
            lookup_join(self.members, self._anchors(), "item", "left")
            .filter(~F.col("anchor").eqNullSafe(F.col("basket")))
            .withColumn(
                "tile", F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1))
            )
        )
        partners = self.members.select(
            "basket",
            F.pmod(F.xxhash64("item"), n_tiles).alias("tile"),
            F.col("item").alias("partner"),
            F.col("support").alias("partner_support"),
        )
        return replicated_items.join(partners.hint("merge"), ["basket", "tile"])

    def _probe_anchors(self, pairs: DataFrame) -> DataFrame:
        """Add ``in_anchor``, which is true if the item's anchor also contains the partner."""
        anchor_members = self._large().select(
            F.col("basket").alias("anchor"),
            F.col("item").alias("partner"),
            F.lit(True).alias("held"),
        )
        probed = lookup_join(pairs, anchor_members, ["anchor", "partner"], "left")
        return probed.withColumn("in_anchor", F.col("held").isNotNull()).drop("held")


@dataclass(frozen=True)
class EquivalenceClassBaskets:
    """Co-occurrence computed per equivalence class in large baskets and corrected for small ones.

    ``classes`` maps each ``item`` in a large basket to its class representative (``first``, the
    least frequent member), class size (``twins``) and number of large baskets (``n_large``).
    ``large`` contains only the representatives. ``small_pairs`` has the pairs that co-occur in
    small baskets, with their ``count``.
    """

    classes: DataFrame
    large: Baskets
    small_pairs: DataFrame
    keep: Materializer

    def partner_counts(self) -> DataFrame:
        """Return each ``item`` with ``partners``, its number of distinct co-occurring items."""
        weights = self._firsts().select("item", F.col("twins").alias("weight"))
        class_counts = self.large.partner_counts(weights).withColumnRenamed(
            "item", "first"
        )
        large_counts = lookup_join(self.classes, class_counts, "first", "left").select(
            "item", (F.zeroifnull("partners") + F.col("twins") - 1).alias("partners")
        )
        small_only_pairs = self._with_large_baskets(self.small_pairs).filter(
            F.col("both") == 0
        )
        endpoints = small_only_pairs.select(
            F.explode(F.array("item", "partner")), F.lit(1)
        )
        return (
            large_counts.union(endpoints)
            .groupBy("item")
            .agg(F.sum("partners").alias("partners"))
        )

    def spanning_links(self, min_count: int, min_jaccard: Fraction) -> DataFrame:
        """Return far fewer edges with the same connected components as :meth:`Baskets.pair_counts`.

        If the large baskets alone link two items, they also link each to the other's class
        representative. Only representatives are therefore paired, and an item that links to any
        representative is connected to its own.
        """
        qualifies = partial(
            _meets_link_thresholds, min_count=min_count, min_jaccard=min_jaccard
        )
        candidates = self._with_large_baskets(
            self.small_pairs.filter(qualifies(F.col("support")))
        )
        small_links = candidates.filter(qualifies(F.col("count") + F.col("both")))
        rep_links = self.keep(self.large.pair_counts(min_count, min_jaccard))

        supports = self.large.items.select("item", "support")
        self_links = (
            self._firsts()
            .filter(F.col("n_large") >= min_count)
            .select("item", "item", "n_large")
        )
        links = rep_links.union(rep_links.select("partner", "item", "together")).union(
            self_links
        )
        links = lookup_join(
            links, supports.toDF("partner", "partner_support"), "partner"
        )
        numer, denom = min_jaccard.as_integer_ratio()
        margin = F.col("together") * (numer + denom) - F.col("partner_support") * numer
        best = F.max_by(F.struct("together", "partner_support"), margin).alias("offer")
        best_links = (
            links.groupBy(F.col("item").alias("first"))
            .agg(best)
            .select("first", "offer.*")
        )
        member_links = lookup_join(
            self.classes.join(supports, "item"), best_links, "first"
        )
        return (
            small_links.select("item", "partner")
            .union(rep_links.select("item", "partner"))
            .union(
                member_links.filter(qualifies(F.col("together"))).select(
                    "item", "first"
                )
            )
        )

    def _firsts(self) -> DataFrame:
        return self.classes.filter(F.col("item") == F.col("first"))

    def _with_large_baskets(self, pairs: DataFrame) -> DataFrame:
        """Add ``both``, the number of large baskets shared by ``item`` and ``partner``."""
        pairs = lookup_join(pairs, self.classes.drop("twins"), "item", "left")
        partner_classes = self.classes.select("item", "first").toDF("partner", "other")
        pairs = self.keep(lookup_join(pairs, partner_classes, "partner", "left"))
        keys = {"low": F.least("first", "other"), "high": F.greatest("first", "other")}
        is_cross_class = F.coalesce(F.col("first") != F.col("other"), F.lit(False))
        cross_class = pairs.filter(is_cross_class).withColumns(keys)
        shared = self.large.shared(
            cross_class.select(*keys).distinct().toDF("item", "partner")
        )
        same_class_count = F.zeroifnull(
            F.when(F.col("first") == F.col("other"), F.col("n_large"))
        )
        counted = lookup_join(cross_class, shared.toDF(*keys, "both"), [*keys]).drop(
            *keys
        )
        return counted.unionByName(
            pairs.filter(~is_cross_class).withColumn("both", same_class_count)
        )


def _meets_link_thresholds(
    together: Column, min_count: int, min_jaccard: Fraction
) -> Column:
    union_size = F.col("support") + F.col("partner_support") - together
    meets_jaccard = (
        together * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    return (together >= min_count) & meets_jaccard
