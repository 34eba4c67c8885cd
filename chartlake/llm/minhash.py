"""Near-duplicate document detection using min-max hashing.

Each permutation of a document's shingles yields two signature values: its minimum and its maximum.
Each matches between two documents with probability equal to their Jaccard similarity, so the same
signature length needs half the permutations, and their negative correlation reduces the variance.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Signatures are split into LSH bands. Documents that share a band, and whose signatures do not
   rule out a match, are grouped into candidate clusters.
3. Matches within a cluster are verified on the full shingle sets, in tiles of bounded size.

Tasks emit only spanning edges, so the cost of a large duplicate group is linear in its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.values import quoted
from chartlake.llm import arrays
from chartlake.llm.linking import in_tile_pairs, find_component_roots
from chartlake.llm.tasks import (
    hash_partition_id,
    map_batches,
    map_groups,
    steps,
    select_texts,
)
from chartlake.llm.words import hash_words
from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer, materialize

_EDGE_SCHEMA = "doc_id long, root long"
_SHINGLE_BATCH_SIZE = 1024
# Reject a pair only if its estimated similarity is this many standard deviations below the threshold.
_SAFETY_MARGIN = 5


@dataclass(frozen=True)
class MinMaxHashing:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    With the default bands, the probability that a pair shares no band is five in a million at 80
    percent similarity and six in a billion at 85 percent. The tile sizes limit the work per task
    and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_values: int = 6
    tile_docs: int = 1024
    tile_shingles: int = 1 << 20

    def __post_init__(self):
        if self.bands % 2:
            raise ValueError(
                "the bands must be even in number: half of minima, half of maxima"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles. A text shorter than one shingle is used whole."""
        words = hash_words(texts)
        ngrams = words.ngrams(self.shingle_words)[-1]
        return [
            arrays.distinct(
                ngrams[max(min(start + self.shingle_words, end) - 1, start) : end]
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's signature: its minima under all permutations, followed by its maxima."""
        num_permutations = self.bands * self.band_values // 2
        seeds = arrays.mix64(
            np.arange(1, num_permutations + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        multipliers = (seeds.astype(np.uint32) | 1)[:, None]
        minima = np.full(
            (len(shingle_sets), num_permutations), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for shingles, row_min, row_max in zip(shingle_sets, minima, maxima):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
                permuted = multipliers * batch.astype(np.uint32)
                np.minimum(row_min, permuted.min(axis=1), out=row_min)
                np.maximum(row_max, permuted.max(axis=1), out=row_max)
        return np.hstack([minima, maxima])

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(signatures), 1))
        for values in signatures.reshape(-1, self.bands, self.band_values).transpose(
            2, 0, 1
        ):
            keys = arrays.mix64(keys * arrays.GOLDEN_GAMMA + values)
        return keys.view(np.int64)

    @property
    def fewest_agreements(self) -> float:
        """The minimum number of equal signature values for a pair to remain a candidate."""
        num_values = self.bands * self.band_values
        threshold = self.percent / 100
        return (
            num_values * threshold
            - _SAFETY_MARGIN * (num_values * threshold * (1 - threshold)) ** 0.5
        )


def near_duplicate_groups(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Text is split on ASCII whitespace and A-Z is lowercased. ``component_id`` is the smallest id in
    the connected component, and that document is marked ``kept``, so the first of several identical
    texts is retained. Null, empty and blank texts have no shingles and match nothing. Texts are
    never truncated, rows with the same ``doc_id`` share one component, empty input gives empty
    output, and other columns are ignored.
    """
    texts = select_texts(docs)
    with steps(docs.sparkSession) as keep:
        signatures = keep(_compute_signatures(texts, hashing))
        canonical_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("first"))
        digests = signatures.select("doc_id", "n_shingles", "digest")
        exact_groups = lookup_join(digests, canonical_ids, "digest", "left")
        exact_groups = keep(
            exact_groups.withColumn("first", F.coalesce("first", "doc_id")).drop(
                "digest"
            )
        )
        unique_docs = exact_groups.filter(
            (F.col("doc_id") == F.col("first")) & (F.col("n_shingles") > 0)
        )
        shared_buckets = _shared_buckets(
            signatures.join(unique_docs, "doc_id", "left_semi"), keep
        )
        clusters = connected_components(
            _candidate_edges(shared_buckets, signatures, hashing), keep
        )
        bucket_totals = shared_buckets.groupBy("doc_id", "n_shingles").agg(
            F.sum("size").alias("crowding")
        )
        members = clusters.toDF("doc_id", "cluster").join(bucket_totals, "doc_id")
        members = keep(members.join(texts, "doc_id"))
        components = _verified_components(members, hashing, keep).toDF("first", "root")
        component_id = F.coalesce("root", "first")
        return materialize(
            lookup_join(exact_groups, components, "first", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return the first document of each near-duplicate group, with all its columns.

    Duplicate rows are kept once. Different texts with the same ``doc_id`` are treated as separate
    documents, ordered by SHA-256. Null, empty and blank texts each form their own group, and rows
    with a null id are dropped.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        retained_ids = (
            near_duplicate_groups(docs, hashing).filter("kept").select("doc_id")
        )
        return docs.join(retained_ids, "doc_id", "left_semi").select(docs["*"])
    row = F.struct(*map(quoted, docs.columns))
    versions = docs.groupBy(
        "doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    )
    deduplicated = versions.agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias("row"))
    surrogate_id = F.monotonically_increasing_id().alias("doc_id")
    rekeyed = materialize(
        deduplicated.orderBy("doc_id", "digest").select(surrogate_id, "row")
    )
    return drop_near_duplicates(rekeyed.select("*", "row.text"), hashing).select(
        "row.*"
    )


def _compute_signatures(texts: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    """Compute each document's shingle count, digest, LSH buckets and sketch.

    ``sketch`` holds one byte per signature value, which is enough to estimate similarity.
    """

    def hash_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = hashing.shingle_sets(batch["text"])
        signatures = hashing.signatures(shingle_sets)
        row_offsets = np.arange(len(shingle_sets) + 1)
        return [
            batch["doc_id"],
            [len(shingles) for shingles in shingle_sets],
            [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            arrays.list_column(
                hashing.band_keys(signatures).ravel(), row_offsets * hashing.bands
            ),
            arrays.binary_column(
                (signatures >> 4).astype(np.uint8), row_offsets * signatures.shape[1]
            ),
        ]

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch binary"
    return map_batches(texts, hash_batch, schema, "text")


def _shared_buckets(signatures: DataFrame, keep: Materializer) -> DataFrame:
    """Return a row per member of each multi-document ``bucket``, with its ``size`` and smallest id."""
    entries = signatures.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("root")
    )
    return keep(lookup_join(entries, keep(buckets.filter(F.col("size") > 1)), "bucket"))


def _candidate_edges(
    shared_buckets: DataFrame, signatures: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    """Return edges connecting all near-duplicates that share a bucket, allowing false positives.

    Buckets larger than one tile are connected without screening and left to exact verification.
    """
    small_buckets = shared_buckets.filter(F.col("size") <= hashing.tile_docs).join(
        signatures, "doc_id"
    )
    bucket_members = small_buckets.groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "sketch"))).alias("members"),
        F.sum(F.length("sketch")).alias("bytes"),
    )

    def screen_candidates(batch: pa.RecordBatch) -> list:
        members, bounds = arrays.flatten_lists(batch["members"])
        ids = members.field("doc_id").to_numpy()
        sketches = arrays.flatten_binary(members.field("sketch"))[0].reshape(
            len(ids), -1
        )
        roots = np.concatenate(
            [
                start + _candidate_roots(sketches[start:end], hashing)
                for start, end in pairwise(bounds)
            ]
        )
        return _edges_to_roots(ids, roots)

    unscreened_edges = shared_buckets.filter(F.col("size") > hashing.tile_docs).select(
        "doc_id", "root"
    )
    return map_batches(bucket_members, screen_candidates, _EDGE_SCHEMA, "bytes").union(
        unscreened_edges
    )


def _candidate_roots(sketches: np.ndarray, hashing: MinMaxHashing) -> np.ndarray:
    def is_candidate(node: int, others: np.ndarray) -> np.ndarray:
        return (sketches[others] == sketches[node]).sum(
            axis=1
        ) >= hashing.fewest_agreements

    return find_component_roots(np.arange(len(sketches)), is_candidate)


def _verified_components(
    members: DataFrame, hashing: MinMaxHashing, keep: Materializer
) -> DataFrame:
    """Return the connected components of verified matches within each candidate cluster.

    Most clusters fit in one tile. Larger ones are randomly tiled twice, with the hub replicated to
    every tile. The hub is the member with the largest total bucket size, which is the original when
    the others are edits of one document. This connects most of a duplicate group, and
    :func:`_remaining_edges` handles the rest.
    """
    hub = F.max(F.struct("crowding", "doc_id"))["doc_id"].alias("hub")
    cluster_stats = keep(
        members.groupBy("cluster").agg(
            _tile_count(F.lit(True), hashing).alias("tiles"), hub
        )
    )
    members = lookup_join(members, cluster_stats, "cluster")
    last_tile = F.col("tiles") - 1
    assigned_tile = F.array(hash_partition_id(F.col("tiles"), "doc_id", "low"))
    is_hub = F.col("doc_id") == F.col("hub")
    tile_ids = F.when(is_hub, F.sequence(F.lit(0), last_tile)).otherwise(assigned_tile)
    tiled = (
        members.withColumn(
            "low", F.explode(F.sequence(F.lit(0), F.least(last_tile, F.lit(1))))
        )
        .withColumn("high", F.explode(tile_ids))
        .withColumn("known", F.col("doc_id"))
    )
    components = keep(connected_components(_verified_edges(tiled, hashing), keep))
    if cluster_stats.filter(last_tile > 0).isEmpty():
        return components
    large_clusters = members.filter(last_tile > 0).join(
        components.toDF("doc_id", "known"), "doc_id", "left"
    )
    large_clusters = keep(
        large_clusters.withColumn("known", F.coalesce("known", "doc_id"))
    )
    edges = keep(_remaining_edges(large_clusters, hashing, keep))
    return (
        components
        if edges.isEmpty()
        else connected_components(components.union(edges), keep)
    )


def _remaining_edges(
    members: DataFrame, hashing: MinMaxHashing, keep: Materializer
) -> DataFrame:
    """Compare members outside a cluster's largest ``known`` component with the whole cluster."""
    component_sizes = members.groupBy("cluster", "known").count()
    largest = component_sizes.groupBy("cluster").agg(
        F.max(F.struct("count", "known"))["known"].alias("bulk")
    )
    members = lookup_join(members, keep(largest), "cluster")
    is_outside = F.col("known") != F.col("bulk")
    outer = F.col("outer")
    inner = F.col("inner")
    count_exprs = _tile_count(is_outside, hashing).alias("outer"), _tile_count(
        ~is_outside, hashing
    ).alias("inner")
    tile_counts = keep(members.groupBy("cluster").agg(*count_exprs))
    # A single outer tile costs at most one pass over the cluster, so prune only if there are more.
    if not tile_counts.filter(outer > 1).isEmpty():
        members = keep(_drop_unlinkable_members(members, hashing, keep))
        tile_counts = keep(members.groupBy("cluster").agg(*count_exprs))
    candidates = lookup_join(members, tile_counts.filter(outer > 0), "cluster")
    tile = F.when(is_outside, hash_partition_id(outer, "doc_id")).otherwise(
        outer + hash_partition_id(inner, "doc_id")
    )
    return _verified_edges(
        in_tile_pairs(candidates, tile, outer, outer + inner), hashing
    )


def _drop_unlinkable_members(
    members: DataFrame, hashing: MinMaxHashing, keep: Materializer
) -> DataFrame:
    """Drop members with too many unique shingles to match any other member of their cluster.

    Pages that share only a template land in the same buckets and would otherwise all be compared
    pairwise.
    """

    def count_shingles(batch: pa.RecordBatch) -> list:
        shingle_sets = hashing.shingle_sets(batch["text"])
        row_ids = arrays.segment_ids(
            arrays.sizes_to_offsets([len(shingles) for shingles in shingle_sets])
        )
        cluster_hashes = arrays.mix64(batch["cluster"].to_numpy().view(np.uint64))
        keys = (np.concatenate(shingle_sets) ^ cluster_hashes[row_ids]).view(np.int64)
        keys, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        return [keys, batch["doc_id"].take(row_ids[first_indices]), counts]

    texts = members.select("cluster", "doc_id", "text")
    batch_counts = map_batches(
        texts, count_shingles, "shingle long, doc_id long, uses long", "text"
    )
    doc_freqs = batch_counts.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.sum("uses").alias("uses")
    )
    unique_counts = keep(
        doc_freqs.filter(F.col("uses") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    with_counts = members.join(unique_counts, "doc_id", "left").fillna({"own": 0})
    # Any other member adds at least the cluster's minimum number of unique shingles to the union.
    min_unique = with_counts.groupBy("cluster").agg(F.min("own").alias("fewest"))
    size = F.col("n_shingles")
    can_match = 100 * (size - F.col("own")) >= hashing.percent * (
        size + F.col("fewest")
    )
    return (
        lookup_join(with_counts, min_unique, "cluster")
        .filter(can_match)
        .select(members.columns)
    )


def _tile_count(condition: Column, hashing: MinMaxHashing) -> Column:
    """Return an aggregate for the number of tiles needed by the rows matching ``condition``."""
    by_docs = F.count_if(condition) / hashing.tile_docs
    by_shingles = F.sum(F.when(condition, F.col("n_shingles"))) / hashing.tile_shingles
    return F.ceil(F.greatest(by_docs, by_shingles)).cast("int")


def _verified_edges(tiled: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    def verify_tile(tile: pa.Table) -> list:
        # Sort so that each component's root is its smallest id and its edges already form a star.
        tile = tile.sort_by("doc_id")
        shingle_sets = hashing.shingle_sets(tile["text"])
        roots = _verified_roots(shingle_sets, tile["known"].to_numpy(), hashing.percent)
        return _edges_to_roots(tile["doc_id"].to_numpy(), roots)

    keys = ["cluster", "low", "high"]
    return map_groups(
        tiled.select(*keys, "doc_id", "known", "text"), keys, verify_tile, _EDGE_SCHEMA
    )


def _verified_roots(
    shingle_sets: list[np.ndarray], known: np.ndarray, percent: int
) -> np.ndarray:
    """Return the component root of each member of a tile, using exact Jaccard similarity."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, codes, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one member cannot contribute to any intersection.
    is_shared = counts[codes] > 1
    n_shared = arrays.segment_sums(is_shared, arrays.sizes_to_offsets(sizes))
    codes, starts = codes[is_shared], arrays.sizes_to_offsets(n_shared)
    in_node = np.zeros(len(counts), bool)

    def is_similar(overlap: np.ndarray, node: int, others: np.ndarray) -> np.ndarray:
        return 100 * overlap >= percent * (sizes[node] + sizes[others] - overlap)

    def is_linked(node: int, others: np.ndarray) -> np.ndarray:
        mask = is_similar(np.minimum(n_shared[node], n_shared[others]), node, others)
        if mask.any():
            candidates = others[mask]
            node_codes = codes[starts[node] : starts[node + 1]]
            in_node[node_codes] = True
            hits = in_node[
                codes[arrays.concat_ranges(starts[candidates], n_shared[candidates])]
            ]
            in_node[node_codes] = False
            mask[mask] = is_similar(
                arrays.segment_sums(
                    hits, arrays.sizes_to_offsets(n_shared[candidates])
                ),
                node,
                candidates,
            )
        return mask

    return find_component_roots(known, is_linked)


def _edges_to_roots(ids: np.ndarray, roots: np.ndarray) -> list[np.ndarray]:
    is_non_root = ids != ids[roots]
    return [ids[is_non_root], ids[roots][is_non_root]]
