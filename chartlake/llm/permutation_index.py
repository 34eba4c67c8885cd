"""Approximate maximum inner product search (MIPS) with a permutation index.

Each vector is encoded as a permutation, the ranked list of its nearest pivots, and stored with it
in the inverted files of the first few. A query probes only the files of its own nearest pivots. It
ranks the candidates by Spearman's footrule between the permutations, and scores the best exactly.

An extra coordinate projects all vectors onto a sphere, where the nearest neighbour has the largest
inner product (Neyshabur and Srebro, 2015). The files are concatenated and split into equal-sized
shards, so a hot pivot's file spans several. Identical vectors and queries are deduplicated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm import arrays, tasks, vectors
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer, materialize

_BLOCK_QUERIES = 8192
_BATCH_ROWS = 256
_MIN_CANDIDATES_PER_NEIGHBOUR = 4
# Permutations of fewer pivots are uninformative, so such rare dimensions are searched exhaustively.
_MIN_PIVOTS = 64
_PERMUTATION_COLUMNS = ["vec_id", "embedding", "pivots"]


@dataclass(frozen=True)
class Pivots:
    """Pivots for one embedding dimension: points on the unit sphere with consecutive file ids.

    ``scale`` is the largest vector norm for that dimension, and ``ranked`` the permutation length.
    """

    points: np.ndarray
    scale: float
    first_file: int
    ranked: int

    def of_vectors(self, matrix: np.ndarray) -> np.ndarray:
        return self._nearest(_project_to_sphere(matrix, self.scale), self.ranked)

    def of_queries(self, matrix: np.ndarray, count: int | None = None) -> np.ndarray:
        return self._nearest(
            np.pad(vectors.normalize_rows(matrix), [(0, 0), (0, 1)]), count
        )

    def _nearest(self, matrix: np.ndarray, count: int | None) -> np.ndarray:
        distances = -matrix @ self.points.T
        count = min(count or len(self.points), len(self.points))
        nearest = np.argpartition(distances, count - 1)[:, :count]
        order = np.argsort(np.take_along_axis(distances, nearest, 1))
        return np.take_along_axis(nearest, order, 1)


@dataclass(frozen=True)
class InvertedFiles:
    """The pivots for each embedding dimension, and each file's start offset among all postings."""

    pivots: dict[int, Pivots]
    posted: int
    shard_rows: int
    bounds: np.ndarray | None = None

    @property
    def spare_file(self) -> int:
        """The id of the last file, a fallback for all vectors whose dimension has no pivots."""
        return sum(len(pivots.points) for pivots in self.pivots.values())

    def by_length[T: (pa.Table, pa.RecordBatch)](
        self, rows: T
    ) -> Iterator[tuple[Pivots, T]]:
        dims = np.diff(arrays.flatten_lists(rows["embedding"])[1])
        for dim in np.unique(dims).tolist():
            fallback = Pivots(np.zeros((1, dim + 1)), math.inf, self.spare_file, 1)
            yield self.pivots.get(dim, fallback), rows.filter(dims == dim)

    def postings(self, entries: DataFrame) -> DataFrame:
        """Explode each entry into one posting per ``file``, and assign each posting a ``shard``."""

        def build_postings(batch: pa.RecordBatch) -> list:
            files, bounds = arrays.flatten_lists(batch["files"])
            files = files.to_numpy()
            rows = batch.take(arrays.segment_ids(bounds))
            hashes = (
                arrays.mix64(rows["vec_id"].to_numpy().view(np.uint64)) >> 1
            ).astype(np.int64)
            positions = self.bounds[files] + hashes % np.diff(self.bounds)[files]
            return [
                *rows.select(_PERMUTATION_COLUMNS).columns,
                files,
                positions // self.shard_rows,
            ]

        return tasks.map_batches(
            entries,
            build_postings,
            f"{_permutation_schema(entries)}, file int, shard int",
        )

    def visits(self, queries: DataFrame, probes: int | None) -> DataFrame:
        """Route each query to every ``shard`` that holds part of its probed ``files``.

        Returns one row per query and shard. All files are probed if ``probes`` is None.
        """

        def route_queries(pivots: Pivots, batch: pa.RecordBatch) -> list:
            n_nearest = probes and max(probes, pivots.ranked)
            permutations = pivots.of_queries(
                vectors.to_matrix(batch["embedding"]), n_nearest
            )
            files = pivots.first_file + np.sort(permutations[:, :probes])
            starts = self.bounds[files.ravel()]
            ends = self.bounds[files.ravel() + 1]
            first_shard = starts // self.shard_rows
            n_shards = np.where(
                ends > starts, (ends - 1) // self.shard_rows - first_shard + 1, 0
            )
            shard_ids = arrays.concat_ranges(first_shard, n_shards)
            probe_idx = np.repeat(np.arange(files.size), n_shards)
            query_idx = probe_idx // files.shape[1]
            bounds = arrays.run_bounds(query_idx << 32 | shard_ids)
            rows = batch.take(query_idx[bounds[:-1]])
            pivot_lists = _to_list_array(
                permutations[query_idx[bounds[:-1]], : pivots.ranked]
            )
            file_lists = arrays.list_column(files.ravel()[probe_idx], bounds)
            return [
                rows["vec_id"],
                rows["embedding"],
                pivot_lists,
                file_lists,
                shard_ids[bounds[:-1]],
            ]

        return self.map_lengths(
            queries,
            route_queries,
            f"{_permutation_schema(queries)}, files array<int>, shard int",
        )

    def map_lengths(
        self, df: DataFrame, func: Callable[..., list], schema: str
    ) -> DataFrame:
        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            return (
                func(*group) for batch in batches for group in self.by_length(batch)
            )

        return tasks.map_partitions(df, process_partition, schema, limit=_BATCH_ROWS)


class _Shard:
    """A shard's postings for one embedding dimension, with its vectors sorted by id."""

    def __init__(self, pivots: Pivots, postings: pa.Table):
        self.ids, first_idx, vector_idx = np.unique(
            postings["vec_id"].to_numpy(), True, True
        )
        self.pivots = pivots
        self.rows = vectors.to_matrix(postings["embedding"].take(first_idx))
        permutations = arrays.flatten_lists(postings["pivots"].take(first_idx))[0]
        self.orders = permutations.to_numpy().reshape(len(first_idx), -1)
        by_file = np.argsort(files := postings["file"].to_numpy())
        self._files = files[by_file]
        self._holders = vector_idx[by_file]
        # Index by pivot: the vectors whose permutations contain it, and its distance from the end.
        vectors_by_pivot, ranks = np.divmod(
            np.argsort(self.orders, None, "stable"), pivots.ranked
        )
        split_points = np.cumsum(
            np.bincount(self.orders.ravel(), minlength=len(pivots.points))
        )
        self._named_by = np.split(vectors_by_pivot, split_points)
        self._from_end = np.split(pivots.ranked - ranks.astype(float), split_points)

    def read(self, files: np.ndarray) -> np.ndarray:
        """Return the distinct row indices of the vectors in ``files``."""
        starts, ends = np.searchsorted(self._files, [files, files + 1])
        return arrays.distinct(
            self._holders[arrays.concat_ranges(starts, ends - starts)]
        )

    def footrule(self, permutation: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance from a query's permutation to each candidate's.

        A pivot missing from a permutation is ranked at its end. Each shared pivot therefore reduces
        the maximum footrule by twice the smaller of its two distances from the end.
        """
        pivots = permutation.tolist()
        length = len(permutation)
        vector_idx = [self._named_by[pivot] for pivot in pivots]
        query_from_end = np.repeat(
            np.arange(length, 0.0, -1), list(map(len, vector_idx))
        )
        min_from_end = np.minimum(
            query_from_end, np.concatenate([self._from_end[pivot] for pivot in pivots])
        )
        overlap = np.bincount(np.concatenate(vector_idx), min_from_end, len(self.ids))
        return length * (length + 1) - 2 * overlap[candidates]

    def best(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and exact scores of the top ``k``, breaking ties by smaller id."""
        matrix = (
            self.rows
            if len(candidates) == len(self.rows)
            else self.rows.take(candidates, axis=0)
        )
        scores = np.einsum("ij,j->i", matrix, query)
        if len(candidates) > k:
            meets_cutoff = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[meets_cutoff]
            scores = scores[meets_cutoff]
        top_k = np.lexsort((candidates, -scores))[:k]
        return candidates[top_k], scores[top_k]


# (shard, query, query permutation, candidates) -> (row indices, scores, required search effort)
_ShardSearchFn = Callable[
    [_Shard, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]
]


@dataclass(frozen=True)
class PermutationIndex:
    """An index of distinct vectors (``entries``, by smallest id) and duplicate ids (``copies``).

    A query reads the files of its ``probes`` nearest pivots, and scores the ``rerank_share``
    fraction of the candidates that is nearest by footrule. :meth:`tuned` sets both parameters.
    """

    entries: DataFrame
    copies: DataFrame
    files: InvertedFiles
    probes: int = 256
    rerank_share: float = 0.25

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` of the top ``k`` found.

        ``queries`` has ``vec_id`` and ``embedding``, and is validated and deduplicated as in
        :func:`build_index`. Each query is compared with vectors of the same dimension, excluding
        the row with its own id. Ties go to the smaller id. If there are fewer than ``k``
        candidates, all are returned.
        """
        rerank_share = self.rerank_share

        def rerank(
            shard: _Shard,
            query: np.ndarray,
            permutation: np.ndarray,
            candidates: np.ndarray,
        ) -> tuple:
            n_rerank = max(
                int(rerank_share * len(candidates)) + 1,
                _MIN_CANDIDATES_PER_NEIGHBOUR * k,
            )
            if n_rerank < len(candidates):
                distances = shard.footrule(permutation, candidates)
                candidates = candidates[
                    distances <= np.partition(distances, n_rerank - 1)[n_rerank - 1]
                ]
            indices, scores = shard.best(query, candidates, k + 1)
            return indices, scores, np.zeros(len(indices))

        return self._answer(queries, k, rerank)

    def exact_search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the exact top ``k`` for each query by brute force."""
        return replace(self, probes=self.files.spare_file + 1, rerank_share=1).search(
            queries, k
        )

    def recall(self, queries: DataFrame, k: int = 20) -> float:
        """Return recall@k against :meth:`exact_search`, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1.0).alias("hit")
        )
        ground_truth = self.exact_search(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
        ).first()[0]

    def tuned(
        self, recall: float = 0.96, k: int = 20, sample_queries: int = 256
    ) -> PermutationIndex:
        """Return a copy with ``probes`` and ``rerank_share`` tuned for the target ``recall``.

        Both parameters are allowed the same recall loss. Tuning queries are sampled from the
        indexed vectors independently of the pivots, whose neighbours are the easiest to find.
        """
        files_per_vector = self.files.posted

        def measure_probes(
            shard: _Shard, query: np.ndarray, _: np.ndarray, candidates: np.ndarray
        ) -> tuple:
            indices, scores = shard.best(query, candidates, k + 1)
            pivot_ranks = np.argsort(shard.pivots.of_queries(query[None])[0])
            return (
                indices,
                scores,
                1.0 + pivot_ranks[shard.orders[indices, :files_per_vector]].min(axis=1),
            )

        def measure_rerank_share(
            shard: _Shard,
            query: np.ndarray,
            permutation: np.ndarray,
            candidates: np.ndarray,
        ) -> tuple:
            indices, scores = shard.best(query, candidates, k + 1)
            distances = np.sort(shard.footrule(permutation, candidates))
            n_closer = np.searchsorted(distances, shard.footrule(permutation, indices))
            return indices, scores, n_closer / max(len(candidates), 1)

        def estimate_effort(probes: int | None, search_fn: _ShardSearchFn) -> float:
            """Return the effort needed to find sqrt(recall) of the top hits in ``probes`` files."""
            top_entries = self._best_entries(queries, k + 1, probes, search_fn, keep)
            neighbours = top_entries.filter(F.col("query") != F.col("first"))
            return neighbours.agg(F.percentile("effort", recall**0.5)).first()[0] or 0

        with tasks.steps(self.entries.sparkSession) as keep:
            queries = keep(
                tasks.bounded_sample(self.entries, "vec_id", sample_queries, "tuning")
            )
            n_probes = max(math.ceil(estimate_effort(None, measure_probes)), 1)
            return replace(
                self,
                probes=n_probes,
                rerank_share=estimate_effort(n_probes, measure_rerank_share),
            )

    def _answer(
        self, queries: DataFrame, k: int, search_fn: _ShardSearchFn
    ) -> DataFrame:
        """Rank each query's top ``k``, fetching one extra in case the query matches its own row."""
        id_rank = F.row_number().over(Window.partitionBy("first").orderBy("vec_id"))
        duplicate_ids = self.copies.withColumn("nth", id_rank).filter(F.col("nth") <= k)
        duplicate_ids = duplicate_ids.groupBy("first").agg(
            F.collect_list("vec_id").alias("others")
        )
        ids = F.array_prepend(
            F.coalesce("others", F.array().cast("array<long>")), F.col("first")
        )
        ranking = F.sort_array(
            F.collect_list(F.struct(-F.col("score"), "vec_id", "score"))
        )
        non_self_hits = F.filter("best", lambda hit: hit.vec_id != F.col("query_id"))
        with tasks.steps(queries.sparkSession) as keep:
            distinct_queries, duplicate_queries = _deduplicate_vectors(queries, keep)
            entries = self._best_entries(
                distinct_queries, k + 1, self.probes, search_fn, keep
            )
            top_hits = (
                lookup_join(entries, duplicate_ids, "first", "left")
                .withColumn("vec_id", F.explode(ids))
                .groupBy("query")
                .agg(F.slice(ranking, 1, k + 1).alias("best"))
            )
            query_id_map = (
                distinct_queries.select("vec_id", "vec_id")
                .union(duplicate_queries)
                .toDF("query_id", "query")
            )
            results = lookup_join(query_id_map, top_hits, "query").select(
                "query_id",
                F.posexplode(F.slice(non_self_hits, 1, k)).alias("place", "found"),
            )
            rank = (F.col("place") + 1).alias("rank")
            return materialize(
                results.select("query_id", rank, "found.vec_id", "found.score")
            )

    def _best_entries(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None,
        search_fn: _ShardSearchFn,
        keep: Materializer,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query``, ``first``, ``score`` and min ``effort``."""
        files = self.files

        def search_shard(routed_queries: pa.Table, postings: pa.Table) -> list:
            postings_by_dim = {
                len(rows["embedding"][0]): rows for _, rows in files.by_length(postings)
            }
            results = [np.empty((4, 0), np.int64)]
            for pivots, block in files.by_length(routed_queries):
                query_matrix = vectors.to_matrix(block["embedding"])
                if query_matrix.shape[1] in postings_by_dim:
                    shard = _Shard(pivots, postings_by_dim[query_matrix.shape[1]])
                    columns = (
                        block[name].to_numpy() for name in ("vec_id", "pivots", "files")
                    )
                    for query, query_id, permutation, probed_files in zip(
                        query_matrix, *columns
                    ):
                        indices, *values = search_fn(
                            shard, query, permutation, shard.read(probed_files)
                        )
                        results.append(
                            [
                                np.full(len(indices), query_id),
                                shard.ids[indices],
                                *values,
                            ]
                        )
            return [np.concatenate(column) for column in zip(*results)]

        # Only hot shards are replicated, once per block of queries routed to them.
        routed_queries = keep(
            files.visits(queries.select("vec_id", "embedding"), probes)
        )
        n_blocks = F.ceil(F.count("*") / _BLOCK_QUERIES).cast("int")
        shards = routed_queries.groupBy("shard").agg(n_blocks.alias("blocks"))
        block_offset = F.sum("blocks").over(Window.orderBy("shard")) - F.col("blocks")
        shards = keep(shards.withColumn("before", block_offset.cast("int")))
        n_partitions = shards.agg(F.sum("blocks")).first()[0] or 1

        def partition_by_block(df: DataFrame, block: Column) -> DataFrame:
            salted = lookup_join(df, shards, "shard").withColumn("block", block)
            partition_id = (F.col("before") + F.col("block")).alias("meeting")
            return tasks.repartition_by_index(
                salted.select(partition_id, *df.columns), "meeting", n_partitions
            )

        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        routed_queries = partition_by_block(
            routed_queries, tasks.hash_partition_id(F.col("blocks"), "vec_id")
        )
        postings = partition_by_block(files.postings(self.entries), all_blocks)
        schema = "query long, first long, score double, effort double"
        shard_hits = tasks.map_cogroups(
            routed_queries, postings, ["meeting"], search_shard, schema
        )
        distinct_hits = shard_hits.groupBy("query", "first").agg(
            F.max("score").alias("score"), F.min("effort").alias("effort")
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "first")
        )
        return distinct_hits.withColumn("nth", rank).filter(F.col("nth") <= k)


def build_index(
    embeddings: DataFrame,
    sample_pivots: int = 16_384,
    ranked: int = 64,
    posted: int = 3,
    shard_rows: int = 16_384,
) -> PermutationIndex:
    """Index each vector by its ``ranked`` nearest pivots, in the files of the first ``posted``.

    About ``8 * sqrt(n)`` of the n distinct vectors are sampled as pivots, capped at
    ``sample_pivots``. Vectors of any dimension are indexed, unless they are null, zero or contain a
    null or non-finite component. Rows are deduplicated by id, keeping the smallest vector. Empty
    input yields an index that returns no results. Rows with a null id and other columns are
    ignored.
    """
    if not 0 < posted <= ranked or sample_pivots >= 1 << 15:
        raise ValueError(
            "posted may not exceed ranked, and the pivots must be fewer than 32,768"
        )

    def encode_batch(pivots: Pivots, batch: pa.RecordBatch) -> list:
        permutations = pivots.of_vectors(vectors.to_matrix(batch["embedding"]))
        file_lists = _to_list_array(pivots.first_file + permutations[:, :posted])
        return [
            batch["vec_id"],
            batch["embedding"],
            _to_list_array(permutations),
            file_lists,
        ]

    with tasks.steps(embeddings.sparkSession) as keep:
        distinct_vectors, duplicates = _deduplicate_vectors(embeddings, keep)
        n_pivots = min(8 * math.isqrt(distinct_vectors.count()) + 1, sample_pivots)
        files = InvertedFiles(
            _choose_pivots(distinct_vectors, n_pivots, ranked), posted, shard_rows
        )
        schema = f"{_permutation_schema(distinct_vectors)}, files array<int>"
        entries = materialize(files.map_lengths(distinct_vectors, encode_batch, schema))
        file_sizes = dict(
            entries.select(F.explode("files")).groupBy("col").count().collect()
        )
        bounds = arrays.sizes_to_offsets(
            [file_sizes.get(file, 0) for file in range(files.spare_file + 1)]
        )
        return PermutationIndex(
            entries, materialize(duplicates), replace(files, bounds=bounds)
        )


def _deduplicate_vectors(
    embeddings: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct valid vector with its smallest id, and a mapping of other ids to it."""
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    df = df.filter(F.col("vec_id").isNotNull() & vectors.is_valid_vector("embedding"))
    df = keep(df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    by_embedding = df.groupBy("embedding")
    groups = keep(
        by_embedding.agg(F.min("vec_id").alias("first"), F.count("*").alias("n"))
    )
    duplicates = lookup_join(df, groups.filter(F.col("n") > 1), "embedding").select(
        "vec_id", "first"
    )
    distinct_vectors = groups.select(F.col("first").alias("vec_id"), "embedding")
    return distinct_vectors, duplicates.filter(F.col("vec_id") != F.col("first"))


def _choose_pivots(
    distinct_vectors: DataFrame, n_pivots: int, ranked: int
) -> dict[int, Pivots]:
    sample = tasks.bounded_sample(distinct_vectors, "vec_id", n_pivots).toArrow()[
        "embedding"
    ]
    dims = np.diff(arrays.flatten_lists(sample)[1])
    common_dims = np.flatnonzero(np.bincount(dims) >= _MIN_PIVOTS).tolist()
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    by_dim = distinct_vectors.filter(F.size("embedding").isin(common_dims)).groupBy(
        F.size("embedding")
    )
    pivots, first_file = {}, 0
    for dim, scale in sorted(by_dim.agg(F.max(norm)).collect()):
        points = _project_to_sphere(
            vectors.to_matrix(sample.filter(dims == dim)), scale
        )
        # Rank at most half the pivots: the tail of a short permutation adds no information.
        pivots[dim] = Pivots(points, scale, first_file, min(ranked, len(points) // 2))
        first_file += len(points)
    return pivots


def _permutation_schema(df: DataFrame) -> str:
    return f"vec_id long, embedding {dict(df.dtypes)['embedding']}, pivots array<short>"


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return arrays.list_column(
        matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
    )


def _project_to_sphere(matrix: np.ndarray, scale: float) -> np.ndarray:
    scaled = matrix / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
