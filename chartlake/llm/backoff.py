"""Stupid-backoff language model scores (Brants et al., 2007) from partitioned count tables.

A word's score is count(n-gram) / count(context) at the highest observed order, multiplied by a
penalty for each backoff step. The counts stay distributed in a table partitioned by n-gram hash.
The documents' exploded n-grams are co-partitioned and joined with that table, and the scores are
summed per document. When a corpus is scored against itself, the aggregation and the join share a
single shuffle of its n-grams.

N-grams are shuffled as compressed blobs (see :mod:`dealing`). They are deduplicated within each
block of documents, so frequent words do not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import arrays, tasks
from chartlake.llm.dealing import BucketShuffler
from chartlake.llm.words import Words, hash_words
from chartlake.sources.scratch import Materializer, materialize

# Sentinel keys, counted like n-grams: the contexts of unigrams and of a text's first word.
_ANY_WORD, _TEXT_START = arrays.mix64(np.array([1, 2], np.uint64))
_COUNTS_SCHEMA = 6 << 20  # Target bytes of input text per count table partition.
_COUNTS = "partition int, ngrams binary, counts binary"


@dataclass(frozen=True)
class JoinedCounts:
    """``docs`` split into ``blocks``, with n-gram counts in ``replies`` bucketed by ``answering``."""

    docs: DataFrame
    blocks: DataFrame
    answering: BucketShuffler
    replies: DataFrame


@dataclass(frozen=True)
class NgramCounts:
    """A count ``table`` with one row of sorted ``ngrams`` and their ``counts`` per ``partition``."""

    table: DataFrame
    order: int
    partitions: int
    joined: JoinedCounts | None = None


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    n_rounds: int = 2,
    keep_joined: Materializer | None = None,
) -> NgramCounts:
    """Count n-grams across all documents, from unigrams up to ``order``.

    Words are split on ASCII whitespace with A-Z lowercased, and n-grams never span documents. Null
    and empty texts are ignored, duplicate rows are each counted, and empty input yields no counts.
    Partitions are processed in ``n_rounds`` passes to reduce peak shuffle disk usage.

    Pass ``keep_joined`` when scoring ``docs`` itself. The task that counts a partition then also
    joins it to the documents' n-grams, and ``keep_joined`` materializes both results.
    """
    spark = docs.sparkSession
    texts = tasks.select_texts(docs)
    bytes_per_round = tasks.total_bytes(texts) // n_rounds
    n_buckets = tasks.estimate_num_partitions(spark, bytes_per_round, _COUNTS_SCHEMA)
    shuffler = BucketShuffler(
        n_buckets, {"ngrams": np.uint64, "counts": np.int64, "block": np.int32}
    )
    n_partitions = n_rounds * n_buckets

    def emit_partial_counts(round_index: int, text: pa.Array, bucket: int = 0) -> list:
        keys = _filter_to_round(
            _ngram_keys(hash_words(text), order), n_partitions, n_rounds, round_index
        )
        ngrams, counts = np.unique(keys, return_counts=True)
        block_ids = np.full(len(ngrams), bucket, np.int32)
        return shuffler.deal(
            _partition_ids(ngrams, n_partitions) // n_rounds, ngrams, counts, block_ids
        )

    def merge_counts(ngrams: np.ndarray, counts: np.ndarray, _: np.ndarray) -> list:
        sort_indices = np.argsort(ngrams)
        offsets = arrays.run_bounds(ngrams[sort_indices])
        totals = arrays.segment_sums(counts[sort_indices], offsets)
        is_frequent = totals >= min_count
        blobs = (
            [arrays.pack(column[is_frequent])]
            for column in (ngrams[sort_indices[offsets[:-1]]], totals)
        )
        return [_partition_ids(ngrams[:1], n_partitions), *blobs]

    def merge_and_join_counts(
        ngrams: np.ndarray, counts: np.ndarray, block_ids: np.ndarray
    ) -> list:
        count_table = pa.table(
            merge_counts(ngrams, counts, block_ids), ["partition", "ngrams", "counts"]
        )
        replies = reply_shuffler.deal(
            block_ids, *_lookup_counts(ngrams, count_table, n_partitions)
        )
        return [*count_table.columns, [list(zip(*replies))]]

    def count_round(round_index: int) -> DataFrame:
        bucketed = tasks.map_batches(
            texts,
            lambda batch: emit_partial_counts(round_index, batch["text"]),
            shuffler.schema,
            "text",
        )
        return materialize(shuffler.map_buckets(bucketed, merge_counts, _COUNTS))

    def count_and_join_round(round_index: int) -> DataFrame:
        bucketed = _map_blocks(
            blocks, partial(emit_partial_counts, round_index), shuffler.schema
        )
        schema = f"{_COUNTS}, replies array<struct<{reply_shuffler.schema}>>"
        return keep_joined(
            shuffler.map_buckets(bucketed, merge_and_join_counts, schema)
        )

    with tasks.steps(spark):
        if not keep_joined:
            table = reduce(DataFrame.union, map(count_round, range(n_rounds)))
            return NgramCounts(table, order, n_partitions)
        blocks, reply_shuffler = _split_into_blocks(texts, keep_joined)
        counts_with_replies = reduce(
            DataFrame.union, map(count_and_join_round, range(n_rounds))
        )
    joined = JoinedCounts(
        docs, blocks, reply_shuffler, counts_with_replies.select(F.inline("replies"))
    )
    return NgramCounts(counts_with_replies.drop("replies"), order, n_partitions, joined)


def score_documents(
    docs: DataFrame,
    model: NgramCounts,
    penalty: float = 0.4,
    leave_one_out: bool = False,
    n_rounds: int = 2,
) -> DataFrame:
    """Score each document against the n-gram counts in ``model``.

    Returns ``doc_id``, ``n_words``, ``log_score`` (natural log), ``perplexity`` and
    ``top_order_share``, the fraction of words scored without backoff. Unigrams use add-one
    smoothing, so unseen words have a finite score. ``leave_one_out`` subtracts one from every
    count, for scoring documents that were included in the counts.

    A text with no words has a ``log_score`` of 0 and null ratios. Texts are never truncated, each
    row with an id yields one row, empty input yields empty output, and other columns are ignored.
    """
    order, joined = model.order, model.joined

    def score_block(block: pa.Table, replies: pa.Table) -> list:
        words = hash_words(arrays.flatten_lists(block["texts"])[0])
        partition_ids, counts = reply_shuffler.unpack(replies)
        counts = np.maximum(
            counts[np.argsort(partition_ids, kind="stable")] - leave_one_out, 0
        )
        inverse_indices = np.unique(_ngram_keys(words, order), return_inverse=True)[1]
        doc_ids = arrays.flatten_lists(block["doc_ids"])[0]
        return [doc_ids, *_sum_scores(words, counts[inverse_indices], order, penalty)]

    with tasks.steps(docs.sparkSession) as materializer:
        if not joined or joined.docs is not docs:
            joined = _join_counts(docs, model, n_rounds, materializer)
        reply_shuffler = joined.answering
        schema = "doc_id long, n_words long, log_score double, top_order long"
        shuffled_replies = reply_shuffler.gathered(joined.replies)
        blocks = tasks.repartition_by_index(
            joined.blocks, "bucket", reply_shuffler.buckets
        )
        doc_totals = tasks.map_cogroups(
            blocks, shuffled_replies, ["bucket"], score_block, schema
        )
        return materialize(
            doc_totals.select(
                "doc_id",
                "n_words",
                "log_score",
                F.exp(-F.try_divide("log_score", "n_words")).alias("perplexity"),
                F.try_divide("top_order", "n_words").alias("top_order_share"),
            )
        )


def score_corpus(docs: DataFrame, order: int = 3, penalty: float = 0.4) -> DataFrame:
    """Score each document against leave-one-out n-gram counts from the whole corpus.

    Singleton n-grams have a leave-one-out count of zero, so pruning them does not affect scores.
    """
    with tasks.steps(docs.sparkSession) as materializer:
        counts = count_ngrams(docs, order, min_count=2, keep_joined=materializer)
        return score_documents(docs, counts, penalty, leave_one_out=True)


def _join_counts(
    docs: DataFrame, model: NgramCounts, n_rounds: int, keep: Materializer
) -> JoinedCounts:
    """Look up each block's distinct n-grams by shuffling them to their count table partitions."""
    order = model.order
    n_partitions = model.partitions
    blocks, reply_shuffler = _split_into_blocks(tasks.select_texts(docs), keep)
    request_shuffler = BucketShuffler(
        -(-n_partitions // n_rounds), {"ngrams": np.uint64, "block": np.int32}
    )

    def emit_requests(round_index: int, text: pa.Array, bucket: int) -> list:
        keys = _ngram_keys(hash_words(text), order)
        lookup_keys = arrays.distinct(
            _filter_to_round(keys, n_partitions, n_rounds, round_index)
        )
        block_ids = np.full(len(lookup_keys), bucket, np.int32)
        return request_shuffler.deal(
            _partition_ids(lookup_keys, n_partitions) // n_rounds,
            lookup_keys,
            block_ids,
        )

    def emit_replies(request_table: pa.Table, count_table: pa.Table) -> list:
        lookup_keys, block_ids = request_shuffler.unpack(request_table)
        return reply_shuffler.deal(
            block_ids, *_lookup_counts(lookup_keys, count_table, n_partitions)
        )

    table = model.table.withColumn(
        "bucket", F.floor(F.col("partition") / n_rounds).cast("int")
    )
    replies = []
    for round_index in range(n_rounds):
        requests = request_shuffler.gathered(
            _map_blocks(
                blocks, partial(emit_requests, round_index), request_shuffler.schema
            )
        )
        round_counts = table.filter(F.col("partition") % n_rounds == round_index)
        join_inputs = requests, tasks.repartition_by_index(
            round_counts, "bucket", request_shuffler.buckets
        )
        replies.append(
            keep(
                tasks.map_cogroups(
                    *join_inputs, ["bucket"], emit_replies, reply_shuffler.schema
                )
            )
        )
    return JoinedCounts(docs, blocks, reply_shuffler, reduce(DataFrame.union, replies))


def _lookup_counts(
    keys: np.ndarray, count_table: pa.Table, n_partitions: int
) -> list[np.ndarray]:
    """Return each key's partition id and count, given the count table row for their partition."""
    ngrams = np.append(
        arrays.unpack_all(count_table["ngrams"], np.uint64), np.uint64(2**64 - 1)
    )
    counts = np.append(arrays.unpack_all(count_table["counts"], np.int64), 0)
    indices = np.searchsorted(ngrams, keys)
    partition_ids = np.repeat(
        _partition_ids(keys[:1], n_partitions).astype(np.int32), len(keys)
    )
    return [partition_ids, counts[indices] * (ngrams[indices] == keys)]


def _split_into_blocks(
    texts: DataFrame, keep: Materializer
) -> tuple[DataFrame, BucketShuffler]:
    """Return a (``bucket``, ``doc_ids``, ``texts``) block per batch and a shuffler for its counts."""

    def to_block(batch: pa.RecordBatch) -> list:
        offsets = np.array([0, len(batch)])
        return [arrays.list_column(batch[name], offsets) for name in ("doc_id", "text")]

    blocks = tasks.map_batches(
        texts, to_block, "doc_ids array<long>, texts array<binary>", "text"
    )
    block_index = F.monotonically_increasing_id() % (1 << 32)
    blocks = keep(
        blocks.withColumns({"task": F.spark_partition_id(), "nth": block_index})
    )
    n_tasks, max_blocks = (
        n or 1 for n in blocks.agg(F.max("task") + 1, F.max("nth") + 1).first()
    )
    bucket = (F.col("nth") * n_tasks + F.col("task")).cast("int")
    reply_shuffler = BucketShuffler(
        n_tasks * max_blocks, {"partition": np.int32, "counts": np.int64}
    )
    return blocks.select(bucket.alias("bucket"), "doc_ids", "texts"), reply_shuffler


def _map_blocks(
    blocks: DataFrame, func: Callable[[pa.Array, int], list], schema: str
) -> DataFrame:
    """Apply ``func`` to the texts and the ``bucket`` of each block."""

    def process_block(block: pa.RecordBatch) -> list:
        return func(block["texts"].flatten(), block["bucket"][0].as_py())

    return tasks.map_batches(blocks, process_block, schema, limit=1)


def _ngram_keys(words: Words, order: int) -> np.ndarray:
    """Return the n-gram hashes ending at each word, grouped by order, then the sentinel keys."""
    n_texts = np.count_nonzero(np.diff(words.bounds))
    sentinels = [np.full(len(words.hashes), _ANY_WORD), np.full(n_texts, _TEXT_START)]
    return np.concatenate([*words.ngrams(order), *sentinels])


def _partition_ids(ngrams: np.ndarray, n_partitions: int) -> np.ndarray:
    """Range-partition n-grams by hash, so sorting by hash also sorts by partition."""
    return (ngrams >> 32) * np.uint64(n_partitions) >> 32


def _filter_to_round(
    ngrams: np.ndarray, n_partitions: int, n_rounds: int, round_index: int
) -> np.ndarray:
    return ngrams[
        (np.arange(n_partitions) % n_rounds == round_index)[
            _partition_ids(ngrams, n_partitions)
        ]
    ]


def _sum_scores(
    words: Words, counts: np.ndarray, order: int, penalty: float
) -> list[np.ndarray]:
    """Return each text's word count, total log score and number of highest-order matches."""
    n_words = len(words.hashes)
    lengths = np.diff(words.bounds)
    counts_by_order = counts[: order * n_words].reshape(order, n_words)
    total_words = counts[order * n_words : (order + 1) * n_words]
    total_texts = counts[(order + 1) * n_words :]
    scores = (counts_by_order[0] + 1) / (total_words + 1)
    for lower_order, higher_order in zip(counts_by_order, counts_by_order[1:]):
        context_counts = np.roll(lower_order, 1)
        context_counts[words.bounds[:-1][lengths > 0]] = total_texts
        scores = np.where(
            higher_order > 0,
            higher_order / np.maximum(context_counts, 1),
            penalty * scores,
        )
    return [
        lengths,
        *(
            arrays.segment_sums(x, words.bounds)
            for x in (np.log(scores), counts_by_order[-1] > 0)
        ),
    ]
