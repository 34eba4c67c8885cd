"""Exact substring deduplication across documents, using partitioned suffix arrays.

A window of ``min_bytes`` is a repeat if a document with a smaller id contains the same bytes.
Candidate suffixes are grouped by their *anchor* (a minimizer), the smallest hash of a shorter
substring within the window. Equal windows have equal anchors, and adjacent windows usually share
an anchor, so they are shuffled together as one segment.

1. Anchors are shuffled without their text to find those that occur in more than one document.
2. The distinct segments of each shared anchor form an *anchor bucket*. Equal windows are adjacent
   in the bucket's suffix array, and all except those with the smallest ``doc_id`` are repeats.

Exact duplicates of whole documents, and of segments in oversized anchor buckets, are removed first
so that they do not inflate the suffix arrays. A bucket that is still oversized is split: its
segments are resegmented using longer anchors, each of which gets its own suffix array.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.values import quoted
from chartlake.llm import arrays, tasks
from chartlake.llm.dealing import BucketShuffler
from chartlake.llm.suffix_array import build_suffix_arrays
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer, materialize

# Maximum windows per segment, and bytes of input text per shuffle bucket.
_SEGMENT_WINDOWS = 255
_BUCKET_TEXT_BYTES = 12 << 20
# Batch size in bytes for each step. Steps with larger intermediate arrays use smaller batches.
_SCAN_BYTES = 2 << 20
_SORT_BYTES = 1 << 20
_SEGMENT_BATCH_BYTES = 1 << 19
# Each increase in anchor length divides the candidate anchors per window by this factor.
_ANCHOR_REFINEMENT_FACTOR = 4

_ANCHOR_FIELDS = {
    "anchor": np.int64,
    "doc_id": np.int64,
    "start": np.int32,
    "windows": np.uint8,
    "known": np.bool_,
}
_RANGES_SCHEMA = "doc_id long, start int, size int"
_SPAN_TYPE = "struct<start: long, end: long>"


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 50, max_bucket_bytes: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``digest`` and the repeated byte ``spans`` of each text with repeats.

    Windows never cross document boundaries and are compared against the original input. Null texts,
    short texts and texts that only repeat themselves have no spans; the first of several identical
    texts is left intact. Texts are never truncated, empty input yields empty output, and other
    columns are ignored. Duplicate rows count as one document and do not match each other. Different
    texts sharing a ``doc_id`` are separate documents, ordered by their SHA-256 ``digest``.
    ``max_bucket_bytes`` limits the input size of each suffix array and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    texts = tasks.select_texts(docs).filter(F.length("text") >= min_bytes)
    with tasks.steps(docs.sparkSession) as keep:
        doc_index, texts = _assign_doc_numbers(texts, keep)
        doc_ranges = doc_index.select("number", F.lit(0), "size", "digest")
        doc_ranges = doc_ranges.toDF("doc_id", "start", "size", "bytes")
        duplicates = keep(
            _flag_later_duplicates(doc_ranges)
            .filter("later")
            .select("doc_id", "start", "size")
        )
        total_bytes = doc_ranges.agg(F.sum("size")).first()[0] or 0
        num_buckets = tasks.estimate_num_partitions(
            docs.sparkSession, total_bytes, _BUCKET_TEXT_BYTES
        )
        originals = texts.join(duplicates, "doc_id", "left_anti")
        shared_anchors = keep(_find_shared_anchors(originals, min_bytes, num_buckets))
        segments = keep(_extract_segments(texts, _with_bucket_bytes(shared_anchors)))
        repeated_ranges = _find_repeated_ranges(
            segments, min_bytes, max_bucket_bytes, keep
        )
        merged = _merged(duplicates.union(repeated_ranges)).withColumnRenamed(
            "doc_id", "number"
        )
        return materialize(
            merged.join(doc_index, "number").select("doc_id", "digest", "spans")
        )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    Each row with a non-null id yields one row, and null text is treated as empty. Spans are
    byte-exact, so ``kept`` may contain partial UTF-8 characters.
    """
    texts = tasks.select_texts(docs).withColumn("digest", _digest(F.col("text")))
    with_spans = texts.join(
        find_repeated_spans(docs, min_bytes), ["doc_id", "digest"], "left"
    )
    with_spans = with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(f"array<{_SPAN_TYPE}>"))
    )

    def remove_batch_spans(batch: pa.RecordBatch) -> list:
        sizes = np.diff(arrays.flatten_binary(batch["text"])[1])
        return [
            batch["doc_id"],
            sizes,
            batch["spans"],
            _remove_spans(batch["text"], batch["spans"]),
        ]

    schema = f"doc_id long, n_bytes long, spans array<{_SPAN_TYPE}>, kept binary"
    return tasks.map_batches(with_spans, remove_batch_spans, schema, "text")


def strip_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove repeated spans from ``text`` and drop documents that consist entirely of repeats.

    A character is removed if any of its bytes is in a span, so the text remains valid UTF-8. Rows
    without repeats are unchanged.
    """
    spans = find_repeated_spans(docs, min_bytes)

    @F.arrow_udf("binary")
    def strip_spans(texts: pa.Array, text_spans: pa.Array) -> pa.Array:
        return pa.array(
            _remove_spans(texts, text_spans, whole_characters=True), pa.binary()
        )

    join_condition = [
        docs["doc_id"] == spans["doc_id"],
        _digest(docs["text"]) == spans["digest"],
    ]
    joined = docs.join(spans, join_condition, "left")
    # Only send texts with repeats to the Python UDF.
    has_repeats = spans["spans"].isNotNull()
    stripped = strip_spans(
        F.when(has_repeats, docs["text"].cast("binary")), spans["spans"]
    ).cast("string")
    text = F.when(has_repeats, stripped).otherwise(docs["text"]).alias("text")
    removed_bytes = F.aggregate(
        spans["spans"], F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    columns = [text if name == "text" else docs[quoted(name)] for name in docs.columns]
    return joined.filter(
        ~has_repeats | (removed_bytes < F.octet_length(docs["text"]))
    ).select(columns)


def segment_by_anchor(
    data: np.ndarray, bounds: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment the texts in ``data`` and return each segment's anchor, start and window count."""
    hashes = _hash_windows(data, anchor_bytes)
    width = 1
    num_candidates = min_bytes - anchor_bytes + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step

    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = hashes[1:] != hashes[:-1]
    start_limits = bounds[1:] - min_bytes + 1
    is_boundary[bounds[:-1]] = is_boundary[start_limits] = True
    offsets = np.flatnonzero(is_boundary)
    starts, windows = offsets[:-1], np.diff(offsets)
    in_bounds = starts < start_limits[np.searchsorted(bounds, starts, "right") - 1]
    starts = starts[in_bounds]
    windows = windows[in_bounds]
    # Split long segments, since periodic text can keep the same anchor indefinitely.
    num_chunks = -(-windows // _SEGMENT_WINDOWS)
    chunk_offsets = _SEGMENT_WINDOWS * arrays.concat_ranges(0, num_chunks)
    starts = np.repeat(starts, num_chunks) + chunk_offsets
    windows = np.repeat(windows, num_chunks) - chunk_offsets
    return (
        arrays.mix64(hashes[starts]).view(np.int64),
        starts,
        np.minimum(windows, _SEGMENT_WINDOWS),
    )


def _anchor_sizes(min_bytes: int) -> list[int]:
    """Return the anchor length in bytes for each split level, ending with the full window size."""
    sizes = [min(max(min_bytes // 2 + 3, 8), 32)]
    while sizes[-1] < min_bytes:
        sizes.append(
            min_bytes
            + 1
            - max((min_bytes + 1 - sizes[-1]) // _ANCHOR_REFINEMENT_FACTOR, 1)
        )
    return sizes


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _assign_doc_numbers(
    texts: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return an index (``doc_id``, ``digest``, ``size``, ``number``) and the texts keyed by number.

    Numbers follow id order. The ids are used as is unless an id maps to several distinct texts.
    """
    with_digest = texts.withColumn("digest", _digest(F.col("text")))
    doc_index = keep(
        with_digest.select(
            "doc_id", "digest", F.length("text").alias("size")
        ).distinct()
    )
    if doc_index.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return doc_index.withColumn("number", F.col("doc_id")), texts
    ordered = doc_index.orderBy("doc_id", "digest")
    doc_index = keep(ordered.withColumn("number", F.monotonically_increasing_id()))
    renumbered = lookup_join(with_digest, doc_index, ["doc_id", "digest"])
    return doc_index, keep(renumbered.select(F.col("number").alias("doc_id"), "text"))


def _hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes."""
    words = arrays.sliding_uint64(data)
    num_windows = len(data) - length + 1
    hashes = np.zeros(num_windows, np.uint64)
    for offset in sorted({*range(0, length - 7, 8), length - 8}):
        hashes += words[offset : offset + num_windows]
        hashes *= arrays.GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes * arrays.GOLDEN_GAMMA


def _find_shared_anchors(
    texts: DataFrame, min_bytes: int, num_buckets: int
) -> DataFrame:
    """Return ``anchor``, ``doc_id``, ``start`` and ``size`` of segments with a shared anchor.

    An anchor is shared if it occurs in multiple documents. When this is already known within a
    batch, only one of its segments goes to the anchor's shuffle bucket. The rest are spread across
    buckets so that a hot anchor does not skew a single task.
    """
    shuffler = BucketShuffler(num_buckets, _ANCHOR_FIELDS)
    anchor_bytes = _anchor_sizes(min_bytes)[0]

    def partition_anchors(batch: pa.RecordBatch) -> list:
        data, bounds = arrays.flatten_binary(batch["text"])
        anchors, starts, windows = segment_by_anchor(
            data, bounds, min_bytes, anchor_bytes
        )
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        doc_ids = batch["doc_id"].to_numpy()[text_idx]
        known_shared, is_first = _flag_shared_anchors(anchors, doc_ids)
        bucket_ids = (
            np.where(known_shared & ~is_first, starts + doc_ids, anchors) % num_buckets
        )
        return shuffler.deal(
            bucket_ids,
            anchors,
            doc_ids,
            starts - bounds[text_idx],
            windows,
            known_shared,
        )

    def filter_shared(*fields: np.ndarray) -> list:
        anchors, doc_ids, starts, windows, known_shared = fields
        is_shared = known_shared | _flag_shared_anchors(anchors, doc_ids)[0]
        sizes = windows[is_shared].astype(np.int32) + min_bytes - 1
        return [anchors[is_shared], doc_ids[is_shared], starts[is_shared], sizes]

    # Sort the input so that a retried task produces the same batches.
    ordered = texts.sortWithinPartitions("doc_id")
    bucketed = tasks.map_batches(
        ordered, partition_anchors, shuffler.schema, "text", _SCAN_BYTES
    )
    return shuffler.map_buckets(
        bucketed, filter_shared, f"anchor long, {_RANGES_SCHEMA}"
    )


def _flag_shared_anchors(
    anchors: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for anchors in multiple documents and for each anchor's first occurrence."""
    order = np.argsort(anchors)
    offsets = arrays.run_bounds(anchors[order])
    ids = doc_ids[order]
    has_multiple_docs = np.minimum.reduceat(ids, offsets[:-1]) != np.maximum.reduceat(
        ids, offsets[:-1]
    )
    is_shared, is_first = np.zeros((2, len(anchors)), bool)
    is_shared[order] = np.repeat(has_multiple_docs, np.diff(offsets))
    is_first[np.minimum.reduceat(order, offsets[:-1])] = True
    return is_shared, is_first


def _with_bucket_bytes(segments: DataFrame) -> DataFrame:
    bucket_sizes = segments.groupBy("anchor").agg(F.sum("size").alias("lane_bytes"))
    return lookup_join(segments, bucket_sizes, "anchor")


def _flag_later_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``later`` flag for rows whose ``bytes`` also occur under a smaller ``doc_id``."""
    first_docs = df.groupBy("bytes").agg(F.min("doc_id").alias("first"))
    joined = lookup_join(df, first_docs, "bytes")
    return joined.withColumn("later", F.col("doc_id") > F.col("first")).drop("first")


def _extract_segments(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    fields = ["anchor", "start", "size", "lane_bytes"]
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("places")
    )

    def extract_batch(batch: pa.RecordBatch) -> list:
        data, bounds = arrays.flatten_binary(batch["text"])
        flat_ranges, offsets = arrays.flatten_lists(batch["places"])
        text_idx = arrays.segment_ids(offsets)
        sizes = flat_ranges.field("size").to_numpy()
        segment_data = data[
            arrays.concat_ranges(
                bounds[text_idx] + flat_ranges.field("start").to_numpy(), sizes
            )
        ]
        segments = arrays.binary_column(segment_data, arrays.sizes_to_offsets(sizes))
        return [
            batch["doc_id"].take(text_idx),
            *(flat_ranges.field(name) for name in fields),
            segments,
        ]

    schema = (
        "doc_id long, anchor long, start int, size int, lane_bytes long, bytes binary"
    )
    return tasks.map_batches(
        texts.join(ranges_by_doc, "doc_id"),
        extract_batch,
        schema,
        "text",
        _SEGMENT_BATCH_BYTES,
    )


def _find_repeated_ranges(
    segments: DataFrame, min_bytes: int, max_bucket_bytes: int, keep: Materializer
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``size`` of ranges that cover all repeated windows."""
    is_oversized = F.col("lane_bytes") > max_bucket_bytes
    segment_dfs = []
    duplicate_dfs = []
    for anchor_bytes in [*_anchor_sizes(min_bytes)[1:], None]:
        flagged = keep(
            _flag_later_duplicates(segments.filter(is_oversized).drop("lane_bytes"))
        )
        distinct = keep(
            _with_bucket_bytes(flagged.filter(~F.col("later")).drop("later"))
        )
        duplicate_dfs.append(flagged.filter("later").select("doc_id", "start", "size"))
        segment_dfs.append(segments.filter(~is_oversized))
        if anchor_bytes is None or distinct.filter(is_oversized).isEmpty():
            break
        segment_dfs.append(distinct.filter(~is_oversized))
        segments = keep(
            _with_bucket_bytes(
                keep(_resegment(distinct.filter(is_oversized), min_bytes, anchor_bytes))
            )
        )
    repeated_runs = keep(
        _sorted_repeats(reduce(DataFrame.unionByName, segment_dfs, distinct), min_bytes)
    )
    return reduce(DataFrame.union, duplicate_dfs, repeated_runs)


def _resegment(segments: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Regroup the same windows into segments using anchors of length ``anchor_bytes``."""

    def resegment_batch(batch: pa.RecordBatch) -> list:
        data, bounds = arrays.flatten_binary(batch["bytes"])
        anchors, starts, windows = segment_by_anchor(
            data, bounds, min_bytes, anchor_bytes
        )
        source_idx = np.searchsorted(bounds, starts, "right") - 1
        sizes = windows + min_bytes - 1
        subsegments = arrays.binary_column(
            data[arrays.concat_ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
        )
        starts += batch["start"].to_numpy()[source_idx] - bounds[source_idx]
        return [batch["doc_id"].take(source_idx), anchors, starts, sizes, subsegments]

    schema = "doc_id long, anchor long, start int, size int, bytes binary"
    return tasks.map_batches(
        segments,
        resegment_batch,
        schema,
        "bytes",
        _SEGMENT_BATCH_BYTES // _ANCHOR_REFINEMENT_FACTOR,
    )


def _windows_at(data: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    return sliding_window_view(data, length)[positions].view(f"S{length}").ravel()


def _sorted_repeats(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Find runs of repeated windows using one suffix array per anchor."""
    buckets = segments.groupBy("anchor", "lane_bytes").agg(
        F.collect_list(F.struct("doc_id", "start", "bytes")).alias("segments")
    )

    # Batch buckets of similar size so they finish together and each vectorized step is fully used.
    ordered = buckets.filter(F.size("segments") > 1).sortWithinPartitions("lane_bytes")
    find_repeats = partial(_find_repeats_in_buckets, min_bytes=min_bytes)
    return tasks.map_batches(
        ordered, find_repeats, _RANGES_SCHEMA, "lane_bytes", _SORT_BYTES
    )


def _find_repeats_in_buckets(lanes: pa.RecordBatch, min_bytes: int) -> list[np.ndarray]:
    segments, offsets = arrays.flatten_lists(lanes["segments"])
    doc_ids, starts = (segments.field(name).to_numpy() for name in ("doc_id", "start"))
    sizes = pc.binary_length(segments.field("bytes")).to_numpy()

    # Deduplicate segments before suffix sorting, keeping the one with the smallest doc_id.
    encoded = segments.field("bytes").dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.lexsort((doc_ids, codes))
    first_idx = order[arrays.run_bounds(codes[order])[:-1]]
    is_duplicate = doc_ids > doc_ids[first_idx[codes]]

    bucket_ids = arrays.segment_ids(offsets)[first_idx]
    candidates = np.flatnonzero(np.bincount(bucket_ids)[bucket_ids] > 1)
    run_segments, run_starts, run_sizes = _find_repeated_runs(
        encoded.dictionary.take(candidates),
        bucket_ids[candidates],
        doc_ids[first_idx[candidates]],
        min_bytes,
    )

    # If a segment occurs more than once in its first document, emit its runs for each occurrence.
    occurrences = np.flatnonzero(~is_duplicate)
    run_counts = np.bincount(candidates[run_segments], minlength=len(first_idx))
    run_idx = arrays.concat_ranges(
        arrays.sizes_to_offsets(run_counts)[codes[occurrences]],
        run_counts[codes[occurrences]],
    )
    occurrences = np.repeat(occurrences, run_counts[codes[occurrences]])
    return [
        np.concatenate([doc_ids[is_duplicate], doc_ids[occurrences]]),
        np.concatenate(
            [starts[is_duplicate], starts[occurrences] + run_starts[run_idx]]
        ),
        np.concatenate([sizes[is_duplicate], run_sizes[run_idx]]),
    ]


def _find_repeated_runs(
    segments: pa.Array, bucket_ids: np.ndarray, doc_ids: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and size of each run of repeated windows.

    A window is repeated if it also occurs under a smaller ``doc_id`` in the same anchor bucket.
    """
    if not len(segments):
        return tuple(np.empty((3, 0), np.int64))
    data, bounds = arrays.flatten_binary(segments)
    segment_idx = arrays.segment_ids(bounds)
    suffixes = build_suffix_arrays(data, bounds[arrays.run_bounds(bucket_ids)])
    suffixes = suffixes[suffixes + min_bytes <= bounds[segment_idx[suffixes] + 1]]
    prefixes = _windows_at(data, suffixes, min_bytes)
    group_bounds = arrays.run_bounds(prefixes)
    suffix_doc_ids = doc_ids[segment_idx[suffixes]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )
    repeated = np.sort(suffixes[suffix_doc_ids > min_doc_ids])
    run_offsets = arrays.run_bounds(repeated - np.arange(len(repeated)))
    starts = repeated[run_offsets[:-1]]
    return (
        segment_idx[starts],
        starts - bounds[segment_idx[starts]],
        np.diff(run_offsets) + min_bytes - 1,
    )


def _merged(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into sorted spans."""
    range_list = F.collect_list(F.struct("start", "size"))
    ranges_by_doc = ranges_df.groupBy("doc_id").agg(range_list.alias("ranges"))

    def merge_ranges(batch: pa.RecordBatch) -> list:
        ranges, offsets = arrays.flatten_lists(batch["ranges"])
        starts = arrays.segment_ids(offsets) << 32 | ranges.field("start").to_numpy()
        starts, ends = np.sort(starts), np.sort(
            starts + ranges.field("size").to_numpy()
        )
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts = starts[np.append(0, gaps + 1)]
        ends = ends[np.append(gaps, -1)]
        span_bounds = [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
        spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        return [
            batch["doc_id"],
            arrays.list_column(spans, arrays.run_bounds(starts >> 32)),
        ]

    return tasks.map_batches(
        ranges_by_doc, merge_ranges, f"doc_id long, spans array<{_SPAN_TYPE}>"
    )


def _remove_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool = False
) -> list[bytes]:
    results = []
    for text, text_spans in zip(texts.fill_null(b"").to_pylist(), spans.to_pylist()):
        offsets = [0]
        for start, end in ((span["start"], span["end"]) for span in text_spans or []):
            while whole_characters and start and text[start] & 0xC0 == 0x80:
                start -= 1
            while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
                end += 1
            offsets += [start, end]
        results.append(
            b"".join(text[a:b] for a, b in list(pairwise([*offsets, len(text)]))[::2])
        )
    return results
