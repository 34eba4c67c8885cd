"""Detect and collapse periodic runs (tandem repeats) in text using block convolution.

Looping generators, scraped carousels and keyword stuffing all repeat a sequence of words. In a run
of period q, every word equals the word q positions later, so the run contains a full aligned block
of about q words that recurs at distance q. Each text is therefore split into blocks of
8, 16, 32, ... words, and each block is convolved with the window that follows it. Each match is
then extended word by word to the boundaries of its run.

A text of n words takes O(n log^2 n) time regardless of its content, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm import arrays, tasks
from chartlake.llm.convolution import find_occurrences
from chartlake.llm.words import (
    concat_as_lines,
    join_terminated_words,
    extract_terminated_words,
)

_RUN_SCHEMA = "struct<start: long, length: long, period: long>"


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("a run must hold its period at least twice")

    def scales(self, n_words: int) -> Iterator[tuple[int, int]]:
        """Yield ``(size, min_distance)`` pairs that together cover every possible period.

        Blocks of ``size`` words are tested at ``size`` consecutive distances from ``min_distance``.
        A block is at most half as long as the recurring part of a run, so an aligned block always
        fits inside that part.
        """
        min_distance = 1
        while min_distance * self.min_repeats <= n_words:
            min_recurring_words = self.min_words - self.min_words // self.min_repeats
            recurring_words = max(
                min_recurring_words, (self.min_repeats - 1) * min_distance
            )
            size = 1 << (recurring_words + 1).bit_length() - 2
            yield size, min_distance
            min_distance += size


class Runs(NamedTuple):
    """Runs sorted by start and then period. Positions are word offsets within the whole batch."""

    starts: np.ndarray
    periods: np.ndarray
    ends: np.ndarray

    def around(self, places: np.ndarray, size: int) -> Runs:
        """Return a run covering ``size`` words from each position, with period 0 if none does."""
        max_ends = np.maximum.accumulate(self.ends << 32 | np.arange(len(self.ends)))
        run = (
            max_ends[np.maximum(np.searchsorted(self.starts, places, "right") - 1, 0)]
            & 0xFFFFFFFF
        )
        covered = (self.starts[run] <= places) & (places + size <= self.ends[run])
        return Runs(
            self.starts[run], np.where(covered, self.periods[run], 0), self.ends[run]
        )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the ``runs`` and the ``collapsed`` text of each document.

    Text is split on ASCII whitespace and words are compared bytewise. A run has a ``start`` word
    offset, a ``length`` and its smallest ``period``, and is maximal: no adjacent word extends it.
    Runs may overlap and are sorted by start and then period. ``collapsed`` drops every word that a
    run covers after its first period, and joins the rest with single spaces.

    A null or blank text has no words and no runs. Texts of any length are searched in full, for
    every period. Each input row with a non-null id yields one output row, including duplicates.
    Empty input yields empty output, and other columns are ignored.
    """

    def collapse_batch(batch: pa.RecordBatch) -> list:
        words, _, bounds, (starts, periods, ends) = _tokenize_and_find_runs(
            *concat_as_lines(batch["text"]), rule
        )
        keep_mask = _uncovered_mask(starts + periods, ends, len(words))
        collapsed = join_terminated_words(
            words.filter(keep_mask), arrays.sizes_to_offsets(keep_mask)[bounds]
        )

        run_offsets = np.searchsorted(starts, bounds)
        fields = [
            starts - bounds[arrays.segment_ids(run_offsets)],
            ends - starts,
            periods,
        ]
        runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        return [
            batch["doc_id"],
            np.diff(bounds),
            arrays.list_column(runs, run_offsets),
            collapsed,
        ]

    schema = f"doc_id long, n_words long, runs array<{_RUN_SCHEMA}>, collapsed binary"
    result = tasks.map_batches(tasks.select_texts(docs), collapse_batch, schema, "text")
    return result.withColumn("collapsed", F.col("collapsed").cast("string"))


def strip_repeated_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Remove the words that :func:`collapse_runs` drops, preserving the original formatting.

    Each word is removed with its leading whitespace. All other bytes are kept, so text without runs
    is unchanged and null text stays null. All rows and other columns are kept, with no shuffle.
    """

    def strip_batch(batch: pa.RecordBatch) -> pa.Array:
        data, text_bounds = concat_as_lines(batch[0].fill_null(b""))
        _, word_ends, _, (starts, periods, ends) = _tokenize_and_find_runs(
            data, text_bounds, rule
        )
        keep_mask = _uncovered_mask(
            word_ends[starts + periods - 1], word_ends[ends - 1], len(data)
        )
        keep_mask[text_bounds[1:] - 1] = False
        return arrays.binary_column(
            data[keep_mask], arrays.sizes_to_offsets(keep_mask)[text_bounds]
        )

    stripped = tasks.map_column(
        docs.sparkSession, strip_batch, "binary", F.col("text").cast("binary")
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), stripped.cast("string"))
    )


def most_repeated_run(runs: Column | str = "runs") -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def find_runs(codes: np.ndarray, bounds: np.ndarray, rule: RunRule) -> Runs:
    """Find all runs in the dictionary-encoded words ``codes``, split into texts at ``bounds``."""
    text_lengths = np.diff(bounds)
    gaps = _next_occurrence_distances(codes)
    runs = Runs(*np.empty((3, 0), np.int64))
    for size, min_distance in rule.scales(text_lengths.max(initial=0)):
        long_enough = text_lengths >= max(
            rule.min_words, rule.min_repeats * min_distance
        )
        block_counts = np.where(long_enough, (text_lengths - min_distance) // size, 0)
        text_idx = np.repeat(np.arange(len(text_lengths)), block_counts)
        blocks = bounds[text_idx] + size * arrays.concat_ranges(0, block_counts)
        # Prune blocks that cannot match because one of their words does not recur in the window.
        max_gaps = np.maximum.reduceat(gaps, np.add.outer(blocks, [0, size]).ravel())[
            ::2
        ]
        blocks = blocks[max_gaps < min_distance + size]
        text_idx = text_idx[max_gaps < min_distance + size]

        offsets = np.arange(2 * size)[:, None]
        windows = codes.take(blocks + min_distance + offsets, mode="clip")
        matches = find_occurrences(codes[blocks + offsets[:size]], windows)
        shift, block_idx = np.nonzero(
            matches & (blocks + min_distance + offsets[size:] <= bounds[text_idx + 1])
        )

        # Merge adjacent blocks that match at the same distance and extend them together.
        chain_bounds = arrays.run_bounds(
            (shift << 32) + blocks[block_idx] - size * np.arange(len(block_idx))
        )
        first = block_idx[chain_bounds[:-1]]
        last = block_idx[chain_bounds[1:] - 1]
        distance = min_distance + shift[chain_bounds[:-1]]
        starts = _known_match_bounds(runs, blocks[first], distance, size)[0]
        ends = _known_match_bounds(runs, blocks[last], distance, size)[1]
        starts -= _matching(
            codes, starts - 1, distance, -1, starts - bounds[text_idx[first]]
        )
        ends += _matching(
            codes, ends, distance, 1, bounds[text_idx[last] + 1] - distance - ends
        )

        ends += distance
        is_run = ends - starts >= np.maximum(
            rule.min_words, rule.min_repeats * distance
        )
        runs = _deduplicate_runs(
            np.hstack([runs, [starts[is_run], distance[is_run], ends[is_run]]])
        )
    return runs


def _tokenize_and_find_runs(
    data: np.ndarray, text_bounds: np.ndarray, rule: RunRule
) -> tuple[pa.Array, np.ndarray, np.ndarray, Runs]:
    """Return the words, their end byte offsets, the word offsets of each line, and the runs."""
    words, word_ends = extract_terminated_words(data)
    bounds = np.searchsorted(word_ends, text_bounds)
    codes = words.dictionary_encode().indices.to_numpy()
    return words, word_ends, bounds, find_runs(codes, bounds, rule)


def _uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside all ranges. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) == 0


def _next_occurrence_distances(codes: np.ndarray) -> np.ndarray:
    """Return each word's distance to its next occurrence, or ``len(codes)`` if there is none."""
    sorted_keys = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    gaps = np.full(len(codes), len(codes))
    gaps[sorted_keys[:-1] & 0xFFFFFFFF] = np.minimum(np.diff(sorted_keys), len(codes))
    return gaps


def _known_match_bounds(
    runs: Runs, blocks: np.ndarray, distance: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the span around each block that is already known to match at its ``distance``.

    A block inside a short-period run matches at many distances. The match extends as far as both
    that run and the run around the occurrence do, so those words need not be compared.
    """
    if not len(runs.starts):
        return blocks.copy(), blocks + size
    source = runs.around(blocks, size)
    target = runs.around(blocks + distance, size)
    same_period = (
        (source.periods == target.periods)
        & (source.periods > 0)
        & (source.periods <= size)
    )
    return (
        np.where(
            same_period, np.maximum(source.starts, target.starts - distance), blocks
        ),
        np.where(
            same_period, np.minimum(source.ends, target.ends - distance), blocks + size
        ),
    )


def _matching(
    codes: np.ndarray,
    places: np.ndarray,
    distance: np.ndarray,
    direction: int,
    room: np.ndarray,
) -> np.ndarray:
    """Count the consecutive words from each position that recur at ``distance``, up to ``room``."""
    match_lengths = np.zeros(len(places), np.int64)
    active = np.arange(len(places))
    stride = 2
    while len(active):
        offsets = match_lengths[active] + np.arange(stride)[:, None]
        idx = places[active] + direction * offsets
        is_match = codes.take(idx, mode="clip") == codes.take(
            idx + distance[active], mode="clip"
        )
        extension = np.logical_and.accumulate(is_match & (offsets < room[active])).sum(
            axis=0
        )
        match_lengths[active] += extension
        active = active[extension == stride]
        stride = 2 * stride
    return match_lengths


def _deduplicate_runs(candidates: np.ndarray) -> Runs:
    """Keep the smallest period per (start, end), as a run is also found at multiples of it."""
    starts, periods, ends = candidates[:, np.lexsort((candidates[1], candidates[0]))]
    first_idx = np.sort(np.unique(starts << 32 | ends, return_index=True)[1])
    return Runs(starts[first_idx], periods[first_idx], ends[first_idx])
