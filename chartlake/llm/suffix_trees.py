"""Count phrases using suffix subtrees that each fit a memory budget.

This implements the vertical partitioning of ERA (Mansour et al., "ERA: Efficient Serial and
Parallel Suffix Tree Construction for Very Long Strings", 2011), with words as symbols and suffixes
truncated to the maximum phrase length. The suffixes of each language start in one logical
partition (the ``part`` column), which is split as follows:

1. Measure the size of each prefix. Heavy prefixes, which would skew a group, grow by one word.
2. Hash the prefixes, which are as numerous as the words, into a bounded number of slots.
3. Measure the slots and bin-pack them into groups within the budget. Each group independently
   builds the subtrees under its prefixes, and a node's count is the sum of its leaf counts.

A slot that exceeds the budget becomes its own partition and is split recursively. As a result, a
batch is never split more than ``FAN_OUT`` ways, the plan is a table rather than an in-memory list,
and 1000x more text adds only one level. Hashes are used only for routing; the trees compare the
actual words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import arrays, tasks
from chartlake.llm.words import (
    concat_as_lines,
    hash_words,
    join_terminated_words,
    extract_terminated_words,
    split_terminated_words,
)
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer, materialize, scratch

FAN_OUT = 1024
BUDGET_BYTES = 8 << 20
UNKNOWN_LANGUAGE = "und"

# Phrases never span these characters.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(_PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS)))
)

_PARTITION_KEYS = ["part", "lang"]
_SLOT_KEYS = ["slot", "lang"]


class Suffixes(NamedTuple):
    """A batch of truncated suffixes.

    Column i of ``paths`` encodes one suffix as 1-based indices into ``words``, padded with zeros.
    It represents ``counts[i]`` occurrences and is routed by its first ``prefix_words[i]`` words.
    """

    words: pa.Array
    paths: np.ndarray
    counts: np.ndarray
    prefix_words: np.ndarray

    @classmethod
    def of_texts(cls, batch: pa.RecordBatch, depth: int) -> Suffixes:
        data = np.frombuffer(
            concat_as_lines(batch["text"])[0].tobytes().translate(_NORMALIZATION_TABLE),
            np.uint8,
        )
        words, ends = extract_terminated_words(data)
        segment_bounds = arrays.run_bounds(
            np.searchsorted(np.flatnonzero(data == 0x0A), ends)
        )
        starts = np.arange(len(words))
        ones = np.ones(len(words), np.int64)
        lengths = np.repeat(segment_bounds[1:], np.diff(segment_bounds)) - starts
        return cls(*_encode_paths(words, starts, lengths, depth), ones, ones)

    @classmethod
    def of_cells(cls, batch: pa.RecordBatch | pa.Table, depth: int) -> Suffixes:
        data = b"".join(map(zstandard.decompress, batch["words"].to_pylist()))
        metadata = arrays.unpack_all(batch["facts"], np.int64)
        counts = metadata >> 16
        prefix_words = metadata >> 8 & 0xFF
        lengths = metadata & 0xFF
        words = split_terminated_words(np.frombuffer(data, np.uint8))
        starts = arrays.sizes_to_offsets(lengths)[:-1]
        return cls(*_encode_paths(words, starts, lengths, depth), counts, prefix_words)

    def cells(self, bounds: np.ndarray) -> tuple[list[bytes], list[bytes]]:
        """Serialize each suffix range to compressed ``words`` and ``facts`` for :meth:`of_cells`."""
        lengths = np.count_nonzero(self.paths, axis=0)
        data, offsets = arrays.flatten_binary(self._spelled(self.paths))
        metadata = self.counts << 16 | self.prefix_words << 8 | lengths
        texts = np.split(data, offsets[arrays.sizes_to_offsets(lengths)[bounds[1:-1]]])
        words = [zstandard.compress(text, 1) for text in texts]
        return words, [arrays.pack(chunk) for chunk in np.split(metadata, bounds[1:-1])]

    def take(self, indices: np.ndarray) -> Suffixes:
        return Suffixes(self.words, *(column[..., indices] for column in self[1:]))

    def weights(self, budget: int) -> np.ndarray:
        """Return each suffix's size in bytes, capped so an indivisible suffix never fills a group."""
        sizes = np.diff(arrays.flatten_binary(self.words)[1], prepend=0)
        return np.minimum(sizes[self.paths].sum(axis=0), budget // 8)

    def prefixes(self) -> np.ndarray:
        """Return the hash of each suffix's routing prefix."""
        word_hashes = np.append(arrays.GOLDEN_GAMMA, hash_words(self.words).hashes)
        hashes = word_hashes[self.paths[0]]
        for level in range(1, self.prefix_words.max()):
            extended_hashes = arrays.mix64(
                hashes * arrays.GOLDEN_GAMMA + word_hashes[self.paths[level]]
            )
            hashes = np.where(level < self.prefix_words, extended_hashes, hashes)
        return hashes.view(np.int64)

    def tree(self) -> tuple[list[np.ndarray], Suffixes]:
        """Build the tree and return each level's parent indices and the leaves from left to right."""
        parents = []
        node_ids = np.zeros(len(self.counts), np.int64)
        for word_ids in self.paths:
            edges, node_ids = np.unique(node_ids << 32 | word_ids, return_inverse=True)
            parents.append(edges >> 32)
        representatives, totals = np.zeros((2, len(parents[-1])), np.int64)
        representatives[node_ids] = np.arange(len(node_ids))
        np.add.at(totals, node_ids, self.counts)
        return parents, self.take(representatives)._replace(counts=totals)

    def node_counts(self, min_count: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the phrases and counts for each level, from the leaves up to the root.

        A node is emitted if it reaches ``min_count`` or lies above a routing prefix, in which case
        its count is partial and other groups contribute to it.
        """
        parents, leaves = self.tree()
        totals = leaves.counts
        leftmost = np.arange(len(leaves.counts))
        for level in reversed(range(len(parents))):
            emit_mask = (totals >= min_count) | (
                level + 1 < leaves.prefix_words[leftmost]
            )
            emit_mask &= leaves.paths[level, leftmost] > 0
            words = self._spelled(leaves.paths[: level + 1, leftmost[emit_mask]])
            yield join_terminated_words(
                words, np.arange(0, len(words) + 1, level + 1)
            ), totals[emit_mask]
            first_children = arrays.run_bounds(parents[level])[:-1]
            totals = np.add.reduceat(totals, first_children)
            leftmost = leftmost[first_children]
        yield pa.array([b""], pa.large_binary()), totals

    def _spelled(self, paths: np.ndarray) -> pa.Array:
        return self.words.take(paths.T[paths.T > 0] - 1)


SuffixReader = Callable[[pa.RecordBatch], Suffixes]


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    budget_bytes: int = BUDGET_BYTES,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in each language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. A-Z is lowercased and words are split
    on spaces and tabs. A phrase has up to ``max_words`` words and never spans a line break or any
    of ``.,;:!?``. Overlapping occurrences are all counted. The empty phrase holds the total word
    count for its language.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated,
    duplicate rows are all counted, empty input yields empty output, and other columns are ignored.
    ``budget_bytes`` limits the suffix text a task builds trees from at once; memory usage is about
    ten times that. It does not affect the result.
    """
    if not 0 < max_words < 256 or budget_bytes < 64:
        raise ValueError(
            "phrases have 1 to 255 words, and the budget is at least 64 bytes"
        )
    text = F.col("text").cast("binary")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    pending_df = docs.select(
        F.lit(0).cast("long"), lang, text, F.length(text).cast("long") * max_words
    )
    pending_df = pending_df.toDF(*_PARTITION_KEYS, "text", "bytes").filter(
        F.col("bytes") > 0
    )
    reader = partial(Suffixes.of_texts, depth=max_words)
    node_dfs = []
    with tasks.steps(docs.sparkSession) as materialize_step, ExitStack() as level_stack:
        while pending_df is not None:
            plans = _find_heavy_prefixes(
                pending_df, reader, budget_bytes, materialize_step
            )
            # Delete the previous level's cells as soon as this level's are written.
            with level_stack.pop_all():
                materialize_level = level_stack.enter_context(
                    scratch(docs.sparkSession)
                )
                cells = materialize_level(
                    _assign_suffixes_to_slots(
                        lookup_join(pending_df, plans, _PARTITION_KEYS),
                        reader,
                        budget_bytes,
                    )
                )
            slots = materialize_step(_pack_slots(cells, budget_bytes))
            reader = partial(Suffixes.of_cells, depth=max_words)
            node_dfs.append(
                materialize_step(_build_subtrees(cells, slots, reader, min_count))
            )
            pending_df = _repartition_oversized_slots(cells, slots, budget_bytes)
        totals = (
            reduce(DataFrame.union, node_dfs)
            .groupBy("lang", "phrase", "n_words")
            .sum("count")
        )
        totals = totals.withColumnRenamed("sum(count)", "count")
        return materialize(
            totals.filter((F.col("count") >= min_count) | (F.col("n_words") == 0))
        )


def first_fit_decreasing(sizes: np.ndarray, budget: int) -> np.ndarray:
    """Return each item's bin id (the index of the bin's largest item), or -1 if over budget."""
    bin_ids = np.full(len(sizes), -1)
    free_space = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for rank, item in enumerate(order):
        if sizes[item] <= budget:
            free_space[rank] = budget
            bin_rank = np.argmax(free_space >= sizes[item])
            free_space[rank] *= bin_rank == rank
            free_space[bin_rank] -= sizes[item]
            bin_ids[item] = order[bin_rank]
    return bin_ids


def _encode_paths(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray, depth: int
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``words``; return the dictionary and a path per (start, length) span."""
    encoded = words.dictionary_encode()
    levels = np.arange(depth)[:, None]
    codes = encoded.indices.to_numpy() + 1
    return encoded.dictionary, codes.take(starts + levels, mode="clip") * (
        levels < lengths
    )


def _map_suffix_partitions(
    df: DataFrame,
    reader: SuffixReader,
    func: Callable[[Suffixes, pa.RecordBatch], Sequence],
    schema: str,
    budget: int,
) -> DataFrame:
    """Apply ``func`` to each partition's suffixes and rows per batch, prepending its keys."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            keys = (
                batch["part"].to_numpy(),
                batch["lang"].dictionary_encode().indices.to_numpy(),
            )
            for start, end in pairwise(np.union1d(*map(arrays.run_bounds, keys))):
                suffixes = reader(batch[start:end])
                if len(suffixes.counts):
                    columns = func(suffixes, batch[start:end])
                    yield [
                        pa.repeat(batch[key][start], len(columns[0]))
                        for key in _PARTITION_KEYS
                    ] + columns

    sorted_df = df.sortWithinPartitions(_PARTITION_KEYS)
    return tasks.map_partitions(
        sorted_df, process_batches, f"part long, lang string, {schema}", "bytes", budget
    )


def _find_heavy_prefixes(
    df: DataFrame, reader: SuffixReader, budget: int, keep: Materializer
) -> DataFrame:
    """Return each partition's ``slots`` count and ``heavy`` prefixes, at most ``FAN_OUT`` of each."""

    def sum_prefix_weights(suffixes: Suffixes, _: pa.RecordBatch) -> list:
        prefixes, inverse = np.unique(suffixes.prefixes(), return_inverse=True)
        weights = np.bincount(inverse, suffixes.weights(budget)).astype(np.int64)
        # A prefix below this threshold in every batch cannot be heavy, so sum it under a null key.
        is_candidate = weights * 4 * FAN_OUT >= weights.sum()
        return [
            [*prefixes[is_candidate], None],
            [*weights[is_candidate], weights[~is_candidate].sum()],
        ]

    batch_weights = _map_suffix_partitions(
        df, reader, sum_prefix_weights, "prefix long, bytes long", budget
    )
    prefixes = keep(
        batch_weights.groupBy(*_PARTITION_KEYS, "prefix").agg(
            F.sum("bytes").alias("bytes")
        )
    )
    totals = prefixes.groupBy(_PARTITION_KEYS).agg(F.sum("bytes").alias("total"))
    is_heavy = F.col("bytes") > F.greatest(F.lit(budget / 2), F.col("total") / FAN_OUT)
    plans = (
        lookup_join(prefixes, totals, _PARTITION_KEYS)
        .groupBy(_PARTITION_KEYS)
        .agg(
            F.least(F.ceil(4 * F.sum("bytes") / budget), F.lit(FAN_OUT)).alias("slots"),
            F.collect_list(F.when(is_heavy, F.col("prefix"))).alias("heavy"),
        )
    )
    return keep(plans)


def _assign_suffixes_to_slots(
    planned_df: DataFrame, reader: SuffixReader, budget: int
) -> DataFrame:
    """Return one row of deduplicated suffixes per batch and ``slot``, with a unique ``cell`` id."""

    def assign_slots(suffixes: Suffixes, batch: pa.RecordBatch) -> list:
        partition_id, num_slots, heavy_prefixes = (
            batch[name][0].as_py() for name in ("part", "slots", "heavy")
        )
        leaves = suffixes.tree()[1]
        prefix_lengths = leaves.prefix_words + np.isin(
            leaves.prefixes(), np.array(heavy_prefixes, np.int64)
        )
        leaves = leaves._replace(
            prefix_words=np.minimum(prefix_lengths, len(leaves.paths))
        )
        slot_indices = (
            arrays.mix64((leaves.prefixes() ^ partition_id).view(np.uint64)) % num_slots
        ).astype(np.uint16)
        order = np.argsort(slot_indices, kind="stable")
        leaves = leaves.take(order)
        bounds = arrays.run_bounds(slot_indices[order])
        slot_ids = arrays.mix64(
            (slot_indices[order[bounds[:-1]]].astype(np.int64) + 1 ^ partition_id).view(
                np.uint64
            )
        )
        weights = arrays.segment_sums(leaves.weights(budget), bounds)
        return [slot_ids.view(np.int64), weights, *leaves.cells(bounds)]

    schema = "slot long, bytes long, words binary, facts binary"
    cells = _map_suffix_partitions(planned_df, reader, assign_slots, schema, budget)
    return cells.withColumn("cell", F.monotonically_increasing_id())


def _pack_slots(cells: DataFrame, budget: int) -> DataFrame:
    """Bin-pack slots, returning each one's ``slot_bytes`` and ``group`` (null if over budget)."""

    def assign_groups(slots: pa.Table) -> list:
        slots = slots.sort_by("slot")
        bin_ids = first_fit_decreasing(slots["bytes"].to_numpy(), budget)
        group_ids = slots["slot"].take(pa.array(bin_ids, mask=bin_ids < 0))
        return [slots["slot"], slots["lang"], slots["bytes"], group_ids]

    slots = cells.groupBy(*_PARTITION_KEYS, "slot").agg(F.sum("bytes").alias("bytes"))
    schema = "slot long, lang string, slot_bytes long, group long"
    return tasks.map_groups(slots, _PARTITION_KEYS, assign_groups, schema)


def _build_subtrees(
    cells: DataFrame, slots: DataFrame, reader: SuffixReader, min_count: int
) -> DataFrame:
    def count_group_phrases(group: pa.Table) -> list:
        phrases, counts = zip(*reader(group).node_counts(min_count))
        n_words = np.repeat(
            np.arange(len(counts))[::-1], [len(level) for level in counts]
        )
        lang = pa.repeat(group["lang"][0], len(n_words))
        return [lang, pa.concat_arrays(phrases), n_words, np.concatenate(counts)]

    group_keys = ["group", "lang"]
    packed_slots = slots.dropna(subset="group")
    num_groups = max(packed_slots.select(group_keys).distinct().count(), 1)
    assigned_cells = lookup_join(cells, packed_slots, _SLOT_KEYS).select(
        *group_keys, "words", "facts"
    )
    schema = "lang string, phrase binary, n_words int, count long"
    nodes = tasks.map_groups(
        assigned_cells.repartition(num_groups, *group_keys),
        group_keys,
        count_group_phrases,
        schema,
    )
    return nodes.withColumn("phrase", F.col("phrase").cast("string"))


def _repartition_oversized_slots(
    cells: DataFrame, slots: DataFrame, budget: int
) -> DataFrame | None:
    """Turn each oversized slot into a partition, salted across tasks in proportion to its size."""
    num_salts = F.ceil(F.col("slot_bytes") / (4 * budget))
    oversized_slots = slots.filter(F.col("group").isNull()).select(
        *_SLOT_KEYS, num_salts.alias("lanes")
    )
    if not (num_tasks := oversized_slots.agg(F.sum("lanes")).first()[0]):
        return None
    salt = tasks.hash_partition_id(F.col("lanes"), "cell")
    salted_cells = lookup_join(cells, oversized_slots, _SLOT_KEYS).repartition(
        num_tasks, *_SLOT_KEYS, salt
    )
    return salted_cells.select(
        F.col("slot").alias("part"), "lang", "bytes", "words", "facts"
    )
