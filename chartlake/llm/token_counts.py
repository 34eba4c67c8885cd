"""Count tokens for a byte-level BPE vocabulary without materializing token id lists.

A batch's uncached pre-tokens are concatenated into one ragged array of symbols. Each vectorized
round merges the lowest-ranked pair in every sequence. The token count is the number of symbols
that remain.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chartlake.llm.arrays import (
    sizes_to_offsets,
    flatten_binary,
    segment_ids,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from chartlake.llm.byte_bpe import SPLIT_PATTERN
from chartlake.llm.chunks import ChunkCache, split_into_chunks
from chartlake.llm.tasks import map_batches, select_texts

# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens``, matching the tokenizers library's counts.

    No special tokens are added and no truncation or padding is applied; a special token within the
    text counts as one. Null and empty texts have zero tokens, and texts of any length are counted
    in full. Each row with a non-null id yields one row, empty input yields empty output, and other
    columns are ignored. Raises ``ValueError`` unless the tokenizer is plain byte-level BPE.
    """
    tokenizer_json = Path(tokenizer_file).read_bytes()
    _require_byte_level(json.loads(tokenizer_json))

    def count_batch_tokens(batch: pa.RecordBatch) -> list:
        chunks, bounds = split_into_chunks(batch["text"])
        counts = (
            load_counter(tokenizer_json).memo(chunks.dictionary).take(chunks.indices)
        )
        sizes = np.diff(flatten_binary(batch["text"])[1])
        return [batch["doc_id"], sizes, segment_sums(counts.to_numpy(), bounds)]

    return map_batches(
        select_texts(docs),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
        "text",
    )


class MergeCounter:
    """Token counter that stores a tokenizer's BPE merge rules as sorted arrays."""

    def __init__(self, description: dict):
        vocabulary = description["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in description["model"]["merges"]
        ]
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES}
        byte_to_char |= {byte: chr(0x100 + i) for i, byte in enumerate(non_printable)}
        self._byte_symbols = np.array(
            [vocabulary[byte_to_char[byte]] for byte in range(256)]
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._never = len(merges)
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.argsort(pairs, kind="stable")
        self._pairs = pairs[self._ranks]
        special_tokens = [token["content"] for token in description["added_tokens"]]
        special_tokens.sort(key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self.memo = ChunkCache(self._count_chunks)

    def surviving_symbols(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the number of symbols left in each byte sequence after all merges are applied."""
        counts = np.diff(bounds)
        symbols, seq_ids = self._byte_symbols[data], segment_ids(bounds)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, seq_ids)
        while len(symbols):
            seq_bounds = run_bounds(seq_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, seq_bounds[:-1]), np.diff(seq_bounds)
            )
            active = min_ranks < self._never
            positions = np.flatnonzero(active & (ranks == min_ranks))
            # When pairs overlap, as in "aaaa", merge every other one, starting from the left.
            positions = positions[
                concat_ranges(
                    0, np.diff(run_bounds(positions - np.arange(len(positions))))
                )
                % 2
                == 0
            ]
            symbols[positions] = self._merged[ranks[positions]]
            np.subtract.at(counts, seq_ids[positions], 1)
            stale = np.zeros(len(symbols), bool)
            stale[positions] = True
            active[positions + 1] = False
            symbols, seq_ids, ranks, stale = (
                x[active] for x in (symbols, seq_ids, ranks, stale)
            )
            stale[:-1] |= stale[1:]
            ranks[stale] = self._ranks_at(np.flatnonzero(stale), symbols, seq_ids)
        return counts

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, seq_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pairs = symbols[positions] << 32 | symbols[next_positions]
        pair_indices = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[pair_indices] == pairs)
            & (next_positions > positions)
            & (seq_ids[next_positions] == seq_ids[positions])
        )
        return np.where(can_merge, self._ranks[pair_indices], self._never)

    def _count_chunks(self, chunks: list[bytes]) -> pa.Array:
        pretokens = []
        pretoken_counts = []
        special_counts = []
        for chunk in chunks:
            segments = self._specials.split(chunk.decode("utf-8", "replace"))
            chunk_pretokens = [
                pretoken
                for segment in segments
                for pretoken in SPLIT_PATTERN.findall(segment)
            ]
            pretokens += chunk_pretokens
            pretoken_counts.append(len(chunk_pretokens))
            special_counts.append(len(segments) - 1)
        encoded = pa.array(pretokens, pa.large_string()).dictionary_encode()
        counts = self.surviving_symbols(*flatten_binary(encoded.dictionary))
        counts = counts[encoded.indices.to_numpy()]
        return pa.array(
            segment_sums(counts, sizes_to_offsets(pretoken_counts))
            + np.array(special_counts, np.int64)
        )


@lru_cache(maxsize=1)
def load_counter(description: bytes) -> MergeCounter:
    """Load one counter per Python worker so that its cache is reused across tasks."""
    return MergeCounter(json.loads(description))


def _require_byte_level(description: dict) -> None:
    pre_tokenizer = description["pre_tokenizer"] or {}
    model = description["model"]
    special_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in description["added_tokens"]
    )
    if not (
        model["type"] == "BPE"
        and not (model.get("end_of_word_suffix") or model.get("ignore_merges"))
        and description["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and special_tokens_supported
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be counted by merging"
        )
