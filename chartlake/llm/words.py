"""Split batches of text into words, as bytes or 64-bit hashes, and hash their n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chartlake.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    sizes_to_offsets,
    sliding_uint64,
    flatten_binary,
    mix64,
    concat_ranges,
)

_BYTES = np.arange(256, dtype=np.uint8)
# Lookup tables indexed by byte value: whitespace (space and tab through carriage return),
# ASCII non-letters, and a translation that lowercases A-Z.
_WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_NON_LETTERS = (_BYTES < 0x80) & ~np.array(
    [bytes([byte]).isalpha() for byte in range(256)]
)
_LOWER_CASE = bytes(range(256)).lower()


class Words(NamedTuple):
    """Word hashes for a batch of texts, in order; text ``i`` starts at ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def ngrams(self, order: int) -> list[np.ndarray]:
        """Return the hash of the n-gram ending at each word, for n from 1 to ``order``.

        N-grams never span texts: context before a text's first word is replaced by a start marker.
        """
        text_starts = self.bounds[:-1][np.diff(self.bounds) > 0]
        ngram_hashes = [self.hashes]
        for n in range(2, order + 1):
            history = np.roll(ngram_hashes[-1], 1)
            history[text_starts] = n
            ngram_hashes.append(mix64(history * GOLDEN_GAMMA + self.hashes))
        return ngram_hashes


def hash_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercase A-Z and hash each word."""
    lowercased, starts, sizes, bounds = _split_words(texts, _WHITE_SPACE)
    return Words(_hash_spans(lowercased, starts, sizes), bounds)


def hash_terms(texts: pa.Array, stem_bytes: Sequence[int]) -> Iterator[Words]:
    """Yield the hashes of all terms (runs of letters), then their prefix hashes per stem size.

    Stem sizes must be below 8 bytes. Only terms longer than the stem size produce a prefix.
    """
    lowercased, starts, sizes, bounds = _split_words(texts, _NON_LETTERS)
    yield Words(_hash_spans(lowercased, starts, sizes), bounds)
    prefixes = sliding_uint64(lowercased)[starts]
    for stem_size in stem_bytes:
        is_longer = sizes > stem_size
        yield Words(
            mix64(prefixes[is_longer] << 64 - 8 * stem_size),
            sizes_to_offsets(is_longer)[bounds],
        )


def extract_terminated_words(data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return space-terminated words and their end offsets. ``data`` must end in whitespace."""
    in_word = ~np.frombuffer(data.tobytes().translate(_WHITE_SPACE.tobytes()), bool)
    is_terminator = ~in_word & np.roll(in_word, 1)
    return split_terminated_words(
        np.where(in_word, data, 0x20)[in_word | is_terminator]
    ), np.flatnonzero(is_terminator)


def split_terminated_words(data: np.ndarray) -> pa.Array:
    """Split a buffer of words that each end in one space, keeping the trailing spaces."""
    return binary_column(data, np.append(0, np.flatnonzero(data == 0x20) + 1))


def join_terminated_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Join each range of space-terminated words into one text, dropping the final space."""
    data, offsets = flatten_binary(words)
    non_empty = np.diff(bounds) > 0
    byte_bounds = offsets[bounds]
    return binary_column(
        np.delete(data, byte_bounds[1:][non_empty] - 1),
        byte_bounds - sizes_to_offsets(non_empty),
    )


def concat_as_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each; return the bytes and text offsets."""
    data, bounds = flatten_binary(texts)
    return np.insert(data, bounds[1:], 0x0A), bounds + np.arange(len(bounds))


def _split_words(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the lowercased bytes, each word's start and size, and each text's word bounds."""
    data, bounds = flatten_binary(texts)
    raw = data.tobytes()
    in_word = ~np.frombuffer(raw.translate(separators.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    lowercased = np.frombuffer(raw.translate(_LOWER_CASE), np.uint8)
    return lowercased, starts, sizes, np.searchsorted(starts, bounds)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte blocks, mixing each block with the number of bytes remaining."""
    block_counts = (sizes + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining_bytes = (np.repeat(sizes, block_counts) - block_offsets).astype(np.uint64)
    blocks = sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets]
    blocks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    return np.add.reduceat(
        mix64(blocks + remaining_bytes * GOLDEN_GAMMA),
        sizes_to_offsets(block_counts)[:-1],
    )
