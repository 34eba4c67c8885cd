"""Chunk-level deduplication and caching to avoid re-tokenizing repeated text."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartlake.llm.arrays import binary_column, flatten_binary

# Token ids are serialized in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MEMO_BYTES = 64 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded chunks and return them with each text's chunk offsets.

    Texts are split where ASCII whitespace follows a word. No pre-token spans such a boundary, so
    chunks can be tokenized independently.
    """
    data, offsets = flatten_binary(texts)
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 4)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    # Characters with these UTF-8 lead bytes may be whitespace, so do not split after them.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return binary_column(data, starts).dictionary_encode(), np.searchsorted(
        starts, offsets
    )


class ChunkCache:
    """A cache of per-chunk function results that is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[list[bytes]], pa.Array]):
        self._compute = compute
        self._forget()

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the result for each chunk, computing cache misses. Chunks must be distinct."""
        if self._chunks.nbytes + self._results.nbytes > _MEMO_BYTES:
            self._forget()
        # Build the hash table on the smaller side.
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        results = self._compute(misses.to_pylist())
        self._results = pa.concat_arrays([self._results.cast(results.type), results])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        return self._results.take(cache_indices)

    def _forget(self) -> None:
        self._chunks, self._results = pa.array([], pa.large_binary()), pa.nulls(0)


def encode_by_chunks(
    texts: pa.Array, cache: ChunkCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets, using a cache of each chunk's packed ids."""
    chunks, offsets = split_into_chunks(texts)
    packed, chunk_offsets = flatten_binary(
        cache(chunks.dictionary).take(chunks.indices)
    )
    return (
        packed.view(TOKEN_ID_DTYPE),
        chunk_offsets[offsets] // TOKEN_ID_DTYPE.itemsize,
    )
