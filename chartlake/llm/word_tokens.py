"""Encode text as token ids with the tokenizers library, for vocabularies that drop whitespace."""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chartlake.llm.arrays import binary_column, sizes_to_offsets
from chartlake.llm.chunks import TOKEN_ID_DTYPE, ChunkCache, encode_by_chunks

_WORDS_PER_CALL = 64
_PROBE_TEXT = "One word,\nand  another's\t42"


class WordTokenizer:
    """A tokenizer that can be serialized to executors and appends an end-of-document token."""

    def __init__(self, tokenizer_file: str, end_id: int):
        self._description = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        tokenizer = _load_tokenizer(self._description)
        self.largest_id = max(tokenizer.get_vocab_size() - 1, end_id)
        probes = [_PROBE_TEXT, *_PROBE_TEXT.split()]
        text_encoding, *word_encodings = (
            tokenizer.encode(probe, add_special_tokens=False) for probe in probes
        )
        if text_encoding.ids != [
            id_ for encoding in word_encodings for id_ in encoding.ids
        ]:
            raise ValueError(f"the tokens of {tokenizer_file} depend on white space")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        ids, bounds = encode_by_chunks(texts, _get_chunk_memo(self._description))
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


def _load_tokenizer(description: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _get_chunk_memo(description: str) -> ChunkCache:
    """Return this Python worker's chunk cache, which is reused across tasks."""
    tokenizer = _load_tokenizer(description)

    def encode_chunks(chunks: list[bytes]) -> pa.Array:
        """Encode words in batches to amortize call overhead, then split the ids by word offset."""
        words = [chunk.decode("utf-8", "replace") for chunk in chunks]
        word_starts = sizes_to_offsets([len(word) + 1 for word in words])
        ids, token_starts = [], []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            line = " ".join(words[batch_start : batch_start + _WORDS_PER_CALL])
            encoding, base_offset = tokenizer.encode(
                line, add_special_tokens=False
            ), int(word_starts[batch_start])
            ids += encoding.ids
            token_starts += [base_offset + start for start, _ in encoding.offsets]
        return binary_column(
            np.array(ids, TOKEN_ID_DTYPE),
            np.searchsorted(np.array(token_starts, np.int64), word_starts),
        )

    return ChunkCache(encode_chunks)
