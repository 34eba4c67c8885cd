"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes. Each prefix of a pre-token therefore has exactly one valid last token: the one
that ends there and is compatible with the last token of the preceding prefix. The table of last
tokens can be extended as bytes are appended and remains valid up to the position of an edit, so
both appends and edits can be encoded incrementally.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from chartlake.llm.arrays import binary_column, flatten_binary
from chartlake.llm.chunks import TOKEN_ID_DTYPE, ChunkCache, encode_by_chunks
from chartlake.llm.tasks import map_batches, select_texts

# Pre-tokenization pattern for byte-level vocabularies.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 400_000


def encode_documents(
    docs: DataFrame, ranks_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id`` and ``ids`` packed as little-endian uint32.

    The ids match tiktoken's output without special tokens. ``round_trip`` adds a ``decoded``
    column with the decoded bytes. Null and empty texts produce no tokens, and texts are never
    truncated. Each row with an id yields one row, empty input yields empty output, and other
    columns are ignored.
    """
    ranks = Path(ranks_file).read_bytes()

    def encode_batch(batch: pa.RecordBatch) -> list:
        encoder = load_encoder(ranks)
        ids, offsets = encode_by_chunks(batch["text"], encoder.memo)
        decoded = [encoder.decode_all(ids, offsets)] if round_trip else []
        return [batch["doc_id"], binary_column(ids, offsets), *decoded]

    schema = "doc_id long, ids binary" + ", decoded binary" * round_trip
    return map_batches(select_texts(docs), encode_batch, schema, "text")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode packed ``ids``, returning ``doc_id`` and ``decoded``. Null ids yield empty bytes."""
    ranks = Path(ranks_file).read_bytes()

    def decode_batch(batch: pa.RecordBatch) -> list:
        packed, offsets = flatten_binary(batch["ids"].fill_null(b""))
        decoded = load_encoder(ranks).decode_all(
            packed.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        )
        return [batch["doc_id"], decoded]

    df = encoded.select("doc_id", "ids")
    return map_batches(df, decode_batch, "doc_id long, decoded binary", "ids")


def edit_documents(edits: DataFrame, ranks_file: str) -> DataFrame:
    """Apply each row's ``changes`` to its ``text`` and return ``doc_id`` and the packed ``ids``.

    ``changes`` is a list of (``start``, ``end``, ``replacement``) with character offsets, applied
    in order; a change at the end appends. Only prefixes near a change are recomputed. A null text,
    list or replacement is treated as empty.
    """
    ranks = Path(ranks_file).read_bytes()

    def edit_batch(batch: pa.RecordBatch) -> list:
        results = []
        for text, changes in zip(
            batch["text"].to_pylist(), batch["changes"].to_pylist()
        ):
            encoded_text = EncodedText(load_encoder(ranks), text or "")
            for change in changes or []:
                encoded_text.replace(
                    change["start"], change["end"], change["replacement"] or ""
                )
            results.append(np.array(encoded_text.ids(), TOKEN_ID_DTYPE).tobytes())
        return [batch["doc_id"], results]

    df = edits.select("doc_id", "text", "changes")
    return map_batches(df, edit_batch, "doc_id long, ids binary", "text")


class PrefixEncoder:
    """BPE encoder for one rank file. Bytes are represented as Latin-1 strings for Aho-Corasick."""

    def __init__(self, ranks: bytes):
        entries = (line.split() for line in ranks.splitlines() if line)
        self._ids = {
            base64.b64decode(token).decode("latin-1"): int(id_)
            for token, id_ in entries
        }
        tokens = {id_: token for token, id_ in self._ids.items()}
        self._tokens = [tokens.get(id_, "") for id_ in range(max(tokens) + 1)]
        self._bytes = pa.array(
            [t.encode("latin-1") for t in self._tokens], pa.large_binary()
        )
        self._longest = max(map(len, self._tokens))
        self._halves: dict[int, tuple[int, int]] = {}
        self._pairs: dict[int, bool] = {}
        self._endings = ahocorasick.Automaton()
        reachable = {}
        for id_, token in sorted(
            tokens.items(), key=lambda item: (len(item[1]) > 1, item[0])
        ):
            if len(token) == 1 or self._learn_halves(id_, token, reachable):
                reachable[token] = id_
                self._endings.add_word(token, (id_, len(token)))
        self._endings.make_automaton()
        self.memo = ChunkCache(self._encode_chunks)

    def extend(self, last: list[int], piece: str) -> None:
        """Extend the prefix table in place, so ``last[n]`` is the last token of ``piece[:n]``."""
        prefix_len = len(last) - 1
        pair_cache = self._pairs
        vocab_size = len(self._tokens)
        for end, (token_id, length) in self._endings.iter(
            piece, max(prefix_len - self._longest, 0)
        ):
            if end < prefix_len:
                continue
            prev_id = last[-length]
            if prev_id != _NO_TOKEN:
                is_valid = pair_cache.get(prev_id * vocab_size + token_id)
                if is_valid is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_valid = pair_cache[prev_id * vocab_size + token_id] = (
                        self._may_follow(prev_id, token_id)
                    )
                if not is_valid:
                    continue
            last.append(token_id)
            prefix_len += 1

    def read_back(self, last: list[int], piece: str) -> list[int]:
        """Return the token ids of ``piece`` by backtracking through its prefix table."""
        if piece in self._ids:
            return [self._ids[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end -= len(self._tokens[last[end]])
        return ids[::-1]

    def decode_all(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, token_offsets = flatten_binary(self._bytes.take(ids))
        return binary_column(data, token_offsets[offsets])

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        ids, offsets = [], [0]
        for chunk in chunks:
            for match in SPLIT_PATTERN.findall(
                chunk.decode("utf-8", "surrogateescape")
            ):
                piece, last = _to_byte_string(match), [_NO_TOKEN]
                if piece not in self._ids:
                    self.extend(last, piece)
                ids += self.read_back(last, piece)
            offsets.append(len(ids))
        return binary_column(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    def _learn_halves(self, id_: int, token: str, reachable: dict[str, int]) -> bool:
        """Record the pair that merges into ``token``. Return False if no merge can produce it."""
        for split in range(1, len(token)):
            left = reachable.get(token[:split])
            right = reachable.get(token[split:])
            if (
                left is not None
                and right is not None
                and self._may_follow(left, right, id_)
            ):
                self._halves[id_] = left, right
                return True
        return False

    def _may_follow(self, left: int, right: int, rank_limit: int | None = None) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Merges at the boundary are undone in reverse order. On equal ranks the left merge is
        applied first, so the right one is undone first.
        """
        rank_limit = len(self._tokens) if rank_limit is None else rank_limit
        while (
            self._ids.get(self._tokens[left] + self._tokens[right], rank_limit)
            >= rank_limit
        ):
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


@dataclass
class _PreToken:
    text: str
    last: list[int]


class EncodedText:
    """An editable text that keeps an exact prefix table for each of its pre-tokens."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self._encoder, self.text = encoder, ""
        self._pieces: list[_PreToken] = []
        # Start offset of each pre-token, followed by the end offset of the last one.
        self._bounds = [0]
        self.append(text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Replace a character range and re-encode until the pre-token boundaries realign."""
        if not 0 <= start <= end <= len(self.text):
            raise ValueError(
                f"{start} to {end} is no range of {len(self.text)} characters"
            )
        self.text = self.text[:start] + text + self.text[end:]
        offsets = self._bounds
        shift = len(text) - (end - start)
        # The pattern looks at most two characters past the end of a match.
        first_index, resume_index = max(bisect_right(offsets, start - 2) - 1, 0), len(
            self._pieces
        )
        pieces, starts = [], []
        for match in SPLIT_PATTERN.finditer(self.text, offsets[first_index]):
            match_start = match.start()
            if match_start - shift >= end and self._piece_at(match_start - shift):
                resume_index = bisect_left(offsets, match_start - shift)
                break
            pieces.append(
                self._encode(match[0], self._piece_at(match_start), start - match_start)
            )
            starts.append(match_start)
        self._pieces[first_index:resume_index] = pieces
        offsets[first_index:] = starts + [
            offset + shift for offset in offsets[resume_index:]
        ]

    def ids(self) -> list[int]:
        backtrack = self._encoder.read_back
        return [
            id_
            for piece in self._pieces
            for id_ in backtrack(piece.last, _to_byte_string(piece.text))
        ]

    def _piece_at(self, start: int) -> _PreToken | None:
        index = bisect_left(self._bounds, start)
        is_piece_start = index < len(self._pieces) and self._bounds[index] == start
        return self._pieces[index] if is_piece_start else None

    def _encode(
        self, text: str, old_piece: _PreToken | None, n_unchanged: int
    ) -> _PreToken:
        """Encode a pre-token, reusing the prefix table of ``old_piece`` up to the edit position."""
        last = [_NO_TOKEN]
        if old_piece and n_unchanged > 0:
            last = old_piece.last[
                : len(_to_byte_string(text[: min(n_unchanged, len(old_piece.text))]))
                + 1
            ]
        self._encoder.extend(last, _to_byte_string(text))
        return _PreToken(text, last)


@lru_cache(maxsize=1)
def load_encoder(ranks: bytes) -> PrefixEncoder:
    """Load the encoder once per Python worker, so its chunk cache is reused across tasks."""
    return PrefixEncoder(ranks)


def _to_byte_string(text: str) -> str:
    return (
        text
        if text.isascii()
        else text.encode("utf-8", "surrogateescape").decode("latin-1")
    )
