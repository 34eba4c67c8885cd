"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Pieces are hash-partitioned into shards of bounded size, each a representative
sample of the corpus, and every shard is packed independently in descending order of piece length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
)
from chartlake.llm.tasks import (
    hash_partition_id,
    map_batches,
    map_groups,
    repartition_by_index,
    select_texts,
)
from chartlake.llm.word_tokens import WordTokenizer
from chartlake.sources.scratch import materialize

_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
]


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and the rule for choosing among the bins that can hold a piece.

    ``attention`` defaults to the cost of one piece that fills the sequence. ``weights`` apply to
    tokens, documents and attention, in that order. ``residual_norm`` selects the bin with the least
    weighted remaining capacity; ``dot_product`` selects the one whose load is best aligned with the
    piece's demand vector.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if self.limits.min() < 1 or self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"no piece can be packed with {self}")

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])


def split_into_token_pieces(
    docs: DataFrame, tokenizer: WordTokenizer, max_tokens: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids`` for each document piece.

    Only documents longer than ``max_tokens`` are split, and only their last piece can be shorter.
    A null or empty text yields one piece containing the end token id. Duplicate rows yield
    duplicate pieces. Rows with a null id are dropped, and other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> list:
        token_ids, doc_bounds = tokenizer.encode(batch["text"])
        piece_counts = -(-np.diff(doc_bounds) // max_tokens)
        doc_idx = segment_ids(sizes_to_offsets(piece_counts))
        piece_idx = concat_ranges(0, piece_counts)
        piece_bounds = np.append(
            doc_bounds[doc_idx] + piece_idx * max_tokens, len(token_ids)
        )
        doc_ids = batch["doc_id"].take(doc_idx)
        return [
            doc_ids,
            piece_idx,
            piece_idx * max_tokens,
            np.diff(piece_bounds),
            binary_column(token_ids, piece_bounds),
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(docs), split_batch, schema, "text")


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Other columns are passed through,
    except that any previous assignment is replaced. Ties in length are broken by id, so packing is
    deterministic. Empty input gives empty output. A piece that does not fit in an empty sequence
    raises an error.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_shards = max(-(-pieces.count() // shard_pieces), 1)
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_shard(shard: pa.Table) -> list:
        shard = shard.sort_by(_LONGEST_FIRST)
        bins, offsets = best_fit(shard["length"].to_numpy(), capacity)
        base_id = shard["sequence_id"][0].as_py() << 32
        return [*shard.drop_columns("sequence_id").columns, base_id + bins, offsets]

    sharded = pieces.withColumn(
        "sequence_id", hash_partition_id(num_shards, "doc_id", "piece")
    )
    return map_groups(
        repartition_by_index(sharded, "sequence_id", num_shards),
        ["sequence_id"],
        pack_shard,
        schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its pieces' concatenated ``ids`` and ``lengths``, in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", token_ids.alias("ids"), lengths)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Place the pieces in input order and return each one's bin index and offset within that bin."""
    limits = capacity.limits
    weights = np.array(capacity.weights)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    if (demands > limits).any():
        raise ValueError(f"a piece of {lengths.max()} tokens does not fit {capacity}")
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = 0
    for piece_idx, demand in enumerate(demands):
        feasible = np.flatnonzero(remaining[0, :num_bins] >= demand[0])
        feasible = feasible[
            (remaining[1, feasible] >= demand[1])
            & (remaining[2, feasible] >= demand[2])
        ]
        if len(feasible):
            residual = (remaining[:, feasible] - demand[:, None]) / limits[:, None]
            if capacity.rule == "residual_norm":
                best_bin = feasible[np.argmin(weights @ residual**2)]
            else:
                best_bin = feasible[
                    np.argmax((weights * demand / limits) @ (1 - residual))
                ]
        else:
            best_bin, num_bins = num_bins, num_bins + 1
        bins[piece_idx], offsets[piece_idx] = (
            best_bin,
            limits[0] - remaining[0, best_bin],
        )
        remaining[:, best_bin] -= demand
    return bins, offsets
