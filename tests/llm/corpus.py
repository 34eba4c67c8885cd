"""Helpers for building small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlake.llm.chunks import tokenizer_file
from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "first",
    "root",
    "kept",
    "spans",
    "ids",
    "start",
    "cluster",
    "bucket",
    "shard",
    "host",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's 10:45, isn't it?  They'll   wait\n\n\n here. ",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>",
    "Ça va? ΟΔΟΣ é İstanbul 日本語のテキスト 🙂🙂 наука",
    "no  break   　\n wide\u0085 next \x1c\x1f \x00 \x0b\x0c end",
    "a" * 700 + " " + "ab" * 300 + " " + "=" * 333 + " " * 77 + "0" * 99,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    syllables = [
        "th",
        "er",
        "an",
        "ing",
        "ci",
        "ón",
        "ou",
        "st",
        "le",
        "ber",
        "keit",
        "que",
    ]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_corpus() -> list[str | None]:
    """Return the edge-case texts, a very long text and a pair of duplicates."""
    return [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        generate_text(2, 50),
        generate_text(2, 50),
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None], parts: int = 3
) -> DataFrame:
    """Build a partitioned documents DataFrame with zero-based IDs and conflicting column names."""
    df = make_df(spark, "doc_id long, text string", list(enumerate(texts)))
    return add_conflicting_columns(df).repartition(parts, "doc_id")


def make_embeddings_df(
    spark: SparkSession, vectors: Sequence, labels: Sequence | None = None
) -> DataFrame:
    embeddings = [v.tolist() if isinstance(v, np.ndarray) else v for v in vectors]
    rows = zip(
        range(len(embeddings)),
        embeddings,
        [0] * len(embeddings) if labels is None else labels,
    )
    return add_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>, label int", list(rows))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by the ID in the first column, asserting the IDs are 0..n-1."""
    rows = sorted(df.collect(), key=lambda row: row[0])
    assert [row[0] for row in rows] == list(range(len(rows)))
    return list(map(itemgetter(*columns), rows))


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_word_ids(text: str | None, eos_id: int) -> list[int]:
    encoded = library_tokenizer("word_bpe_49k.json").encode(
        text or "", add_special_tokens=False
    )
    return [*encoded.ids, eos_id]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def connected_component_ids(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
