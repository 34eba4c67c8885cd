from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pytest

from chartlake.llm import minhash
from chartlake.llm.minhash import (
    MinMaxHashing,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    mutate_text,
    make_edge_case_corpus,
    generate_text,
    connected_component_ids,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def reference_duplicate_groups(texts: list, shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = connected_component_ids(len(texts), edges)
    return [
        (len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


def collect_duplicate_groups(spark, texts: list, hashing: MinMaxHashing) -> list[tuple]:
    groups_df = near_duplicate_groups(documents(spark, texts), hashing)
    return collect_by_id(groups_df, "n_shingles", "component_id", "kept")


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs_reference(spark, size):
    edit_chain = [generate_text(3, 300)]
    for step in range(8):
        edit_chain.append(mutate_text(edit_chain[-1], 20 // size, step))
    variants = [
        mutate_text(generate_text(seed, 200), num_edits, num_edits)
        for seed in (4, 5)
        for num_edits in range(16)
    ]
    short_texts = [
        "One",
        "one",
        "ONE two",
        "one\ttwo",
        "two one",
        "É",
        "é",
        "a b c d e f",
        "a b c d e",
    ]
    texts = [
        *make_edge_case_corpus(),
        *edit_chain[::-1],
        *variants,
        *short_texts,
        mutate_text(generate_text(1, 60_000), 50, 0),
        None,
        "",
    ]
    assert collect_duplicate_groups(
        spark, texts, MinMaxHashing(size)
    ) == reference_duplicate_groups(texts, size)


def test_groups_larger_than_a_tile_stay_connected(spark):
    base = generate_text(6, 150)
    passage = generate_text(7, 140)
    variants = [mutate_text(base, seed % 13, seed) for seed in range(1, 120)]
    outliers = [
        mutate_text(mutate_text(base, 12, 500 + seed // 2), 2, seed)
        for seed in range(12)
    ]
    overlapping = [
        f"{passage} {generate_text(seed, 15 + seed % 20)}" for seed in range(100, 130)
    ]
    texts = [*outliers, *variants, *overlapping, *[base] * 30]
    assert collect_duplicate_groups(
        spark, texts, MinMaxHashing(2, tile_docs=8)
    ) == reference_duplicate_groups(texts, 2)


def test_pages_sharing_only_a_template_produce_no_in_tile_pairs(spark, monkeypatch):
    template = generate_text(8, 200)
    pair_counts = []
    in_tile_pairs = minhash.in_tile_pairs

    def in_tile_pairs_spy(df, *args):
        pair_counts.append(in_tile_pairs(df, *args).count())
        return in_tile_pairs(df, *args)

    def make_page(page_id: int, num_unique_words: int) -> str:
        return template + "".join(f" own{page_id}x{i}" for i in range(num_unique_words))

    monkeypatch.setattr(minhash, "in_tile_pairs", in_tile_pairs_spy)
    # Pages with 35 unique words are near-duplicates of the template but not of each other.
    texts = [
        *(make_page(n, 70) for n in range(150)),
        *(make_page(n, 35) for n in range(150, 300)),
        template,
    ]
    expected = reference_duplicate_groups(texts, 2)
    assert (
        collect_duplicate_groups(spark, texts, MinMaxHashing(2, tile_docs=8))
        == expected
    )
    assert sum(kept for *_, kept in expected) == 151 and pair_counts == [0]


def test_min_max_hash_similarity_estimate_is_unbiased():
    rng = np.random.default_rng(0)
    hashing = MinMaxHashing()
    estimates = []
    for _ in range(400):
        shingle_hashes = rng.integers(0, 2**63, 4, np.uint64)
        signature_a, signature_b = hashing.signatures(
            [shingle_hashes[:3], shingle_hashes[1:]]
        )
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.01)
    assert np.var(estimates) < 0.85 * 0.25 / len(signature_a)


def test_deduplication_preserves_columns_and_handles_empty_input(spark):
    docs_df = documents(
        spark,
        [
            generate_text(1, 80),
            generate_text(1, 80).upper().replace("Ó", "ó"),
            None,
            None,
        ],
    )
    deduped_df = drop_near_duplicates(docs_df.union(docs_df.filter("doc_id = 1")))
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3]
    assert near_duplicate_groups(documents(spark, [])).count() == 0
