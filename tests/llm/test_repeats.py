from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlake.llm import dealing, repeats
from chartlake.llm.arrays import sizes_to_offsets
from chartlake.llm.repeats import remove_repeats, strip_repeats
from chartlake.llm.suffix_array import build_suffix_arrays
from tests.builders import make_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    mutate_text,
    make_edge_case_corpus,
    generate_text,
)


def reference_remove_repeats(texts: list, window_size: int) -> list[tuple]:
    seen, results = set(), []
    for text in ((text or "").encode() for text in texts):
        windows = [
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        ]
        repeat_mask = np.zeros(len(text), bool)
        for start, window in enumerate(windows):
            repeat_mask[start : start + window_size] |= window in seen
        seen.update(windows)
        n_spans = sum(removed for removed, _ in groupby(repeat_mask.tolist()))
        results.append(
            (len(text), n_spans, np.frombuffer(text, np.uint8)[~repeat_mask].tobytes())
        )
    return results


def run_repeat_removal(spark, texts: list, window_size: int) -> list[tuple]:
    rows = collect_by_id(
        remove_repeats(documents(spark, texts), window_size), "n_bytes", "spans", "kept"
    )
    return [(n_bytes, len(spans), bytes(kept)) for n_bytes, spans, kept in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=40).map(bytes), min_size=1
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = sizes_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_removal_matches_sliding_window_reference(spark):
    passage = generate_text(3, 70)
    texts = [
        *make_edge_case_corpus(),
        *(
            f"{generate_text(seed, 30)} {passage[seed:]} {generate_text(-seed, 30)}"
            for seed in range(10, 20)
        ),
        *(mutate_text(generate_text(4, 300), n_edits, n_edits) for n_edits in range(6)),
        *(f"{n}{'q' * 49}" for n in "12"),
        *(f"{n}{'r' * 50}{n}" for n in "12"),
        *("ab" * n for n in (20, 25, 26, 400)),
        generate_text(5, 40) * 3,
        "s" * 30,
        "s" * 30,
        generate_text(1, 60_000)[1000:90_000],
    ]
    assert run_repeat_removal(spark, texts, 50) == reference_remove_repeats(texts, 50)


def test_removal_is_exact_for_heavily_duplicated_passages_and_documents(spark):
    passage = generate_text(6, 40)
    texts = [
        f"{generate_text(seed, 9, 30)} {passage} {generate_text(-seed, 9, 30)}"
        for seed in range(1, 400)
    ]
    texts += [generate_text(7, 100)] * 200
    random.Random(0).shuffle(texts)
    assert run_repeat_removal(spark, texts, 50) == reference_remove_repeats(texts, 50)


def test_skewed_anchors_are_split_to_fit_suffix_array_limit(spark, monkeypatch):
    original_sorted_repeats = repeats._sorted_repeats
    max_anchor_sizes = []

    def spy_sorted_repeats(segments_df, min_bytes):
        max_anchor_sizes.append(
            segments_df.groupBy("anchor").sum("size").agg(F.max("sum(size)")).first()[0]
        )
        return original_sorted_repeats(segments_df, min_bytes)

    monkeypatch.setattr(repeats, "_sorted_repeats", spy_sorted_repeats)
    monkeypatch.setattr(dealing, "FAN_OUT", 2)
    rng = random.Random(1)
    passage = generate_text(9, 20)[:47]
    paddings = ("".join(rng.choices("abcdefgh", k=30)) for _ in range(1200))
    texts = [f"{padding[:15]}{passage}{padding[15:]}" for padding in paddings]
    assert (
        run_repeat_removal(spark, texts, 50) == reference_remove_repeats(texts, 50)
        and max_anchor_sizes[0] <= 4096
    )


@pytest.mark.parametrize("size", [8, 13])
def test_short_windows_on_binary_alphabet_match_reference(spark, size):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(150)]
    assert run_repeat_removal(spark, texts, size) == reference_remove_repeats(
        texts, size
    )


def test_strip_repeats_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(8, 30)
    docs_df = documents(
        spark, [f"é{passage}é", f"one ©{passage}è two", passage, None, ""]
    )
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.columns == docs_df.columns
    texts = {row.doc_id: row.text for row in stripped_df.collect()}
    assert texts == {0: f"é{passage}é", 1: "one  two", 3: None, 4: ""}


def test_distinct_texts_with_same_id_are_treated_as_separate_documents(spark):
    first_text = generate_text(1, 30)
    shared_passage = generate_text(2, 40)
    rows = [
        (-3, first_text),
        (7, f"{generate_text(3, 20)} {first_text} {shared_passage}"),
        (7, f"{shared_passage} {generate_text(4, 90)}"),
    ]
    rows += [(7, "short"), (2**62, f"{generate_text(4, 50)} {generate_text(5, 20)}")]
    rows.sort(key=lambda row: (row[0], sha256(row[1].encode()).digest()))
    results = reference_remove_repeats([text for _, text in rows], 50)
    expected = [(doc_id, *result) for (doc_id, _), result in zip(rows, results)]
    docs_df = make_df(spark, "doc_id long, text string", rows * 2).repartition(3)
    actual = (
        remove_repeats(docs_df)
        .select("doc_id", "n_bytes", F.size("spans"), "kept")
        .collect()
    )
    assert Counter((*row[:3], bytes(row.kept)) for row in actual) == Counter(
        expected * 2
    )


def test_short_text_is_unaffected_by_stripped_text_with_same_id(spark):
    passage = generate_text(1, 30)
    rows = [(1, passage), (2, passage), (2, "short"), (2, None)]
    stripped_df = strip_repeats(make_df(spark, "doc_id long, text string", rows))
    assert Counter(stripped_df.collect()) == Counter(
        [(1, passage), (2, "short"), (2, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
