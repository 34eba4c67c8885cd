from __future__ import annotations

import random
import re

import numpy as np
import pytest

from chartlake.llm import periodic_runs
from chartlake.llm.arrays import sizes_to_offsets
from chartlake.llm.convolution import find_occurrences, squared_differences
from chartlake.llm.periodic_runs import (
    RunRule,
    collapse_runs,
    find_runs,
    most_repeated_run,
    strip_repeated_runs,
)
from tests.builders import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def reference_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Find (start, length, period) runs by brute force over every period and word position."""
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for pos in range(len(words) - period + 1):
            if pos + period == len(words) or words[pos] != words[pos + period]:
                if pos + period - start >= max(
                    rule.min_words, rule.min_repeats * period
                ):
                    period_by_span.setdefault((start, pos + period - start), period)
                start = pos + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: (r[0], r[2]),
    )


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def plain_strip(text: str | None) -> str | None:
    runs = reference_runs(words_of(text))
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    tokens = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
    return text and "".join(
        token for pos, token in enumerate(tokens) if pos not in dropped
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[int]:
    """Generate nested repeats from a three-word vocabulary, each truncated at random."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 2))
    unit = [
        w
        for _ in range(rng.randint(1, 2))
        for w in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 40)[: rng.randint(1, max(5 * len(unit), 40))] + [rng.randrange(3)]


def collect_runs(
    texts: list[list[int]], rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    runs = find_runs(
        np.concatenate(texts), sizes_to_offsets([len(text) for text in texts]), rule
    )
    return list(zip(runs.starts, runs.ends - runs.starts, runs.periods))


@pytest.mark.parametrize("size", [1, 2, 16, 64])
def test_squared_differences_match_direct_computation(size):
    rng = np.random.default_rng(size)
    prime = 2013265921
    blocks = rng.integers(2**31, size=(size, 3))
    windows = rng.integers(2**31, size=(2 * size, 3))
    differences = [
        (windows[pos : pos + size] - blocks).astype(object) for pos in range(size)
    ]
    expected = [((diff * diff).sum(axis=0) % prime).tolist() for diff in differences]
    assert squared_differences(blocks, windows, prime).tolist() == expected


def test_sum_divisible_by_one_prime_is_not_a_match():
    prime = 2013265921
    first = next(a for a in range(50_000) if (prime - a * a) ** 0.5 % 1 == 0)
    block = np.array([[first], [int((prime - first * first) ** 0.5)]])
    window = np.zeros((4, 1), int)
    assert not squared_differences(block, window, prime).any()
    assert not find_occurrences(block, window).any()


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(1, 2), RunRule(7, 3), RunRule(50, 5)]
)
def test_runs_match_brute_force_reference(rule):
    rng = random.Random(rule.min_words)
    texts = [
        generate_nested_repeats(rng) + generate_nested_repeats(rng) for _ in range(400)
    ]
    offsets = sizes_to_offsets([len(text) for text in texts])
    expected = [
        (offset + s, *rest)
        for offset, t in zip(offsets, texts)
        for s, *rest in reference_runs(t, rule)
    ]
    assert len(expected) > 40 and collect_runs(texts, rule) == expected


def test_finds_minimum_length_run_for_every_period_and_alignment():
    for period in [*range(1, 35), 63, 64, 65, 128, 129]:
        length = max(24, 3 * period)
        run_words = [n % period for n in range(length)]
        texts = [
            [*range(1000, 1000 + prefix_len), *run_words, 999]
            for prefix_len in range(70)
        ]
        assert [run[1:] for run in collect_runs(texts)] == [(length, period)] * 70
        assert not collect_runs([text[:-2] for text in texts])


def test_comparison_count_is_linear_for_long_runs(monkeypatch):
    match_lengths = []
    original_matching = periodic_runs._matching

    def matching_spy(*args):
        match_lengths.append(original_matching(*args))
        return match_lengths[-1]

    monkeypatch.setattr(periodic_runs, "_matching", matching_spy)
    unit = [0] * 20_000 + [1]
    inner_runs = [(n * len(unit), 20_000, 1) for n in range(4)]
    assert collect_runs([unit * 4]) == [
        inner_runs[0],
        (0, 4 * len(unit), len(unit)),
        *inner_runs[1:],
    ]
    assert sum(map(sum, match_lengths)) < 10 * len(unit)


def test_collapse_runs_matches_reference_on_edge_case_texts(spark):
    repetitive_text = f"{generate_text(3, 30)}\n" + "Buy\tnow  ça 🙂 " * 9 + "Buy NOW"
    texts = [
        *EDGE_CASE_TEXTS,
        repetitive_text,
        repetitive_text,
        "x " * 23,
        "x " * 24,
        "x\xa0" * 50,
    ]
    texts.append(f"{generate_text(4, 70)} " * 3)
    runs = [reference_runs(words_of(text)) for text in texts]
    actual = collect_by_id(
        collapse_runs(documents(spark, texts)), "n_words", "runs", "collapsed"
    )
    assert [bool(doc_runs) for doc_runs in runs[-6:]] == [
        True,
        True,
        False,
        True,
        False,
        True,
    ]
    assert actual == [
        (len(words), doc_runs, reference_collapse(words, doc_runs))
        for words, doc_runs in zip(map(words_of, texts), runs)
    ]


def test_stripping_preserves_whitespace_and_other_columns(spark):
    rng = random.Random(8)
    texts = ["Title\n\n" + "Buy  now\n" * 12 + "\tThe end. ", *EDGE_CASE_TEXTS]
    for _ in range(150):
        words = generate_nested_repeats(rng) + generate_nested_repeats(rng)
        texts.append(
            "".join("aé🙂"[n] + rng.choice([" ", "\n", "\t ", "\r\n"]) for n in words)
        )
    stripped_df = strip_repeated_runs(documents(spark, texts))
    expected_df = documents(spark, map(plain_strip, texts))
    assert sorted(stripped_df.collect()) == sorted(expected_df.collect())
    assert collect_by_id(stripped_df, "text")[0] == "Title\n\nBuy  now\n\tThe end. "


def test_finds_long_period_run_at_end_of_long_text(spark):
    prefix = generate_text(5, 100_000)
    unit = f"again {generate_text(6, 29_999)}"
    [row] = collapse_runs(
        documents(spark, [f"{prefix} end {unit} {unit} {unit}"])
    ).collect()
    assert (
        row.runs == [(100_001, 90_000, 30_000)]
        and row.collapsed == f"{prefix} end {unit}"
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_df(
        spark, "doc_id long, text string", [(1, "a " * 30)] * 2 + [(None, "a " * 30)]
    )
    assert collapse_runs(docs_df).collect() == [(1, 30, [(0, 30, 1)], "a")] * 2
    assert collapse_runs(docs_df.limit(0)).count() == 0
    assert strip_repeated_runs(docs_df).collect() == [
        (1, "a "),
        (1, "a "),
        (None, "a "),
    ]
    assert strip_repeated_runs(docs_df.limit(0)).collect() == []


def test_most_repeated_run_breaks_ties_by_earliest_start(spark):
    texts = ["a b " * 15 + "c " * 24 + "d e " * 24, "no run"]
    result_df = collapse_runs(documents(spark, texts)).withColumn(
        "top", most_repeated_run()
    )
    assert collect_by_id(result_df, "top") == [(30, 24, 1), None]
