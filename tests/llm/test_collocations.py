from __future__ import annotations

import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import collocations, queries, suffix_trees
from chartlake.llm.collocations import mine_collocations, nested_phrases, score_phrases
from chartlake.llm.plain_sql import PHRASE_COLLOCATIONS_SQL
from chartlake.llm.suffix_trees import count_phrases, first_fit_decreasing
from tests.builders import assert_rows, make_df, collect_sorted_rows
from tests.comparing import assert_tables_equal, data_dir
from tests.llm.corpus import (
    make_edge_case_corpus,
    generate_text,
    add_conflicting_columns,
)

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"


def make_corpus_df(spark, rows: list[tuple]):
    docs_df = add_conflicting_columns(make_df(spark, "lang string, text string", rows))
    return docs_df.withColumns(
        dict.fromkeys(["part", "bytes", "count", "phrase"], F.lit("clash"))
    )


def reference_counts(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for pos in range(len(words)):
                ngram_sizes = range(min(4, len(words) - pos) + 1)
                counts["und" if lang is None else lang].update(
                    words[pos : pos + n] for n in ngram_sizes
                )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    ranked = []
    for lang, freq in reference_counts(rows).items():
        candidates = [
            p for p, count in freq.items() if len(p) > 1 and count >= min_count
        ]
        subphrases = (
            (p[i:j], p) for p in candidates for j in range(len(p) + 1) for i in range(j)
        )
        nested = {
            sub for sub, p in subphrases if sub != p and 100 * freq[p] >= 80 * freq[sub]
        }
        scored = []
        for p in set(candidates) - nested:
            splits = ((k, freq[p[:k]], freq[p[k:]]) for k in range(1, len(p)))
            score, _, left, right = min(
                (2_000_000 * freq[p] // (x + y), k, x, y) for k, x, y in splits
            )
            scored.append((" ".join(p), freq[p], left, right, freq[()], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return ranked


def test_sample_corpus_collocations_match_reference(spark):
    rows = collect_sorted_rows(
        queries.read_table(spark, data_dir("sf0.01"), "documents"), "lang", "text"
    )
    expected = reference_collocations(rows, 30, 2000)
    result_df = queries.phrase_collocations(spark, data_dir("sf0.01"))
    assert len(expected) > 100 and {dtype for _, dtype in result_df.dtypes} == {
        "string",
        "bigint",
    }
    assert_rows(result_df, expected)


def test_query_matches_reference_sql(spark, tmp_path):
    tied_text = "Zz top. É é; 🙂 x\x0bｚ y! no no no no no, New\tYork  City? new york"
    rows = [
        (lang, text)
        for text in [*make_edge_case_corpus(), *[tied_text] * 30]
        for lang in ("en", "und", None)
    ]
    make_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = connection.sql(PHRASE_COLLOCATIONS_SQL).to_arrow_table()
    assert expected.num_rows > 100
    assert_tables_equal(
        queries.phrase_collocations(spark, str(tmp_path)).toArrow(), expected
    )


def test_multi_stage_ranking_matches_reference_on_edge_cases_and_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(collocations, "_RANKING_FAN_IN", 8)
    tied_text = "Zz top. É é; 🙂 x\x0bｚ y! no no no no no, New\tYork  City? new york"
    rows = [(lang, text) for text in make_edge_case_corpus() for lang in ("en", None)]
    rows += [
        (lang, tied_text) for lang in ("", "", "", "und", "und", None, "two words")
    ]
    result_df = mine_collocations(make_corpus_df(spark, rows), min_count=3, top=40)
    assert_rows(result_df, reference_collocations(rows, 3, 40))


def test_small_budget_extends_hot_prefixes_without_changing_counts(spark, monkeypatch):
    budget = 16_384
    max_group_bytes = []
    pack_slots = suffix_trees._pack_slots

    def pack_slots_spy(cells, budget):
        groups_df = (
            pack_slots(cells, budget)
            .dropna()
            .groupBy("lang", "group")
            .sum("slot_bytes")
        )
        max_group_bytes.append(groups_df.agg(F.max("sum(slot_bytes)")).first()[0] or 0)
        return pack_slots(cells, budget)

    monkeypatch.setattr(suffix_trees, "_pack_slots", pack_slots_spy)
    monkeypatch.setattr(suffix_trees, "FAN_OUT", 16)
    rows = [
        ("en", generate_text(seed, 60).replace(" ", " of the ")) for seed in range(60)
    ]
    rows += [("en", "of the " + "long" * budget)] * 12
    expected = [
        ("en", " ".join(phrase), len(phrase), count)
        for phrase, count in reference_counts(rows)["en"].items()
        if count >= 5
    ]
    assert_rows(
        count_phrases(make_corpus_df(spark, rows), min_count=5, budget_bytes=budget),
        expected,
    )
    assert len(max_group_bytes) > 1 and budget / 2 < max(max_group_bytes) <= budget


def test_slots_are_packed_largest_first_within_the_budget():
    assert first_fit_decreasing(np.array([3, 11, 6, 7, 4, 1]), 10).tolist() == [
        3,
        -1,
        2,
        3,
        2,
        5,
    ]


def test_counts_near_int64_max_are_scored_exactly(spark):
    large_count = 5 * 2**60
    counts = [
        ("", 0, 2**63 - 1),
        ("x", 1, large_count + 1),
        ("x x", 2, large_count),
        ("x x x", 3, large_count // 5 * 4 - 1),
    ]
    counts_df = make_df(spark, COUNTS_SCHEMA, [("en", *row) for row in counts])
    scores = dict(collect_sorted_rows(score_phrases(counts_df), "phrase", "score"))
    assert scores == {"x x": 999_999, "x x x": 799_999}
    assert (
        nested_phrases(counts_df, 80).count() == 0
        and nested_phrases(counts_df, 79).count() == 1
    )


@pytest.mark.parametrize("rows", [[], [("en", None), (None, ""), ("de", " .\t! ")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert mine_collocations(make_corpus_df(spark, rows), min_count=1).count() == 0
