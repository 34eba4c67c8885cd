"""Test language model scores against brute force and the quality filter against held-out labels."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartlake.llm import dealing, lasso, quality
from chartlake.llm.backoff import count_ngrams, score_corpus, score_documents
from chartlake.llm.queries import classify_quality, read_table
from chartlake.sources.scratch import materialize
from tests.builders import make_df, collect_sorted_rows
from tests.comparing import data_dir
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_corpus,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def tokenize_and_pad(text: str | None, order: int) -> list:
    return [None] * (order - 1) + (text or "").encode().lower().split()


def reference_log_scores(
    corpus: list, texts: list, order: int, excluded_count: int
) -> list[float]:
    counts = Counter()
    for words in (tokenize_and_pad(text, order) for text in corpus):
        counts[()] += len(words) - order + 1
        counts.update((None,) * n for n in range(1, order) if len(words) >= order)
        for end in range(order, len(words) + 1):
            counts.update(tuple(words[end - n : end]) for n in range(1, order + 1))

    def score_ngram(ngram: tuple) -> float:
        ngram_count, context_count = (
            max(counts[g] - excluded_count, 0) for g in (ngram, ngram[:-1])
        )
        if len(ngram) == 1:
            return (ngram_count + 1) / (context_count + 1)
        return (
            ngram_count / context_count if ngram_count else 0.4 * score_ngram(ngram[1:])
        )

    return [
        sum(
            math.log(score_ngram(tuple(words[n - order : n])))
            for n in range(order, len(words) + 1)
        )
        for words in (tokenize_and_pad(text, order) for text in texts)
    ]


def test_corpus_scores_match_brute_force(spark):
    texts = [
        *make_edge_case_corpus(),
        *(generate_text(seed, seed % 40, 200) for seed in range(200)),
    ]
    scores_df = score_corpus(documents(spark, texts))
    assert collect_by_id(scores_df, "log_score") == pytest.approx(
        reference_log_scores(texts, texts, 3, 1)
    )
    assert collect_by_id(scores_df, "n_words", "perplexity")[:3] == [(0, None)] * 3


def test_multilevel_shuffle_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(dealing, "FAN_OUT", 3)
    texts = [generate_text(seed, 60, 200) for seed in range(100)]
    scores_df = score_corpus(documents(spark, texts, parts=7))
    assert collect_by_id(scores_df, "log_score") == pytest.approx(
        reference_log_scores(texts, texts, 3, 1)
    )


@pytest.mark.parametrize("buckets", [1, 512, 513, 90_000, 20_000_000])
def test_batch_fan_out_is_bounded_for_any_bucket_count(buckets):
    bucket_ids = np.random.default_rng(0).integers(buckets, size=100_000)
    packed_columns = dealing.BucketShuffler(buckets, {"value": np.int64}).deal(
        bucket_ids, bucket_ids
    )
    assert len(packed_columns[0]) <= dealing.FAN_OUT


@pytest.mark.parametrize("order", [1, 4])
def test_scores_new_documents_against_corpus_counts(spark, order):
    corpus = [generate_text(seed, 80, 50) for seed in range(50)]
    texts = [corpus[0], generate_text(99, 80, 50), "never seen before", None]
    scores_df = score_documents(
        documents(spark, texts), count_ngrams(documents(spark, corpus), order)
    )
    assert collect_by_id(scores_df, "log_score") == pytest.approx(
        reference_log_scores(corpus, texts, order, 0)
    )


@pytest.mark.parametrize("texts", [[], [None, " "], ["word"]])
def test_scores_empty_and_single_word_corpora(spark, texts):
    scores = collect_by_id(score_corpus(documents(spark, texts)), "log_score")
    assert scores == pytest.approx(reference_log_scores(texts, texts, 3, 1))


def test_score_corpus_shuffles_ngrams_once_per_block(spark, monkeypatch):
    shuffled_ngrams = []
    original_gathered = dealing.BucketShuffler.gathered

    def spy_gathered(shuffler: dealing.BucketShuffler, bucketed_df):
        if "ngrams" in shuffler.fields:
            shuffled_ngrams.extend(shuffler.unpack(bucketed_df.toArrow())[0])
        return original_gathered(shuffler, bucketed_df)

    monkeypatch.setattr(dealing.BucketShuffler, "gathered", spy_gathered)
    score_corpus(documents(spark, [generate_text(0, 200, 50)]))
    assert set(Counter(shuffled_ngrams).values()) == {1}


def test_score_corpus_matches_leave_one_out_scoring_on_stored_counts(spark):
    rows = list(enumerate(make_edge_case_corpus()))
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [*rows, *rows[:5], (None, generate_text(2, 50))],
    )
    expected_df = score_documents(
        docs_df, count_ngrams(docs_df, min_count=2), leave_one_out=True
    )
    scores = collect_sorted_rows(score_corpus(docs_df))
    assert scores == collect_sorted_rows(expected_df) and len(scores) == len(rows) + 5


def test_counts_prejoined_to_corpus_can_score_new_documents(spark):
    corpus = [generate_text(seed, 80, 50) for seed in range(50)]
    texts = [corpus[0], generate_text(99, 80, 50), "never seen before", None]
    model = count_ngrams(documents(spark, corpus), keep_joined=materialize)
    assert collect_sorted_rows(model.table) == collect_sorted_rows(
        count_ngrams(documents(spark, corpus)).table
    )
    scores_df = score_documents(documents(spark, texts), model)
    assert collect_by_id(scores_df, "log_score") == pytest.approx(
        reference_log_scores(corpus, texts, 3, 0)
    )


def test_held_out_accuracy(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    predictions_df = classify_quality(docs_df, labels_df.filter("doc_id % 3 != 0"))
    assert predictions_df.count() == docs_df.count()
    held_out = predictions_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    for name in ("quality", "toxic"):
        is_correct = [(row[f"p_{name}"] >= 0.5) == row[name] for row in held_out]
        assert sum(is_correct) / len(is_correct) >= 0.95
    clean_kept_flags = [row.kept for row in held_out if row.quality and not row.toxic]
    assert sum(clean_kept_flags) / len(clean_kept_flags) >= 0.97


def test_sparse_site_priors_shrink_towards_parent_level(spark):
    rng = random.Random(0)
    rates = {(f"h{n}", path): n / 19 for n in range(20) for path in "ab"}
    rates |= {("mixed", "good"): 0.95, ("mixed", "bad"): 0.05}
    rows = [
        (*site, float(rng.random() < rate))
        for site, rate in rates.items()
        for _ in range(60)
    ]
    rows += [
        ("alone", "a", 0.0),
        ("pair", "a", 0.0),
        ("pair", "a", 0.0),
        ("h19", "new", 0.0),
    ]
    scored_df = make_df(spark, "host string, path string, own double", rows)
    scored_df = quality.with_site_priors(scored_df, {"own": "prior"}, materialize)
    priors = {
        (r.host, r.path): r[2]
        for r in scored_df.groupBy("host", "path").avg("prior").collect()
    }
    assert priors["alone", "a"] == pytest.approx(
        sum(row[2] for row in rows) / len(rows), abs=0.01
    )
    assert priors["h0", "a"] < 0.05 < priors["pair", "a"] < priors["alone", "a"]
    assert priors["h19", "new"] > 0.9
    assert priors["mixed", "bad"] < 0.3 and priors["mixed", "good"] > 0.7


def reference_priors(rows: list[tuple[str, str, float]]) -> list[float]:
    """Compute two-level, leave-one-out empirical Bayes priors in plain Python."""

    def get_scores(*site: str) -> list[float]:
        return [row[2] for row in rows if row[: len(site)] == site]

    def shrink_mean(
        values: list[float], prior_mean: float, strength: float, *excluded: float
    ) -> float:
        total = sum(values) - sum(excluded)
        count = len(values) - len(excluded)
        return (total + strength * prior_mean) / (count + strength)

    def estimate_strength(groups: list[tuple[list[float], float]]) -> float:
        groups = [
            (len(values), sum(values), p) for values, p in groups if len(values) > 1
        ]
        overdispersion = sum(
            (total - n * p) ** 2 / (n * p * (1 - p)) - 1 for n, total, p in groups
        )
        return sum(n - 1 for n, _, _ in groups) / overdispersion - 1

    global_mean = shrink_mean(get_scores(), 0.5, 1)
    sites = {row[:2] for row in rows}
    host_strength = estimate_strength(
        [(get_scores(host), global_mean) for host in {host for host, _ in sites}]
    )
    sibling_sites = [site for site in sites if get_scores(*site) != get_scores(site[0])]
    path_strength = estimate_strength(
        [
            (get_scores(*s), shrink_mean(get_scores(s[0]), global_mean, host_strength))
            for s in sibling_sites
        ]
    )
    return [
        shrink_mean(
            get_scores(host, path),
            shrink_mean(get_scores(host), global_mean, host_strength, score),
            path_strength,
            score,
        )
        for host, path, score in rows
    ]


def test_priors_match_empirical_bayes_reference(spark):
    rng = random.Random(1)
    sites = [
        (f"h{n}", path, n % 5 / 8 + rng.random() / 2)
        for n in range(14)
        for path in "abc"
    ]
    sampled_sites = rng.choices(
        sites[:-2], [rng.random() ** 3 for _ in sites[:-2]], k=900
    )
    rows = [
        (host, path, 0.9 * (rng.random() < rate) + 0.05)
        for host, path, rate in sampled_sites
    ]
    indexed_rows = [(n, *row, 1 - row[2]) for n, row in enumerate(rows)]
    scored_df = make_df(
        spark,
        "id long, host string, path string, good double, bad double",
        indexed_rows,
    )
    priors_df = quality.with_site_priors(
        scored_df, {"good": "p", "bad": "q"}, materialize
    )
    assert collect_by_id(priors_df, "p") == pytest.approx(
        reference_priors(rows), rel=1e-4
    )
    assert collect_by_id(priors_df, "q") == pytest.approx(
        [1 - p for p in reference_priors(rows)], rel=1e-4
    )


def test_lasso_selects_only_features_whose_gradient_reaches_l1_penalty():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(3000), rng.random((3000, 300)) < 0.05]).astype(
        np.uint8
    )
    target = 1.0 * (features[:, 1:6].any(axis=1) ^ (rng.random(3000) < 0.03))
    fit = lasso.fit(features, target, np.zeros(301))
    gradient = fit.errors @ features - lasso.L2_PENALTY * fit.weights
    gradient_ratio = np.abs(gradient) / lasso.l1_penalty(
        3000 * features.var(axis=0), fit.noise
    )
    assert np.flatnonzero(fit.weights).tolist() == [0, 1, 2, 3, 4, 5]
    assert (
        gradient_ratio[1:6] == pytest.approx(1, abs=0.02)
        and gradient_ratio[6:].max() < 1
    )


def test_model_learns_all_predictive_words_beyond_per_pass_limit(spark, monkeypatch):
    monkeypatch.setattr(quality, "_WORDS_PER_PASS", 16)
    # Synthetic toxic words, too short to produce stem features.
    toxic_words = [f"z{first}{second}" for first in "bcdfgh" for second in "jklmnp"]
    texts = [
        f"{generate_text(n, 30)} {toxic_words[n // 3 % 36] if n % 3 == 0 else 'zoo'}"
        for n in range(2160)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, 1, int(n % 3 == 0)) for n in range(2160)]
    )
    model = quality.train_text_model(documents(spark, texts), labels_df)
    unseen_texts = pa.array(
        [f"{generate_text(-1, 30)} {word}" for word in [*toxic_words, "zoo"]]
    )
    assert (model.evidence(unseen_texts)[:, 1] > 1).tolist() == [True] * 36 + [False]


@pytest.mark.parametrize(
    "labels", [[], [(9, 1, 0), (9, 1, None), (10, None, None), (99, 0, 1)]]
)
def test_keeps_all_nonblank_texts_without_informative_labels(spark, labels):
    texts = make_edge_case_corpus()
    docs_df = documents(spark, texts).withColumns(
        {"source": F.lit(None), "lang": F.lit("en")}
    )
    predictions_df = classify_quality(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_by_id(predictions_df, "kept") == [
        bool((text or "").strip()) for text in texts
    ]
    assert (
        classify_quality(
            docs_df.limit(0), make_df(spark, LABELS_SCHEMA, labels)
        ).count()
        == 0
    )


def test_parse_site_extracts_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/1?x=2",
        "http://a.example.org/2",
        "not a url",
        None,
    ]
    pages_df = make_df(spark, "url string", [(url,) for url in urls])
    sites_df = pages_df.select(*quality.parse_site(F.col("url")))
    assert list(map(tuple, sites_df.collect())) == [
        ("example.org", "en"),
        ("a.example.org", ""),
        (None, None),
        (None, None),
    ]
