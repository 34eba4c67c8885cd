"""A quality filter that combines a per-document text classifier with site-level priors.

A sparse logistic model, fitted on a bounded sample of labelled documents, scores a text from its
shape features and hashed words and stems. Its probabilities are then averaged over all documents of
each host and of each path within a host. Every average is shrunk towards its parent level, with a
strength estimated from the variance between sites, and serves as the prior for a Bayesian update.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm import arrays, lasso
from chartlake.llm.tasks import bounded_sample, map_batches, steps
from chartlake.llm.words import hash_terms, hash_words
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer, materialize

# Label columns of the training table, and the default positive rate for a label with no examples.
_LABELS = {"quality": 0.99, "toxic": 0.01}
# Byte classes whose frequencies are used as features; all other bytes count as symbols.
_BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\r",
    b"\n",
    b".?",
    b",;:'\"-",
]
_BYTE_CLASS_TABLE = bytes(
    next(
        (i for i, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SHAPE_QUANTILES = [0.005, 0.02, 0.05, 0.1, 0.3, 0.5, 0.7, 0.85, 0.9, 0.95, 0.98, 0.995]
# Stems are treated as separate words, so the model generalizes to unseen word forms.
_STEM_BYTES = range(4, 8)
# Maximum words added per label in each pass. Training stops when no new word would improve the fit.
_WORDS_PER_PASS = 256
_COUNT_BATCH_BYTES = 2 << 20
_PROBABILITY_EPSILON = 1e-6
_MAX_PRIOR_STRENGTH = 1e6


@dataclass(frozen=True)
class TextModel:
    """One logistic model per label, over binarized shape features and counts of selected words."""

    thresholds: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    base_rates: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        return _build_features(
            _shape_features(texts), _word_counts(texts, self.words), self.thresholds
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds per text and label, relative to the training sample's base rate."""
        return self.features(texts) @ self.weights - np.log(
            self.base_rates / (1 - self.base_rates)
        )


def train_text_model(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 16_000
) -> TextModel:
    """Fit on at most ``sample_docs`` documents with a ``quality`` or ``toxic`` in ``labels``.

    Every word and stem in the sample is a candidate feature. Spark computes their gradients from
    the residuals, and only those that exceed their L1 penalty (see :mod:`lasso`) enter the fit.

    A null label is unknown, and duplicate rows of ``labels`` are averaged. A label without examples
    of both classes contributes no evidence, and with no examples at all the model accepts any text.
    """

    def extract_targets_and_shapes(batch: pa.RecordBatch) -> np.ndarray:
        targets = [batch[name].fill_null(np.nan).to_numpy() for name in _LABELS]
        return np.column_stack([*targets, _shape_features(batch["text"])]).astype(
            np.float32
        )

    def count_words(words: np.ndarray) -> np.ndarray:
        counts = _featurize_sample(
            sample, lambda batch: _word_counts(batch["text"], words)
        )[1]
        return counts.reshape(len(example_ids), len(words))

    with steps(docs.sparkSession) as keep:
        sample = _labelled_sample(docs, labels, sample_docs, keep)
        example_ids, row_bytes = _featurize_sample(sample, extract_targets_and_shapes)
        width = len(_LABELS) + _shape_features(pa.array([b""])).shape[1]
        targets, shapes = np.hsplit(
            row_bytes.view(np.float32).reshape(-1, width), [len(_LABELS)]
        )
        quantile_input = shapes if len(example_ids) else np.zeros((1, shapes.shape[1]))
        thresholds = np.quantile(quantile_input, _SHAPE_QUANTILES, axis=0)
        learners = [_Learner(*label) for label in zip(targets.T, _LABELS.values())]
        words = np.empty(0, np.uint64)
        features = _build_features(
            shapes, np.empty((len(example_ids), 0), np.uint8), thresholds
        )
        while active := [learner for learner in learners if learner.refit(features)]:
            if not len(
                new_words := _select_candidate_words(
                    sample, example_ids, active, words, keep
                )
            ):
                break
            words, features = np.append(words, new_words), np.hstack(
                [features, count_words(new_words)]
            )
    weights = np.column_stack([learner.final_weights(features) for learner in learners])
    shape_weights, word_weights = np.vsplit(weights, [len(weights) - len(words)])
    selected = [i for i in np.argsort(words) if word_weights[i].any()]
    rates = np.array([learner.rate for learner in learners])
    return TextModel(
        thresholds,
        words[selected],
        np.vstack([shape_weights, word_weights[selected]]),
        rates,
    )


def classify_documents(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``kept``, and per label ``p_<label>`` and the site's ``prior_<label>``.

    A document is kept if ``p_quality`` is at least ``threshold`` and ``p_toxic`` is below it.
    A null or blank text is never kept. A null ``host`` or ``path`` is treated as a separate site.
    Texts are never truncated, each input row produces one output row, empty input produces empty
    output, and other columns are ignored.
    """
    return _classify_with_content_hash(docs, model, host, path, threshold).drop(
        "content"
    )


def filter_documents(
    docs: DataFrame,
    model: TextModel,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`classify_documents` keeps, with all their columns.

    Rows that share an id are each classified by their own text and site. Null ids are dropped.
    """
    accepted = _classify_with_content_hash(docs, model, host, path, threshold).filter(
        "kept"
    )
    accepted_keys = accepted.select(F.struct("doc_id", "content").alias("key"))
    content_hash = F.xxhash64(*_content_columns(host, path)).alias("content")
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash
    ).alias("key")
    rows = docs.dropna(subset="doc_id").select(
        join_key, F.struct(docs["*"]).alias("row")
    )
    return rows.join(accepted_keys, "key", "left_semi").select("row.*")


def parse_site(url: Column) -> tuple[Column, Column]:
    """A URL's host without ``www.`` and the first folder of its path; null if it is unreadable."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def with_site_priors(
    scored: DataFrame, priors: Mapping[str, str], keep: Materializer
) -> DataFrame:
    """Add a prior for each probability column, estimated from the row's ``host`` and ``path``.

    ``priors`` maps those columns to the names of their priors. Both levels are beta-binomial.
    Priors are leave-one-out, so that a row's own evidence is not counted twice.

    The site aggregates are materialized as one table and joined once: as a broadcast if Spark finds
    it small enough, and otherwise with the skewed site keys split.
    """
    sum_exprs = {"n": F.lit(1)} | {
        f"{prob_col}_total": F.col(prob_col) for prob_col in priors
    }
    paths = scored.groupBy("host", "path").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    paths = keep(paths)
    hosts = paths.groupBy("host").agg(
        *(F.sum(name).alias(f"host_{name}") for name in sum_exprs)
    )
    sites = keep(lookup_join(paths, hosts, "host"))
    n_rows, *totals = (
        total or 0 for total in paths.agg(*map(F.sum, sum_exprs)).first()
    )

    def estimate_prior(prob_col: str, global_rate: float) -> Column:
        total = F.col(f"{prob_col}_total")
        host_total = F.col(f"host_{prob_col}_total")
        host_strength = _estimate_prior_strength(
            hosts, F.col("host_n"), host_total, F.lit(global_rate)
        )

        def estimate_host_rate(excluded_total: Column, n_excluded: int) -> Column:
            smoothed_total = host_total - excluded_total + host_strength * global_rate
            return smoothed_total / (F.col("host_n") - n_excluded + host_strength)

        # Hosts with a single path carry no information about the variance between paths.
        sibling_paths = sites.filter(F.col("n") < F.col("host_n"))
        path_strength = _estimate_prior_strength(
            sibling_paths, F.col("n"), total, estimate_host_rate(F.lit(0.0), 0)
        )
        smoothed_total = (
            total
            - F.col(prob_col)
            + path_strength * estimate_host_rate(F.col(prob_col), 1)
        )
        rate = smoothed_total / (F.col("n") - 1 + path_strength)
        return F.least(
            F.greatest(rate, F.lit(_PROBABILITY_EPSILON)),
            F.lit(1 - _PROBABILITY_EPSILON),
        ).alias(priors[prob_col])

    prior_cols = [
        estimate_prior(prob_col, (total + 0.5) / (n_rows + 1))
        for prob_col, total in zip(priors, totals)
    ]
    return lookup_join(scored, sites, ["host", "path"]).select(
        *scored.columns, *prior_cols
    )


def _classify_with_content_hash(
    docs: DataFrame, model: TextModel, host: Column, path: Column, threshold: float
) -> DataFrame:
    """Return the output of :func:`classify_documents` plus each row's ``content`` hash."""

    def score_batch(batch: pa.RecordBatch) -> list:
        has_words = [bool(text.strip()) for text in batch["text"].to_pylist()]
        evidence = model.evidence(batch["text"])
        return [*batch.drop_columns("text").columns, has_words, *evidence.T]

    rows = docs.select(F.col("doc_id").cast("long"), *_content_columns(host, path))
    rows = rows.withColumn("content", F.xxhash64("host", "path", "text"))
    schema = "doc_id long, host string, path string, content long, has_words boolean"
    schema += "".join(f", {name} double" for name in _LABELS)
    text_only_probs = {
        f"own_{name}": _posterior(F.lit(float(rate)), name)
        for name, rate in zip(_LABELS, model.base_rates)
    }
    posteriors = {
        f"p_{name}": _posterior(F.col(f"prior_{name}"), name) for name in _LABELS
    }
    with steps(docs.sparkSession) as keep:
        scored = keep(map_batches(rows, score_batch, schema, "text")).withColumns(
            text_only_probs
        )
        priors = {f"own_{name}": f"prior_{name}" for name in _LABELS}
        scored = with_site_priors(scored, priors, keep).withColumns(posteriors)
        is_acceptable = (F.col("p_quality") >= threshold) & (
            F.col("p_toxic") < threshold
        )
        is_kept = (F.col("has_words") & is_acceptable).alias("kept")
        score_cols = [
            f"{prefix}_{name}" for name in _LABELS for prefix in ("p", "prior")
        ]
        return materialize(scored.select("doc_id", "content", is_kept, *score_cols))


def _estimate_prior_strength(
    groups: DataFrame, n: Column, total: Column, expected: Column
) -> float:
    """Estimate the parent level's weight as a document pseudo-count, by the method of moments.

    A group of size n has 1 + (n - 1) / (strength + 1) times the binomial variance.
    """
    variance_ratio = F.pow(total - n * expected, 2) / (
        n * expected * (1 - expected) + _PROBABILITY_EPSILON
    )
    overdispersion = (
        groups.filter(n > 1)
        .agg(F.try_divide(F.sum(variance_ratio - 1), F.sum(n - 1)))
        .first()[0]
        or 0
    )
    return (
        min(max(1 / overdispersion - 1, 1.0), _MAX_PRIOR_STRENGTH)
        if overdispersion > 0
        else _MAX_PRIOR_STRENGTH
    )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def _content_columns(host: Column, path: Column) -> list[Column]:
    """Return the classifier's input columns: ``host``, ``path`` and ``text``."""
    levels = {"host": host, "path": path}
    site_cols = [
        F.ifnull(level.cast("string"), F.lit("")).alias(name)
        for name, level in levels.items()
    ]
    return [*site_cols, _text_bytes()]


def _posterior(prior: Column, evidence_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(evidence_col) - F.log(prior / (1 - prior))))


def _shape_features(texts: pa.Array) -> np.ndarray:
    """Compute each text's byte class ratios, word count, bytes per word and repetition ratios."""
    data, bounds = arrays.flatten_binary(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    words = hash_words(texts)
    unigrams, _, trigrams = words.ngrams(3)
    rows = []
    spans = zip(pairwise(bounds.tolist()), pairwise(words.bounds.tolist()))
    for (start, end), (word_start, word_end) in spans:
        n_bytes = max(end - start, 1)
        n_words = max(word_end - word_start, 1)
        class_ratios = (
            np.bincount(byte_classes[start:end], minlength=len(_BYTE_CLASSES) + 1)
            / n_bytes
        )
        word_freqs = np.diff(arrays.run_bounds(np.sort(unigrams[word_start:word_end])))
        n_unique_trigrams = (
            len(arrays.run_bounds(np.sort(trigrams[word_start:word_end]))) - 1
        )
        repetition = (
            len(word_freqs) / n_words,
            word_freqs.max(initial=0) / n_words,
            n_unique_trigrams / n_words,
        )
        rows.append([*class_ratios, n_words, n_bytes / n_words, *repetition])
    return np.array(rows, np.float32)


def _word_counts(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """Count each of the sorted ``words`` in each text, log-scaled as the count's bit length."""
    # Prefilter on the low hash bits, which rejects nearly all other words with a single lookup.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[words.astype(np.uint16)] = True
    log_counts = np.zeros((len(texts), len(words)), np.uint8)
    for terms in hash_terms(texts, _STEM_BYTES):
        matches = np.flatnonzero(prefilter[terms.hashes.astype(np.uint16)])
        matches = matches[np.isin(terms.hashes[matches], words)]
        flat_idx = (np.searchsorted(terms.bounds, matches, "right") - 1) * len(words)
        flat_idx += np.searchsorted(words, terms.hashes[matches])
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        log_counts.flat[flat_idx] = np.frexp(counts)[1]
    return log_counts


def _build_features(
    shapes: np.ndarray, counts: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Build the feature matrix. One byte per feature keeps the sample within a few megabytes."""
    indicators = (shapes[:, None, :] > thresholds).reshape(len(shapes), thresholds.size)
    return np.hstack([np.ones((len(shapes), 1), np.uint8), indicators, counts])


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, limit: int, keep: Materializer
) -> DataFrame:
    """Sample distinct labelled texts, using each text's hash as its ``example`` id."""
    means = [F.avg(name).alias(name) for name in _LABELS]
    texts = docs.select("doc_id", _text_bytes())
    labelled = keep(
        labels.groupBy("doc_id").agg(*means).join(texts, "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(bounded_sample(labelled, "doc_id", limit))
    # Deduplicate by text, or every rare word in a heavily duplicated text would look predictive.
    deduplicated = texts.join(sampled_labels, "doc_id").groupBy("text").agg(*means)
    return keep(deduplicated.withColumn("example", F.xxhash64("text")))


def _featurize_sample(
    sample: DataFrame, featurize: Callable[[pa.RecordBatch], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted example ids and the concatenated bytes of their feature rows."""

    def featurize_batch(batch: pa.RecordBatch) -> list:
        return [batch["example"], [row.tobytes() for row in featurize(batch)]]

    table = map_batches(
        sample, featurize_batch, "example long, row binary", "text"
    ).toArrow()
    table = table.sort_by("example")
    return table["example"].to_numpy(), arrays.flatten_binary(table["row"])[0]


class _Learner:
    """Training state for one label as features are added. ``rate`` is its smoothed base rate."""

    def __init__(self, target: np.ndarray, default_rate: float):
        self.known = ~np.isnan(target)
        self.target = target[self.known]
        self.rate = (float(self.target.sum()) + default_rate) / (len(self.target) + 1)
        self.fit = lasso.LassoFit(
            np.log([self.rate / (1 - self.rate)]), self.target - self.rate
        )

    def refit(self, features: np.ndarray) -> bool:
        """Refit with a warm start. Return False if the target is empty or constant."""
        initial_weights = np.pad(
            self.fit.weights, (0, features.shape[1] - len(self.fit.weights))
        )
        self.fit = lasso.LassoFit(initial_weights, self.fit.errors)
        if target_varies := len(np.unique(self.target)) > 1:
            self.fit = lasso.fit(features[self.known], self.target, initial_weights)
        return target_varies

    def final_weights(self, features: np.ndarray) -> np.ndarray:
        """Refit the selected features without the L1 penalty, which biases weights towards zero."""
        weights = self.fit.weights.copy()
        selected = np.append(True, self.fit.weights[1:] != 0)
        if selected[1:].any():
            selected_features = features[np.ix_(self.known, selected)]
            weights[selected] = lasso.fit(
                selected_features, self.target, weights[selected], sparse=False
            ).weights
        return weights


def _select_candidate_words(
    sample: DataFrame,
    example_ids: np.ndarray,
    learners: list[_Learner],
    fitted_words: np.ndarray,
    keep: Materializer,
) -> np.ndarray:
    """Return the sorted hashes of the unfitted words whose gradient most exceeds the L1 penalty."""
    has_label = np.array([learner.known for learner in learners])
    residuals = np.zeros(has_label.shape)
    residuals[has_label] = np.concatenate([learner.fit.errors for learner in learners])

    def aggregate_batch(batch: pa.RecordBatch) -> list:
        term_groups = list(hash_terms(batch["text"], _STEM_BYTES))
        terms = pa.array(
            np.concatenate([group.hashes for group in term_groups])
        ).dictionary_encode()
        text_idx = np.concatenate(
            [arrays.segment_ids(group.bounds) for group in term_groups]
        )
        pair_keys, counts = np.unique(
            text_idx << 32 | terms.indices.to_numpy(), return_counts=True
        )
        example_idx = np.searchsorted(example_ids, batch["example"].to_numpy())[
            pair_keys >> 32
        ]
        words = terms.dictionary.to_numpy()
        log_counts = np.frexp(counts)[1]
        values = log_counts * has_label[:, example_idx]
        summands = (*(values * residuals[:, example_idx]), *values, *values**2)
        is_new = ~np.isin(words, fitted_words)
        sums = [
            np.bincount(pair_keys & 0xFFFFFFFF, summand, len(words))[is_new]
            for summand in summands
        ]
        return [words[is_new].view(np.int64), *sums]

    columns = [
        f"{name}{n}"
        for name in ("pull", "sum", "squares")
        for n in range(len(learners))
    ]
    schema = ", ".join(["word long", *(f"{column} double" for column in columns)])
    word_stats = map_batches(
        sample, aggregate_batch, schema, "text", _COUNT_BATCH_BYTES
    )
    word_stats = keep(
        word_stats.groupBy("word").agg(*(F.sum(name).alias(name) for name in columns))
    )
    selected = set()
    for n, learner in enumerate(learners):
        centred_sum_sq = F.abs(
            F.col(f"squares{n}") - F.col(f"sum{n}") ** 2 / len(learner.target)
        )
        score = F.abs(f"pull{n}") / lasso.l1_penalty(centred_sum_sq, learner.fit.noise)
        top_words = (
            word_stats.filter(score > 1)
            .orderBy(score.desc(), "word")
            .limit(_WORDS_PER_PASS)
        )
        selected |= {row.word for row in top_words.select("word").collect()}
    return np.sort(np.array(list(selected), np.int64).view(np.uint64))
