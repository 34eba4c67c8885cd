"""Detect and redact leaked credentials so that a model cannot memorize them.

Three regex patterns are reported wherever they match. In addition, every value in a credential
context is scored by :mod:`guess_cost`, which distinguishes random keys and human passwords from
prose and placeholders. Word costs come from corpus frequencies, so no per-language word list is
needed. The word counts stay in a DataFrame and are joined to the candidate words of each distinct
value. Every table here grows with the corpus, so none is broadcast.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm import guess_cost, tasks
from chartlake.llm.guess_cost import Segment
from chartlake.llm.words import hash_terms
from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import materialize

# Maps each kind to its regex, the capture group of the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
SECRET_KINDS = [*SECRET_PATTERNS, "strong", "weak"]
STRONG_BITS = 40.0

_PASSWORD_PATTERN = "pass(?:word|wd|phrase|code)|pwd"
_SECRET_NAME_PATTERN = rf"{_PASSWORD_PATTERN}|secret|token|credentials?|(?:api|access|private|secret)[_-]?key|(?:\b|_)pass"
_UNQUOTED_VALUE_PATTERN = r"""[^\s"',;]{4,}(?<![.)])"""
_VALUE_PATTERN = (
    rf"""(?:"([^"\n]{{4,}})"|'([^'\n]{{4,}})'|["']?({_UNQUOTED_VALUE_PATTERN}))"""
)
# Credential contexts: assigned to a secret-like name, after a CLI option or header, in a sentence
# (unless the value is all letters), and in a URL. The last matched group is the value.
_CONTEXT_PATTERNS = [
    rf"""(?:{_SECRET_NAME_PATTERN})["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
    rf"(?:--(?:{_SECRET_NAME_PATTERN})|authorization: *(?:bearer|basic)) +{_VALUE_PATTERN}",
    rf"(?:{_PASSWORD_PATTERN}) (?:is|was):? (?![a-z]*[.,;:!?)]*(?:\s|$)){_VALUE_PATTERN}",
    r"://[^\s/:@]+:([^\s/@]+)@",
]
_CONTEXT_RE = re.compile("|".join(_CONTEXT_PATTERNS), re.ASCII | re.IGNORECASE)
# Every secret or context pattern match contains one of these, while most texts contain none.
_PREFILTER_PATTERN = "(?i:pass|pwd|secret|token|credential|key|authorization)|://[^/@]*@|AKIA|[0-9a-f]{32}"
# Variables, format fields and masks.
_PLACEHOLDER_RE = re.compile(
    r"\$\{.*\}|\$[A-Z_]+|<.*>|\{.*\}|\[.*\]|%\(?\w+\)?[s%]?|[xX*#._•-]+"
)

_SPAN_FIELDS = "start: long, end: long"
_CLASSIFICATION_FIELDS = "kind: string, bits: double, patterns: array<string>"
_FINDINGS_TYPE = (
    f"array<struct<{_SPAN_FIELDS}, {_CLASSIFICATION_FIELDS}, value_start: long>>"
)
# Chunk size (characters) and batch size (bytes) for extracting candidate words from values.
_CHUNK_CHARS = 256
_CHUNK_BATCH_BYTES = 1 << 15


def find_secrets(docs: DataFrame, strong_bits: float = STRONG_BITS) -> DataFrame:
    """Return ``doc_id`` and ``findings`` per document, sorted by start, then ``SECRET_KINDS`` order.

    A finding has a ``start`` and an exclusive ``end`` in code points, and a ``kind``. An ``assign``
    finding spans the whole match, including the name; other kinds span only the secret. The secret
    itself always begins at ``value_start``.

    Matches of one pattern are leftmost and non-overlapping, but different kinds may overlap. A value
    in a credential context is ``strong`` if it scores at least ``strong_bits`` and ``weak``
    otherwise, and is reported with its ``bits`` and the ``patterns`` of its segments, unless it is
    a placeholder or plain words. The secrets themselves are not returned.

    Null or empty texts have no findings, and texts and values are never truncated. Each row with a
    non-null id yields one row, including duplicates. Empty input yields empty output, and other
    columns are ignored.
    """
    return _scan_documents(docs, strong_bits).drop("text_digest")


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    kinds: Collection[str] = tuple(SECRET_KINDS),
) -> DataFrame:
    """Replace secrets of the given ``kinds`` with ``mask``, preserving their key names.

    Overlapping or adjacent secrets share one mask. Every row with a non-null id is retained, with
    all other columns and characters unchanged; null text stays null. Only the few rows that match
    the prefilter (e.g. contain "password") are joined to the findings; the rest are not shuffled.
    """

    def redact(batch: pa.RecordBatch) -> list[str | None]:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        return [
            text and _mask_secrets(text, findings or (), mask, kinds)
            for text, findings in rows
        ]

    findings_df = (
        _scan_documents(docs, STRONG_BITS)
        .filter(F.size("findings") > 0)
        .groupBy("text_digest")
    )
    findings_df = materialize(
        findings_df.agg(F.first("findings").alias("findings"))
    ).hint("merge")
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    is_candidate = F.col("text").rlike(_PREFILTER_PATTERN).eqNullSafe(True)
    digest = F.unhex(F.sha2("text", 256)).alias("text_digest")
    candidates = valid_docs.filter(is_candidate).select(
        F.struct("*").alias("row"), digest
    )
    text = tasks.map_column(docs.sparkSession, redact, "string", "row.text", "findings")
    joined = lookup_join(candidates, findings_df, "text_digest", "left")
    redacted = joined.select(F.inline(F.array(F.col("row").withField("text", text))))
    return valid_docs.filter(~is_candidate).union(redacted)


def _scan_documents(docs: DataFrame, strong_bits: float) -> DataFrame:
    """Return the :func:`find_secrets` output, plus ``text_digest`` for each candidate text."""
    texts = tasks.select_texts(docs)
    values_type = f"array<struct<{_SPAN_FIELDS}, value: string>>"
    schema = f"doc_id long, text_digest binary, shaped {_FINDINGS_TYPE}, values {values_type}"
    with tasks.steps(docs.sparkSession) as keep:
        scanned = tasks.map_batches(texts, _scan, schema, "text")
        scanned = keep(scanned.withColumn("row", F.monotonically_increasing_id()))
        occurrences = scanned.select("row", F.inline("values"))
        occurrences = occurrences.withColumn("digest", F.unhex(F.sha2("value", 256)))
        values = keep(occurrences.select("digest", "value").distinct())
        classified = classify_values(values, keep(_count_words(texts)), strong_bits)
        secrets = keep(classified.dropna(subset="kind"))
        value_start = F.col("start").alias("value_start")
        finding = F.struct("start", "end", "kind", "bits", "patterns", value_start)
        scored = lookup_join(occurrences.drop("value"), secrets.hint("merge"), "digest")
        scored = scored.groupBy("row").agg(F.collect_list(finding).alias("priced"))
        all_findings = F.concat(
            "shaped", F.coalesce("priced", F.array().cast(_FINDINGS_TYPE))
        )
        joined = scanned.join(scored.hint("merge"), "row", "left")
        findings = _sort_findings(all_findings).alias("findings")
        return materialize(joined.select("doc_id", "text_digest", findings))


def classify_values(
    values: DataFrame, word_counts: DataFrame, strong_bits: float
) -> DataFrame:
    """Return ``digest``, ``kind``, ``bits`` and ``patterns`` for each ``value``.

    ``kind`` is null if the value is not a secret.
    """

    def extract_candidate_words(batch: pa.RecordBatch) -> list:
        chunk_words = enumerate(
            map(guess_cost.possible_words, batch["piece"].to_pylist())
        )
        row_words = list(
            {(row, word) for row, candidates in chunk_words for _, word in candidates}
        )
        words = pa.array([word for _, word in row_words], pa.string())
        row_idx = pa.array([row for row, _ in row_words], pa.int64())
        return [batch["digest"].take(row_idx), words, _term_hashes(words)]

    def classify_batch(batch: pa.RecordBatch) -> list:
        results = []
        for value, word_costs in zip(
            batch["value"].to_pylist(), batch["words"].to_pylist()
        ):
            segments = guess_cost.min_cost_segments(value, dict(word_costs or ()))
            bits = guess_cost.total_bits(segments)
            kind = "strong" if bits >= strong_bits else "weak"
            patterns = [segment.pattern for segment in segments]
            results.append(
                (None if _is_harmless(value, segments) else kind, bits, patterns)
            )
        return [batch["digest"], *zip(*results)]

    # Chunks overlap by the maximum word length, so long values span batches without losing words.
    max_chunk_chars = _CHUNK_CHARS + guess_cost.LONGEST_WORD
    chunk_pattern = F.lit(rf"(?s)(?=(.{{1,{max_chunk_chars}}})).{{1,{_CHUNK_CHARS}}}")
    chunk = F.explode(F.regexp_extract_all("value", chunk_pattern))
    chunks = values.select("digest", chunk.alias("piece"))
    schema = "digest binary, word string, hash long"
    candidate_words = tasks.map_batches(
        chunks, extract_candidate_words, schema, "piece", _CHUNK_BATCH_BYTES
    )
    total_words = word_counts.agg(F.sum("count")).first()[0] or 1
    word_cost = F.struct("word", F.log2(F.lit(total_words) / F.col("count")))
    words = lookup_join(candidate_words, word_counts.hint("merge"), "hash").groupBy(
        "digest"
    )
    words = words.agg(F.map_from_entries(F.collect_set(word_cost)).alias("words"))
    with_words = values.join(words.hint("merge"), "digest", "left")
    schema = "digest binary, kind string, bits double, patterns array<string>"
    return tasks.map_batches(with_words, classify_batch, schema, "value")


def _prefilter_texts(texts: pa.Array) -> dict[int, str]:
    """Return the texts that may contain a secret, keyed by row index in the batch."""
    rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()
    return {row: texts[row].as_py().decode(errors="replace") for row in rows}


def _scan(batch: pa.RecordBatch) -> list:
    digests = [None] * len(batch)
    pattern_findings = [[]] * len(batch)
    values = [[]] * len(batch)
    for row, text in _prefilter_texts(batch["text"]).items():
        digests[row] = hashlib.sha256(batch["text"][row].as_buffer()).digest()
        pattern_findings[row] = [
            (*match.span(), kind, None, None, match.start(group))
            for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        values[row] = [
            (*m.span(m.lastindex), m[m.lastindex]) for m in _CONTEXT_RE.finditer(text)
        ]
    return [batch["doc_id"], digests, pattern_findings, values]


def _mask_secrets(
    text: str, findings: Iterable[dict], mask: str, kinds: Collection[str]
) -> str:
    parts, prev_end = [], 0
    for start, end in sorted(
        (f["value_start"], f["end"]) for f in findings if f["kind"] in kinds
    ):
        if start > prev_end or not parts:
            parts.append(text[prev_end:start])
        prev_end = max(prev_end, end)
    return mask.join([*parts, text[prev_end:]])


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the ``hash`` and ``count`` of each word (run of letters) in the corpus.

    Credential context matches are excluded so that leaked secrets are not counted as words.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        candidates = _prefilter_texts(batch["text"])
        clean = batch["text"].take(
            np.setdiff1d(np.arange(len(batch)), list(candidates))
        )
        redacted = pa.array(
            [_CONTEXT_RE.sub(" ", text) for text in candidates.values()], pa.string()
        )
        return list(
            np.unique(
                np.append(_term_hashes(clean), _term_hashes(redacted)),
                return_counts=True,
            )
        )

    counts = tasks.map_batches(
        texts.select("text"), count_batch, "hash long, count long", "text"
    )
    return counts.groupBy("hash").agg(F.sum("count").alias("count"))


def _term_hashes(texts: pa.Array) -> np.ndarray:
    return next(hash_terms(texts, ())).hashes.view(np.int64)


def _is_harmless(value: str, segments: list[Segment]) -> bool:
    """Return whether a value is a placeholder, one corpus word, or a multi-word name or phrase."""

    def classify_segment(segment: Segment) -> str:
        token = value[segment.start : segment.end]
        if segment.pattern in ("word", "common") and token.isalpha():
            return segment.pattern[0]
        return "?" if token.strip(" ._-") else "_"

    signature = "".join(map(classify_segment, segments))
    return bool(
        _PLACEHOLDER_RE.fullmatch(value) or re.fullmatch("w|[wc](_[wc])+", signature)
    )


def _sort_findings(findings: Column) -> Column:
    def add_sort_key(finding: Column) -> Column:
        rank = F.array_position(F.lit(SECRET_KINDS), finding.kind)
        return F.struct(
            finding.start.alias("start"), rank.alias("rank"), finding.alias("finding")
        )

    return F.array_sort(F.transform(findings, add_sort_key)).finding
