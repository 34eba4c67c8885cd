"""Collocation mining for phrases such as names, terms and boilerplate.

A phrase's score is the minimum Dice coefficient over its two-way splits, in parts per million.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm import tasks
from chartlake.llm.suffix_trees import count_phrases
from chartlake.operators.joins import lookup_join

_PHRASE_KEYS = ["phrase", "lang"]
# Ratio of input rows to retained rows in each ranking task.
_RANKING_FAN_IN = 64


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Find the ``top`` multi-word phrases per language, with the counts used to score them.

    Returns ``lang``, a 1-based ``rank`` and the columns of :func:`score_phrases`. Ties are broken
    by descending count, then by phrase in byte order. As in :func:`count_phrases`, texts are never
    truncated, null texts are treated as empty, null languages become ``und`` and duplicate rows
    are each counted. Empty input yields empty output, and other columns are ignored.
    """
    counts = count_phrases(docs, max_words, min_count)
    nested = nested_phrases(counts, nested_percent)
    scored = score_phrases(counts).join(nested, _PHRASE_KEYS, "left_anti")
    ranked = _top_k_per_language(scored, top, counts.count())
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split, taking the leftmost on ties.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts, and ``n``
    is the language's total word count.
    """

    def alias_counts(phrase_col: str, count_col: str) -> DataFrame:
        return counts.select(
            "lang", F.col("phrase").alias(phrase_col), F.col("count").alias(count_col)
        )

    splits = (
        counts.filter(F.col("n_words") > 1)
        .withColumnRenamed("count", "a")
        .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
        .withColumn("first", _slice_words(F.col("phrase"), F.col("k")))
        .withColumn(
            "rest", _slice_words(F.col("phrase"), F.col("k") - F.col("n_words"))
        )
    )
    splits = lookup_join(splits, alias_counts("first", "l"), ["first", "lang"])
    splits = lookup_join(splits, alias_counts("rest", "r"), ["rest", "lang"])
    score = F.call_function(
        "div",
        _cast_to_decimal("a") * 2_000_000,
        _cast_to_decimal("l") + _cast_to_decimal("r"),
    )
    min_split = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = splits.groupBy(*_PHRASE_KEYS, "a").agg(min_split.alias("cut"))
    word_totals = counts.filter(F.col("n_words") == 0).select(
        "lang", F.col("count").alias("n")
    )
    return lookup_join(
        scored.select(*_PHRASE_KEYS, "a", "cut.l", "cut.r", "cut.score"),
        word_totals,
        "lang",
    )


def nested_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """Return phrases contained in a longer phrase that has at least ``percent``% of their count."""
    subphrase = _slice_words(
        _slice_words(F.col("phrase"), F.col("end")), -F.col("size")
    )
    enclosing_counts = (
        counts.filter(F.col("n_words") > 2)
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
        .withColumn("end", F.explode(F.sequence("size", "n_words")))
        .groupBy(subphrase.alias("phrase"), "lang")
        .agg(F.max("count").alias("longer"))
    )
    is_nested = _cast_to_decimal("longer") * 100 >= _cast_to_decimal("count") * percent
    return (
        counts.join(enclosing_counts, _PHRASE_KEYS)
        .filter(is_nested)
        .select(_PHRASE_KEYS)
    )


def _slice_words(phrase: Column, count: Column) -> Column:
    """Return the first ``count`` words, or the last ``-count`` words if it is negative."""
    return F.call_function("substring_index", phrase, F.lit(" "), count)


def _cast_to_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(20, 0)")


def _top_k_per_language(scored: DataFrame, top: int, max_rows: int) -> DataFrame:
    """Select the top phrases in salted stages, so no task sorts all phrases of a large language."""
    sort_keys = F.desc("score"), F.desc("a"), "phrase"
    while True:
        n_buckets = max(-(-max_rows // (_RANKING_FAN_IN * top)), 1)
        window = Window.partitionBy(
            "lang", tasks.hash_partition_id(n_buckets, "phrase", F.lit(n_buckets))
        )
        ranked = scored.withColumn(
            "rank", F.row_number().over(window.orderBy(*sort_keys))
        )
        scored = ranked.filter(F.col("rank") <= top)
        max_rows = n_buckets * top
        if n_buckets == 1:
            return scored
