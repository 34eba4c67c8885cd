"""Histograms, word counts and exact quantiles."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.tags import words
from chartlake.operators.joins import lookup_join
from chartlake.operators.running import with_preceding_sum


def histogram(
    df: DataFrame, value_col: str, width: int = 5, origin: int = 0
) -> DataFrame:
    """Return ``bin_start``, ``n`` and ``proportion`` for each non-empty bin of an integer column.

    Bins include their lower bound and exclude their upper bound. Null values are ignored.
    """
    bin_start = F.col(value_col) - F.pmod(F.col(value_col) - origin, F.lit(width))
    bins = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(bin_start.alias("bin_start"))
        .agg(F.count("*").alias("n"))
    )
    return bins.withColumn("proportion", F.col("n") / bins.agg(F.sum("n")).scalar())


def term_frequencies(
    df: DataFrame,
    text: Column | str,
    stop_words: Collection[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each ``term`` in the texts with its occurrence count as ``weight``.

    The optional ``weight`` column gives each row's multiplicity, so duplicate texts only need to
    be tokenized once.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    return (
        df.select(F.explode(words(text)).alias("term"), row_weight.alias("times"))
        .filter(~F.col("term").isin(list(stop_words)))
        .groupBy("term")
        .agg(F.sum("times").alias("weight"))
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bucket_width: int,
) -> DataFrame:
    """Return, per key, ``n`` and the ceil(q * n)-th smallest value for each named quantile q.

    Spark's ``percentile`` collects a group's values in one task. This counts equal values first
    and ranks them in buckets of ``bucket_width``, so it scales to groups of any size.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_tied"))
    bucket = F.floor(F.col(value_col) / bucket_width)
    ranked = with_preceding_sum(counts, keys, value_col, bucket, "_tied", "_below")
    sizes = counts.groupBy(F.struct(*keys).alias("_key")).agg(F.sum("_tied").alias("n"))
    cum_count = F.col("_below") + F.col("_tied")

    def quantile(q: Fraction) -> Column:
        return F.min(
            F.when(
                cum_count * q.denominator >= F.col("n") * q.numerator, F.col(value_col)
            )
        )

    return (
        lookup_join(ranked.withColumn("_key", F.struct(*keys)), sizes, "_key")
        .groupBy(*keys, "n")
        .agg(*(quantile(q).alias(name) for name, q in quantiles.items()))
    )
