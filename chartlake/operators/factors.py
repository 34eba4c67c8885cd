"""Non-negative factorisation of a sparse matrix stored as a DataFrame with one row per entry."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.sources.scratch import Materializer

# Exclusive upper bound for the integers used as initial factors.
_INIT_RANGE = 1_000


def factorize(
    entries: DataFrame, k: int, iterations: int, seed: int, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Compute ``k`` ``factors`` per row and column whose dot products approximate the matrix.

    ``entries`` has a row key, a column key and a ``value``; missing entries are zero. The method
    is alternating least squares with negative factors set to zero (Berry et al., "Algorithms and
    applications for approximate nonnegative matrix factorization", 2007). Both factor matrices stay
    distributed, so neither has to fit on one machine. Returns (row factors, column factors).
    """
    row_key, col_key = entries.drop("value").columns
    initial = [
        F.pmod(F.xxhash64(col_key, F.lit(seed), F.lit(i)), _INIT_RANGE)
        for i in range(k)
    ]
    keys = entries.select(col_key).distinct()
    col_factors = keep(
        keys.withColumn("factors", F.array(initial).cast("array<double>"))
    )
    row_factors = keep(_solve_factors(entries, col_factors, row_key, k))
    for _ in range(iterations):
        col_factors = keep(_solve_factors(entries, row_factors, col_key, k))
        row_factors = keep(_solve_factors(entries, col_factors, row_key, k))
    return row_factors, col_factors


def factor_sums(weight: Column, k: int) -> Column:
    """Build an aggregate that sums ``factors`` element-wise, weighted by ``weight``."""
    return F.array([F.sum(weight * F.col("factors")[i]) for i in range(k)])


def _solve_factors(
    entries: DataFrame, fixed_factors: DataFrame, key: str, k: int
) -> DataFrame:
    """Solve for the least-squares factors of each ``key``, clipping negative values to zero."""
    inverse = np.linalg.pinv(_gram_matrix(fixed_factors, k))
    sums = (
        lookup_join(entries, fixed_factors, fixed_factors.columns[0])
        .groupBy(key)
        .agg(factor_sums(F.col("value"), k).alias("sums"))
    )

    def compute_factor(weights: Column) -> Column:
        products = F.zip_with(weights, "sums", lambda a, b: a * b)
        return F.greatest(
            F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0)
        )

    return sums.select(
        key, F.transform(F.lit(inverse.tolist()), compute_factor).alias("factors")
    )


def _gram_matrix(factors: DataFrame, k: int) -> np.ndarray:
    """Compute the k by k Gram matrix of the factors, the only data collected to the driver."""
    terms = factors.select("factors", F.posexplode("factors").alias("i", "factor"))
    gram = np.zeros((k, k))
    for i, sums in terms.groupBy("i").agg(factor_sums(F.col("factor"), k)).collect():
        gram[i] = sums
    return gram
