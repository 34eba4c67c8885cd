"""Top-k and ranking operators that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.sources.scratch import materialize

# Number of low bits in monotonically_increasing_id() that hold the row's position in its partition.
_POSITION_BITS = 33


def descending_order(by: str, *tie_break: str) -> list[Column]:
    """Build a sort order of ``by`` descending with nulls last, then ``tie_break`` ascending."""
    return [F.col(by).desc_nulls_last(), *(F.col(name).asc() for name in tie_break)]


def top_k(df: DataFrame, by: str, k: int, *tie_break: str) -> DataFrame:
    """Return the top ``k`` rows. Each task emits only its local top ``k``."""
    return df.orderBy(descending_order(by, *tie_break)).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], by: str, k: int, *tie_break: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank as ``place``.

    Spark limits each task to ``k`` rows per group before the shuffle, for ``k`` up to 1,000.
    """
    window = Window.partitionBy(*group_cols).orderBy(descending_order(by, *tie_break))
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def number_rows(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Assign consecutive 1-based row numbers by ``order``, which must have no ties.

    The rows are sorted across the cluster and materialized, so task retries cannot change their
    positions. Each partition's numbers are then offset by the row count of preceding partitions.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_part", F.shiftright("_id", _POSITION_BITS))
    window = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # One row per partition of the sort.
    offsets = (
        indexed.groupBy("_part")
        .count()
        .select(
            "_part", (F.sum("count").over(window) - F.col("count")).alias("_offset")
        )
    )
    position = F.col("_id") - F.shiftleft("_part", _POSITION_BITS)
    return indexed.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + position + 1).alias(output_col)
    )


def rank_by_count(
    df: DataFrame, count_col: str, output_col: str = "place"
) -> DataFrame:
    """Add a rank of 1 plus the number of rows with a higher ``count_col``, so ties share a rank.

    Positive counts that sum to N have fewer than sqrt(2N) distinct values. Only those are ranked
    and broadcast: under 1.5 million values when N is a trillion.
    """
    window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("_tied"))
        .select(
            count_col,
            (F.sum("_tied").over(window) - F.col("_tied") + 1).alias(output_col),
        )
    )
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, output_col)
