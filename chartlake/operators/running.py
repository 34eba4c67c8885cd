"""Running aggregates over keys that are too large for one window partition.

Each key's rows are split into consecutive buckets. One window runs within each bucket, a second
runs over the per-bucket aggregates, and the results are combined. For any key, a window partition
holds at most one bucket of rows or one row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over each key's preceding rows (null for the first row).

    ``order_col`` must be unique within a key, and ``bucket`` must be non-decreasing in that order.
    """
    return _aggregate_preceding_rows(
        df, keys, order_col, bucket, F.max(value_col), F.max, F.greatest, output_col
    )


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over each key's preceding rows; see :func:`with_preceding_max`."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.zeroifnull(left) + F.zeroifnull(right)

    return _aggregate_preceding_rows(
        df, keys, order_col, bucket, F.sum(value_col), F.sum, null_safe_add, output_col
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    row_agg: Column,
    bucket_agg: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(*(F.col("_bucket")[key] for key in keys))
        .orderBy("_bucket._number")
        .rowsBetween(*preceding_frame)
    )
    # Wrap the join key in a struct so that its fields are compared null-safely.
    bucketed_df = df.withColumn("_bucket", F.struct(*keys, bucket.alias("_number")))
    preceding_buckets_df = (
        bucketed_df.groupBy("_bucket")
        .agg(row_agg.alias("_total"))
        .select("_bucket", bucket_agg("_total").over(bucket_window).alias("_carried"))
    )
    return (
        bucketed_df.withColumn("_local", row_agg.over(row_window))
        .join(preceding_buckets_df, "_bucket")
        .select(
            *df.columns, combine(F.col("_carried"), F.col("_local")).alias(output_col)
        )
    )
