"""Distinct counts for many trailing windows in one pass.

A row dated d belongs to the windows ending on d through d + ``days``. Duplicating it per window
would multiply the shuffle size. Instead, window membership is encoded as a bitmask, so a video's
days are merged with a bitwise OR and exploded into windows only after counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import parse_date

# Dates are split into blocks of this many days, so each bitmask fits in a positive 64-bit integer.
_BLOCK_DAYS = 62


def with_window_bitmask(df: DataFrame, days: int) -> DataFrame:
    """Replace ``partition_dt`` with ``block`` and ``bits``, encoding the windows that contain it."""
    first_day = F.unix_date(parse_date())
    last_day = first_day + days
    blocks = F.sequence(
        F.floor(first_day / _BLOCK_DAYS), F.floor(last_day / _BLOCK_DAYS)
    )
    block_start = F.col("block") * _BLOCK_DAYS
    low_bit = F.greatest(first_day - block_start, F.lit(0))
    high_bit = F.least(last_day - block_start, F.lit(_BLOCK_DAYS - 1))
    return (
        df.withColumn("block", F.explode(blocks))
        .withColumn("bits", _bit(high_bit + 1) - _bit(low_bit))
        .drop("partition_dt")
    )


def merge_bitmasks(df: DataFrame, *keys: str) -> DataFrame:
    """Merge the window bitmasks with a bitwise OR, returning one row per key and block."""
    return df.groupBy(*keys, "block").agg(F.bit_or("bits").alias("bits"))


def count_per_window(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row count (``counted``) per key and window end date (``as_of``)."""
    mask_counts_df = df.groupBy(*keys, "block", "bits").count()
    exploded_df = mask_counts_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)))
    )
    as_of = F.date_from_unix_date(
        (F.col("block") * _BLOCK_DAYS + F.col("offset")).cast("int")
    )
    return (
        exploded_df.filter(F.bit_get("bits", "offset") == 1)
        .groupBy(as_of.alias("as_of"), *keys)
        .agg(F.sum("count").alias("counted"))
    )


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
