"""Joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import utc_date


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table without sending a hot key to a single task.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution
    splits the skewed partitions of ``df``, unless the join shares its shuffle with an adjacent
    step, such as an aggregation on the same key. Wrapping the join key in an array preserves the
    matches and gives the join its own shuffle, so skew handling always applies.
    """
    first, *other_keys = keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        F.element_at(F.array(first), 1) == F.element_at(F.array(aliases[first]), 1)
    ]
    conditions += [F.col(key) == F.col(aliases[key]) for key in other_keys]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Join each row to its key's ``value`` as of its ``time``, or null before the first version.

    ``versions`` has the ``key``, ``time`` and ``value`` columns, with one row per key and time.
    Validity intervals are split at midnight, so a row is only compared with intervals from its own
    day and a hot key is distributed across days.
    """
    key_day = [F.col(key).alias("_key"), utc_date(time).alias("_day")]
    changes = versions.select(*key_day, F.col(time).alias("_from"), value)
    start_values = _start_of_day_values(df.select(key_day).distinct(), changes, value)
    # The start-of-day value has a null ``_from``, so it sorts first.
    day_window = Window.partitionBy("_key", "_day").orderBy("_from")
    unchanged = F.col("_from").isNotNull() & F.lag(value).over(day_window).eqNullSafe(
        F.col(value)
    )
    intervals = (
        changes.unionByName(start_values, allowMissingColumns=True)
        .withColumn("_repeats", unchanged)
        .filter(~F.col("_repeats"))
        .withColumn("_until", F.lead("_from").over(day_window))
    )
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (utc_date(time) == F.col("_day"))
        & (F.col("_from").isNull() | (F.col("_from") <= F.col(time)))
        & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    )
    return df.join(intervals, join_condition, "left").select(*df.columns, value)


def _start_of_day_values(
    key_days: DataFrame, changes: DataFrame, value: str
) -> DataFrame:
    """Return the latest ``value`` from earlier days for each key and day in either table."""
    earlier = (
        Window.partitionBy("_key")
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        key_days.unionByName(changes, allowMissingColumns=True)
        .groupBy("_key", "_day")
        .agg(F.max(F.struct("_from", value)).alias("_last"))
        .select("_key", "_day", F.max("_last").over(earlier)[value].alias(value))
    )
