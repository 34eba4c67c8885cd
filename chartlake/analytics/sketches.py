"""Approximate aggregations using sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from chartlake import schemas
from chartlake.functions.times import parse_date
from chartlake.operators.snapshots import TrailingWindow, explode_tags
from chartlake.sources.tables import Table, parquet_table

TAG_SKETCH_SCHEMA = schemas.struct_of(
    tag=schemas.STRING, videos=BinaryType(), partition_dt=schemas.DATE
)

# 2^14 registers give a standard error of 0.8% in at most 16 KiB; a rare tag needs a few bytes.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch of this size overcounts by less than 0.04% of all occurrences.
_MAX_TRACKED_TAGS = 10_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def sketch_table(spark: SparkSession, path: str) -> Table:
    return parquet_table(spark, path, TAG_SKETCH_SCHEMA, "partition_dt")


def daily_tag_sketches(videos: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of video ids per day and lowercased tag."""
    tag_strings = videos.select(
        parse_date().alias("partition_dt"), "id", "tags"
    ).distinct()
    return (
        explode_tags(tag_strings)
        .groupBy("partition_dt", "tag")
        .agg(F.hll_sketch_agg(F.xxhash64("id"), _HLL_PRECISION).alias("videos"))
    )


def estimate_tag_reach(sketches: DataFrame, window: TrailingWindow) -> DataFrame:
    """Estimate each tag's distinct video count in the window by merging its daily sketches."""
    return (
        window.rows(sketches)
        .groupBy("tag")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("est_videos"),
            F.max("partition_dt").alias("last_day"),
        )
    )


def estimate_counter_quantiles(videos: DataFrame) -> DataFrame:
    """Return the non-null count and approximate p50, p90 and p99 per day and ``counter``."""
    summaries = videos.groupBy(parse_date().alias("partition_dt")).agg(
        *(
            F.struct(
                F.count(counter).alias("n"),
                F.percentile_approx(
                    counter, list(_QUANTILES.values()), _QUANTILE_ACCURACY
                ).alias("q"),
            ).alias(counter)
            for counter in schemas.COUNTERS
        )
    )
    quantile_cols = [
        F.col("summary.q")[i].alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return (
        summaries.unpivot("partition_dt", list(schemas.COUNTERS), "counter", "summary")
        .filter(F.col("summary.n") > 0)
        .select("partition_dt", "counter", "summary.n", *quantile_cols)
    )


def estimate_frequent_tags(videos: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return lowercased tags estimated to make up at least ``min_share`` of ``total`` occurrences.

    Each task builds one fixed-size sketch, so no tag rows are shuffled. The sketch never
    undercounts, so there are no false negatives.
    """
    occurrences = explode_tags(videos.select("tags"))
    partial_sketches = occurrences.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(
        F.expr(f"approx_top_k_accumulate(tag, {_MAX_TRACKED_TAGS})").alias("sketch"),
        F.count("*").alias("uses"),
    )
    merged_sketch = partial_sketches.agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TAGS})").alias("sketch"),
        F.sum("uses").alias("total"),
    )
    top_tags = F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_TAGS})")
    return merged_sketch.select(
        F.inline(top_tags).alias("tag", "est_count"), "total"
    ).filter(F.col("est_count") >= min_share * F.col("total"))
