"""Fetch-level video metrics. Rows without a parseable ``fetch_time`` are ignored.

Fetches can be heavily skewed towards one video, so no window spans all of a video's fetches.
Timestamps are bucketed by hour, and only hourly aggregates are carried across buckets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.times import (
    HOUR_SECONDS,
    parse_timestamp,
    time_bucket,
    whole_seconds_between,
)
from chartlake.lake.pages import parse_pages, page_items
from chartlake.operators.distributions import exact_quantiles
from chartlake.operators.joins import lookup_join
from chartlake.operators.running import with_preceding_max
from chartlake.operators.snapshots import parse_fetch_time
from chartlake.sources.scratch import Materializer, materialize, scratch

_ITEM_ID_SCHEMA = schemas.struct_of(id=schemas.STRING)


def counter_regressions(videos: DataFrame, counter: str = "view_count") -> DataFrame:
    """Return the fetches where a video's counter was below its ``earlier_peak``."""
    counter_values = (
        parse_fetch_time(videos.dropna(subset=counter))
        .groupBy("id", "fetch_time")
        .agg(F.max(counter).alias(counter))
    )
    hour = time_bucket("fetch_time", HOUR_SECONDS)
    peaks = with_preceding_max(
        counter_values, ["id"], "fetch_time", hour, counter, "earlier_peak"
    )
    return peaks.filter(F.col(counter) < F.col("earlier_peak"))


def title_history(videos: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's non-empty titles.

    The current version has a null ``valid_to``, and reverting to an earlier title starts a new
    ``version``. Timestamp ties resolve to the greatest title. Most videos never change title, so
    only the fetches of retitled videos need sorting.
    """
    titled = videos.filter(F.col("title") != "").select("id", "title", "fetch_time")
    first_fetch = F.min("fetch_time").alias("valid_from")
    with scratch(videos.sparkSession) as keep:
        titles = keep(parse_fetch_time(titled).groupBy("id", "title").agg(first_fetch))
        retitled_ids = keep(
            titles.groupBy("id").count().filter(F.col("count") > 1).select("id")
        )
        fetches = parse_fetch_time(lookup_join(titled, retitled_ids, "id", "left_semi"))
        unchanged = lookup_join(titles, retitled_ids, "id", "left_anti").withColumn(
            "version", F.lit(1)
        )
        periods = _title_periods(fetches, keep).unionByName(
            unchanged, allowMissingColumns=True
        )
        return materialize(periods)


def _title_periods(fetches: DataFrame, keep: Materializer) -> DataFrame:
    titles = (
        fetches.groupBy("id", "fetch_time")
        .agg(F.max("title").alias("title"))
        .withColumn("hour", time_bucket("fetch_time", HOUR_SECONDS))
    )
    hour_window = Window.partitionBy("id", "hour").orderBy("fetch_time")
    title_runs = keep(
        titles.withColumn(
            "same", F.lag("title").over(hour_window).eqNullSafe(F.col("title"))
        )
        .filter(~F.col("same"))
        .select(
            "id",
            "hour",
            "title",
            F.col("fetch_time").alias("valid_from"),
            F.lead("fetch_time").over(hour_window).alias("next_in_hour"),
            F.row_number().over(hour_window).alias("run"),
        )
    )
    return (
        title_runs.join(_hour_boundary_context(title_runs), ["id", "hour"])
        .filter(F.col("run") > F.col("continued"))
        .select(
            "id",
            (F.col("earlier") + F.col("run") - F.col("continued"))
            .cast("int")
            .alias("version"),
            "title",
            "valid_from",
            F.coalesce("next_in_hour", "next_change").alias("valid_to"),
        )
    )


def _hour_boundary_context(title_runs: DataFrame) -> DataFrame:
    """Compute the context needed to merge title runs across hours, per video and hour.

    ``continued`` is 1 if the hour's first run continues the previous title. ``earlier`` counts the
    periods that started in earlier hours, and ``next_change`` is the first start in a later hour.
    """
    hourly_summary = title_runs.groupBy("id", "hour").agg(
        F.count("*").alias("n_runs"),
        F.min(F.struct("run", "title", "valid_from", "next_in_hour")).alias("first"),
        F.max_by("title", "run").alias("last_title"),
    )
    asc_window = Window.partitionBy("id").orderBy("hour")
    desc_window = Window.partitionBy("id").orderBy(F.desc("hour"))
    preceding_rows = (Window.unboundedPreceding, -1)
    is_continuation = (
        F.lag("last_title").over(asc_window).eqNullSafe(F.col("first.title"))
    )
    first_change = F.when(
        F.col("continued") == 1, F.col("first.next_in_hour")
    ).otherwise(F.col("first.valid_from"))
    n_prior_periods = F.sum(F.col("n_runs") - F.col("continued")).over(
        asc_window.rowsBetween(*preceding_rows)
    )
    return hourly_summary.withColumn("continued", is_continuation.cast("int")).select(
        "id",
        "hour",
        "continued",
        F.zeroifnull(n_prior_periods).alias("earlier"),
        F.min(first_change)
        .over(desc_window.rowsBetween(*preceding_rows))
        .alias("next_change"),
    )


def fetch_outages(
    videos: DataFrame, threshold_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Return the gaps between consecutive fetches, across all videos, that exceed the threshold.

    Such a gap cannot fit inside a time bucket as wide as the threshold, so only each bucket's first
    and last timestamps need a global sort: a few thousand rows per year.
    """
    bucket_bounds = (
        parse_fetch_time(videos.select("fetch_time"))
        .groupBy(time_bucket("fetch_time", threshold_seconds).alias("stretch"))
        .agg(F.min("fetch_time").alias("first"), F.max("fetch_time").alias("last"))
    )
    gaps = bucket_bounds.select(
        F.lag("last").over(Window.orderBy("stretch")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
    gap_micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.filter(gap_micros > threshold_seconds * 1_000_000).withColumn(
        "gap_seconds", whole_seconds_between("gap_start", "gap_end")
    )


def time_to_chart(videos: DataFrame) -> DataFrame:
    """Compute exact per-category quantiles of seconds from publication to first chart appearance.

    Each video is assigned its minimum category id. Videos that charted before publication or are
    missing either timestamp are excluded.
    """
    first_appearances = videos.groupBy("id", "category_id", "published_at").agg(
        F.min(parse_timestamp("fetch_time")).alias("charted")
    )
    delay = whole_seconds_between(
        F.min(parse_timestamp("published_at")), F.min("charted")
    )
    delays = first_appearances.groupBy("id").agg(
        F.min("category_id").alias("category_id"), delay.alias("delay")
    )
    quantiles = {
        "median_seconds": Fraction(1, 2),
        "p90_seconds": Fraction(9, 10),
        "max_seconds": Fraction(1),
    }
    return exact_quantiles(
        delays.filter(F.col("delay") >= 0),
        ["category_id"],
        "delay",
        quantiles,
        HOUR_SECONDS,
    ).withColumnRenamed("n", "n_videos")


def chart_positions(pages: DataFrame) -> DataFrame:
    """Aggregate each video's appearances and chart positions, counting duplicate pages once."""
    items = page_items(
        parse_pages(pages).withColumn("page_id", F.sha2("payload", 256)),
        _ITEM_ID_SCHEMA,
    )
    positions = items.select("page_id", "fetch_time", "position", "item.id").distinct()
    best_appearance = F.min(
        F.struct("position", parse_timestamp("fetch_time").alias("time"))
    )
    return positions.groupBy("id").agg(
        F.count("*").alias("appearances"),
        F.count_if(F.col("position") <= 10).alias("top_ten"),
        F.min("position").alias("best_position"),
        F.avg("position").alias("mean_position"),
        best_appearance["time"].alias("first_best_time"),
    )
