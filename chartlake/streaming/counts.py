"""Exact video counts, updated incrementally as snapshots arrive.

Distinct counts are not additive, so each job keeps an observation log alongside its counts. Both
jobs are idempotent when a batch is replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.times import hour_start, parse_date, utc_date
from chartlake.operators.joins import lookup_join
from chartlake.operators.snapshots import (
    daily_category_titles,
    explode_tags,
    parse_fetch_time,
)
from chartlake.operators.tally import ObservedMetrics
from chartlake.operators.trailing import (
    count_per_window,
    merge_bitmasks,
    with_window_bitmask,
)
from chartlake.schemas import DATE, LONG, STRING, TIMESTAMP
from chartlake.session import run_concurrently
from chartlake.sources.scratch import scratch
from chartlake.sources.streams import run_batches
from chartlake.sources.tables import no_rows, parquet_table

_HOUR_SCHEMA = schemas.struct_of(day=DATE, hour_start=TIMESTAMP)
_HOURLY_COUNTS_SCHEMA = schemas.extend_schema(
    _HOUR_SCHEMA, category=STRING, n_rows=LONG, n_videos=LONG
)
# ``hour`` is ``hour_start`` in epoch seconds. Data skipping works on numbers, but not on timestamps.
_HOURLY_OBSERVATIONS_SCHEMA = schemas.extend_schema(
    _HOUR_SCHEMA,
    hour=LONG,
    category_id=STRING,
    partition_dt=STRING,
    id=STRING,
    n_rows=LONG,
    batch=LONG,
)
_PARTITION_HOURS_SCHEMA = schemas.struct_of(partition_dt=STRING, hour=LONG)
_CATEGORY_TITLES_SCHEMA = schemas.struct_of(
    category_id=STRING, partition_dt=STRING, category=STRING
)

_WEEKLY_COUNTS_SCHEMA = schemas.struct_of(as_of=DATE, tag=STRING, counted=LONG)
_TAG_OBSERVATIONS_SCHEMA = schemas.struct_of(partition_dt=DATE, id=STRING, tags=STRING)


class HourlyCategoryCounts:
    """Snapshot and distinct video counts per fetch hour and same-day category title.

    Snapshots are logged by category id, and an hour is recomputed from that log whenever it gets
    new snapshots or titles, so a category list may arrive later than its snapshots. ``hours``
    indexes the fetch hours of each date partition, so a late list only reads the affected hours.
    """

    def __init__(
        self, spark: SparkSession, root: str, read_categories: Callable[[], DataFrame]
    ):
        self.counts = parquet_table(
            spark, f"{root}/counts", _HOURLY_COUNTS_SCHEMA, "day"
        )
        self.sightings = parquet_table(
            spark, f"{root}/sightings", _HOURLY_OBSERVATIONS_SCHEMA, "day", ["hour"]
        )
        self.hours = parquet_table(
            spark, f"{root}/hours", _PARTITION_HOURS_SCHEMA, "partition_dt"
        )
        self.titles = parquet_table(spark, f"{root}/titles", _CATEGORY_TITLES_SCHEMA)
        self.checkpoint = f"{root}/checkpoint"
        self.read_categories = read_categories

    def read(self) -> DataFrame:
        return self.counts.read(missing_ok=True).drop("day")

    def follow(self, snapshots: DataFrame, trigger_interval: str | None = None) -> None:
        """Process all available snapshots, or run indefinitely if ``trigger_interval`` is set."""
        if self.sightings.exists():
            self.recount()
        projected = snapshots.select("id", "category_id", "fetch_time", "partition_dt")
        run_batches(projected, self.add, self.checkpoint, trigger_interval)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Log a micro-batch and update its hours. The logged batch id lets replays be deduplicated."""
        observations = (
            parse_fetch_time(batch)
            .withColumn("hour_start", hour_start("fetch_time"))
            .groupBy("hour_start", "category_id", "partition_dt", "id")
            .agg(F.count("*").alias("n_rows"))
            .withColumns(
                {"day": utc_date("hour_start"), "batch": F.lit(batch_id).cast("long")}
            )
            .withColumn("hour", F.unix_seconds("hour_start"))
        )
        with scratch(self.counts.spark) as materialize:
            metrics = ObservedMetrics(observations, hours=F.collect_set("hour"))
            observations = materialize(metrics.rows)
            hours = observations.select(_PARTITION_HOURS_SCHEMA.names).distinct()
            appends = partial(self.sightings.append, observations), partial(
                self.hours.append, hours
            )
            run_concurrently(self.counts.spark, appends)
            self.recount(metrics["hours"])

    def recount(self, hours: Collection[int] = ()) -> None:
        """Recompute the given fetch hours, plus any whose snapshots have a new category title."""
        with scratch(self.counts.spark) as materialize:
            titles = materialize(daily_category_titles(self.read_categories()).dropna())
            new_titles = titles.subtract(self.titles.read(missing_ok=True))
            changed_days = [
                day for (day,) in new_titles.select("partition_dt").distinct().collect()
            ]
            if changed_days:
                affected_hours = (
                    self.hours.read_partitions(changed_days).select("hour").distinct()
                )
                hours = {*hours, *(hour for (hour,) in affected_hours.collect())}
            if days := {datetime.fromtimestamp(hour, UTC).date() for hour in hours}:
                observations = self.sightings.read_partitions(days).filter(
                    F.col("hour").isin(*hours)
                )
                counts = (
                    lookup_join(
                        observations.distinct(), titles, ["category_id", "partition_dt"]
                    )
                    .groupBy(*_HOUR_SCHEMA.names, "category")
                    .agg(
                        F.sum("n_rows").alias("n_rows"),
                        F.count_distinct("id").alias("n_videos"),
                    )
                )
                existing = self.counts.read_partitions(days)
                unchanged = existing.filter(~F.unix_seconds("hour_start").isin(*hours))
                self.counts.replace(counts.unionByName(unchanged), days)
            if changed_days:
                self.titles.append(new_titles)


class WeeklyTagCounts:
    """Distinct video counts per non-empty tag for the trailing week ending on each ``as_of`` date.

    A batch writes only its new observations and count deltas. The deltas (``gains``) are merged
    into the counts every ``fold_every`` batches and when the stream has caught up.
    """

    def __init__(
        self, spark: SparkSession, root: str, days: int = 7, fold_every: int = 24
    ):
        deltas_schema = schemas.extend_schema(_WEEKLY_COUNTS_SCHEMA, batch=LONG)
        self.counts = parquet_table(
            spark, f"{root}/counts", _WEEKLY_COUNTS_SCHEMA, "as_of"
        )
        self.gains = parquet_table(spark, f"{root}/gains", deltas_schema, "batch")
        self.sightings = parquet_table(
            spark,
            f"{root}/sightings",
            _TAG_OBSERVATIONS_SCHEMA,
            "partition_dt",
            sort_by=["id"],
        )
        self.checkpoint = f"{root}/checkpoint"
        self.days, self.fold_every = days, fold_every

    def read(self) -> DataFrame:
        counts = self.counts.read(missing_ok=True)
        pending = self._unfolded()
        return (
            _sum_tag_counts(counts.union(self.gains.read(pending).drop("batch")))
            if pending
            else counts
        )

    def follow(self, snapshots: DataFrame, trigger_interval: str | None = None) -> None:
        """Process all available snapshots, or run indefinitely if ``trigger_interval`` is set."""
        run_batches(
            snapshots.select(_TAG_OBSERVATIONS_SCHEMA.names),
            self.add,
            self.checkpoint,
            trigger_interval,
        )
        self.fold()

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, committing its deltas with the batch id before logging its rows."""
        observations = (
            batch.select(parse_date().alias("partition_dt"), "id", "tags")
            .dropna()
            .distinct()
        )
        with scratch(self.counts.spark) as materialize:
            new_rows = materialize(observations)
            days = self.sightings.partitions_of(new_rows)
            if self.sightings.exists():
                logged = self.sightings.read_partitions(days)
                new_rows = materialize(
                    new_rows.join(logged, _TAG_OBSERVATIONS_SCHEMA.names, "left_anti")
                )
            if not self.gains.holds_batch(batch_id):
                deltas = self._gains(new_rows, days).withColumn(
                    "batch", F.lit(batch_id)
                )
                self.gains.replace(deltas, batch_id=batch_id)
            self.sightings.append(new_rows)
        if len(self._unfolded()) >= self.fold_every:
            self.fold()

    def fold(self) -> None:
        """Merge pending deltas into the counts, recording the last batch id to avoid double counting."""
        if pending := self._unfolded():
            deltas = self.gains.read_partitions(pending).drop("batch")
            self.counts.merge(deltas, _sum_tag_counts, max(pending))
        if merged_batches := self.gains.partitions():
            self.gains.replace(
                no_rows(self.gains.spark, self.gains.schema), merged_batches
            )

    def _unfolded(self) -> list[int]:
        last_batch_id = self.counts.last_batch()
        return [
            batch_id
            for batch_id in map(int, self.gains.partitions())
            if batch_id > last_batch_id
        ]

    def _gains(self, new_rows: DataFrame, days: list[date]) -> DataFrame:
        """Count each (video, tag, week) not already covered by a logged row within a week of the batch."""
        offsets = [timedelta(days=n) for n in range(-self.days, self.days + 1)]
        logged = self.sightings.read_partitions(
            {day + offset for day in days for offset in offsets}
        )
        history = lookup_join(
            logged, new_rows.select("id").distinct(), "id", "left_semi"
        )
        old_masks = self._weeks(history).withColumnRenamed("bits", "old")
        new_bits = F.col("bits").bitwiseAND(F.bitwise_not(F.zeroifnull("old")))
        joined = self._weeks(new_rows).join(old_masks, ["id", "tag", "block"], "left")
        return count_per_window(joined.withColumn("bits", new_bits), "tag")

    def _weeks(self, observations: DataFrame) -> DataFrame:
        masks = merge_bitmasks(
            with_window_bitmask(observations, self.days), "id", "tags"
        )
        return merge_bitmasks(explode_tags(masks, keep_empty=False), "id", "tag")


def _sum_tag_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("as_of", "tag").agg(F.sum("counted").alias("counted"))
