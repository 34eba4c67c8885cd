"""Incremental sessionization of each video's chart appearances."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.times import time_bucket, utc_date
from chartlake.operators.snapshots import parse_fetch_time
from chartlake.sources.scratch import scratch
from chartlake.sources.streams import run_batches
from chartlake.sources.tables import parquet_table

SESSIONS_SCHEMA = schemas.struct_of(
    id=schemas.STRING,
    stay_start=schemas.TIMESTAMP,
    stay_end=schemas.TIMESTAMP,
    n_rows=schemas.LONG,
    peak_views=schemas.LONG,
)


class ChartSessions:
    """Chart sessions per video. A session ends when the video is absent for more than ``gap``.

    The table is partitioned by each session's current end date. A batch can only extend or merge
    sessions of its own videos that are within ``gap`` of its rows, so older partitions are not read
    and only the affected partitions are rewritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = timedelta(hours=12)
    ):
        schema = schemas.extend_schema(SESSIONS_SCHEMA, end_day=schemas.DATE)
        self.table = parquet_table(
            spark, f"{root}/stays", schema, "end_day", sort_by=["id"]
        )
        self.checkpoint = f"{root}/checkpoint"
        self.gap_seconds = int(gap.total_seconds())

    def read(self) -> DataFrame:
        return self.table.read(missing_ok=True).select(SESSIONS_SCHEMA.names)

    def follow(self, snapshots: DataFrame, trigger_interval: str | None = None) -> None:
        projected = snapshots.select("id", "fetch_time", "view_count")
        run_batches(projected, self.add, self.checkpoint, trigger_interval)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.holds_batch(batch_id):
            return
        # Rows in the same gap-sized time bucket always share a session. Pre-aggregating them limits
        # skew: even the hottest video is left with one row per bucket.
        partial_sessions = (
            parse_fetch_time(batch)
            .groupBy("id", time_bucket("fetch_time", self.gap_seconds))
            .agg(
                *_session_aggregates(
                    F.col("fetch_time"),
                    F.col("fetch_time"),
                    F.lit(1),
                    F.col("view_count"),
                )
            )
            .select(SESSIONS_SCHEMA.names)
        )
        with scratch(self.table.spark) as materialize:
            partial_sessions = materialize(partial_sessions)
            lookback_start = F.timestamp_add(
                "SECOND", F.lit(-self.gap_seconds), F.min("stay_start")
            )
            min_day = partial_sessions.agg(
                utc_date(lookback_start).cast("string")
            ).first()[0]
            if min_day is None:
                return
            recent_days = [day for day in self.table.partitions() if day >= min_day]
            days = (
                self._days_reached(
                    self.table.read_partitions(recent_days), partial_sessions
                )
                if recent_days
                else []
            )
            existing = self.table.read_partitions(days).select(SESSIONS_SCHEMA.names)
            self.table.replace(
                self._united(existing.unionByName(partial_sessions)), days, batch_id
            )

    def _days_reached(
        self, sessions: DataFrame, partial_sessions: DataFrame
    ) -> list[date]:
        gap = F.lit(timedelta(seconds=self.gap_seconds))
        bounds = partial_sessions.groupBy("id").agg(
            (F.min("stay_start") - gap).alias("earliest"),
            (F.max("stay_end") + gap).alias("latest"),
        )
        overlaps = (F.col("stay_end") >= F.col("earliest")) & (
            F.col("stay_start") <= F.col("latest")
        )
        affected_days = sessions.join(bounds, "id").filter(overlaps).select("end_day")
        return self.table.partitions_of(
            affected_days.union(partial_sessions.select(utc_date("stay_end")))
        )

    def _united(self, partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("id").orderBy("stay_start", "stay_end")
        previous_end = F.max("stay_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("stay_start") - F.unix_micros(previous_end)
        return (
            partial_sessions.withColumn(
                "returns", gap_micros > self.gap_seconds * 1_000_000
            )
            .withColumn("stay", F.count_if("returns").over(window))
            .groupBy("id", "stay")
            .agg(
                *_session_aggregates(
                    *(F.col(name) for name in SESSIONS_SCHEMA.names[1:])
                )
            )
            .withColumn("end_day", utc_date("stay_end"))
        )


def _session_aggregates(
    start: Column, end: Column, row_count: Column, views: Column
) -> list[Column]:
    return [
        F.min(start).alias("stay_start"),
        F.max(end).alias("stay_end"),
        F.sum(row_count).alias("n_rows"),
        F.max(views).alias("peak_views"),
    ]
