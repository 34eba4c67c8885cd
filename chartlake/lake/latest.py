"""State table with one row per video, holding its latest title and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.times import utc_date
from chartlake.operators.snapshots import parse_fetch_time
from chartlake.sources.scratch import scratch
from chartlake.sources.tables import parquet_table

VIDEO_STATE_SCHEMA = schemas.struct_of(
    id=schemas.STRING,
    first_fetch=schemas.TIMESTAMP,
    fetch_time=schemas.TIMESTAMP,
    title=schemas.STRING,
    **dict.fromkeys(schemas.COUNTERS, schemas.LONG),
)

# The latest row is the maximum by these columns, so tie-breaking is independent of arrival order.
_RECENCY_COLUMNS = ("fetch_time", *schemas.COUNTERS, "title")


class LatestVideoState:
    """The latest state of each video, partitioned by the date of its latest fetch.

    Videos stop receiving updates once they leave the chart, so a merge rewrites only the few
    partitions with active videos and leaves the rest untouched.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.extend_schema(VIDEO_STATE_SCHEMA, last_day=schemas.DATE)
        self.table = parquet_table(spark, path, schema, "last_day", sort_by=["id"])

    def read(self) -> DataFrame:
        return self.table.read().select(VIDEO_STATE_SCHEMA.names)

    def merge(self, snapshots: DataFrame) -> None:
        """Idempotently upsert snapshots by ID. Late-arriving rows never overwrite newer ones."""
        updates = _get_latest_state(
            parse_fetch_time(snapshots).withColumn("first_fetch", F.col("fetch_time"))
        )
        if not self.table.partitions():
            self.table.replace(updates)
            return
        with scratch(self.table.spark) as materialize_temp:
            updates = materialize_temp(updates)
            matched_rows = self.table.read().join(updates, "id", "left_semi")
            affected_partitions = self.table.partitions_of(
                matched_rows.unionByName(updates)
            )
            existing_rows = self.table.read_partitions(affected_partitions)
            self.table.replace(
                _get_latest_state(existing_rows.unionByName(updates)),
                affected_partitions,
            )


def _get_latest_state(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("id")
        .agg(
            F.min("first_fetch").alias("first_fetch"),
            F.max(F.struct(*_RECENCY_COLUMNS)).alias("latest"),
        )
        .select("id", "first_fetch", "latest.*")
        .withColumn("last_day", utc_date("fetch_time"))
    )
