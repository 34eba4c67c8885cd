"""Convert lookup results to hourly series and keyed rows, and align series on a shared time axis.

A result's points are only accessed as ``points.ts`` and ``points.interest``, so nested schema pruning
reads just those two arrays. Referencing all of ``points`` would carry it through every shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.tags import series_name
from chartlake.functions.trend_keys import (
    period_end_hour,
    period_hours,
    period_start_hour,
    row_key,
    format_cells,
)
from chartlake.functions.values import with_pushdown_barrier
from chartlake.sources.tables import parquet_table

# Long-format series: 168 rows for a tag with data, and a single failure marker for any other.
SERIES_SCHEMA = schemas.struct_of(
    as_of=schemas.DATE,
    tag=schemas.STRING,
    hour=schemas.TIMESTAMP,
    interest=schemas.INT,
    failed=schemas.BOOLEAN,
)


class SeriesTable:
    """A Parquet dataset of ``SERIES_SCHEMA`` rows, partitioned as ``failed=<bool>/as_of=<day>``.

    A tag's hourly rows are immutable, so they are append-only. Only the failure markers are
    overwritten, so a retry writes just its own hourly rows plus one row per failed tag.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.struct_of(
            **{f.name: f.dataType for f in SERIES_SCHEMA if f.name != "failed"}
        )
        # Skipping the shuffle keeps each tag in one file, so an interrupted write leaves no partial tag.
        self._hours, self._marks = (
            parquet_table(
                spark, f"{path}/failed={failed}", schema, "as_of"
            ).without_rebalance()
            for failed in ("false", "true")
        )

    def read(self) -> DataFrame:
        hourly_rows = self._hours.read(missing_ok=True).withColumn(
            "failed", F.lit(False)
        )
        return hourly_rows.union(
            self._marks.read(missing_ok=True).withColumn("failed", F.lit(True))
        )

    def add(self, results: DataFrame, days: list[date]) -> None:
        """Append hourly rows for the ``results`` of ``days`` that have points and are not yet stored."""
        first_hours = self._hours.read_partitions(days).filter(
            F.col("hour") == period_start_hour("as_of")
        )
        existing_keys = first_hours.select(F.col("as_of").alias("partition_dt"), "tag")
        with_points = results.filter(F.array_size("points.ts") > 0)
        self._hours.append(
            align_to_period(
                with_points.join(existing_keys, existing_keys.columns, "left_anti")
            )
        )

    def mark_failed(self, failed_tags: DataFrame, days: list[date]) -> None:
        """Overwrite the failure markers for ``days`` with these ``partition_dt`` and ``tag`` rows."""
        null_columns = {
            name: F.lit(None).cast(SERIES_SCHEMA[name].dataType)
            for name in ("hour", "interest")
        }
        markers = failed_tags.withColumnRenamed("partition_dt", "as_of").withColumns(
            null_columns
        )
        self._marks.replace(markers, days)


def align_to_period(results: DataFrame) -> DataFrame:
    """Return ``SERIES_SCHEMA`` rows for exactly the request period's hours, with nulls for gaps."""
    hours = period_hours("partition_dt")
    # arrays_zip pads the shorter array, so the appended missing hours get a null interest.
    filled = F.arrays_zip(
        F.concat("ts", F.array_except(hours, "ts")).alias("hour"), "interest"
    )
    has_points = F.zeroifnull(F.array_size("ts")) > 0
    rows = results.select("partition_dt", "tag", "points.ts", "points.interest").select(
        F.col("partition_dt").alias("as_of"),
        "tag",
        (~has_points).alias("failed"),
        F.inline_outer(F.when(has_points, filled)),
    )
    return rows.filter(F.col("failed") | _is_in_period(F.col("hour"), "as_of")).select(
        SERIES_SCHEMA.names
    )


def pack_trend_rows(results: DataFrame) -> DataFrame:
    """Build one keyed row per day and series name, with a string cell for each hour with a value.

    Tags that normalize to the same name would overwrite each other, so only the lexicographically
    smallest tag with any cells is kept. It is returned as ``source_tag``, with its unformatted cell
    data as ``points``.
    """
    deduplicated = _deduplicate_by_series_name(
        results, ts=F.col("points.ts"), interest=F.col("points.interest")
    )
    return deduplicated.select(
        row_key("partition_dt", "name").alias("row_key"),
        F.col("partition_dt").cast("string").alias("meta_date"),
        F.col("name").alias("meta_tag"),
        format_cells("winner").alias("cells"),
        F.col("winner.tag").alias("source_tag"),
        F.struct("winner.ts", "winner.interest").alias("points"),
    )


def count_packed_cells(results: DataFrame) -> DataFrame:
    """Return ``partition_dt`` and ``n_cells`` for each row :func:`pack_trend_rows` would produce."""
    deduplicated = _deduplicate_by_series_name(results, n_cells=F.array_size("points"))
    return deduplicated.select("partition_dt", "winner.n_cells")


def align_on_shared_hours(series: DataFrame) -> DataFrame:
    """Return a row for every combination of ``tag`` and ``hour``, with null ``interest`` for gaps.

    Intended for the few series of one chart: the unpartitioned window that collects their names
    processes one row per hour.
    """
    by_hour = series.groupBy("hour").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "interest"))).alias("values")
    )
    names = F.collect_set(F.sort_array(F.map_keys("values"))).over(Window.partitionBy())
    return (
        by_hour.withColumn("names", names)
        .select(
            "hour",
            "values",
            F.explode(F.array_distinct(F.flatten("names"))).alias("tag"),
        )
        .select("hour", "tag", F.try_element_at("values", "tag").alias("interest"))
    )


def _deduplicate_by_series_name(results: DataFrame, **values: Column) -> DataFrame:
    """Keep the smallest tag with valid points for each day and series ``name``.

    The ``winner`` struct holds that ``tag`` and ``values`` evaluated on its valid points.
    """
    valid_points = F.filter(
        F.arrays_zip("points.ts", "points.interest"),
        lambda point: point.interest.isNotNull()
        & _is_in_period(point.ts, "partition_dt"),
    )
    candidate = F.struct("tag", *(value.alias(name) for name, value in values.items()))
    return (
        results.filter(F.array_size("points.ts") > 0)
        .select(
            "partition_dt", "tag", with_pushdown_barrier(valid_points).alias("points")
        )
        .filter(F.array_size("points") > 0)
        .select("partition_dt", "tag", candidate.alias("rival"))
        .groupBy("partition_dt", series_name("tag").alias("name"))
        .agg(F.min_by("rival", "tag").alias("winner"))
    )


def _is_in_period(hour: Column, day_column: str) -> Column:
    on_the_hour = F.pmod(F.unix_micros(hour), F.lit(3_600_000_000)) == 0
    return (
        hour.between(period_start_hour(day_column), period_end_hour(day_column))
        & on_the_hour
    )
