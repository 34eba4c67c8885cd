"""Keyed trend rows: one row per day and series name, with one string cell per hour.

Rows come from the store or from its write log of puts. Both resolve each cell by last-write-wins,
ordered by ``put_time`` and then ``put_id``. Functions that take ``trend_rows`` accept either schema.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chartlake import schemas
from chartlake.functions.trend_keys import (
    VALUE_FAMILY,
    key_day,
    parse_key_name,
    parse_hour_label,
    parse_interest,
    format_cells,
)
from chartlake.functions.values import with_pushdown_barrier
from chartlake.operators.joins import lookup_join
from chartlake.session import estimate_num_tasks

_VERSION_SCHEMA = schemas.struct_of(put_time=schemas.TIMESTAMP, put_id=schemas.LONG)

# Schema of a stored row. versions[i] identifies the put that wrote cells[i], so a late-arriving put
# can fill gaps without overwriting newer cells. A single version applies to all cells.
STORED_ROWS_SCHEMA = schemas.struct_of(
    row_key=schemas.STRING,
    meta=schemas.ROW_META,
    meta_version=_VERSION_SCHEMA,
    last_put_time=schemas.TIMESTAMP,
    cells=ArrayType(schemas.CELL),
    versions=ArrayType(_VERSION_SCHEMA),
    key_day=schemas.STRING,
)

# Sorting these entries groups cells by label, with the latest version last.
_CELL_ENTRIES_TYPE = ArrayType(
    schemas.struct_of(
        label=schemas.STRING, versions=_VERSION_SCHEMA, cells=schemas.CELL
    )
)

_UNDATED_PARTITION = "undated"

# Maximum rows per key to collect for a merge. Keys with more are treated as skewed.
_MAX_ROWS_PER_KEY = 64


def store_partition_day() -> Column:
    """Return the store's day partition for ``row_key``."""
    return F.coalesce(key_day().cast("string"), F.lit(_UNDATED_PARTITION))


def to_stored_rows(trend_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert puts to the stored row schema, keeping one row per put."""
    if _has_stored_schema(trend_rows):
        return trend_rows
    version = F.struct("put_time", "put_id")
    cells = F.coalesce("cells", F.array().cast(STORED_ROWS_SCHEMA["cells"].dataType))
    return trend_rows.select(
        "row_key",
        "meta",
        F.when(F.col("meta").isNotNull(), version).alias("meta_version"),
        F.col("put_time").alias("last_put_time"),
        cells.alias("cells"),
        F.array(version).alias("versions"),
        store_partition_day().alias("key_day"),
        *extra_columns,
    )


def convert_points_to_cells(rows: DataFrame) -> DataFrame:
    """Populate ``cells`` from ``points`` where present, and drop the ``points`` column."""
    if "points" not in rows.columns:
        return rows
    return rows.withColumn("cells", F.coalesce(format_cells("points"), "cells")).drop(
        "points"
    )


def merge_rows(rows: DataFrame) -> DataFrame:
    """Merge stored rows into one per key. Input order and duplicates do not affect the result.

    Eagerly counts the rows per key to choose the partition count for the single shuffle of cells.
    """
    key_counts = rows.groupBy("row_key").count()
    num_rows, max_rows_per_key = key_counts.agg(F.sum("count"), F.max("count")).first()
    preaggregated = preaggregate_skewed_keys(rows, max_rows_per_key or 0)
    return merge_row_groups(
        preaggregated.repartition(
            estimate_num_tasks(rows.sparkSession, num_rows or 0), "row_key"
        )
    )


def preaggregate_skewed_keys(rows: DataFrame, max_rows_per_key: int) -> DataFrame:
    """Pre-aggregate skewed keys, given that no input key has more than ``max_rows_per_key`` rows.

    Rows of skewed keys are exploded into cells and aggregated map-side before the shuffle, however
    many puts a key has. All other rows pass through intact.
    """
    if max_rows_per_key <= _MAX_ROWS_PER_KEY:
        return rows
    rows = convert_points_to_cells(rows)
    skewed_keys = (
        rows.groupBy("row_key")
        .count()
        .filter(F.col("count") > _MAX_ROWS_PER_KEY)
        .select("row_key")
    )
    unskewed_rows = lookup_join(rows, skewed_keys, "row_key", "left_anti")
    return unskewed_rows.unionByName(
        _keep_latest_cells(lookup_join(rows, skewed_keys, "row_key", "left_semi"))
    )


def merge_row_groups(
    rows: DataFrame,
    keys: Sequence[str] = ("row_key",),
    retracted_put_id: int | None = None,
) -> DataFrame:
    """Merge small groups of stored rows that share ``keys``. Single-row groups are unchanged.

    Cells written under ``retracted_put_id`` are kept only if they come from the key's latest put.
    Input already partitioned by one of ``keys`` is not reshuffled, and is returned sorted by
    ``keys`` within each partition.
    """
    last_put_time = F.array_max("rivals.last_put_time")

    def to_cell_entries(row: Column) -> Column:
        return F.arrays_zip(row.cells.label, _cell_versions(row), row.cells).cast(
            _CELL_ENTRIES_TYPE
        )

    def should_keep(entry: Column, index: Column) -> Column:
        is_latest = entry.label.isNotNull() & ~entry.label.eqNullSafe(
            F.get("entries", index + 1).label
        )
        if retracted_put_id is None:
            return is_latest
        version = entry.versions
        return is_latest & (
            (version.put_id != retracted_put_id) | (version.put_time == last_put_time)
        )

    merged = (
        _collect_duplicates(rows, keys)
        .withColumn(
            "entries", F.sort_array(F.flatten(F.transform("rivals", to_cell_entries)))
        )
        .withColumn("winners", F.filter("entries", should_keep))
    )
    latest_meta = F.array_max(F.arrays_zip("rivals.meta_version", "rivals.meta"))
    merged_values = {
        "meta": latest_meta.meta,
        "meta_version": latest_meta.meta_version,
        "last_put_time": last_put_time,
        "cells": F.col("winners.cells"),
        "versions": F.col("winners.versions"),
    }
    columns = {name: F.coalesce(value, name) for name, value in merged_values.items()}
    return merged.withColumns(columns).select(rows.columns)


def get_current_rows(trend_rows: DataFrame) -> DataFrame:
    """Return one stored row per key, merging puts if necessary."""
    return (
        trend_rows
        if _has_stored_schema(trend_rows)
        else merge_rows(to_stored_rows(trend_rows))
    )


def filter_by_key_date_range(trend_rows: DataFrame, first: str, last: str) -> DataFrame:
    """Filter to key dates from ``first`` to ``last`` inclusive, using predicate pushdown."""
    if _has_stored_schema(trend_rows):
        return trend_rows.filter(F.col("key_day").between(first, last))
    # "`" sorts right after "_", so this key range covers every key of those days.
    in_range = (F.col("row_key") >= f"{first}_") & (F.col("row_key") < f"{last}`")
    return trend_rows.filter(in_range & key_day().isNotNull())


def filter_by_keys(trend_rows: DataFrame, keys: Collection[str]) -> DataFrame:
    """Filter to a few keys using predicate pushdown. For many keys, use :func:`get_trend_rows`."""
    if _has_stored_schema(trend_rows):
        days = [key.partition("_")[0] for key in keys]
        trend_rows = trend_rows.filter(F.col("key_day").isin(*days, _UNDATED_PARTITION))
    return trend_rows.filter(F.col("row_key").isin(list(keys)))


def get_trend_rows(trend_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the current rows for the ``row_key`` values in ``keys``, ignoring missing keys.

    Keys are prefixed with their date, so a min/max key filter prunes the scan to the requested days.
    """
    distinct_keys = keys.select("row_key").dropna().distinct()
    aggregates = (
        F.min("row_key"),
        F.max("row_key"),
        F.collect_set(store_partition_day()),
    )
    min_key, max_key, days = distinct_keys.agg(*aggregates).first()
    trend_rows = trend_rows.filter(
        F.col("row_key").between(F.lit(min_key), F.lit(max_key))
    )
    if _has_stored_schema(trend_rows):
        trend_rows = trend_rows.filter(F.col("key_day").isin(days))
    return get_current_rows(
        lookup_join(trend_rows, distinct_keys, "row_key", "left_semi")
    )


def explode_value_cells(trend_rows: DataFrame) -> DataFrame:
    """Return ``row_key``, ``label``, ``meta_tag`` and ``reading`` for each value-family cell."""
    return (
        get_current_rows(trend_rows)
        .select("row_key", F.col("meta.tag").alias("meta_tag"), F.inline("cells"))
        .filter(F.col("label").startswith(VALUE_FAMILY))
        .select("row_key", "label", "meta_tag", "reading")
    )


def to_byte_cells(trend_rows: DataFrame) -> DataFrame:
    """Encode each cell as UTF-8 ``key``, ``family``, ``qualifier`` and ``value`` columns.

    This is the bulk-load format of a wide-column store. Metadata cells are included. Null cells are
    dropped because such stores cannot represent them.
    """
    meta_cells = [
        F.struct(
            F.lit(f"meta:{name}").alias("label"), F.col("meta")[name].alias("reading")
        )
        for name in schemas.ROW_META.names
    ]
    cells = get_current_rows(trend_rows).select(
        "row_key", F.inline(F.concat(F.array(meta_cells), "cells"))
    )
    parts = F.split("label", ":", 2)
    columns = {
        "key": "row_key",
        "family": parts[0],
        "qualifier": F.get(parts, 1),
        "value": "reading",
    }
    return cells.dropna(subset="reading").select(
        [F.encode(column, "UTF-8").alias(name) for name, column in columns.items()]
    )


def explode_hour_cells(rows: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns``, ``hour`` and ``interest`` for each cell with an hour label."""
    return (
        rows.select(*columns, F.inline("cells"))
        .withColumn("hour", with_pushdown_barrier(parse_hour_label()))
        .filter(F.col("hour").isNotNull())
        .select(*columns, "hour", parse_interest().alias("interest"))
    )


def extract_hourly_interest(trend_rows: DataFrame) -> DataFrame:
    """``row_key``, ``hour`` and ``interest`` of every hour cell; null where it is unreadable."""
    return explode_hour_cells(get_current_rows(trend_rows), "row_key")


def decode_row_keys(trend_rows: DataFrame) -> DataFrame:
    """Return ``as_of``, ``tag`` and ``cells`` for current rows keyed by a date and a name."""
    dated_rows = get_current_rows(trend_rows.filter(key_day().isNotNull()))
    return dated_rows.select(
        key_day().alias("as_of"), parse_key_name().alias("tag"), "cells"
    )


def unpack_trend_rows(trend_rows: DataFrame) -> DataFrame:
    """Convert rows with dated keys to long format: ``as_of``, ``tag``, ``hour``, ``interest``."""
    return explode_hour_cells(decode_row_keys(trend_rows), "as_of", "tag")


def describe_rows(trend_rows: DataFrame) -> DataFrame:
    """Return each key with its metadata, last put time and cells sorted by label."""
    return get_current_rows(trend_rows).select(
        "row_key",
        F.col("meta.date").alias("meta_date"),
        F.col("meta.tag").alias("meta_tag"),
        "last_put_time",
        F.sort_array("cells").alias("cells"),
    )


def summarize_rows(trend_rows: DataFrame) -> DataFrame:
    """Return each key's hour cell count, parseable value count and total interest."""
    cells = get_current_rows(trend_rows).select(
        "row_key", "last_put_time", F.inline_outer("cells")
    )
    interest = F.when(F.col("hour").isNotNull(), parse_interest())
    return (
        cells.withColumn("hour", with_pushdown_barrier(parse_hour_label()))
        .groupBy("row_key", "last_put_time")
        .agg(
            F.count("hour").alias("n_hours"),
            F.count(interest).alias("n_readable"),
            F.sum(interest).alias("interest_sum"),
        )
        .select("row_key", "n_hours", "n_readable", "interest_sum", "last_put_time")
    )


def _has_stored_schema(trend_rows: DataFrame) -> bool:
    return "versions" in trend_rows.columns


def _collect_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, collecting all rows of each multi-row group into ``rivals``.

    Rows with a null ``row_key`` are never treated as duplicates.
    """
    key_window = Window.partitionBy(*keys).orderBy("row_key")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_null_key = F.col("row_key").isNull()
    window_columns = {
        "rivals": F.collect_list(
            F.when(~has_null_key, F.struct(*STORED_ROWS_SCHEMA.names))
        ).over(unbounded_window),
        "place": F.count("*").over(
            key_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    deduplicated = rows.withColumns(window_columns).filter(
        has_null_key | (F.col("place") == 1)
    )
    return deduplicated.withColumn(
        "rivals", F.when(F.array_size("rivals") > 1, F.col("rivals"))
    )


def _cell_versions(row: Column) -> Column:
    """Return one version per cell, expanding a single shared version if necessary."""
    repeated_version = F.array_repeat(F.get(row.versions, 0), F.array_size(row.cells))
    return F.when(F.array_size(row.versions) == 1, repeated_version).otherwise(
        row.versions
    )


def _versioned_cells() -> Column:
    return F.arrays_zip(
        "cells", _cell_versions(F.struct("cells", "versions")).alias("versions")
    )


def _keep_latest_cells(rows: DataFrame) -> DataFrame:
    cells = rows.select(
        "*", F.posexplode_outer(_versioned_cells()).alias("position", "entry")
    )
    # Take row-level metadata from the first cell only, or from the null entry of a row with no cells.
    is_first_cell = F.zeroifnull("position") == 0
    latest_cells = cells.groupBy(
        "row_key", F.col("entry.cells.label").alias("label")
    ).agg(
        F.max(F.struct("entry.versions", "entry.cells")).alias("winner"),
        F.max(F.when(is_first_cell, F.struct("meta_version", "meta"))).alias("head"),
        F.max("last_put_time").alias("last_put_time"),
    )
    merged = latest_cells.groupBy("row_key").agg(
        F.collect_list(F.when(F.col("label").isNotNull(), F.col("winner"))).alias(
            "winners"
        ),
        F.max("head").alias("head"),
        F.max("last_put_time").alias("last_put_time"),
    )
    return merged.select(
        "row_key",
        "head.meta",
        "head.meta_version",
        "last_put_time",
        "winners.cells",
        "winners.versions",
        store_partition_day().alias("key_day"),
    )
