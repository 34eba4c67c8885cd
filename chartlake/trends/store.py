"""Parquet-backed keyed trend store, partitioned by day and key hash range and sorted by key."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup_join
from chartlake.schemas import STRING, TREND_PUTS, extend_schema
from chartlake.sources.files import require_disjoint_paths
from chartlake.sources.tables import Partition, Table
from chartlake.trends.key_ranges import KeyRanges, day_of_part, is_range_partition
from chartlake.trends.rows import (
    STORED_ROWS_SCHEMA,
    to_stored_rows,
    merge_row_groups,
    convert_points_to_cells,
    store_partition_day,
    preaggregate_skewed_keys,
)

# Reserved put ID for cells written by a lookup. Never used in a write log.
_LOOKUP_PUT_ID = -(2**63)

# A key holds at most a week of cells, so this many keys make a file of a few megabytes.
KEYS_PER_PART = 16_384


class TrendStore:
    """A store with one row per key and cell-level upserts.

    Reads and writes by key only open the partitions containing those keys, and writes keep each
    partition at about ``keys_per_part`` keys. Accessing n keys therefore touches at most n
    partitions, regardless of how much data their day holds.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys_per_part: int = KEYS_PER_PART
    ):
        schema = extend_schema(STORED_ROWS_SCHEMA, part=STRING)
        partition_columns = ["part", "key_day"]
        self.table = Table(
            spark, path, schema, partition_columns, ["row_key"], "parquet", "zstd"
        )
        self.keys_per_part = keys_per_part

    def rows(self, days: Collection[Partition] | None = None) -> DataFrame:
        """Read all rows, or only the given key days without listing files in other partitions."""
        parts = None if days is None else self._parts_of(days)
        return self.table.read(parts, missing_ok=True).drop("part")

    def rows_of_days(self, days: Collection[Partition]) -> DataFrame:
        """Read the rows for the given key days using the writer's read path."""
        return self.table.read_partitions(self._parts_of(days)).drop("part")

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the rows for the ``row_key`` values in ``keys``, ignoring missing and null keys.

        Partitions are hash ranges, so filtering :meth:`rows` would open every file for the keys'
        days. This method prunes partitions by key. ``keys`` can be any size and is evaluated three
        times.
        """
        distinct_keys = keys.select("row_key").dropna().distinct()
        dated_keys = distinct_keys.withColumn("key_day", store_partition_day())
        # The ranges are embedded in the query plan, so only include those of the requested days.
        existing_parts = self._parts_of(
            [day for (day,) in dated_keys.select("key_day").distinct().collect()]
        )
        ranges = KeyRanges.of_parts(existing_parts)
        matched_parts = set(
            self.table.partitions_of(ranges.assign(dated_keys))
            if ranges.halved
            else existing_parts
        )
        parts = [
            part
            for part in existing_parts
            if part in matched_parts or not is_range_partition(part)
        ]
        stored = self.table.read(parts, missing_ok=True).drop("part")
        return lookup_join(stored, distinct_keys, "row_key", "left_semi")

    def upsert(self, puts: DataFrame) -> None:
        """Upsert puts: newer cells overwrite their older versions, and other cells are preserved.

        The operation is idempotent and independent of put order.
        """
        rows = to_stored_rows(puts)
        self._rewrite(rows, lambda _: rows)

    def put(self, lookup_rows: DataFrame, days: list[str]) -> None:
        """Write lookup rows, one per key in ``days``, as the latest version of their keys.

        Each row replaces all cells from earlier lookups of its key, because another tag's values
        use a different scale. Write log cells are preserved unless the row overwrites them.
        ``lookup_rows`` is evaluated more than once. If it has no ``cells`` column, its much smaller
        ``points`` are shuffled instead and formatted as cells by the write tasks.
        """

        def assign_latest_version(stored: DataFrame | None) -> DataFrame:
            put_time = F.lit(datetime.now(UTC))
            if stored:
                max_put_time = stored.agg(F.max("last_put_time")).scalar()
                put_time = F.greatest(
                    put_time, max_put_time + F.expr("INTERVAL 1 MICROSECOND")
                )
            meta = F.struct(
                F.col("meta_date").alias("date"), F.col("meta_tag").alias("tag")
            )
            puts = lookup_rows.withColumns(
                {
                    "put_id": F.lit(_LOOKUP_PUT_ID).cast("long"),
                    "put_time": put_time,
                    "meta": meta,
                }
            )
            if "cells" in lookup_rows.columns:
                return to_stored_rows(puts.select(TREND_PUTS.names))
            return to_stored_rows(puts.withColumn("cells", F.lit(None)), "points")

        self._rewrite(
            lookup_rows.withColumn("key_day", store_partition_day()),
            assign_latest_version,
            days,
            _LOOKUP_PUT_ID,
        )

    def replay(self, write_log: DataFrame, num_batches: int = 2) -> None:
        """Replay a full write log in ``num_batches`` consecutive ``put_id`` ranges.

        Each batch is committed separately, so an interruption only loses the batch in progress.
        """
        min_id, max_id = write_log.agg(F.min("put_id"), F.max("put_id")).first()
        if min_id is None:
            return
        batch_size = (max_id - min_id) // num_batches + 1
        for start in range(min_id, max_id + 1, batch_size):
            self.upsert(
                write_log.filter(
                    F.col("put_id").between(start, min(start + batch_size - 1, max_id))
                )
            )

    def _parts_of(self, days: Collection[Partition]) -> list[str]:
        requested_days = {str(day) for day in days}
        return [
            part
            for part in self.table.partitions()
            if day_of_part(part) in requested_days
        ]

    def _rewrite(
        self,
        batch: DataFrame,
        build_updates: Callable[[DataFrame | None], DataFrame],
        days: Collection[str] | None = None,
        retracted_put_id: int | None = None,
    ) -> None:
        """Merge updates into the partitions that contain the keys of ``batch``.

        ``build_updates`` receives the stored rows, or ``None``, and returns the rows to merge in.
        Cells are shuffled once, to one task per output partition, where a single sort serves both
        the merge and the file's sort order.
        """
        keys = batch.select("row_key", "key_day")
        if days is None and self.table.partitions():
            days = [day for (day,) in keys.select("key_day").distinct().collect()]
        existing_parts = self._parts_of(days or ())
        ranges = KeyRanges.of_parts(existing_parts)
        # A single-partition day matches any of its keys. Days in the legacy four-part layout are repartitioned.
        matched_parts = set(
            self.table.partitions_of(ranges.assign(keys))
            if ranges.halved
            else existing_parts
        )
        affected_parts = [
            part
            for part in existing_parts
            if part in matched_parts or not is_range_partition(part)
        ]
        stored = (
            self.table.read_partitions(affected_parts).drop("part")
            if affected_parts
            else None
        )
        if stored:
            keys = keys.union(stored.select(keys.columns))
        by_part = ranges.assign(keys.groupBy(keys.columns).count()).groupBy("part")
        part_stats = by_part.agg(F.count("*"), F.max("count")).collect()
        key_counts = {part: n for part, n, _ in part_stats}
        if days is not None and (
            unexpected_days := set(map(day_of_part, key_counts)) - set(days)
        ):
            raise ValueError(
                f"the rows have keys of other days than those given: {sorted(unexpected_days)}"
            )
        refined_ranges = ranges.refined(key_counts, self.keys_per_part)
        updates = build_updates(stored)
        rows = (
            stored.unionByName(updates, allowMissingColumns=True) if stored else updates
        )
        rows = refined_ranges.assign(
            preaggregate_skewed_keys(
                rows, max((max_rows for *_, max_rows in part_stats), default=0)
            )
        )
        parts = [
            part
            for parent_part in key_counts
            for part in refined_ranges.parts_within(parent_part)
        ]
        partition_id = (
            F.array_position(F.lit(parts).cast("array<string>"), F.col("part")) - 1
        )
        repartitioned = rows.withColumn(
            "task", partition_id.cast("int")
        ).repartitionById(len(parts) or 1, "task")
        merge_keys = [*self.table.partition_by, "row_key", "task"]
        merged = merge_row_groups(
            convert_points_to_cells(repartitioned), merge_keys, retracted_put_id
        )
        self.table.without_rebalance().replace(merged, affected_parts)


def rekey_store(
    trend_rows: DataFrame, source_path: str, target: TrendStore
) -> DataFrame:
    """Copy the rows read from ``source_path`` to ``target`` with lowercased keys.

    Reports query by lowercase key, so they miss series stored with uppercase letters. Keys that
    differ only by case are merged cell by cell. Returns ``row_key``, ``n_old_keys`` and ``cells``.
    """
    require_disjoint_paths(trend_rows.sparkSession, source_path, target.table.path)
    rekeyed = to_stored_rows(trend_rows).withColumn("row_key", F.lower("row_key"))
    target.upsert(rekeyed.withColumn("key_day", store_partition_day()))
    old_key_counts = (
        trend_rows.select(F.col("row_key").alias("old_key"))
        .groupBy(F.lower("old_key").alias("row_key"))
        .agg(F.count_distinct("old_key").alias("n_old_keys"))
    )
    # The outer join prevents broadcasting the cells, which are much larger in memory than on disk.
    return (
        target.rows()
        .join(old_key_counts, "row_key", "left")
        .select("row_key", "n_old_keys", F.sort_array("cells").alias("cells"))
    )
