"""Enqueue tags from a legacy backlog and from quarantine."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.times import DAY_PATTERN, parse_date
from chartlake.sources.faults import find_unreadable_members
from chartlake.sources.files import (
    Files,
    for_each_concurrently,
    literal_path,
    require_disjoint_paths,
    unique_name,
)
from chartlake.sources.listing import (
    FILE_PATH_COLUMN,
    STRICT_READ_OPTIONS,
    list_files,
    relative_path,
)
from chartlake.sources.queue import ITEMS_PER_BATCH, TagQueue, item_name_from_folder
from chartlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Despite the plural column name, a backlog dataset has one tag per row.
BACKLOG_SCHEMA = schemas.struct_of(partition_dt=schemas.DATE, tags=schemas.STRING)

_DAY_TAG_KEYS = ["partition_dt", "tag"]


@dataclass(frozen=True)
class _TagDatasets:
    """Reader for backlog or queue tag datasets located ``depth`` levels below ``root``."""

    spark: SparkSession
    root: str
    depth: int = 1

    def rows(self, entries: Sequence[str], skip_damage: bool = False) -> DataFrame:
        """Read ``entry``, ``item``, ``partition_dt`` and ``tag`` from the given dataset paths."""
        paths = [literal_path(f"{self.root}/{entry}") for entry in entries]
        schema = schemas.extend_schema(BACKLOG_SCHEMA, tag=schemas.STRING)
        options = {
            **STRICT_READ_OPTIONS,
            "recursiveFileLookup": True,
            "ignoreCorruptFiles": skip_damage,
        }
        path = relative_path(self.spark, self.root, FILE_PATH_COLUMN)
        path_date = parse_date(
            F.regexp_extract(path, f"/partition_dt=({DAY_PATTERN})/", 1)
        )
        df = self.spark.read.load(paths, "orc", schema, **options).select(
            self._entry(path),
            item_name_from_folder(F.substring_index(self._entry(path), "/", -1)).alias(
                "item"
            ),
            F.coalesce("partition_dt", path_date).alias("partition_dt"),
            F.coalesce("tags", "tag").alias("tag"),
        )
        return df.withColumn("partition_dt", _resolve_partition_date())

    def readable(self, entries: Sequence[str]) -> list[str]:
        """Return the datasets that have at least one file and no empty or corrupt files."""

        def scan_datasets(batch: Sequence[str]) -> None:
            self.rows(batch).write.format("noop").mode("append").save()

        if not entries:
            return []
        files_df = list_files(self.spark, self.root, entries)
        min_file_sizes = (
            files_df.groupBy(self._entry(F.col("path"))).agg(F.min("length")).collect()
        )
        candidates = sorted(entry for entry, min_size in min_file_sizes if min_size)
        unreadable = find_unreadable_members(candidates, scan_datasets)
        return [entry for entry in candidates if entry not in unreadable]

    def _entry(self, path: Column) -> Column:
        return F.substring_index(path, "/", self.depth).alias("entry")


def import_backlog(backlog_dir: str, queue: TagQueue, run_date: date) -> None:
    """Enqueue each plain ORC dataset as an item of the same name, leaving ``backlog_dir`` empty.

    A dataset with an empty or corrupt file is quarantined in full under ``run_date``; storage
    errors never cause a quarantine. Other datasets are archived under the queue's ``imported``
    directory once their tags are pending. Tags already pending or processed in an item of the same
    name are neither lost nor duplicated, so an interrupted import is safe to rerun. The backlog and
    the queue must be on the same file system.
    """
    files = Files(queue.spark, backlog_dir)
    datasets = _TagDatasets(queue.spark, backlog_dir)
    require_disjoint_paths(queue.spark, backlog_dir, queue.root)

    def move_datasets(names: Sequence[str], target_dir: str) -> None:
        for_each_concurrently(
            lambda name: files.move(f"{backlog_dir}/{name}", f"{target_dir}/{name}"),
            names,
        )

    queue.quarantine_strays(run_date)
    for names in batched(files.entries(backlog_dir), ITEMS_PER_BATCH):
        if readable := datasets.readable(names):
            processed_df = queue.done_items().filter(F.col("item").isin(readable))
            backlog_df = datasets.rows(readable).drop("entry")
            unprocessed_df = backlog_df.join(
                processed_df, processed_df.columns, "left_anti"
            )
            queue.put(
                unprocessed_df.unionByName(
                    queue.pending.read_partitions(readable)
                ).distinct()
            )
        move_datasets(readable, f"{queue.root}/imported/run={unique_name()}")
        if unreadable := sorted(set(names) - set(readable)):
            log.warning("these backlog datasets cannot be read: %s", unreadable)
            move_datasets(unreadable, queue.pending.path)
            queue.quarantine_strays(run_date)


def release_quarantined(queue: TagQueue) -> DataFrame:
    """Requeue valid tags from quarantined items, skipping any that are or were in another item.

    An item quarantined as unreadable is included once it is fully readable again, e.g. after a file
    is restored. The quarantine itself is not modified. Returns the released pairs as read back from
    the queue, each with its minimum ``source_item``.
    """
    queue.recover()
    tags_df = queue.quarantined().select("item", _resolve_partition_date(), "tag")
    for entries in batched(queue.unreadable_entries(), ITEMS_PER_BATCH):
        datasets = _TagDatasets(
            queue.spark, f"{queue.root}/quarantine", entries[0].count("/") + 1
        )
        # Most entries stay corrupt. One scan that skips corrupt files avoids checking each of those.
        candidates = (
            datasets.rows(entries, skip_damage=True)
            .select("entry")
            .distinct()
            .collect()
        )
        if recovered := datasets.readable([entry for (entry,) in candidates]):
            tags_df = tags_df.unionByName(datasets.rows(recovered).drop("entry"))
    sources_df = materialize(
        tags_df.dropna().groupBy(_DAY_TAG_KEYS).agg(F.min("item").alias("source_item"))
    )
    return queue.add_missing(sources_df.select(_DAY_TAG_KEYS), "release").join(
        sources_df, _DAY_TAG_KEYS
    )


def _resolve_partition_date() -> Column:
    """Return ``partition_dt``, falling back to the date in a ``tags_<day>`` item name prefix."""
    item_date = parse_date(F.regexp_extract("item", f"^tags_({DAY_PATTERN})", 1))
    return F.coalesce("partition_dt", item_date).alias("partition_dt")
