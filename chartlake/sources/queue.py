"""File-based queue of tags awaiting lookup.

An item is a directory of ORC files, published by one atomic rename. Its location is its state::

    pending/item=<name>/partition_dt=<day>/
    done/run=<run>/item=<name>/
    quarantine/quarantined_on=<date>/reason=<why>/run=<run>/item=<name>/
    quarantine/quarantined_on=<date>/_unreadable/run=<run>/item=<name>/
    ledger/run=<run>/            one row for each item that left ``pending``
    finished/partition_dt=<day>/ the tags of completed items, to avoid listing ``done``

Items are validated and moved in batches, so the Spark job count does not grow with each item.
A queue supports only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import date
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake import schemas
from chartlake.session import many_small_files
from chartlake.sources.faults import find_unreadable_members
from chartlake.sources.files import Files, for_each_concurrently, unique_name
from chartlake.sources.listing import (
    STRICT_READ_OPTIONS,
    count_input_files,
    percent_decode,
    list_files,
)
from chartlake.sources.scratch import scratch
from chartlake.sources.tables import Table, no_rows, parquet_table

log = logging.getLogger(__name__)

# Maximum items validated or processed at once. Also bounds the validation results held in memory.
ITEMS_PER_BATCH = 10_000

LEDGER_SCHEMA = schemas.struct_of(
    item=schemas.STRING,
    status=schemas.STRING,
    reason=schemas.STRING,
    n_rows=schemas.LONG,
    n_tags=schemas.LONG,
    first_day=schemas.DATE,
    settled_on=schemas.DATE,
    folder=schemas.STRING,
    moved_to=schemas.STRING,
)

_DAY_TAG_KEYS = ["partition_dt", "tag"]

_FINISHED_SCHEMA = schemas.struct_of(partition_dt=schemas.DATE, tag=schemas.STRING)

_QUARANTINE_SCHEMA = schemas.extend_schema(
    schemas.QUEUE_ITEMS, quarantined_on=schemas.DATE, reason=schemas.STRING
)

# The leading underscore hides unreadable items from scans, which would otherwise fail.
_UNREADABLE = "_unreadable"

# Placeholder that Spark uses in directory names for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class ItemValidationResult:
    """An item's statistics and quarantine ``reason``, which is None if the item is valid."""

    folder: str
    reason: str | None = None
    n_rows: int = 0
    n_tags: int = 0
    first_day: date | None = None

    @property
    def item(self) -> str:
        name = unquote(self.folder.removeprefix("item="))
        return "" if name == _HIVE_DEFAULT_PARTITION else name


class TagQueue:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.pending = Table(
            spark,
            f"{root}/pending",
            schemas.QUEUE_ITEMS,
            ["item", "partition_dt"],
            ["tag"],
        )
        self._finished = parquet_table(
            spark, f"{root}/finished", _FINISHED_SCHEMA, "partition_dt"
        )
        self._files = Files(spark, root)
        self._settling = f"{root}/_settling"

    def put(self, df: DataFrame, items: Collection[str] = ()) -> None:
        """Enqueue (``item``, ``partition_dt``, ``tag``) rows, overwriting pending items by name.

        A pending item that is listed in ``items`` but has no rows in ``df`` is removed.
        """
        self.recover()
        with many_small_files(self.spark, writing=True):
            self.pending.replace(df, items)

    def add(self, pairs_df: DataFrame, purpose: str) -> DataFrame:
        """Enqueue (``partition_dt``, ``tag``) rows as new items, one per day.

        Returns the rows read back from storage. The result is only valid while they are pending.
        """
        suffix = f"_{purpose}_{unique_name()}.orc"
        item_name = F.concat(
            F.lit("tags_"), F.col("partition_dt").cast("string"), F.lit(suffix)
        )
        self.put(pairs_df.withColumn("item", item_name))
        return (
            self.pending.read()
            .where(F.col("item").endswith(suffix))
            .select(_DAY_TAG_KEYS)
        )

    def add_missing(
        self, pairs_df: DataFrame, purpose: str, again: bool = False
    ) -> DataFrame:
        """:meth:`add` the pairs in a deduplicated ``pairs_df`` that are not pending or finished.

        If ``again`` is set, finished pairs are re-enqueued too. The call is idempotent and reads
        only the days present in ``pairs_df``. Pairs in corrupt files count as missing.
        """
        self.recover()
        with scratch(self.spark) as materialize:
            pairs_df = materialize(pairs_df)
            days = self._finished.partitions_of(pairs_df)
            pending_df = self._read(
                self.pending.path, schemas.QUEUE_ITEMS, ignoreCorruptFiles="true"
            )
            existing_df = pending_df.where(F.col("partition_dt").isin(days)).select(
                _DAY_TAG_KEYS
            )
            if not again:
                existing_df = existing_df.unionByName(
                    self._finished_pairs().read_partitions(days)
                )
            return self.add(
                pairs_df.join(existing_df.distinct(), _DAY_TAG_KEYS, "left_anti"),
                purpose,
            )

    def queued(self) -> DataFrame:
        """Return the (``partition_dt``, ``tag``) rows of pending and finished items.

        Quarantined items are excluded because their tags were never looked up. An unreadable
        pending file raises an error.
        """
        if (folders := self.pending_folders()) and (
            invalid_folders := self._with_empty_files(folders)
        ):
            raise OSError(
                f"{self.pending.path} has empty files in {sorted(invalid_folders)}"
            )
        finished_df = self._finished_pairs().read(missing_ok=True).distinct()
        return (
            self.pending.read(missing_ok=True)
            .select(_DAY_TAG_KEYS)
            .unionByName(finished_df)
        )

    def done_items(self) -> DataFrame:
        """Return the (``item``, ``partition_dt``, ``tag``) rows of all processed items."""
        return self._read(f"{self.root}/done", schemas.QUEUE_ITEMS).select(
            _item_name(), *_DAY_TAG_KEYS
        )

    def quarantined(self) -> DataFrame:
        """Return the rows of readable quarantined items, with the quarantine date and reason."""
        df = self._read(f"{self.root}/quarantine", _QUARANTINE_SCHEMA)
        return df.select("quarantined_on", _item_name(), "reason", *_DAY_TAG_KEYS)

    def unreadable_entries(self) -> list[str]:
        """List the entries quarantined as unreadable, as paths relative to ``quarantine``."""
        return self._files.matching(f"{self.root}/quarantine", f"*/{_UNREADABLE}/*/*")

    def ledger(self) -> DataFrame:
        return self._read(f"{self.root}/ledger", LEDGER_SCHEMA, format="parquet")

    def pending_folders(self) -> list[str]:
        self.recover()
        return [
            name
            for name in self._files.entries(self.pending.path)
            if name.startswith("item=")
        ]

    def read_items(self, folders: Sequence[str]) -> DataFrame:
        """Read the given pending items using the declared schema."""
        paths = [f"{self.pending.path}/{folder}" for folder in folders]
        options = {"basePath": self.pending.path, **STRICT_READ_OPTIONS}
        with many_small_files(self.spark):
            df = self.spark.read.load(paths, "orc", schemas.QUEUE_ITEMS, **options)
        return df.select(_item_name(), *_DAY_TAG_KEYS)

    def inspect(self, folders: Sequence[str]) -> list[ItemValidationResult]:
        """Fully read and validate pending items. A null tag or day invalidates the whole item.

        An item is unreadable if it yields no rows, or if one of its files is empty or is found
        corrupt twice. Storage failures are not attributed to items, and are raised if they persist.
        """
        results = {
            folder: ItemValidationResult(folder, "unreadable") for folder in folders
        }
        folder_by_item = {result.item: folder for folder, result in results.items()}

        def validate_batch(batch: Sequence[str]) -> None:
            df = self.read_items(batch)
            item_stats = _item_statistics(df).collect()
            # Only pay for a listing if some file yielded no rows and could therefore be empty.
            all_files_have_rows = sum(
                row.n_files for row in item_stats
            ) == count_input_files(df)
            invalid_folders = (
                set() if all_files_have_rows else self._with_empty_files(batch)
            )
            for name, _, *fields in item_stats:
                if folder_by_item[name] not in invalid_folders:
                    results[folder_by_item[name]] = ItemValidationResult(
                        folder_by_item[name], *fields
                    )

        for folder, error in find_unreadable_members(
            sorted(folders), validate_batch
        ).items():
            log.warning("queue item %s cannot be read: %s", results[folder].item, error)
        return list(results.values())

    def quarantine_strays(self, run_date: date) -> int:
        """Quarantine non-item entries in ``pending`` as unreadable and return their count."""
        self.recover()
        unexpected_entries = [
            e
            for e in self._files.entries(self.pending.path)
            if not e.startswith("item=")
        ]
        for batch in batched(unexpected_entries, ITEMS_PER_BATCH):
            self.settle(
                [ItemValidationResult(name, "unreadable") for name in batch], run_date
            )
        return len(unexpected_entries)

    def quarantine_damaged(self, run_date: date) -> None:
        """Quarantine invalid and unreadable items under ``run_date``; valid items stay pending."""
        self.quarantine_strays(run_date)
        for folders in batched(self.pending_folders(), ITEMS_PER_BATCH):
            self.settle(
                [result for result in self.inspect(folders) if result.reason], run_date
            )

    def settle(self, results: Sequence[ItemValidationResult], run_date: date) -> None:
        """Move valid items to ``done``, quarantine the rest and record all of them in the ledger.

        Ledger entries are committed first and act as a write-ahead log of the moves. After an
        interruption :meth:`recover` completes them, so no item is recorded or processed twice.
        """
        if not results:
            return
        if valid_folders := [result.folder for result in results if not result.reason]:
            self._finished_pairs().append(
                self.read_items(valid_folders).select(_DAY_TAG_KEYS).distinct()
            )
        run_folder = f"run={unique_name()}"
        entries = [
            {
                **asdict(result),
                "item": result.item,
                "status": "quarantined" if result.reason else "done",
                "settled_on": run_date,
                "moved_to": f"{_quarantine_path(result.reason, run_date)}/{run_folder}/{result.folder}",
            }
            for result in results
        ]
        arrow_table = pa.Table.from_pylist(entries, to_arrow_schema(LEDGER_SCHEMA))
        ledger_df = self.spark.createDataFrame(arrow_table, LEDGER_SCHEMA)
        with self._files.temporary_folder(self.root, "_staging") as staging:
            ledger_df.coalesce(1).write.parquet(f"{staging}/entries")
            self._files.move(f"{staging}/entries", self._settling)
        self._move_settled([(entry["folder"], entry["moved_to"]) for entry in entries])

    def recover(self) -> None:
        """Complete any committed operations left unfinished by an interrupted writer."""
        self.pending.recover()
        if self._files.exists(self._settling):
            ledger_df = self.spark.read.schema(LEDGER_SCHEMA).parquet(
                f"{self._settling}/*.parquet"
            )
            self._move_settled(ledger_df.select("folder", "moved_to").collect())

    def _finished_pairs(self) -> Table:
        """Return the table of finished pairs, rebuilding it from ``done`` if it is missing."""
        if self._files.exists(f"{self.root}/done") and not self._finished.partitions():
            self._finished.replace(self.done_items().select(_DAY_TAG_KEYS).distinct())
        return self._finished

    def _with_empty_files(self, folders: Sequence[str]) -> set[str]:
        empty_files_df = list_files(self.spark, self.pending.path, folders).where(
            F.col("length") == 0
        )
        folders_df = empty_files_df.select(F.substring_index("path", "/", 1)).distinct()
        return {folder for (folder,) in folders_df.collect()}

    def _move_settled(self, moves: Sequence[tuple[str, str]]) -> None:
        def move_item(entry: tuple[str, str]) -> None:
            with suppress(FileExistsError):
                self._files.move(
                    f"{self.pending.path}/{entry[0]}", f"{self.root}/{entry[1]}"
                )

        for_each_concurrently(move_item, moves)
        self._files.move(self._settling, f"{self.root}/ledger/run={unique_name()}")

    def _read(
        self, path: str, schema: StructType, format: str = "orc", **options: str
    ) -> DataFrame:
        if not self._files.exists(path):
            return no_rows(self.spark, schema)
        return self.spark.read.load(path, format, schema, **options).select(
            schema.names
        )


def item_name_from_folder(folder: Column) -> Column:
    """Column equivalent of :attr:`ItemValidationResult.item`. Non-item names are unchanged."""
    name = percent_decode(
        F.replace(
            F.substr(folder, F.lit(len("item=") + 1)), F.lit(_HIVE_DEFAULT_PARTITION)
        )
    )
    return F.when(folder.startswith("item="), name).otherwise(folder)


def _item_name() -> Column:
    """Restore empty item names, which Spark reads back as null. Item names are never null."""
    return F.ifnull("item", F.lit("")).alias("item")


def _quarantine_path(reason: str | None, run_date: date) -> str:
    if reason is None:
        return "done"
    reason_folder = _UNREADABLE if reason == "unreadable" else f"reason={reason}"
    return f"quarantine/quarantined_on={run_date}/{reason_folder}"


def _item_statistics(df: DataFrame) -> DataFrame:
    reason = F.when(F.count("tag") < F.count("*"), "null_tag").when(
        F.count("partition_dt") < F.count("*"), "null_day"
    )
    n_files = F.size(F.collect_set("file")).alias("n_files")
    return (
        df.withColumn("file", F.input_file_name())
        .groupBy("item")
        .agg(
            n_files,
            reason,
            F.count("*"),
            F.count_distinct("tag"),
            F.min("partition_dt"),
        )
    )
