"""Drain the tag queue."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.session import many_small_files
from chartlake.sources.faults import bisect_failures
from chartlake.sources.files import Files
from chartlake.sources.listing import FILE_LISTING_SCHEMA
from chartlake.sources.queue import ITEMS_PER_BATCH, TagQueue, ItemValidationResult
from chartlake.sources.streams import run_batches, watch_folder
from chartlake.sources.tables import no_rows

log = logging.getLogger(__name__)

Handler = Callable[[DataFrame], None]

ITEM_OUTCOMES = ("done", "quarantined", "postponed")

# SQLSTATE classes for data exceptions and for errors raised explicitly by a query.
_DATA_ERROR_STATES = ("22", "P0")


class ItemsPostponedError(Exception):
    """Raised by a handler that processed everything except ``items``, which stay pending."""

    def __init__(self, items: Collection[str]):
        super().__init__(f"{len(items)} items wait for a later run")
        self.items = items


def is_data_error(error: Exception) -> bool:
    """Return whether an error indicates bad data rather than a storage or cluster failure."""
    if isinstance(error, PySparkException):
        return (error.getSqlState() or "").startswith(_DATA_ERROR_STATES)
    return isinstance(error, ValueError | LookupError | ArithmeticError)


def drain_queue(
    queue: TagQueue,
    handler: Handler,
    run_date: date,
    items_per_call: int = ITEMS_PER_BATCH,
    is_item_error: Callable[[Exception], bool] = is_data_error,
) -> Counter[str]:
    """Pass each valid pending item to ``handler`` and mark it done, until none remain.

    The stream lists files without opening them, so a corrupt file cannot block it; each item is
    then read in full with the queue's schema. ``handler`` gets the ``item``, ``partition_dt`` and
    ``tag`` rows of up to ``items_per_call`` items. It must be idempotent, because items are
    redelivered after a restart or when a failed batch is bisected.

    Invalid items are quarantined under ``run_date``, as is any item on which ``handler`` twice
    raises an error matching ``is_item_error``. A handler that fails the same way on empty input, or
    on every one of several items, is considered broken. Its error is then raised, like any error
    not caused by an item, and the items stay pending. Outcomes do not depend on batching.

    Progress is tracked by item location. Each drain therefore starts a fresh stream, which also
    picks up items that were requeued or left by an earlier drain. Returns the number of items for
    each of the ``ITEM_OUTCOMES``.
    """
    drainer = _QueueDrainer(queue, handler, run_date, items_per_call, is_item_error)
    drainer.settled["quarantined"] = queue.quarantine_strays(run_date)
    if not drainer.unseen():
        return drainer.outcomes()

    def process_batch(batch: DataFrame, _: int) -> None:
        discovered = {row.folder for row in batch.distinct().collect()}
        drainer.settle([folder for folder in drainer.unseen() if folder in discovered])

    files = Files(queue.spark, queue.root)
    with many_small_files(queue.spark), files.temporary_folder(
        queue.root, "_drain"
    ) as checkpoint:
        run_batches(_stream_pending_items(queue), process_batch, checkpoint)
    # The stream never discovers items that have no files or only empty files.
    for folders in batched(drainer.unseen(), ITEMS_PER_BATCH):
        drainer.settle(folders)
    drainer.quarantine_refused()
    return drainer.outcomes()


@dataclass
class _QueueDrainer:
    """A single pass over the queue. Handler failures are deferred until all other items are processed."""

    queue: TagQueue
    handler: Handler
    run_date: date
    items_per_call: int
    blames_item: Callable[[Exception], bool]
    refused: dict[str, tuple[ItemValidationResult, Exception]] = field(
        default_factory=dict
    )
    postponed: set[str] = field(default_factory=set)
    settled: Counter[str] = field(default_factory=Counter)
    handler_works: bool = False

    def outcomes(self) -> Counter[str]:
        return self.settled + Counter(postponed=len(self.postponed))

    def unseen(self) -> list[str]:
        folders = (
            name for name in self.queue.pending_folders() if name not in self.refused
        )
        return [
            name
            for name in folders
            if ItemValidationResult(name).item not in self.postponed
        ]

    def settle(self, folders: Sequence[str]) -> None:
        results = self.queue.inspect(folders)
        self._move([result for result in results if result.reason])
        for batch in batched([r for r in results if not r.reason], self.items_per_call):
            errors = bisect_failures(
                [r.folder for r in batch], self._handle, self._is_items_fault
            )
            self.refused |= {
                r.folder: (r, errors[r.folder]) for r in batch if r.folder in errors
            }
            done = [
                r
                for r in batch
                if r.folder not in errors and r.item not in self.postponed
            ]
            self._move(done)

    def quarantine_refused(self) -> None:
        errors = [error for _, error in self.refused.values()]
        if (
            not self.handler_works
            and len(errors) > 1
            and len(set(map(_error_signature, errors))) == 1
        ):
            errors[0].add_note(
                f"All {len(errors)} items failed alike, so none is blamed."
            )
            raise errors[0]
        for batch in batched(self.refused.values(), ITEMS_PER_BATCH):
            for result, error in batch:
                log.error("queue item %s failed: %s", result.item, error)
                result.reason = "handler_failed"
            self._move([result for result, _ in batch])

    def _move(self, results: Sequence[ItemValidationResult]) -> None:
        self.queue.settle(results, self.run_date)
        self.settled.update(
            "quarantined" if result.reason else "done" for result in results
        )

    def _handle(self, folders: Sequence[str]) -> None:
        try:
            self.handler(self.queue.read_items(folders))
        except ItemsPostponedError as error:
            self.postponed.update(error.items)
        self.handler_works = True

    def _is_items_fault(self, error: Exception) -> bool:
        """Return whether an item caused the error, using an empty input to rule out a broken handler."""
        if not self.blames_item(error):
            return False
        empty_df = no_rows(self.queue.spark, schemas.QUEUE_ITEMS)
        try:
            self.handler(empty_df.select("item", "partition_dt", "tag"))
        except Exception as probe_error:
            if _error_signature(probe_error) == _error_signature(error):
                error.add_note(
                    "The handler fails on no rows too, so no item is blamed."
                )
                return False
        return True


def _stream_pending_items(queue: TagQueue) -> DataFrame:
    """Stream the item ``folder`` of each pending file."""
    files = watch_folder(
        queue.spark,
        queue.pending.path,
        FILE_LISTING_SCHEMA,
        "binaryFile",
        ITEMS_PER_BATCH,
        recursiveFileLookup="true",
        ignoreMissingFiles="true",
    )
    return files.select(
        F.regexp_extract("path", r".*/(item=[^/]*)/", 1).alias("folder")
    )


def _error_signature(error: Exception) -> tuple[type, str]:
    return type(error), str(error).strip().partition("\n")[0]
