"""Crash-safe replacement of subdirectories.

Spark's overwrite mode deletes the old data before the new data is in place, which causes data loss
when the output is derived from the data it replaces. This module writes to a staging directory,
commits it with a single rename to ``_pending``, and then swaps the new directories with the old
ones. If the swap is interrupted, the next writer completes it.

Replaced directories are kept under ``_replaced/<time>``, hidden from Spark scans, until the lake's
retention policy expires them. The file system must support atomic directory renames, as HDFS does,
and each directory may have only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chartlake.sources.files import Files, for_each_concurrently, unique_name

_SUCCESS_MARKER = "_SUCCESS"


def pending_folder(root: str) -> str:
    """Return the path holding directories that are committed but not yet swapped in."""
    return f"{root}/_pending/new"


@contextmanager
def replacing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a staging path whose subdirectories replace same-named ones in ``root`` on success.

    An empty staged directory removes the existing one without replacing it.
    """
    finish_swap(spark, root)
    fs = Files(spark, root)
    with fs.temporary_folder(root, "_staging") as staging:
        yield f"{staging}/new"
        fs.move(staging, f"{root}/_pending")
    finish_swap(spark, root)


def finish_swap(spark: SparkSession, root: str) -> None:
    """Complete any pending swap by moving the committed directories into place."""
    fs = Files(spark, root)
    if not fs.exists(f"{root}/_pending"):
        return

    def swap(name: str) -> None:
        if fs.exists(f"{root}/{name}"):
            fs.move(f"{root}/{name}", f"{root}/_pending/old/{name}")
        if not fs.is_empty(f"{pending_folder(root)}/{name}"):
            fs.move(f"{pending_folder(root)}/{name}", f"{root}/{name}")

    for_each_concurrently(
        swap,
        [name for name in fs.names(pending_folder(root)) if name != _SUCCESS_MARKER],
    )
    fs.move(f"{root}/_pending", f"{root}/_replaced/{unique_name()}")
