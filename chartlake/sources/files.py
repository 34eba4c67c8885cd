"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# File system operations are I/O-bound, so run this many concurrently.
_CONCURRENT_OPERATIONS = 16

# Matches the names that Spark scans ignore: success markers, checksums and temporary files.
HIDDEN_NAME = r"^(\.|_[^=]*$)"


def unique_name() -> str:
    """Generate a unique directory name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Files:
    """Wrapper for the Hadoop file system of ``root``. All paths must be on that file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and no ``..`` or repeated slashes."""
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the depth of ``path`` from the file system root."""
        return self._system.makeQualified(self._path(path)).depth()

    def names(self, path: str) -> list[str]:
        """List the names of all direct children of ``path``; empty if it does not exist."""
        if not self.exists(path):
            return []
        children = self._paths(self._system.listStatus(self._path(path)))
        return sorted(child.rpartition("/")[2] for child in children)

    def entries(self, path: str) -> list[str]:
        """List the names of the non-hidden files and directories directly under ``path``."""
        return [name for name in self.names(path) if not re.match(HIDDEN_NAME, name)]

    def matching(self, path: str, pattern: str) -> list[str]:
        """List relative paths under ``path`` that match a glob, excluding hidden basenames."""
        matches = self._paths(
            self._system.globStatus(self._path(f"{literal_path(path)}/{pattern}"))
        )
        relative_parts = (
            entry.split("/")[-len(pattern.split("/")) :] for entry in matches
        )
        return sorted(
            "/".join(parts)
            for parts in relative_parts
            if not re.match(HIDDEN_NAME, parts[-1])
        )

    def is_empty(self, path: str) -> bool:
        return len(self._system.listStatus(self._path(path))) == 0

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a directory. Raise ``FileExistsError`` rather than overwrite the target."""
        if self.exists(target):
            raise FileExistsError(target)
        parent = target.rpartition("/")[0]
        if not self.exists(parent):
            self.make_folder(parent)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` and delete it on exit.

        This is the only place where the library deletes anything.
        """
        path = f"{parent}/{prefix}-{unique_name()}"
        self.make_folder(path)
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    def _paths(self, statuses: JavaObject | None) -> list[str]:
        """Return a listing's paths, fetched as one string to avoid a JVM round trip per path."""
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = to_scala_seq(self._spark, paths).mkString("\0") if paths else ""
        return joined.split("\0") if joined else []


def to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a JVM array in a Scala sequence."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def for_each_concurrently[T](
    operation: Callable[[T], None], items: Collection[T]
) -> None:
    """Run independent file operations concurrently. Raise the first failure after all finish."""
    if len(items) == 1:
        return operation(*items)
    with ThreadPoolExecutor(_CONCURRENT_OPERATIONS) as pool:
        futures = [pool.submit(operation, item) for item in items]
    for future in futures:
        future.result()


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if ``source`` and ``target`` are equal or one contains the other."""
    source_uri, target_uri = (
        Files(spark, path).qualified(path) + "/" for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(f"the target {target} must lie apart from the source {source}")
