"""Distinguish data corruption from infrastructure failures, and isolate corrupt inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Spark error conditions for invalid partition directory layouts and for failed file reads.
_LAYOUT_ERRORS = ("[CONFLICTING_", "[INVALID_PARTITION_VALUE")
_READ_ERROR = "FAILED_READ_FILE"
# Packages that decode or decompress file contents. Their exceptions indicate corrupt data.
_DECODER_PREFIXES = (
    "org.apache.orc.",
    "org.apache.parquet.",
    "org.apache.spark.sql.execution.datasources.orc.",
    "org.apache.spark.sql.execution.datasources.parquet.",
    "io.airlift.compress.",
    "com.github.luben.zstd.",
)
# File system exceptions for checksum mismatches and truncated files.
_CORRUPTION_EXCEPTIONS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)
# Networking packages. A dropped connection can raise the same EOF error as a truncated file.
_NETWORK_PREFIXES = (
    "java.net.",
    "sun.net.",
    "sun.security.ssl.",
    "org.apache.hadoop.ipc.",
    "org.apache.hadoop.net.",
    "org.apache.hadoop.hdfs.protocol",
    "org.apache.http.",
)
_RUNTIME_PREFIXES = ("java.", "jdk.", "sun.", "scala.")


class RootCause(NamedTuple):
    """The innermost exception's class and the first non-runtime class in its stack trace."""

    kind: str
    met_by: str
    on_the_network: bool


def error_condition(error: Exception) -> str | None:
    """Return the Spark error condition, or None if ``error`` is not a PySpark exception."""
    return error.getCondition() if isinstance(error, PySparkException) else None


def root_cause(error: Exception) -> RootCause | None:
    """Return the root cause of a JVM exception, or None for any other error."""
    is_py4j_error = isinstance(error, Py4JJavaError)
    cause = error.java_exception if is_py4j_error else getattr(error, "_origin", None)
    if cause is None:
        return None
    while (next_cause := cause.getCause()) is not None:
        cause = next_cause
    stack_classes = [frame.getClassName() for frame in cause.getStackTrace()]
    origin_class = next(
        (name for name in stack_classes if not name.startswith(_RUNTIME_PREFIXES)), ""
    )
    is_network_error = any(name.startswith(_NETWORK_PREFIXES) for name in stack_classes)
    return RootCause(cause.getClass().getName(), origin_class, is_network_error)


def is_file_damage(error: Exception) -> bool:
    """Return whether a read failed because of a corrupt file or an invalid partition layout.

    Spark also reports missing files, refused, dropped or timed-out connections and out-of-memory
    errors as read failures. Only the root cause distinguishes these from file corruption.
    """
    message = str(error)
    if any(condition in message for condition in _LAYOUT_ERRORS):
        return True
    cause = root_cause(error) if _READ_ERROR in message else None
    if cause is None or cause.on_the_network or cause.kind.endswith("Error"):
        return False
    return cause.kind in _CORRUPTION_EXCEPTIONS or cause.met_by.startswith(
        _DECODER_PREFIXES
    )


def bisect_failures[T](
    members: Sequence[T],
    action: Callable[[Sequence[T]], None],
    is_member_error: Callable[[Exception], bool],
) -> dict[T, Exception]:
    """Run ``action`` on all members as one batch, bisecting on failure to isolate failing members.

    A member is reported only if it fails twice in isolation. Errors that do not satisfy
    ``is_member_error`` are raised immediately.
    """

    def try_action() -> Exception | None:
        try:
            action(members)
        except Exception as error:
            if is_member_error(error):
                return error
            raise
        return None

    if not members or try_action() is None:
        return {}
    if len(members) == 1:
        return {} if (error := try_action()) is None else {members[0]: error}
    mid = len(members) // 2
    left_failures = bisect_failures(members[:mid], action, is_member_error)
    return left_failures | bisect_failures(members[mid:], action, is_member_error)


def find_unreadable_members[T](
    members: Sequence[T], read: Callable[[Sequence[T]], None]
) -> dict[T, Exception]:
    """Find the members with corrupt files. Storage errors are retried once, then raised."""

    def read_with_retry(batch: Sequence[T]) -> None:
        try:
            read(batch)
        except Exception as error:
            if _READ_ERROR not in str(error) or is_file_damage(error):
                raise
            read(batch)

    return bisect_failures(members, read_with_retry, is_file_damage)
