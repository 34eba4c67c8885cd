"""Column expressions for URLs, counters and row hashes, plus expression-building helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WATCH_URL = "https://video.example/watch?v="


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that dots and other special characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters reuse its value without recomputing it.

    Spark inlines an expression into every filter it pushes down, but cannot do so past a generator.
    """
    return F.explode(F.array(expr))


def video_url(video_id: Column | str = "id", prefix: str = WATCH_URL) -> Column:
    return F.concat(F.lit(prefix), video_id)


def parse_counter(raw_value: Column) -> Column:
    """Parse a string counter; null unless it is 1 to 18 digits, which always fit in a long."""
    return F.when(raw_value.rlike(r"^\d{1,18}\z"), raw_value.try_cast("long"))


def row_digest(columns: Sequence[str]) -> Column:
    """Return a SHA-256 digest of ``columns`` for null-safe row comparison.

    Comparing digests shuffles 32 bytes per row instead of multi-kilobyte descriptions.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
