"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.values import as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

DAY_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = DAY_PATTERN + r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"

# Accepted ISO formats, most common first, mapped to SQL that normalizes each to a zoned timestamp
# string. A cast only accepts a time zone after the seconds field, so missing seconds are inserted.
_ISO_FORMS = {
    DAY_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d+)?": "concat({0}, 'Z')",
    _TIME_PATTERN
    + _ZONE_PATTERN: "if(substr({0}, 17, 1) = ':', {0}, overlay({0}, ':00', 17, 0))",
    _TIME_PATTERN: "concat({0}, ':00Z')",
    DAY_PATTERN: "concat({0}, 'T00:00:00Z')",
}


def timestamp_sql(col_name: str) -> str:
    """Return the SQL expression behind :func:`parse_timestamp`, for use in catalog views."""
    when_clauses = " ".join(
        rf"WHEN {col_name} RLIKE r'^{pattern}\z' THEN {template.format(col_name)}"
        for pattern, template in _ISO_FORMS.items()
    )
    return f"try_cast(CASE {when_clauses} END AS TIMESTAMP)"


def parse_timestamp(col_name: str) -> Column:
    """Parse an ISO string column as a timestamp, assuming UTC if it has no zone; null if invalid.

    A plain cast would also accept ``2024``, ``epoch`` or ``10:00:00`` (as today).
    """
    return F.expr(timestamp_sql(col_name))


def parse_date(date_string: Column | str = "partition_dt") -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date; null if invalid."""
    return as_column(date_string).try_cast("date")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR_SECONDS), F.lit(24)).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def timestamp_at_hour(day: Column | str, hour: Column | int) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``day``."""
    return F.timestamp_seconds(
        F.unix_date(day).cast("long") * DAY_SECONDS + hour * HOUR_SECONDS
    )


def age_in_days(as_of: Column | str, day: Column | str) -> Column:
    """Return the number of days from ``day`` to ``as_of``; negative if ``day`` is later."""
    return F.datediff(as_of, day)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(1_000_000)), F.lit(1_000_000)
    )


def in_hours(timestamp_col: str, hours: Collection[int]) -> Column:
    """Match timestamps in the given hour buckets, using range predicates to allow file skipping."""
    hours = sorted(set(hours))
    if not hours:
        return F.lit(False)
    if hours[-1] - hours[0] >= len(hours):
        mid = len(hours) // 2
        return in_hours(timestamp_col, hours[:mid]) | in_hours(
            timestamp_col, hours[mid:]
        )
    start, end = (
        F.timestamp_seconds(F.lit(h * HOUR_SECONDS)) for h in (hours[0], hours[-1] + 1)
    )
    return (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)
