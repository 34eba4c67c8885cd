"""Format and parse search interest identifiers: request timeframes, row keys and hour labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.tags import series_name
from chartlake.functions.times import (
    DAY_PATTERN,
    timestamp_at_hour,
    parse_date,
    utc_date,
    utc_hour,
)
from chartlake.functions.values import as_column

# A request covers the seven days ending on the day the tag charted.
PERIOD_DAYS = 7
PERIOD_HOURS = 24 * PERIOD_DAYS

# Hourly cell labels have the format value:yyyy-MM-dd_HH.
VALUE_FAMILY = "value:"


def period_start_hour(day: Column | str) -> Column:
    """Return the first hour of the request period that ends on ``day``."""
    return timestamp_at_hour(F.date_sub(day, PERIOD_DAYS - 1), 0)


def period_end_hour(day: Column | str) -> Column:
    """Return the last hour of the request period that ends on ``day``."""
    return timestamp_at_hour(day, 23)


def period_hours(day: Column | str) -> Column:
    return F.sequence(
        period_start_hour(day), period_end_hour(day), F.expr("INTERVAL 1 HOUR")
    )


def format_timeframe(day: Column | str) -> Column:
    """The period as the service spells it: ``2024-01-23T00 2024-01-29T23``."""
    start_day = F.date_sub(day, PERIOD_DAYS - 1)
    return F.concat(
        _cast_to_string(start_day), F.lit("T00 "), _cast_to_string(day), F.lit("T23")
    )


def parse_timeframe_day(timeframe_col: str) -> Column:
    """Parse the end date from a :func:`format_timeframe` string; null if invalid."""
    day = parse_date(F.substring(F.substring_index(timeframe_col, " ", -1), 1, 10))
    return F.when(format_timeframe(day) == F.col(timeframe_col), day)


def row_key(day: Column | str, name: Column | str) -> Column:
    """Build a row key of the form ``<yyyy-MM-dd>_<series name>``."""
    return F.concat(_cast_to_string(day), F.lit("_"), name)


def trend_row_key(day: Column | str, tag: Column | str) -> Column:
    """Build the row key for a raw tag's series on the given day."""
    return row_key(day, series_name(tag))


def key_day(key_col: str = "row_key") -> Column:
    """Parse the date prefix of a row key; null if it is missing or invalid."""
    return F.when(
        F.col(key_col).rlike(f"^{DAY_PATTERN}_"),
        parse_date(F.substring(key_col, 1, 10)),
    )


def parse_key_name(key_col: str = "row_key") -> Column:
    """Extract the series name from a row key: everything after the date prefix."""
    return F.substr(key_col, F.lit(len("yyyy-MM-dd_") + 1))


def hour_label(hour: Column | str) -> Column:
    padded_hour = F.lpad(_cast_to_string(utc_hour(hour)), 2, "0")
    return F.concat(
        F.lit(VALUE_FAMILY), _cast_to_string(utc_date(hour)), F.lit("_"), padded_hour
    )


def format_cells(points_col: str) -> Column:
    """Convert a struct of ``ts`` and ``interest`` arrays to hourly cells sorted by timestamp."""
    return F.transform(
        F.sort_array(F.arrays_zip(f"{points_col}.ts", f"{points_col}.interest")),
        lambda point: F.struct(
            hour_label(point.ts).alias("label"),
            _cast_to_string(point.interest).alias("reading"),
        ),
    )


def parse_hour_label(label: Column | str = "label") -> Column:
    """Parse an hourly cell label as a timestamp; null for any other label."""
    is_well_formed = as_column(label).rlike(
        rf"^{VALUE_FAMILY}{DAY_PATTERN}_([01]\d|2[0-3])\z"
    )
    # Well-formed labels are ASCII, and slicing by byte is much cheaper than by character.
    label_bytes = as_column(label).cast("binary")
    start = len(VALUE_FAMILY) + 1
    day = _cast_to_string(F.substring(label_bytes, start, 10))
    hour = _cast_to_string(F.substring(label_bytes, start + 11, 2))
    return F.when(is_well_formed, timestamp_at_hour(parse_date(day), hour.cast("int")))


def parse_interest(cell_value: Column | str = "reading") -> Column:
    """Parse a cell value as an integer interest score; null unless it is one to three digits."""
    return F.when(
        as_column(cell_value).rlike(r"^\d{1,3}\z"), as_column(cell_value).cast("int")
    )


def _cast_to_string(value: Column | str) -> Column:
    return as_column(value).cast("string")
