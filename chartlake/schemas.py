"""Explicit schemas for the tables that the library reads.

Every read specifies a schema, so no job depends on which file Spark picks for schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + struct_of(**fields).fields)


def camel_case(name: str) -> str:
    """Convert a snake_case name to camelCase, as used by the legacy schema and chart service."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


COUNTERS = ("view_count", "like_count", "comment_count")

# One row per video per chart fetch. Timestamps and tags are stored as raw strings.
VIDEO_SNAPSHOTS = struct_of(
    id=STRING,
    title=STRING,
    published_at=STRING,
    channel_id=STRING,
    description=STRING,
    channel_title=STRING,
    tags=STRING,
    category_id=STRING,
    default_audio_language=STRING,
    public_stats_viewable=STRING,
    view_count=LONG,
    like_count=LONG,
    comment_count=LONG,
    fetch_time=STRING,
    partition_dt=STRING,
)

# Legacy schema: camelCase names (except the partition column), 32-bit counters and no title.
LEGACY_SNAPSHOTS = StructType(
    [
        StructField(
            camel_case(field.name), INT if field.name in COUNTERS else field.dataType
        )
        for field in VIDEO_SNAPSHOTS
        if field.name not in ("title", "partition_dt")
    ]
    + [VIDEO_SNAPSHOTS["partition_dt"]]
)

# One row per category per fetch of the category list.
CATEGORY_SNAPSHOTS = struct_of(
    id=STRING, title=STRING, assignable=STRING, channel_id=STRING, fetch_time=STRING
)

# Legacy schema of the category list.
LEGACY_CATEGORIES = struct_of(
    **{camel_case(name): STRING for name in CATEGORY_SNAPSHOTS.names}
)

# Words excluded from the word cloud.
STOP_WORDS = struct_of(word=STRING)

# One row per raw response from the chart or category service, numbered in arrival order.
LANDED_PAGES = struct_of(page_id=LONG, fetch_time=STRING, payload=STRING)

# Tags pending lookup. Rows with the same item are enqueued and dequeued together.
QUEUE_ITEMS = struct_of(tag=STRING, item=STRING, partition_dt=DATE)

# One hourly search-interest data point, on a scale of 0 to 100.
POINT = struct_of(ts=TIMESTAMP, interest=INT, is_partial=BOOLEAN)

# Recorded responses from the search-interest service, one row per attempt.
INTEREST_RESPONSES = struct_of(
    response_id=LONG,
    keyword=STRING,
    timeframe=STRING,
    attempt=INT,
    status=INT,
    requested_at=TIMESTAMP,
    points=ArrayType(POINT),
)

CELL = struct_of(label=STRING, reading=STRING)
ROW_META = struct_of(date=STRING, tag=STRING)

# Write log of the key-value trend store. A put upserts its cells and leaves the others unchanged.
TREND_PUTS = struct_of(
    put_id=LONG,
    row_key=STRING,
    put_time=TIMESTAMP,
    meta=ROW_META,
    cells=ArrayType(CELL),
)
