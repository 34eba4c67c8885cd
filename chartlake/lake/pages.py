"""Parse landed pages (JSON responses from the chart and category services) into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chartlake import schemas
from chartlake.functions.tags import join_tags
from chartlake.functions.times import parse_timestamp, utc_date
from chartlake.functions.values import with_pushdown_barrier, parse_counter
from chartlake.schemas import (
    BOOLEAN,
    COUNTERS,
    INT,
    LONG,
    STRING,
    camel_case,
    struct_of,
)

# Columns copied unchanged from an item's snippet.
_SNIPPET_COLUMNS = (
    "title",
    "published_at",
    "channel_id",
    "description",
    "channel_title",
    "category_id",
    "default_audio_language",
)

CHART_ITEM_SCHEMA = struct_of(
    id=STRING,
    snippet=struct_of(
        tags=ArrayType(STRING),
        **{camel_case(name): STRING for name in _SNIPPET_COLUMNS},
    ),
    status=struct_of(publicStatsViewable=BOOLEAN),
    statistics=struct_of(**{camel_case(name): STRING for name in COUNTERS}),
)

CATEGORY_ITEM_SCHEMA = struct_of(
    id=STRING, snippet=struct_of(title=STRING, assignable=BOOLEAN, channelId=STRING)
)

# Ingested rows record their source page and their 1-based position within it.
_LINEAGE_SCHEMA = struct_of(page_id=LONG, position=INT)
INGESTED_SNAPSHOT_SCHEMA = StructType(
    _LINEAGE_SCHEMA.fields + schemas.VIDEO_SNAPSHOTS.fields
)
INGESTED_CATEGORY_SCHEMA = StructType(
    _LINEAGE_SCHEMA.fields + schemas.CATEGORY_SNAPSHOTS.fields
)

REJECTED_PAGE_SCHEMA = schemas.extend_schema(schemas.LANDED_PAGES, reason=STRING)

# Items are first read as JSON strings so that one malformed item cannot invalidate its page.
_PAYLOAD_SCHEMA = ArrayType(struct_of(items=ArrayType(STRING), end_of_payload=BOOLEAN))
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's payload into ``items`` and add a rejection ``reason`` for invalid pages."""
    # Spark stops parsing after the first JSON value. To detect trailing content, append a sentinel
    # that is only reached when nothing else follows that value.
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(',{"end_of_payload":true}]')
    )
    documents = F.col("_documents")
    is_fully_parsed = (F.array_size(documents) == 2) & F.get(documents, 1)[
        "end_of_payload"
    ]
    items = F.when(is_fully_parsed, F.get(documents, 0)["items"])
    reason = (
        F.when(F.zeroifnull(F.length("payload")) == 0, "no_payload")
        .when(
            documents.isNull() | ~F.ifnull(is_fully_parsed, F.lit(False)),
            "invalid_json",
        )
        .when(items.isNull(), "no_items")
        .when(parse_timestamp("fetch_time").isNull(), "bad_fetch_time")
    )
    parsed = pages.withColumn(
        "_documents",
        with_pushdown_barrier(
            F.from_json(wrapped_payload, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    return parsed.select(*pages.columns, items.alias("items"), reason.alias("reason"))


def clear_accepted_payloads(opened: DataFrame) -> DataFrame:
    """Null out accepted pages' payloads to avoid writing them; only their items are needed."""
    return opened.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def rejected_pages(opened: DataFrame) -> DataFrame:
    return opened.filter(F.col("reason").isNotNull()).select(REJECTED_PAGE_SCHEMA.names)


def page_items(opened: DataFrame, item_schema: StructType) -> DataFrame:
    """Explode accepted pages into rows of ``page_id``, ``fetch_time``, ``position``, ``item``."""
    accepted_items = F.when(F.col("reason").isNull(), F.col("items"))
    exploded = opened.select(
        "page_id", "fetch_time", F.posexplode(accepted_items).alias("index", "json")
    )
    item = with_pushdown_barrier(F.from_json("json", item_schema, _STRICT_JSON_OPTIONS))
    return exploded.select(
        "page_id",
        "fetch_time",
        (F.col("index") + 1).alias("position"),
        item.alias("item"),
    ).filter(F.col("item.id").isNotNull())


def chart_rows(opened: DataFrame) -> DataFrame:
    """Flatten parsed chart pages to ``INGESTED_SNAPSHOT_SCHEMA``, partitioned by UTC fetch date."""
    item = F.col("item")
    columns = {
        "id": item.id,
        **{name: item.snippet[camel_case(name)] for name in _SNIPPET_COLUMNS},
        "tags": join_tags(item.snippet.tags),
        "public_stats_viewable": item.status.publicStatsViewable.cast("string"),
        **{name: parse_counter(item.statistics[camel_case(name)]) for name in COUNTERS},
        "partition_dt": fetch_day().cast("string"),
    }
    return (
        page_items(opened, CHART_ITEM_SCHEMA)
        .withColumns(columns)
        .select(INGESTED_SNAPSHOT_SCHEMA.names)
    )


def category_rows(opened: DataFrame) -> DataFrame:
    """Flatten parsed category pages to ``INGESTED_CATEGORY_SCHEMA``."""
    item = F.col("item")
    columns = {
        "id": item.id,
        "title": item.snippet.title,
        "assignable": item.snippet.assignable.cast("string"),
        "channel_id": item.snippet.channelId,
    }
    return (
        page_items(opened, CATEGORY_ITEM_SCHEMA)
        .withColumns(columns)
        .select(INGESTED_CATEGORY_SCHEMA.names)
    )


def fetch_day() -> Column:
    return utc_date(parse_timestamp("fetch_time"))
