"""Basic data quality rules for the snapshot table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chartlake import schemas
from chartlake.functions.times import parse_date, parse_timestamp, utc_date
from chartlake.operators.snapshots import mark_known_category
from chartlake.session import run_concurrently
from chartlake.sources.files import require_disjoint_paths
from chartlake.sources.tables import snapshot_table

FAILED_SNAPSHOT_SCHEMA = schemas.extend_schema(
    schemas.VIDEO_SNAPSHOTS, broken_rules=ArrayType(schemas.STRING)
)


def validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition. A null condition counts as a pass."""
    fetch_time = parse_timestamp("fetch_time")
    return {
        "bad_fetch_time": fetch_time.isNull(),
        "wrong_day": utc_date(fetch_time) != parse_date(),
        "bad_published_at": parse_timestamp("published_at").isNull(),
        "negative_counter": F.least(*schemas.COUNTERS) < 0,
        "unknown_category": F.col("category_id").isNotNull() & ~F.col("known_category"),
    }


def check_rules(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the rules each row violates."""
    violations = F.array_compact(
        F.array(
            [F.when(condition, name) for name, condition in validation_rules().items()]
        )
    )
    return mark_known_category(videos, categories).select(
        *videos.columns, violations.alias("broken_rules")
    )


def validate_snapshots(
    videos: DataFrame, categories: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows unchanged and quarantine invalid rows with the rules they violate.

    Both outputs are partitioned by day, and a rerun overwrites the partitions it validates. Returns
    each partition's total, per-rule violation and valid row counts, computed from the written data.
    """
    spark = videos.sparkSession
    require_disjoint_paths(spark, valid_path, quarantine_path)
    valid_table = snapshot_table(spark, valid_path, videos.schema)
    quarantine_schema = StructType(
        [*videos.schema, FAILED_SNAPSHOT_SCHEMA["broken_rules"]]
    )
    quarantine_table = snapshot_table(spark, quarantine_path, quarantine_schema)
    partitions = valid_table.partitions_of(videos)
    checked = check_rules(videos, categories)
    is_valid = F.array_size("broken_rules") == 0
    run_concurrently(
        spark,
        [
            partial(valid_table.replace, checked.filter(is_valid), partitions),
            partial(quarantine_table.replace, checked.filter(~is_valid), partitions),
        ],
    )
    written = quarantine_table.read_partitions(partitions).unionByName(
        valid_table.read_partitions(partitions), allowMissingColumns=True
    )
    return written.groupBy(parse_date().alias("partition_dt")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in validation_rules()
        ),
        F.count_if(F.col("broken_rules").isNull()).alias("n_valid"),
    )
