"""Register catalog tables and views for SQL access to the data lake."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chartlake.functions.values import quoted
from chartlake.operators.snapshots import TYPED_COLUMNS
from chartlake.sources.tables import Table


def create_database(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(name)} LOCATION {_quote_literal(path)}"
    )


def register_table(name: str, table: Table) -> None:
    """Register ``table`` as an external table unless ``name`` exists, and recover its partitions.

    Call again to discover newly added partitions.
    """
    spark = table.spark
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_qualified_name(name)} ({table.schema.toDDL()}) USING {table.format} "
        f"OPTIONS (compression {_quote_literal(table.compression)}) {partition_clause} "
        f"LOCATION {_quote_literal(table.path)}"
    )
    if table.partition_by and table.exists():
        table.recover()
        spark.catalog.recoverPartitions(_quote_qualified_name(name))
    spark.catalog.refreshTable(_quote_qualified_name(name))


def register_typed_view(spark: SparkSession, name: str, source_table: str) -> None:
    """Create the typed snapshot view over ``source_table`` unless ``name`` exists."""
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {_quote_qualified_name(name)} AS "
        f"SELECT {', '.join(TYPED_COLUMNS)} FROM {_quote_qualified_name(source_table)}"
    )


def sql_over_views(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``views`` as temporary views and run ``statement``.

    ``parameters`` are bound to ``:name`` markers as typed values, never interpolated into the SQL.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))


def _quote_qualified_name(name: str) -> str:
    return ".".join(quoted(part) for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
