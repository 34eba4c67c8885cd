"""Read and write reports stored at ``<root>/<yyyyMMdd>/<name>.orc``."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartlake.session import run_concurrently
from chartlake.sources.swap import replacing


def report_path(as_of: date, name: str) -> str:
    """Return a report's path relative to the output root."""
    return f"{as_of:%Y%m%d}/{name}.orc"


def read_report(spark: SparkSession, root: str, as_of: date, name: str) -> DataFrame:
    """Read a saved report, inferring the schema from its files."""
    return spark.read.orc(f"{root}/{report_path(as_of, name)}")


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], root: str, as_of: date
) -> dict[str, DataFrame]:
    """Write reports by name and return DataFrames backed by the written files.

    Existing reports with the same name and date are replaced together once all writes succeed,
    so a failed run leaves them in place.
    """
    with replacing(spark, f"{root}/{as_of:%Y%m%d}") as staging:
        run_concurrently(
            spark,
            [
                partial(df.write.orc, f"{staging}/{name}.orc")
                for name, df in reports.items()
            ],
        )
    return {
        name: spark.read.schema(df.schema).orc(f"{root}/{report_path(as_of, name)}")
        for name, df in reports.items()
    }


def write_report(df: DataFrame, root: str, as_of: date, name: str) -> DataFrame:
    """Write one report and return a DataFrame backed by the written files."""
    return write_reports(df.sparkSession, {name: df}, root, as_of)[name]
