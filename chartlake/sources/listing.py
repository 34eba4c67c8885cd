"""Utilities for listing the data files under a directory and inferring their merged schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from chartlake import schemas
from chartlake.sources.faults import error_condition
from chartlake.sources.files import HIDDEN_NAME, Files, to_scala_seq, literal_path

# Schema of Spark's binaryFile data source.
FILE_LISTING_SCHEMA = schemas.struct_of(
    path=schemas.STRING,
    modificationTime=schemas.TIMESTAMP,
    length=schemas.LONG,
    content=BinaryType(),
)

# Metadata column holding the URI of each row's source file.
FILE_PATH_COLUMN = "_metadata.file_path"

# Fail on corrupt or missing files, regardless of the session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}

# Lossless type widening chains, each ordered from narrowest to widest.
_WIDENINGS = (["tinyint", "smallint", "int", "bigint"], ["float", "double"])


def list_files(
    spark: SparkSession, root: str, entries: Sequence[str] | None = None
) -> DataFrame:
    """Return the relative ``path`` and ``length`` of each data file under ``root``.

    ``entries`` limits the listing to those children of ``root``. Spark lists the directories, in
    parallel if there are many, without opening any file. Scans silently skip empty files, so these
    are taken from the file index and reported with length 0.
    """
    paths = [root] if entries is None else [f"{root}/{entry}" for entry in entries]
    scan_df = spark.read.load(
        list(map(literal_path, paths)), "binaryFile", recursiveFileLookup=True
    )
    files_df = scan_df.select(FILE_PATH_COLUMN, "length").union(
        _input_files_df(scan_df).select("*", F.lit(0))
    )
    return (
        files_df.groupBy(relative_path(spark, root, "file_path").alias("path"))
        .agg(F.max("length").alias("length"))
        .filter(~F.substring_index("path", "/", -1).rlike(HIDDEN_NAME))
    )


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df``, including those that yield no rows."""
    return len(df._jdf.inputFiles())


def relative_path(spark: SparkSession, root: str, uri: Column | str) -> Column:
    """Convert a file URI to a percent-decoded path relative to ``root``."""
    depth = Files(spark, root).depth(root)
    return percent_decode(
        F.regexp_replace(uri, f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/?", "")
    )


def entry_name(spark: SparkSession, root: str, uri: str, decode: bool = True) -> Column:
    """Extract the first path component below ``root`` from a ``FILE_PATH_COLUMN`` URI.

    ``decode=False`` is cheap enough to run per row, but only correct for names without escapes.
    """
    slash_count = Files(spark, root).qualified(root).rstrip("/").count("/")
    name = F.substring_index(F.substring_index(uri, "/", slash_count + 2), "/", -1)
    return percent_decode(name) if decode else name


def percent_decode(encoded: Column) -> Column:
    """Decode the percent escapes in a URI component or partition directory value."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def stored_schema(spark: SparkSession, paths: Sequence[str], format: str) -> StructType:
    """Infer the merged schema of all files at or under ``paths``, reading footers in parallel.

    A column whose type was widened gets the wider type. Spark cannot merge such types, so the
    files are split recursively until each half merges. Any other type conflict raises an error.
    """
    if not paths:
        return StructType()
    options = {"mergeSchema": True, "recursiveFileLookup": True, **STRICT_READ_OPTIONS}
    try:
        return spark.read.load(list(map(literal_path, paths)), format, **options).schema
    except Exception as error:
        if error_condition(error) == "UNABLE_TO_INFER_SCHEMA":
            return StructType()
        if "[CANNOT_MERGE_" not in str(error):
            raise
    if len(paths) == 1:
        paths = [
            f"{paths[0]}/{entry}" for entry in Files(spark, paths[0]).entries(paths[0])
        ]
    fields, midpoint = {}, len(paths) // 2
    for half in (paths[:midpoint], paths[midpoint:]):
        for field in stored_schema(spark, half, format):
            existing = fields.setdefault(field.name.lower(), field)
            fields[field.name.lower()] = StructField(
                existing.name, _widen_type(existing, field)
            )
    return StructType(list(fields.values()))


def _widen_type(left: StructField, right: StructField) -> DataType:
    types_by_name = {
        field.dataType.simpleString(): field.dataType for field in (left, right)
    }
    for widening_order in ([left.dataType.simpleString()], *_WIDENINGS):
        if types_by_name.keys() <= set(widening_order):
            return types_by_name[max(types_by_name, key=widening_order.index)]
    raise TypeError(
        f"the files hold {left.name} both as {' and as '.join(types_by_name)}"
    )


def _input_files_df(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame, avoiding its JVM round trip per URI."""
    spark = df.sparkSession
    uris = to_scala_seq(spark, df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)
