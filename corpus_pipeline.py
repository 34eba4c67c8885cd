"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output, materialized as Parquet, so losing an executor
recomputes at most part of one stage. All stages process texts of any length without truncation and
return empty output for empty input. All but the last preserve arbitrary input columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.minhash import MinMaxHashing, drop_near_duplicates
from chartlake.llm.queries import (
    build_sequences,
    filter_by_quality,
    pack_documents,
    read_table,
)
from chartlake.llm.repeats import strip_repeats
from chartlake.sources.scratch import materialize, new_folder

log = logging.getLogger(__name__)

# Any passage of over fifty words is longer than this, and most stock phrases are shorter.
MIN_REPEAT_BYTES = 100


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents, using the ``labels`` table as training data.

    Rows with null or blank text or a null ID are also dropped. A null source or language counts as
    a separate site. Each row is scored on its own text, so duplicates are all kept or all dropped.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (five-word shingles, 0.8 similarity), keeping the first.

    Duplicate rows are kept once, and different texts sharing an ID are separate documents. Null or
    blank texts are never considered duplicates. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs, MinMaxHashing(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages from all but their first document, and update ``n_chars``.

    Documents made up entirely of repeats are dropped. Null or short texts and rows with a null ID
    pass through unchanged. Duplicate rows are processed identically.
    """
    return strip_repeats(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 2048 tokens.

    A null or empty text yields only the end token. Each duplicate row is packed separately, and
    rows with a null ID are dropped. Chunks of equal length are packed in ID order.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, sequences: str | None = None) -> DataFrame:
    """Run all stages on an export's ``documents`` and return the chunk-to-sequence assignments.

    The training sequences are written as Parquet to the new directory ``sequences``, by default
    under the shared directory. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, sf_dir))
    sequences = sequences or new_folder(spark, "sequences")
    build_sequences(stage_input, docs).write.parquet(sequences, compression="zstd")
    log.info("the training sequences are in %s", sequences)
    return docs
