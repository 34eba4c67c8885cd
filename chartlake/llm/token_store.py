"""On-disk storage for token ids, with one zstandard frame per document and a shared dictionary.

Short documents compress poorly on their own, and large blocks make random reads slow. A dictionary
trained on the corpus keeps each document small and readable with a single seek.

A store is a directory containing:

- ``dictionary.zdict``: the compression dictionary, empty if there was too little training data;
- ``shard-*.bin``: the frames for a range of documents in ascending ``doc_id`` order, each holding
  little-endian 16-bit token ids, or 32-bit ids if the vocabulary requires them;
- ``index/``: Parquet with ``doc_id``, ``file``, ``offset``, ``size``, ``start`` and ``n_tokens``;
- ``manifest.json``: the dictionary's SHA-256 and the token id dtype, written last.

Each task attempt writes its own file and only indexed files are read, so executor loss and
speculative execution are safe.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_bounds,
)
from chartlake.llm.chunks import TOKEN_ID_DTYPE
from chartlake.llm.tasks import (
    bounded_sample,
    map_batches,
    map_partitions,
    steps,
    select_texts,
)
from chartlake.llm.word_tokens import WordTokenizer
from chartlake.operators.joins import lookup_join
from chartlake.sources.files import Files

_COMPRESSION_LEVEL = 3
# The dictionary is trained on slices of this many token ids, each treated as a short document.
_SLICE_IDS = 1024
_MIN_SAMPLES = 16
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, size long, start long, n_tokens long"
)


def write_token_store(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    store_dir: str,
    sample_docs: int = 4000,
    dictionary_bytes: int = 112 << 10,
) -> None:
    """Tokenize all documents and write a store to a new ``store_dir`` shared by all executors.

    The dictionary is trained on at most ``sample_docs`` slices from at most that many documents,
    regardless of their length. Null or empty text is stored as just the end-of-document token,
    texts are never truncated, and empty input produces an empty store. Duplicate rows are
    preserved, and texts sharing a ``doc_id`` are stored in byte order. Rows with a null id are
    dropped and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    files = Files(spark, store_dir)
    if files.exists(store_dir):
        raise FileExistsError(store_dir)
    files.make_folder(store_dir)
    store_dir = files.qualified(store_dir)
    id_dtype = np.dtype("<u2" if tokenizer.largest_id < 1 << 16 else "<u4")
    with steps(spark) as materialize_step:
        sampled_ids = F.broadcast(
            materialize_step(
                bounded_sample(texts.select("doc_id"), "doc_id", sample_docs)
            )
        )
        slices = _extract_token_slices(
            texts.join(sampled_ids, "doc_id", "left_semi"), tokenizer, id_dtype
        )
        sample = slices.orderBy(F.xxhash64("doc_id", "ids")).limit(sample_docs)
        dictionary = _train_dictionary(
            [row.ids for row in sample.collect()], dictionary_bytes
        )
        index_df = materialize_step(
            _write_shards(texts, tokenizer, id_dtype, dictionary, store_dir)
        )
        _with_global_offsets(index_df).write.parquet(f"{store_dir}/index")
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "ids": id_dtype.str,
    }
    _write_file(f"{store_dir}/dictionary.zdict", dictionary)
    _write_file(f"{store_dir}/manifest.json", json.dumps(manifest).encode())


def read_token_store(
    spark: SparkSession, store_dir: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents from a token store, or only those listed in ``doc_ids``.

    Returns ``doc_id``, ``start``, ``n_tokens`` and packed 32-bit ``ids``, where ``start`` is the
    total token count of all preceding documents. Only the requested frames are read. A mismatched
    dictionary or a corrupt frame raises an error.
    """
    store_dir = Files(spark, store_dir).qualified(store_dir)
    manifest = json.loads(_read_file(f"{store_dir}/manifest.json"))
    dictionary = _read_file(f"{store_dir}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"the frames in {store_dir} were made with another dictionary")

    def read_frames(batch: pa.RecordBatch) -> list:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        file_names = batch["file"].to_numpy(zero_copy_only=False)
        byte_ranges = list(zip(batch["size"].to_pylist(), batch["offset"].to_pylist()))
        ids = []
        for start, end in pairwise(run_bounds(file_names)):
            fs, path = _resolve_uri(f"{store_dir}/{file_names[start]}")
            with fs.open_input_file(path) as shard:
                for size, offset in byte_ranges[start:end]:
                    decompressed = decompressor.decompress(shard.read_at(size, offset))
                    ids.append(
                        np.frombuffer(decompressed, manifest["ids"])
                        .astype(TOKEN_ID_DTYPE)
                        .tobytes()
                    )
        return [batch["doc_id"], batch["start"], batch["n_tokens"], ids]

    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{store_dir}/index")
    if doc_ids is not None:
        index_df = index_df.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    # Index rows are far smaller than the data they point to, so set the partition count explicitly.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = index_df.repartition(num_partitions, "file").sortWithinPartitions(
        "file", "offset"
    )
    return map_batches(
        sorted_df,
        read_frames,
        "doc_id long, start long, n_tokens long, ids binary",
        "size",
    )


def _extract_token_slices(
    texts: DataFrame, tokenizer: WordTokenizer, id_dtype: np.dtype
) -> DataFrame:
    def serialize_slices(batch: pa.RecordBatch) -> list:
        ids, bounds = tokenizer.encode(batch["text"])
        slice_counts = -(-np.diff(bounds) // _SLICE_IDS)
        doc_indices = segment_ids(sizes_to_offsets(slice_counts))
        slice_bounds = np.append(
            bounds[doc_indices] + _SLICE_IDS * concat_ranges(0, slice_counts), len(ids)
        )
        return [
            batch["doc_id"].take(doc_indices),
            binary_column(ids.astype(id_dtype), slice_bounds),
        ]

    return map_batches(texts, serialize_slices, "doc_id long, ids binary", "text")


def _tokenize_batch(
    batch: pa.RecordBatch, tokenizer: WordTokenizer, id_dtype: np.dtype
) -> list[np.ndarray]:
    ids, bounds = tokenizer.encode(batch["text"])
    return np.split(ids.astype(id_dtype), bounds[1:-1])


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    if len(samples) < _MIN_SAMPLES:
        return b""
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _write_shards(
    texts: DataFrame,
    tokenizer: WordTokenizer,
    id_dtype: np.dtype,
    dictionary: bytes,
    store_dir: str,
) -> DataFrame:
    """Write one shard per ``doc_id`` range and return index rows with a shard-relative ``start``."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            compression_dict,
            write_checksum=True,
            write_dict_id=False,
        )
        file_name = (
            f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        )
        fs, path = _resolve_uri(f"{store_dir}/{file_name}")
        tokens_written = 0
        with fs.open_output_stream(path) as shard:
            for batch in batches:
                documents = _tokenize_batch(batch, tokenizer, id_dtype)
                frames = [compressor.compress(ids.tobytes()) for ids in documents]
                byte_offsets = shard.tell() + sizes_to_offsets(list(map(len, frames)))
                token_offsets = tokens_written + sizes_to_offsets(
                    list(map(len, documents))
                )
                shard.write(b"".join(frames))
                tokens_written = token_offsets[-1]
                index_columns = [
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    token_offsets[:-1],
                    np.diff(token_offsets),
                ]
                yield [batch["doc_id"], [file_name] * len(batch), *index_columns]

    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    return map_partitions(sorted_df, write_shard, _INDEX_SCHEMA, "text")


def _with_global_offsets(index_df: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative to a global token offset.

    The running sum uses one row per file and relies on file names sorting in ``doc_id`` order.
    """
    totals = index_df.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    shard_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    joined_df = lookup_join(
        index_df, totals.select("file", shard_offset.alias("before")), "file"
    )
    return joined_df.withColumn("start", F.col("start") + F.col("before")).select(
        index_df.columns
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop URI to a filesystem and path, percent-encoding it for Arrow."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _write_file(uri: str, content: bytes) -> None:
    fs, path = _resolve_uri(uri)
    with fs.open_output_stream(path) as stream:
        stream.write(content)


def _read_file(uri: str) -> bytes:
    fs, path = _resolve_uri(uri)
    with fs.open_input_stream(path) as stream:
        return stream.read()
