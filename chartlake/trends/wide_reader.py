"""Executor-side reader for wide Parquet files with differing schemas.

A Spark scan has a single schema, so files with different tag columns would need one scan each or a
merged schema of all tags. Instead, they are loaded as binary files and decoded here.

This module has no other chartlake imports and is pickled by value with the tasks, so the library
does not need to be installed on the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Target cell count and minimum row count for each decoded batch.
_CELLS_PER_BATCH = 1 << 20
_MIN_BATCH_ROWS = 256


def read_columns(
    schema: pa.Schema, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode each ``file``'s ``content`` into one ``schema`` row per chunk of each tag column.

    Columns of ``files`` that appear in ``schema`` are passed through. The fields of ``keys`` define
    the index columns. A stored pandas index is not treated as a tag.
    """
    for batch in files:
        for file in (batch[i : i + 1] for i in range(len(batch))):
            try:
                yield from _read_file_columns(file, schema)
            except (pa.ArrowException, OSError, KeyError, TypeError) as error:
                name = file["file"][0]
                raise ValueError(
                    f"the wide file {name} is unreadable: {error}"
                ) from None


def _read_file_columns(
    file: pa.RecordBatch, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    content = pa.BufferReader(file["content"][0].as_buffer())
    parquet_file = pq.ParquetFile(content, coerce_int96_timestamp_unit="us")
    index_fields = (
        list(schema.field("keys").type.value_type) if "keys" in schema.names else []
    )
    column_names = parquet_file.schema_arrow.names
    pandas_index = (parquet_file.schema_arrow.pandas_metadata or {}).get(
        "index_columns", []
    )
    non_tag_columns = [*pandas_index, *(field.name for field in index_fields)]
    tag_indices = [
        i for i, name in enumerate(column_names) if name not in non_tag_columns
    ]
    first_row = 0
    batch_size = max(_CELLS_PER_BATCH // max(len(column_names), 1), _MIN_BATCH_ROWS)
    for batch in (
        parquet_file.iter_batches(batch_size, use_threads=False) if tag_indices else ()
    ):
        offsets = np.arange(len(tag_indices) + 1, dtype=np.int32) * len(batch)
        cells = pa.concat_arrays([_cast_interest(batch.column(i)) for i in tag_indices])
        columns = {
            "tag": [column_names[i] for i in tag_indices],
            "first_row": [first_row] * len(tag_indices),
            "cells": pa.ListArray.from_arrays(offsets, cells),
        }
        if index_fields:
            values = [batch[field.name].cast(field.type) for field in index_fields]
            keys = [pa.StructArray.from_arrays(values, fields=index_fields)] * len(
                tag_indices
            )
            columns["keys"] = pa.ListArray.from_arrays(offsets, pa.concat_arrays(keys))
        for name in set(schema.names) - columns.keys():
            columns[name] = pa.repeat(file[name][0], len(tag_indices))
        yield pa.record_batch(columns, schema=schema)
        first_row += len(batch)


def _cast_interest(cells: pa.Array) -> pa.Array:
    """Cast to int32, mapping NaN to null, as dataframe libraries store nullable integers as floats."""
    if pa.types.is_floating(cells.type):
        cells = pc.if_else(pc.is_nan(cells), None, cells)
    elif not (pa.types.is_integer(cells.type) or pa.types.is_null(cells.type)):
        raise TypeError(f"a tag's column holds {cells.type}")
    return cells.cast(pa.int32())


cloudpickle.register_pickle_by_value(sys.modules[__name__])
