"""Shuffle large numbers of small records as packed blocks, with bounded fan-out.

Per-row overhead would exceed the size of a record, so each batch partitions its records into
buckets and packs each bucket's columns into one row of compressed blocks. The bucket count grows
with the input, though, and blocks would eventually shrink back to a single record. With more than
``FAN_OUT`` buckets, records are therefore shuffled to bucket ranges first, where the blocks from
many batches are merged and repartitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm import arrays, tasks

FAN_OUT = 512


class BucketShuffler:
    """Shuffles records with the given NumPy ``fields`` to the task that handles their bucket.

    Within a bucket, records from the same :meth:`deal` call keep their input order.
    """

    def __init__(self, num_buckets: int, fields: Mapping[str, type]):
        self.buckets, self.fields = num_buckets, fields
        self.schema = ", ".join(
            ["bucket int", *(f"{name} binary" for name in (*fields, "rest"))]
        )
        num_levels = next(n for n in count(1) if FAN_OUT**n >= num_buckets)
        fan_out = next(n for n in count(1) if n**num_levels >= num_buckets)
        # Buckets covered by one block at each level. ``bucket`` holds the first id in that range.
        self._spans = [fan_out**n for n in reversed(range(num_levels))]

    def deal(self, bucket_ids: np.ndarray, *columns: np.ndarray) -> list:
        """Pack records by bucket and return columns matching ``schema``. Runs inside a task."""
        return self._cells(0, bucket_ids, columns, self._spans[0])

    def gathered(self, blocks_df: DataFrame) -> DataFrame:
        """Shuffle the packed blocks so that each ``bucket`` has its own partition."""
        for span, next_span in zip(self._spans, self._spans[1:]):
            # Derive the lane from the source partition, as a retried task may pack different blocks.
            num_lanes = F.least(F.lit(span), self.buckets - F.col("bucket"))
            lane = F.col("bucket") + F.spark_partition_id() % num_lanes
            lanes_df = tasks.repartition_by_index(
                blocks_df.withColumn("lane", lane), "lane", self.buckets
            )
            blocks_df = tasks.map_groups(
                lanes_df, ["lane"], partial(self._deal_on, next_span), self.schema
            )
        return tasks.repartition_by_index(blocks_df, "bucket", self.buckets)

    def unpack(self, cells: pa.Table) -> list[np.ndarray]:
        return [
            arrays.unpack_all(cells[name], dtype) for name, dtype in self.fields.items()
        ]

    def map_buckets(
        self, blocks_df: DataFrame, func: Callable[..., list], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the unpacked field arrays of each bucket."""
        shuffled_df = self.gathered(blocks_df)
        return tasks.map_groups(
            shuffled_df, ["bucket"], lambda group: func(*self.unpack(group)), schema
        )

    def _deal_on(self, span: int, cells: pa.Table) -> list:
        offsets = arrays.unpack_all(cells["rest"], np.int32)
        return self._cells(
            cells["bucket"][0].as_py(), offsets, self.unpack(cells), span
        )

    def _cells(
        self, first: int, offsets: np.ndarray, columns: Sequence, span: int
    ) -> list:
        range_ids = (offsets // span).astype(np.uint16)
        order = np.argsort(range_ids, kind="stable")
        bounds = arrays.run_bounds(range_ids[order])

        def pack_column(column: np.ndarray, dtype: type) -> list[bytes]:
            sorted_values = np.asarray(column, dtype)[order]
            return [
                arrays.pack(sorted_values[start:end])
                for start, end in zip(bounds, bounds[1:])
            ]

        remainders = (
            pack_column(offsets % span, np.int32)
            if span > 1
            else [None] * (len(bounds) - 1)
        )
        bucket_ids = first + span * range_ids[order[bounds[:-1]]].astype(np.int64)
        return [
            bucket_ids,
            *map(pack_column, columns, self.fields.values()),
            remainders,
        ]
