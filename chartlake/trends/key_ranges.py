"""Split each day's keys into hash-prefix partitions of bounded size.

A partition holds the keys whose hash starts with the bits in its name, such as
``2024-01-29_h011``. A day starts as the single partition ``2024-01-29_h``, and an oversized
partition is split in half as many times as needed. Hashes are uniformly distributed regardless of
the keys, so splitting needs no sampling, and the folder names are the only index.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import groupby, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.values import with_pushdown_barrier

_HASH_BITS_SEPARATOR = "_h"


@dataclass(frozen=True)
class KeyRanges:
    """A partition layout, defined by the hash ranges that have been split (``halved``)."""

    halved: frozenset[str]

    @classmethod
    def of_parts(cls, partitions: Collection[str]) -> KeyRanges:
        """Reconstruct the layout from existing partition names."""
        return cls(
            frozenset(
                part[:-n]
                for part in partitions
                for n in range(1, _get_split_depth(part) + 1)
            )
        )

    def refined(self, key_counts: Mapping[str, int], target_size: int) -> KeyRanges:
        """Return a layout with oversized partitions split to about ``target_size`` keys each.

        A partition may grow to 1.5 times the target before it is split. Splits are never exactly
        even, and the larger half would otherwise be split again by the next write.
        """
        split_ranges = set(self.halved)
        for part, key_count in key_counts.items():
            for level in range((2 * key_count // (3 * target_size)).bit_length()):
                split_ranges.update(
                    part + "".join(bits) for bits in product("01", repeat=level)
                )
        return KeyRanges(frozenset(split_ranges))

    def parts_within(self, part: str) -> list[str]:
        """Return the leaf partitions of a range, or the range itself if it has not been split."""
        if part not in self.halved:
            return [part]
        return [*self.parts_within(part + "0"), *self.parts_within(part + "1")]

    def assign(self, df: DataFrame) -> DataFrame:
        """Derive the ``part`` column from ``row_key`` and ``key_day``, without a shuffle."""
        day_prefix = F.concat("key_day", F.lit(_HASH_BITS_SEPARATOR))
        if not self.halved:
            return df.withColumn("part", day_prefix)
        hash_key = F.concat(day_prefix, F.lpad(F.bin(F.xxhash64("row_key")), 64, "0"))
        df = df.withColumn("part", with_pushdown_barrier(hash_key))
        prefix_length = F.length(day_prefix)
        # Each split range that contains a key adds one bit to that key's partition name.
        split_flags = [
            F.left("part", prefix_length + depth).isin(*names).cast("int")
            for depth, names in groupby(
                sorted(self.halved, key=_get_split_depth), _get_split_depth
            )
        ]
        return df.withColumn("part", F.left("part", sum(split_flags, prefix_length)))


def day_of_part(part: str) -> str:
    return part.partition("_")[0]


def is_range_partition(part: str) -> bool:
    """Return whether ``part`` is a hash range. Legacy stores use four numbered buckets per day."""
    return _HASH_BITS_SEPARATOR in part


def _get_split_depth(part: str) -> int:
    return len(part.partition(_HASH_BITS_SEPARATOR)[2])
