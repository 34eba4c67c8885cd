"""Column checksums that are independent of row order and partitioning."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported when every column's checksum matches but values have moved between rows.
WHOLE_ROWS = "whole rows"

# Keep the top 24 bits of each hash so that summing even 2**40 equal hashes cannot overflow a long.
_DROPPED_BITS = 40


def checksums(columns: Mapping[str, Sequence[Column]], salt: Column) -> Column:
    """Build an aggregate of the count and hash sum for each column, and finally for whole rows.

    Each column is given as all the aliases it may appear under. Conflicting values across aliases
    add to the count, so a copy that retains only one of them fails the comparison. ``salt``, such
    as the partition date, is hashed with every value.
    """
    values = [F.coalesce(*aliases) for aliases in columns.values()]
    hashes = [F.when(value.isNotNull(), _hash_value(value)) for value in values]
    sums = []
    for aliases, value, hashed in zip(columns.values(), values, hashes):
        conflict_counts = (F.count_if(other != value) for other in aliases[1:])
        sums += [
            sum(conflict_counts, F.count(value)),
            _sum_hashes(F.xxhash64(salt, hashed)),
        ]
    return F.array(
        *sums, F.count("*"), _sum_hashes(F.xxhash64(salt, *map(F.zeroifnull, hashes)))
    )


def find_mismatched_columns(
    names: Iterable[str], left: Iterable[Sequence[int]], right: Iterable[Sequence[int]]
) -> list[str]:
    """Return the columns that differ between two tables, given their partial :func:`checksums`."""
    deltas, names = Counter(), [*names, WHOLE_ROWS]
    for sign, parts in ((1, left), (-1, right)):
        for part in parts:
            deltas.update({i: sign * value for i, value in enumerate(part)})
    mismatched = list(
        dict.fromkeys(names[i // 2] for i, delta in deltas.items() if delta)
    )
    return [name for name in mismatched if name != WHOLE_ROWS] or mismatched


def _hash_value(value: Column) -> Column:
    """Hash a value of any type by casting it to a string, since Spark cannot hash maps."""
    return F.xxhash64(value.cast("string"))


def _sum_hashes(hashed: Column) -> Column:
    return F.zeroifnull(F.sum(F.shiftright(hashed, _DROPPED_BITS)))
