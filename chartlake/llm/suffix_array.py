"""Non-recursive suffix array construction (GSACA; Baier, "Linear-time Suffix Sorting", 2016).

The first phase sorts the suffixes into groups by their longest Lyndon prefix; the second orders
each group by the suffixes that follow those prefixes. Both are sequential within a text, so they
are vectorized across texts: every numpy call below performs one step for all texts at once.
"""

from __future__ import annotations

import numpy as np

from chartlake.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_bounds,
)


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts in ``data``, as positions in ``data``."""
    # Prepend a sentinel to each text. It represents the empty suffix and sorts before all others.
    symbols = np.insert(data.astype(np.int64) + 1, bounds[:-1], 0)
    text_bounds = bounds + np.arange(len(bounds))
    text_idx = segment_ids(text_bounds)
    group, prefix_ends = _group_by_lyndon_prefix(text_idx * 257 + symbols, text_bounds)
    prefix_ends = np.where(
        prefix_ends == text_bounds[text_idx + 1], text_bounds[text_idx], prefix_ends
    )
    order = _order_within_groups(group, prefix_ends, text_bounds)
    return np.delete(order - text_idx - 1, text_bounds[:-1])


def _group_by_lyndon_prefix(
    symbols: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group (as the group's start index) and the end of its Lyndon prefix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. A
    member's previous smaller suffix, its parent, is then its nearest unprocessed neighbour on the
    left. The parent appends the member's prefix to its own, and so moves to a new group directly
    after the remainder of its old one.
    """
    size = len(symbols)
    sorted_symbols, members = _sort_with_indices(symbols)
    offsets = run_bounds(sorted_symbols)
    starts, ends = offsets[:-1], offsets[1:]
    group, group_ends, prev_group, list_starts, list_sizes = np.zeros(
        (5, size + 1), np.int64
    )
    group[members] = np.repeat(starts, ends - starts)
    group_ends[starts], prev_group[ends] = ends, starts
    # Member lists are append-only; entries that have moved to another group are skipped on read.
    member_lists = np.concatenate([members, np.empty(size, np.int64)])
    write_pos = size
    list_starts[starts], list_sizes[starts] = starts, ends - starts
    prev_pos = np.arange(-1, size)
    prefix_ends = np.arange(1, size + 1)

    current = text_bounds[1:]
    lower_bounds = text_bounds[:-1] + 1
    while (active := current > lower_bounds).any():
        current = prev_group[current[active]]
        lower_bounds = lower_bounds[active]
        members = member_lists[concat_ranges(list_starts[current], list_sizes[current])]
        members = members[group[members] == np.repeat(current, list_sizes[current])]

        # Consecutive members are children of the same parent.
        predecessors = prev_pos[members]
        sibling_bounds = np.flatnonzero(
            np.concatenate([[True], predecessors[1:] != members[:-1], [True]])
        )
        parents = predecessors[sibling_bounds[:-1]]
        successors = prefix_ends[members[sibling_bounds[1:] - 1]]
        prefix_ends[parents], prev_pos[successors] = successors, parents

        # Split parents from the same group by child count; those with more children sort higher.
        keys = group[parents] << 32 | sibling_bounds[1:] - sibling_bounds[:-1]
        order = keys.argsort(kind="stable")
        parents, keys = parents[order], keys[order]
        offsets = run_bounds(keys)
        run_starts = offsets[:-1]
        sizes = offsets[1:] - offsets[:-1]
        old_groups = keys[run_starts] >> 32
        new_groups = group_ends[old_groups] - (
            keys.searchsorted(old_groups + 1 << 32) - run_starts
        )
        first_splits = run_bounds(old_groups)[:-1]
        shrunk = first_splits[new_groups[first_splits] > old_groups[first_splits]]
        group_ends[old_groups[shrunk]], prev_group[new_groups[shrunk]] = (
            new_groups[shrunk],
            old_groups[shrunk],
        )
        group_ends[new_groups], prev_group[new_groups + sizes] = (
            new_groups + sizes,
            new_groups,
        )
        group[parents] = np.repeat(new_groups, sizes)
        member_lists[write_pos : write_pos + len(parents)] = parents
        list_starts[new_groups], list_sizes[new_groups] = write_pos + run_starts, sizes
        write_pos += len(parents)
    return group[:size], prefix_ends


def _order_within_groups(
    group: np.ndarray, prefix_ends: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Order the suffixes within each group by induced sorting.

    In an ascending scan, each suffix induces the suffixes whose Lyndon prefix ends where it starts.
    """
    size, sentinels = len(group), text_bounds[:-1]
    prefix_ends[sentinels] = size
    by_prefix_end = _sort_with_indices(prefix_ends)[1]
    counts = np.bincount(prefix_ends, minlength=size + 1)
    offsets = sizes_to_offsets(counts)
    order = np.empty(size, np.int64)
    next_free = np.arange(size)
    order[sentinels] = sentinels

    cursors, ends = sentinels, text_bounds[1:]
    while len(cursors):
        suffixes = order[cursors]
        induced = by_prefix_end[concat_ranges(offsets[suffixes], counts[suffixes])]
        groups = group[induced]
        order[next_free[groups]] = induced
        next_free[groups] += 1
        active = cursors + 1 < ends
        cursors, ends = cursors[active] + 1, ends[active]
    return order


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stably sorted values and their original indices. Values must be below 2**31."""
    packed = np.sort(values << 32 | np.arange(len(values)))
    return packed >> 32, packed & 0xFFFFFFFF
