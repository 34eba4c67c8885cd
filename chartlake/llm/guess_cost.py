"""Estimate the cost in bits of guessing a password, for an attacker who knows common patterns.

The value is segmented into words, dates, repeats, keyboard walks and brute-force spans so that the
total cost is minimized (Wheeler, "zxcvbn: Low-Budget Password Strength Estimation", 2016). Any
substring of a walk or repeat can be a segment, since words often overlap them: ``summer|tyuiop``.
"""

from __future__ import annotations

import heapq
import math
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

# Fixed cost per segment, for guessing where it starts and which pattern it follows.
SEGMENT_BITS = 2.0
# Word length limits. The maximum also applies to the unit of a repeat.
SHORTEST_WORD, LONGEST_WORD = 3, 16
MIN_WALK_LENGTH = 3
# Keyboard walk costs: taking a step, changing direction, and pressing or releasing shift.
STEP_BITS, TURN_BITS, SHIFT_BITS = 0.5, 1.5, 2.0

# Words that are far more common as passwords than in prose, most frequent first.
COMMON_PASSWORDS = (
    """password admin welcome letmein iloveyou monkey dragon login master princess
sunshine football baseball shadow superman hunter trustno secret root guest""".split()
)
# Leetspeak characters and the letters they replace. "1" can mean either "i" or "l".
_LEET_CHARS = "013457@$!"
_LEET_SUBSTITUTIONS = ("oieastasi", "oleastasi")
# US keyboard rows, unshifted and shifted. A leading space marks an indented row.
_UNSHIFTED_KEYS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
# (row, column) offsets from a key to its neighbors.
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_KEY_POSITIONS = {
    key: (row, column)
    for keyboard in (_UNSHIFTED_KEYS, _SHIFTED_KEYS)
    for row, keys in enumerate(keyboard)
    for column, key in enumerate(keys)
    if key != " "
}
_SHIFTED_CHARS = set("".join(_SHIFTED_KEYS)) - {" "}
_LEET_TABLES = [
    str.maketrans(
        string.ascii_uppercase + _LEET_CHARS, string.ascii_lowercase + letters
    )
    for letters in _LEET_SUBSTITUTIONS
]
_COMMON_PASSWORD_BITS = {
    word: math.log2(rank) for rank, word in enumerate(COMMON_PASSWORDS, 1)
}

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19\d\d|20[0-4]\d)"
# Maps each date format to its number of possible dates.
_DATE_PATTERNS = {re.compile(f"(?=({_YEAR}))", re.ASCII): 150} | {
    re.compile(rf"(?=({first}([-./]?){second}\2{third}))", re.ASCII): 3
    * 366
    * num_years
    for year, num_years in ((_YEAR, 150), (r"\d\d", 100))
    for first, second, third in (
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
        (year, _MONTH, _DAY),
    )
}
# One pattern per unit size: a run of at least ``size`` characters that each recur one unit later.
_REPEAT_PATTERNS = [
    re.compile(rf"(?:(.)(?=.{{{size - 1}}}\1)){{{size},}}+", re.DOTALL)
    for size in range(1, LONGEST_WORD + 1)
]
# Character classes that a brute-force search must cover, and their sizes.
_CHARSET_SIZES = {"[0-9]": 10, "[a-z]": 26, "[A-Z]": 26, "[^0-9a-zA-Z]": 33}


class Segment(NamedTuple):
    start: int
    end: int
    pattern: str
    bits: float

    @property
    def shortest(self) -> int:
        return self.end - self.start

    def best_parts(self, prefix_costs: Sequence[float]) -> Iterator[Segment]:
        """Yield only this segment. Unlike a :class:`PatternSpan`, a word or date cannot be split."""
        return iter([self])


class PatternSpan(NamedTuple):
    """A range in which every substring of at least ``shortest`` characters matches a pattern.

    A substring costs ``opening(its start) + closing(its end)``. The terms are independent, so a
    running minimum over starts gives the best one for each end without enumerating substrings.
    """

    start: int
    end: int
    pattern: str
    shortest: int
    opening: Callable[[int], float]
    closing: Callable[[int], float]

    def best_parts(self, prefix_costs: Sequence[float]) -> Iterator[Segment]:
        """Yield the best segment for each end position, given the minimum costs of shorter prefixes."""
        start, min_cost = self.start, math.inf
        for end in range(self.start + self.shortest, self.end + 1):
            latest_start = end - self.shortest
            if (
                cost := prefix_costs[latest_start] + self.opening(latest_start)
            ) < min_cost:
                start, min_cost = latest_start, cost
            yield Segment(
                start, end, self.pattern, self.opening(start) + self.closing(end)
            )


def min_cost_segments(value: str, word_bits: Mapping[str, float]) -> list[Segment]:
    """Return the minimum-cost segmentation of ``value``, in time linear in its length.

    ``word_bits`` gives the cost of each :func:`possible_words` candidate that is a real word.
    Patterns are matched lazily, so the search stores little more than four numbers per character.
    """
    matches = (
        _match_words(value, word_bits),
        _match_dates(value),
        _match_repeats(value),
        _match_keyboard_walks(value),
    )
    candidates = _merge_by_start([*matches, [_brute_force_span(value)]])
    # Each iterator yields one segment per end position, from its earliest end until exhausted.
    next_match, pending_by_end, iterators = next(candidates), defaultdict(list), []
    # Per prefix: the minimum cost, and the start, pattern and bits of its last segment.
    prefix_costs = array("d", [0])
    starts = array("q", [0])
    patterns = [""]
    bits = array("d", [0])
    for end in range(1, len(value) + 1):
        while next_match and next_match.start < end:
            pending_by_end[next_match.start + next_match.shortest].append(
                next_match.best_parts(prefix_costs)
            )
            next_match = next(candidates, None)
        iterators = [*pending_by_end.pop(end, ()), *iterators]
        options = {
            iterator: segment
            for iterator in iterators
            if (segment := next(iterator, None))
        }
        best, iterators = min(
            options.values(), key=lambda s: prefix_costs[s.start] + s.bits
        ), list(options)
        prefix_costs.append(prefix_costs[best.start] + best.bits + SEGMENT_BITS)
        starts.append(best.start)
        patterns.append(best.pattern)
        bits.append(best.bits)
    segments, end = [], len(value)
    while end:
        segments.append(Segment(starts[end], end, patterns[end], bits[end]))
        end = starts[end]
    return segments[::-1]


def total_bits(segments: list[Segment]) -> float:
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def character_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in ``value``."""
    return math.log2(
        sum(
            size
            for charset, size in _CHARSET_SIZES.items()
            if re.search(charset, value)
        )
        or 1
    )


def possible_words(
    value: str, may_begin: Callable[[str], bool] = bool
) -> Iterator[tuple[int, str]]:
    """Yield ``(start, word)`` for each substring that is alphabetic after decoding leetspeak.

    Words are lowercased and ordered by start. A substring is included only if ``may_begin``
    accepts its first ``SHORTEST_WORD`` letters.
    """
    variants = list(dict.fromkeys(value.translate(table) for table in _LEET_TABLES))
    for run in re.finditer(r"[^\W\d_]+", variants[0]):
        for start in range(run.start(), run.end() - SHORTEST_WORD + 1):
            ends = range(
                start + SHORTEST_WORD, min(start + LONGEST_WORD, run.end()) + 1
            )
            candidates = (
                variant for variant in variants if may_begin(variant[start : ends[0]])
            )
            for word in dict.fromkeys(
                variant[start:end] for variant in candidates for end in ends
            ):
                yield start, word


def _merge_by_start[T](iterables: Iterable[Iterable[T]]) -> Iterator[T]:
    return heapq.merge(*iterables, key=attrgetter("start"))


def _match_words(value: str, word_bits: Mapping[str, float]) -> Iterator[Segment]:
    prefixes = {
        word[:SHORTEST_WORD] for word in chain(_COMMON_PASSWORD_BITS, word_bits)
    }
    for start, word in possible_words(value, prefixes.__contains__):
        for pattern, costs in (("common", _COMMON_PASSWORD_BITS), ("word", word_bits)):
            if word in costs:
                raw_word = value[start : start + len(word)]
                variation_bits = _shift_bits(raw_word) + sum(
                    char in _LEET_CHARS for char in raw_word
                )
                yield Segment(
                    start, start + len(word), pattern, costs[word] + variation_bits
                )
                break


def _match_dates(value: str) -> Iterator[Segment]:
    def match_format(regex: re.Pattern) -> Iterator[Segment]:
        for match in regex.finditer(value):
            separator_bits = 0 if match[1].isdigit() else 2
            yield Segment(
                *match.span(1),
                "date",
                math.log2(_DATE_PATTERNS[regex]) + separator_bits,
            )

    return _merge_by_start(map(match_format, _DATE_PATTERNS))


def _brute_force_span(value: str) -> PatternSpan:
    bits = character_bits(value)
    return PatternSpan(
        0, len(value), "brute_force", 1, lambda pos: -pos * bits, lambda pos: pos * bits
    )


def _match_repeats(value: str) -> Iterator[PatternSpan]:
    def match_unit_size(unit_size: int, regex: re.Pattern) -> Iterator[PatternSpan]:
        for match in regex.finditer(value):
            unit = match[0][:unit_size]
            # Skip units that are themselves repeats, as the shorter unit already covers them.
            if unit not in (unit * 2)[1:-1]:
                yield _repeat_span(match.start(), match.end() + unit_size, unit_size)

    return _merge_by_start(
        match_unit_size(*args)
        for args in enumerate(_REPEAT_PATTERNS[: len(value) // 2], 1)
    )


def _repeat_span(start: int, end: int, unit_size: int) -> PatternSpan:
    """Build a span for the repetitions, scored by length only. The first unit is scored separately."""
    return PatternSpan(
        start + unit_size,
        end,
        "repeat",
        unit_size,
        lambda _: 0,
        lambda pos: math.log2(pos - start),
    )


def _match_keyboard_walks(value: str) -> Iterator[PatternSpan]:
    positions = (_KEY_POSITIONS.get(key) for key in value)
    steps = (a and b and (b[0] - a[0], b[1] - a[1]) for a, b in pairwise(positions))
    start = 0
    for is_adjacent, run in groupby(steps, _ADJACENT_KEY_OFFSETS.__contains__):
        path = list(run)
        if is_adjacent and len(path) + 1 >= MIN_WALK_LENGTH:
            yield _keyboard_walk_span(value, start, path)
        start += len(path)


def _keyboard_walk_span(
    value: str, start: int, path: list[tuple[int, int]]
) -> PatternSpan:
    """Build a span scored by its initial key and direction, plus each step, turn and shift change."""
    end = start + len(path) + 1
    direction_bits = math.log2(len(_ADJACENT_KEY_OFFSETS))
    shifted = [key in _SHIFTED_CHARS for key in value[start:end]]
    step_bits = (
        STEP_BITS
        + (step != prev_step) * (TURN_BITS + direction_bits)
        + (prev_shift != shift) * SHIFT_BITS
        for (prev_step, step), (prev_shift, shift) in zip(
            pairwise([path[0], *path]), pairwise(shifted)
        )
    )
    cumulative_bits = [0.0, *accumulate(step_bits)]

    def start_cost(pos: int) -> float:
        first, second = shifted[pos - start : pos - start + 2]
        initial_bits = math.log2(len(_SHIFTED_CHARS)) + direction_bits + STEP_BITS
        return (
            initial_bits
            + (first + (first != second)) * SHIFT_BITS
            - cumulative_bits[pos - start + 1]
        )

    def end_cost(pos: int) -> float:
        return cumulative_bits[pos - start - 1]

    return PatternSpan(start, end, "keyboard", MIN_WALK_LENGTH, start_cost, end_cost)


def _shift_bits(raw_word: str) -> float:
    """Return the capitalization cost: 0 for none, 1 bit for initial or all caps, else 1 per letter."""
    shifted = [key in _SHIFTED_CHARS for key in raw_word if key not in _LEET_CHARS]
    if not any(shifted):
        return 0
    return 1 if all(shifted) or not any(shifted[1:]) else len(shifted)
