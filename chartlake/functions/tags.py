"""Column expressions for tags, which snapshots store as a single ``;``-delimited string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = ";"

# A word: letters, digits and underscores, with apostrophes allowed after the first character.
WORD_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"

# Characters that are invalid in a series name, and their replacements.
NAME_REPLACEMENTS = {" ": "_", "\n": "_", "=": "-"}
NAME_DELETIONS = ",;{}()"
TAB_REPLACEMENT = "__"


def split_tags(tag_string: Column | str = "tags") -> Column:
    """Split into tags, keeping order, whitespace, duplicates and empties: ``''`` gives ``['']``."""
    return F.split(tag_string, TAG_SEPARATOR)


def lowercase_tags(tag_string: Column | str = "tags") -> Column:
    """Lowercase and apply :func:`split_tags`; reports compare tags case-insensitively."""
    return split_tags(F.lower(tag_string))


def distinct_tags(tag_string: Column | str = "tags") -> Column:
    """Return the lowercased, deduplicated tags in order of first occurrence."""
    return F.array_distinct(lowercase_tags(tag_string))


def join_tags(tags: Column | str, separator: str = TAG_SEPARATOR) -> Column:
    return F.array_join(tags, separator)


def tag_count(tag_string: Column | str = "tags") -> Column:
    """Count the tags, including empty and duplicate ones; 0 for null."""
    return F.coalesce(F.array_size(split_tags(tag_string)), F.lit(0))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def sanitize_tag(tag: Column | str) -> Column:
    """Sanitize a tag for use as a column name or part of a key, preserving case."""
    return F.translate(
        F.replace(tag, F.lit("\t"), F.lit(TAB_REPLACEMENT)),
        "".join(NAME_REPLACEMENTS) + NAME_DELETIONS,
        "".join(NAME_REPLACEMENTS.values()),
    )


def series_name(tag: Column | str) -> Column:
    """Return the name of a tag's search interest series. Used by both writers and readers."""
    return sanitize_tag(F.lower(tag))
