"""DuckDB reference SQL that defines the expected results of the queries over an export.

Each package keeps these statements in its ``sql`` directory. They are written for clarity rather
than scale, and the tests compare the Spark results against them.
"""

from __future__ import annotations

from importlib.resources import files


def load_reference_sql(package: str, query_name: str) -> str:
    """Load ``<package>/sql/<query_name>.sql`` and prepend the shared view definitions."""
    root = files(__package__)
    shared_views = (root / "sources" / "shared_views.sql").read_text(encoding="utf-8")
    statement = (root / package / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_views}SELECT * FROM (\n{statement})"
