"""Check that the README lists every job."""

from __future__ import annotations

import inspect
import re
from pathlib import Path

from chartlake.jobs import JOBS

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_job():
    documented_names = re.findall(
        r"`([a-z-]+)`", (ROOT / "README.md").read_text(encoding="utf-8")
    )
    assert set(JOBS) <= set(documented_names)
