"""Tests for wide-format files with differing tag columns, with and without a time column."""

from __future__ import annotations

from datetime import timedelta
from math import nan
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartlake.cli import main
from chartlake.trends.archive import import_archive
from tests.builders import (
    DAY,
    assert_rows,
    read_data_files,
    jan,
    collect_sorted_rows,
    utc,
)

WEEK = list(range(168))


def write(path: Path, columns: dict) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def series(day, tag: str, values: list) -> list[tuple]:
    start = utc(str(day - timedelta(days=6)))
    return [
        (day, tag, start + timedelta(hours=n), value) for n, value in enumerate(values)
    ]


@pytest.fixture
def archive(tmp_path) -> Path:
    root = tmp_path / "an [old] archive"
    write(root / "2024-01-28/tags7.parquet", {"music": [1] * 168})
    write(
        root / "2024-01-29/tags9.parquet/part-00000", {"music": [2] * 168, "ŻÓŁĆ": WEEK}
    )
    latest_dataset = {
        "Music": [nan, *WEEK[1:]],
        "vol._2": [nan] * 168,
        "hour": WEEK,
        "HOUR": [3] * 168,
    }
    for part_index, row_slice in enumerate(
        [slice(0, 0), slice(0, 100), slice(100, 168)]
    ):
        columns = {name: values[row_slice] for name, values in latest_dataset.items()}
        write(root / f"2024-01-29/tags10.parquet/part-0000{part_index}", columns)
    (root / "2024-01-29/tags10.parquet/_SUCCESS").touch()
    return root


def test_import_derives_hours_from_row_order(spark, archive, tmp_path, stopping):
    files_before = read_data_files(archive)
    output_path = str(tmp_path / "series")
    with stopping(2):
        import_archive(spark, str(archive), output_path)
    assert (
        main(["import-archive", f"--source={archive}", f"--output={output_path}"]) == 0
    )
    assert_rows(
        spark.read.parquet(output_path).select("as_of", "tag", "hour", "interest"),
        series(jan(28), "music", [1] * 168)
        + series(DAY, "music", [None, *WEEK[1:]])
        + series(DAY, "żółć", WEEK)
        + series(DAY, "vol._2", [None] * 168)
        + series(DAY, "hour", [3] * 168),
    )
    assert read_data_files(archive) == files_before


@pytest.mark.parametrize(
    "name, content, complaint",
    [
        ("2024-01-29/tags3.parquet/a", {"x": WEEK[1:]}, "has 167 rows"),
        ("2024-01-29/tags3.parquet/_SUCCESS", b"", "has 0 rows"),
        (
            "2024-01-29/tags9.parquet/part-00001",
            {"music": [1], "ŻÓŁĆ": [1]},
            "has 169 rows",
        ),
        ("2024-01-29/tags9.parquet/part-00001", {"other": WEEK}, "has 336 rows"),
        (
            "2024-01-29/tags10.parquet/part-00002",
            {"hour": WEEK[100:]},
            "differ in their columns",
        ),
        ("2024-02-30/tags1.parquet", {"x": WEEK}, "is not named"),
        ("loose.parquet", {"x": WEEK}, "is not named"),
        ("2024-01-29/tags9.parquet/part-00001", b"", "is empty"),
        (
            "2024-01-29/tags3.parquet",
            b"made-up bytes that are not Parquet",
            "is unreadable",
        ),
        ("2024-01-29/tags3.parquet", {"x": [0.5] * 168}, "is unreadable"),
    ],
)
def test_import_fails_on_invalid_dataset(
    spark, archive, tmp_path, name, content, complaint
):
    (archive / name).parent.mkdir(exist_ok=True)
    if isinstance(content, bytes):
        (archive / name).write_bytes(content)
    else:
        write(archive / name, content)
    with pytest.raises(Exception, match=complaint):
        import_archive(spark, str(archive), str(tmp_path / "series"))
    assert not (tmp_path / "series").exists()


def test_empty_archive_produces_no_rows(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    assert (
        collect_sorted_rows(
            import_archive(spark, f"{tmp_path}/archive", f"{tmp_path}/new").read()
        )
        == []
    )
