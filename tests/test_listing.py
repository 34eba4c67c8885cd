"""Tests for file listing, schema inference and read error classification."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.orc
import pytest
from py4j.protocol import Py4JJavaError

from chartlake.sources.faults import is_file_damage, root_cause
from chartlake.sources.files import Files
from chartlake.sources.listing import list_files, stored_schema
from chartlake.sources.tables import read_orc_with_inferred_schema
from tests.builders import collect_sorted_rows

# Functions that simulate different kinds of ORC file corruption.
FILE_CORRUPTORS = {
    "text": lambda content: b"this is not ORC, however long it goes on",
    "first half": lambda content: content[: len(content) // 2],
    "second half": lambda content: content[len(content) // 2 :],
    "stripe": lambda content: content[:10] + b"\xff" * 3_000 + content[3_010:],
    "footer": lambda content: content[:-90] + b"\xff" * 50 + content[-40:],
}


def write_orc(path: Path, **columns: pa.Array | list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.orc.write_table(pa.table(columns), path, compression="zstd")


def capture_exception(df) -> Exception:
    with pytest.raises(Exception, match="FAILED_READ_FILE") as exc_info:
        df.collect()
    return exc_info.value


def test_listing_includes_empty_files_and_special_characters_but_skips_hidden_files(
    spark, tmp_path
):
    root = tmp_path / "a [b] c+d%20"
    expected_sizes = {
        "x=1/a": 3,
        "x=1/empty": 0,
        "_x=2/ż +%41": 1,
        "deep/er/{*}": 0,
        "top": 2,
    }
    hidden_files = [
        "_SUCCESS",
        "x=1/.a.crc",
        "x=1/_metadata",
        "_temporary/0/a",
        "x=1/a._COPYING_",
    ]
    for name, length in (expected_sizes | dict.fromkeys(hidden_files, 1)).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x" * length)
    assert dict(collect_sorted_rows(list_files(spark, str(root)))) == expected_sizes
    assert collect_sorted_rows(
        list_files(spark, f"file://{root}", ["deep", "top"]), "path"
    ) == [
        ("deep/er/{*}",),
        ("top",),
    ]
    assert Files(spark, str(root)).entries(str(root)) == ["_x=2", "deep", "top", "x=1"]
    assert Files(spark, str(root)).matching(str(root), "d*/*") == ["deep/er"]


def test_py4j_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    original_send = client.send_command

    def count_and_send(command: str, *args, **kwargs):
        if not command.startswith("m\n"):
            call_counts[-1] += 1
        return original_send(command, *args, **kwargs)

    for n_files in (2, 2, 300):
        for n in range(n_files):
            write_orc(tmp_path / f"day={n % 50}" / f"{n}.orc", id=[n])
        call_counts.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", count_and_send)
            assert (
                read_orc_with_inferred_schema(spark, str(tmp_path))[0].count()
                == n_files
            )
            Files(spark, str(tmp_path)).entries(str(tmp_path))
    assert 0 < call_counts[2] < call_counts[1] + 20


def test_schema_inference_widens_integer_types(spark, tmp_path):
    write_orc(tmp_path / "day=1/a.orc", views=pa.array([1], pa.int32()), old=["x"])
    write_orc(tmp_path / "day=1/b.orc", views=[2**40])
    write_orc(tmp_path / "day=2/a.orc", views=pa.array([3], pa.int16()))
    df, partition_columns = read_orc_with_inferred_schema(spark, str(tmp_path))
    assert collect_sorted_rows(df) == [(1, "x", 1), (2**40, None, 1), (3, None, 2)]
    assert partition_columns == ["day"]
    write_orc(tmp_path / "day=3/a.orc", views=["many"])
    with pytest.raises(TypeError, match="views both as"):
        stored_schema(spark, [str(tmp_path)], "orc")


@pytest.mark.parametrize("spoiled", FILE_CORRUPTORS)
def test_corrupt_bytes_are_classified_as_file_damage(spark, tmp_path, spoiled):
    write_orc(path := tmp_path / "a.orc", tag=[f"tag {n * n}" for n in range(5_000)])
    path.write_bytes(FILE_CORRUPTORS[spoiled](path.read_bytes()))
    error = capture_exception(spark.read.schema("tag string").orc(str(tmp_path)))
    assert is_file_damage(error), root_cause(error)


def test_column_type_mismatch_is_classified_as_file_damage(spark, tmp_path):
    write_orc(tmp_path / "a.orc", tag=[[1]])
    assert is_file_damage(
        capture_exception(spark.read.schema("tag string").orc(str(tmp_path)))
    )


def test_storage_errors_are_not_classified_as_file_damage(spark, tmp_path):
    write_orc(path := tmp_path / "a.orc", tag=["x"])
    df = spark.read.orc(str(tmp_path))
    path.unlink()
    error = capture_exception(df)
    assert root_cause(
        error
    ).kind == "java.io.FileNotFoundException" and not is_file_damage(error)
    assert not is_file_damage(
        OSError("[FAILED_READ_FILE.NO_HINT] the connection timed out")
    )


@pytest.mark.parametrize(
    "thrower, damaged",
    [
        ("org.apache.hadoop.fs.FSInputStream", True),
        ("org.apache.hadoop.hdfs.DFSInputStream", True),
        ("org.apache.hadoop.ipc.Client$IpcStreams", False),
        ("org.apache.hadoop.hdfs.protocolPB.PBHelperClient", False),
        ("sun.security.ssl.SSLSocketInputRecord", False),
    ],
)
def test_dropped_connection_is_distinguished_from_truncated_file(
    spark, thrower, damaged
):
    # The exception and its stack trace are synthetic.
    java = spark._jvm.java
    class_names = ["java.io.DataInputStream", thrower, "org.apache.orc.OrcFile"]
    stack_trace = spark.sparkContext._gateway.new_array(
        java.lang.StackTraceElement, len(class_names)
    )
    for depth, name in enumerate(class_names):
        stack_trace[depth] = java.lang.StackTraceElement(name, "read", "", 1)
    cause = java.io.EOFException()
    cause.setStackTrace(stack_trace)
    error = Py4JJavaError("", java.io.IOException("[FAILED_READ_FILE.NO_HINT]", cause))
    assert is_file_damage(error) == damaged
