"""Test that tables recover from a crash at any point during a write."""

from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.session import many_small_files
from chartlake.sources.files import Files, require_disjoint_paths
from chartlake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch,
    shared_folder,
)
from chartlake.sources.tables import Table
from tests.builders import assert_rows, read_data_files, make_df, collect_sorted_rows

SCHEMA = schemas.struct_of(value=schemas.LONG, day=schemas.STRING)
INITIAL_ROWS = [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["day"])
    table.append(make_df(spark, SCHEMA, INITIAL_ROWS))
    return table


def double_a_and_b_and_empty_c(table: Table) -> None:
    scaled_df = table.read_partitions(["a", "b"]).withColumn(
        "value", F.col("value") * 10
    )
    table.replace(scaled_df, ["c"], batch_id=7)


def test_replace_overwrites_only_target_partitions_and_retains_old_files(spark, table):
    files_before = read_data_files(Path(table.path, "day=d"))
    double_a_and_b_and_empty_c(table)
    assert_rows(spark.read.orc(table.path), [(10, "a"), (20, "b"), (4, "d")])
    assert read_data_files(Path(table.path, "day=d")) == files_before
    assert len(list(Path(table.path).glob("_replaced/*/old/day=*/*.orc"))) == 3
    assert table.partitions() == ["a", "b", "d"]
    assert table.holds_batch(7) and not table.holds_batch(8)


@pytest.mark.parametrize("move", range(1, 9))
def test_interrupted_replace_is_atomic(spark, table, stopping, move):
    with stopping(move):
        double_a_and_b_and_empty_c(table)
    committed = move > 1
    expected = [(10, "a"), (20, "b"), (4, "d")] if committed else INITIAL_ROWS
    assert_rows(table.read(), expected)
    table.append(make_df(spark, SCHEMA, [(5, "b")]))
    assert_rows(spark.read.orc(table.path), expected + [(5, "b")])
    assert table.holds_batch(7) == committed


def test_read_lists_only_requested_partitions(table):
    # Add an invalid nested partition that would break any listing of the whole table.
    Path(table.path, "day=d", "other=1").mkdir()
    Path(table.path, "day=d", "other=1", "broken.orc").write_bytes(b"not ORC")
    assert_rows(table.read(["a", "absent"]), [(1, "a")])


def test_append_ignores_task_output_from_killed_job(spark, table):
    # Simulate the output left by a job that crashed after one of its tasks committed.
    stale_task_dir = f"{table.path}/_temporary/0/task_202401290000000000_0001_m_000000"
    df = make_df(spark, SCHEMA, [(5, "a")])
    df.write.partitionBy("day").orc(stale_task_dir)
    table.append(df)
    assert_rows(table.read(["a"]), [(1, "a"), (5, "a")])


def test_failed_write_leaves_no_partial_output(table):
    entries_before = sorted(Path(table.path).iterdir())
    with pytest.raises(Exception, match="no good"):
        table.replace(
            table.read().withColumn("value", F.raise_error("no good").cast("long"))
        )
    assert sorted(Path(table.path).iterdir()) == entries_before


def test_reading_missing_table_raises_unless_missing_ok(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "typo"), SCHEMA, ["day"])
    assert missing_table.read(missing_ok=True).count() == 0
    with pytest.raises(FileNotFoundError):
        missing_table.read()


def test_move_raises_if_target_exists(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        Files(spark, str(tmp_path)).move(f"{tmp_path}/a", f"{tmp_path}/b")


@pytest.mark.parametrize(
    "target", ["/data/in", "/data/in/new", "/data", "file:/data/x/../in/"]
)
def test_overlapping_source_and_target_are_rejected(spark, target):
    require_disjoint_paths(spark, "/data/in", "/data/in2")
    with pytest.raises(ValueError):
        require_disjoint_paths(spark, "/data/in", target)


def test_scratch_tables_are_deleted_and_materialized_results_persist(spark):
    with scratch(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        result_df = materialize(scratch_df)
        files = scratch_df.inputFiles()
    assert all(not Files(spark, path).exists(path) for path in files)
    assert collect_sorted_rows(result_df) == [(0,), (1,), (2,)]


def test_overlapping_small_files_contexts_restore_config(spark, configure):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    configure({config_key: "3m"})
    with ExitStack() as outer_stack:
        outer_stack.enter_context(many_small_files(spark, writing=True))
        with many_small_files(spark, writing=True):
            outer_stack.close()
            assert spark.conf.get(config_key) != "3m"
    assert spark.conf.get(config_key) == "3m"


def test_cluster_requires_shared_folder_config():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_cluster_session({}))
