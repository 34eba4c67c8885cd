from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.orc
import pytest
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.lake import ingest, migrate, upkeep
from chartlake.lake.latest import LatestVideoState
from chartlake.lake.pages import INGESTED_SNAPSHOT_SCHEMA, chart_rows, parse_pages
from chartlake.lake.validate import FAILED_SNAPSHOT_SCHEMA, validate_snapshots
from chartlake.operators.snapshots import typed_videos
from chartlake.sources import catalog
from chartlake.sources.tables import Table, category_table, snapshot_table
from tests.builders import (
    assert_rows,
    read_data_files,
    make_df,
    collect_sorted_rows,
    make_snapshot,
    make_snapshots_df,
    utc,
)

NOON = "2024-01-29 12:00:00"


def make_page_json(*items) -> str:
    return json.dumps({"items": items})


def make_landed_pages_df(spark, *pages):
    return make_df(spark, schemas.LANDED_PAGES, pages)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Return a snapshot table with three daily partitions and a row duplicated across two appends."""
    table = snapshot_table(spark, str(tmp_path / "videos"))
    duplicate_row = make_snapshot("a", "2024-01-28 08:00:00", view_count=1)
    table.append(
        make_snapshots_df(
            spark, duplicate_row, make_snapshot("b", "2024-01-27 08:00:00")
        )
    )
    table.append(
        make_snapshots_df(spark, duplicate_row, make_snapshot("a", NOON, view_count=2))
    )
    return table


def test_invalid_pages_are_rejected_with_reason(spark):
    # The malformed payloads are synthetic.
    reason_by_payload = {
        None: "no_payload",
        "": "no_payload",
        "<html>502</html>": "invalid_json",
        make_page_json({"id": "a"})[:-2]: "invalid_json",
        make_page_json({"id": "a"}) + "] tail": "invalid_json",
        make_page_json({"id": "a"}) + make_page_json(): "invalid_json",
        "{'items': []}": "invalid_json",
        '{"error": {"code": 403}}': "no_items",
        make_page_json(): None,
    }
    pages_df = make_landed_pages_df(
        spark,
        *(
            (page_id, NOON, payload)
            for page_id, payload in enumerate(reason_by_payload)
        ),
        (99, "x", make_page_json()),
    )
    assert dict(collect_sorted_rows(parse_pages(pages_df), "page_id", "reason")) == {
        **dict(enumerate(reason_by_payload.values())),
        99: "bad_fetch_time",
    }


def test_malformed_items_do_not_shift_positions_or_affect_other_items(spark):
    items = [
        3,
        None,
        {"snippet": {"title": "no id"}},
        {"snippet": {"tags": "not a list", "title": "T"}, "id": "a"},
        {
            "id": "b",
            "snippet": {"tags": []},
            "statistics": {"viewCount": "1,204", "likeCount": "7"},
        },
    ]
    chart_df = chart_rows(
        parse_pages(
            make_landed_pages_df(
                spark, (1, "2024-01-30T00:30:00+01:00", make_page_json(*items))
            )
        )
    )
    assert collect_sorted_rows(
        chart_df,
        "position",
        "id",
        "title",
        "tags",
        "view_count",
        "like_count",
        "partition_dt",
    ) == [
        (4, "a", "T", None, None, None, "2024-01-29"),
        (5, "b", None, "", None, 7, "2024-01-29"),
    ]


def test_ingest_completes_partially_written_page_without_duplicates(spark, tmp_path):
    pages_df = make_landed_pages_df(
        spark, (1, NOON, make_page_json({"id": "a"}, {"id": "b"})), (2, NOON, "<html>")
    )
    table_path = str(tmp_path / "videos")
    rejects_path = str(tmp_path / "rejects")
    partial_df = chart_rows(parse_pages(pages_df)).filter("position = 1")
    snapshot_table(spark, table_path, INGESTED_SNAPSHOT_SCHEMA).append(partial_df)
    for _ in range(2):
        table = ingest.ingest_chart_pages(pages_df, table_path, rejects_path)
        assert collect_sorted_rows(table.read(), "page_id", "position", "id") == [
            (1, 1, "a"),
            (1, 2, "b"),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(rejects_path), "page_id", "payload", "reason"
    ) == [(2, "<html>", "invalid_json")]
    assert {
        pyarrow.orc.ORCFile(f"{table_path}/{name}").compression
        for name in read_data_files(Path(table_path))
    } == {"UNCOMPRESSED"}


def test_ingest_is_idempotent_after_compaction(spark, tmp_path):
    pages_df = make_landed_pages_df(
        spark, *((page_id, NOON, make_page_json({"id": "a"})) for page_id in (1, 2))
    )
    paths = str(tmp_path / "videos"), str(tmp_path / "rejects")
    ingest.ingest_chart_pages(pages_df, *paths)
    upkeep.compact(snapshot_table(spark, paths[0]))
    stored_df = ingest.ingest_chart_pages(pages_df, *paths).read()
    assert collect_sorted_rows(stored_df, "page_id", "position", "id") == [
        (1, 1, "a"),
        (2, 1, "a"),
    ]


def test_category_ingest_is_idempotent_after_interruption(spark, tmp_path, stopping):
    pages_df = make_landed_pages_df(
        spark, (1, NOON, make_page_json({"id": "10", "snippet": {"assignable": False}}))
    )
    paths = str(tmp_path / "categories"), str(tmp_path / "rejects")
    with stopping(3, Table, "append"):
        ingest.ingest_category_pages(pages_df, *paths)
    assert_rows(
        ingest.ingest_category_pages(pages_df, *paths).read(),
        [(1, 1, "10", None, "false", None, NOON)],
    )


def test_append_new_snapshots_skips_existing_rows(spark, table):
    batch_df = make_snapshots_df(
        spark,
        make_snapshot("b", "2024-01-27 08:00:00"),
        make_snapshot("a", NOON, view_count=3),
        *[make_snapshot("c", "2024-01-31 08:00:00")] * 2,
    )
    unchanged_files = read_data_files(Path(table.path, "partition_dt=2024-01-27"))
    assert collect_sorted_rows(ingest.append_new_snapshots(table, batch_df)) == [
        ("2024-01-27", 1, 0, 1),
        ("2024-01-28", 2, 0, 2),
        ("2024-01-29", 1, 1, 2),
        ("2024-01-31", 0, 1, 1),
    ]
    assert (
        read_data_files(Path(table.path, "partition_dt=2024-01-27")) == unchanged_files
    )
    assert set(
        collect_sorted_rows(ingest.append_new_snapshots(table, batch_df), "rows_added")
    ) == {(0,)}


def test_inventory_counts_data_files_only(table):
    sizes = [
        len(data)
        for data in read_data_files(
            Path(table.path, "partition_dt=2024-01-28")
        ).values()
    ]
    assert ("2024-01-28", 2, 2, sum(sizes), 0) in collect_sorted_rows(
        upkeep.partition_inventory(table)
    )
    assert upkeep.list_table_files(table).count() == 4


def test_inventory_reports_empty_files_and_empty_partitions(table):
    Path(table.path, "partition_dt=2024-01-30").mkdir()
    for day in (29, 30):
        Path(table.path, f"partition_dt=2024-01-{day}", "cut short.orc").touch()
    inventory_df = (
        upkeep.partition_inventory(table).filter("n_empty_files > 0").drop("n_bytes")
    )
    assert collect_sorted_rows(inventory_df) == [
        ("2024-01-29", 1, 2, 1),
        ("2024-01-30", 0, 1, 1),
    ]
    empty_files_df = upkeep.list_table_files(table).filter("length = 0")
    assert all(
        Path(path).name == "cut short.orc"
        for (path,) in collect_sorted_rows(empty_files_df, "path")
    )


def test_interrupted_compaction_preserves_all_partitions(table, stopping):
    distinct_rows = collect_sorted_rows(table.read().distinct())
    with stopping(5):
        upkeep.compact(table)
    assert collect_sorted_rows(table.read()) == distinct_rows
    assert ("2024-01-28", 1, 1, 1) in collect_sorted_rows(upkeep.compact(table))
    assert collect_sorted_rows(table.read()) == distinct_rows
    assert len(read_data_files(Path(table.path))) == 3


@pytest.fixture
def mixed_lake(spark, table) -> Table:
    legacy_row = {
        "id": "o",
        "viewCount": 7,
        "categoryId": "",
        "fetchTime": "x",
        "partition_dt": "2024-01-28",
    }
    legacy_df = make_df(
        spark,
        schemas.LEGACY_SNAPSHOTS,
        [legacy_row, {**legacy_row, "partition_dt": "2023-12-31"}],
    )
    snapshot_table(spark, table.path, schemas.LEGACY_SNAPSHOTS).append(legacy_df)
    return table


def test_legacy_files_have_missing_columns_under_current_schema(mixed_lake):
    coverage = collect_sorted_rows(
        upkeep.column_coverage(mixed_lake), "partition_dt", "n_rows", "with_views"
    )
    assert coverage[0] == ("2023-12-31", 1, 0) and ("2024-01-28", 3, 2) in coverage


def test_migration_preserves_all_rows_and_source_files(
    spark, mixed_lake, tmp_path, stopping
):
    source_files = read_data_files(Path(mixed_lake.path))
    target, second_target = (
        snapshot_table(spark, str(tmp_path / name)) for name in ("new", "again")
    )
    with stopping(3):
        migrate.migrate_table(mixed_lake.path, target)
    assert sum(migrate.migrate_table(mixed_lake.path, target).values()) == 6
    migrated_legacy_df = target.read().filter("id = 'o'")
    assert (
        collect_sorted_rows(
            migrated_legacy_df, "title", "view_count", "category_id", "fetch_time"
        )
        == [(None, 7, "", "x")] * 2
    )
    assert read_data_files(Path(mixed_lake.path)) == source_files
    migrate.migrate_table(target.path, second_target)
    assert collect_sorted_rows(second_target.read()) == collect_sorted_rows(
        target.read()
    )


def test_migration_rejects_unexpected_target_rows_and_source_as_target(
    spark, mixed_lake, tmp_path
):
    target = snapshot_table(spark, str(tmp_path / "new"))
    target.append(make_snapshots_df(spark, make_snapshot("z", "2020-01-01 00:00:00")))
    with pytest.raises(migrate.MigrationError):
        migrate.migrate_table(mixed_lake.path, target)
    with pytest.raises(ValueError):
        migrate.migrate_table(mixed_lake.path, mixed_lake)


def test_migration_preserves_columns_outside_declared_schema(
    spark, mixed_lake, tmp_path
):
    pages_df = make_landed_pages_df(spark, (7, NOON, make_page_json({"id": "p"})))
    rejects_path = str(tmp_path / "rejects")
    ingest.ingest_chart_pages(pages_df, mixed_lake.path, rejects_path)
    extra_columns_df = spark.sql(
        "SELECT 'q' id, 5 view_count, 'x' _id, map('k', 1) `a.b`, 2L position"
    )
    extra_columns_df.write.orc(
        f"{mixed_lake.path}/partition_dt=2024-01-29", mode="append"
    )
    target = snapshot_table(spark, str(tmp_path / "new"))
    migrate.migrate_table(mixed_lake.path, target)
    migrated_df = spark.read.orc(target.path).filter("id IN ('p', 'q')")
    assert collect_sorted_rows(
        migrated_df, "id", "view_count", "page_id", "position", "_id", "`a.b`"
    ) == [
        ("p", None, 7, 1, None, None),
        ("q", 5, None, 2, "x", [("k", 1)]),
    ]
    assert (
        ingest.ingest_chart_pages(pages_df, target.path, rejects_path).read().count()
        == 8
    )


@pytest.mark.parametrize(
    "column, spoiled, complaint",
    [
        ("category_id", "NULL", r"values of \['category_id'\]"),
        (
            "view_count",
            "if(view_count = 2, 3, view_count)",
            r"values of \['view_count'\]",
        ),
        (
            "id",
            "if(partition_dt = '2024-01-27', translate(id, 'bc', 'cb'), id)",
            "whole rows",
        ),
        (
            "partition_dt",
            "replace(partition_dt, '-29', '-28')",
            "2024-01-28', '2024-01-29",
        ),
    ],
)
def test_migration_fails_without_publishing_on_data_mismatch(
    spark, mixed_lake, tmp_path, monkeypatch, column, spoiled, complaint
):
    original_normalize = migrate.normalize_columns

    def normalize_and_corrupt(df, schema):
        corrupted_col = F.expr(spoiled).cast(schema[column].dataType)
        return original_normalize(df, schema).withColumn(column, corrupted_col)

    monkeypatch.setattr(migrate, "normalize_columns", normalize_and_corrupt)
    mixed_lake.append(
        make_snapshots_df(spark, make_snapshot("c", "2024-01-27 09:00:00"))
    )
    target = snapshot_table(spark, str(tmp_path / "new"))
    with pytest.raises(migrate.MigrationError, match=complaint):
        migrate.migrate_table(mixed_lake.path, target)
    assert not target.partitions()


def test_migration_requires_legacy_and_current_column_values_to_match(spark, tmp_path):
    source_path = str(tmp_path / "old")
    target = category_table(spark, str(tmp_path / "new"))
    spark.sql("SELECT '1' id, 'c' channel_id, 'c' channelId").write.orc(source_path)
    migrate.migrate_table(source_path, target)
    spark.sql("SELECT '2' id, 'c' channel_id, 'd' channelId").write.orc(
        source_path, mode="append"
    )
    with pytest.raises(migrate.MigrationError, match="channel_id"):
        migrate.migrate_table(source_path, target)
    assert collect_sorted_rows(target.read(), "id", "channel_id") == [("1", "c")]


def test_migration_rejects_counters_stored_as_strings(spark, tmp_path):
    spark.sql("SELECT 'v' id, '1,204' viewCount").write.orc(
        f"{tmp_path}/old/2024-01-29"
    )
    with pytest.raises(migrate.MigrationError, match="viewCount as string"):
        migrate.migrate_table(
            f"{tmp_path}/old", snapshot_table(spark, f"{tmp_path}/new")
        )


@pytest.mark.parametrize(
    "value, name", [("true", "publicStatsViewable"), ("now()", "fetch_time")]
)
def test_migration_rejects_implicit_casts_of_booleans_and_timestamps(
    spark, tmp_path, value, name
):
    spark.sql(f"SELECT 'v' id, {value} {name}").write.orc(f"{tmp_path}/old/2024-01-29")
    with pytest.raises(migrate.MigrationError, match=f"{name} as (boolean|timestamp)"):
        migrate.migrate_table(
            f"{tmp_path}/old", snapshot_table(spark, f"{tmp_path}/new")
        )


def test_migration_casts_integers_for_string_columns(spark, tmp_path):
    spark.sql("SELECT 24 id, 'Music' title").write.orc(f"{tmp_path}/old")
    migrate.migrate_table(
        f"{tmp_path}/old", target := category_table(spark, f"{tmp_path}/new")
    )
    assert collect_sorted_rows(target.read(), "id", "title") == [("24", "Music")]


def test_migration_of_empty_source_writes_no_rows(spark, tmp_path):
    (tmp_path / "old" / "2024-01-29").mkdir(parents=True)
    target = snapshot_table(spark, str(tmp_path / "new"))
    assert migrate.migrate_table(str(tmp_path / "old"), target) == {"2024-01-29": 0}
    assert target.read().count() == 0


def test_compaction_preserves_values_from_legacy_files(spark, mixed_lake):
    legacy_rows = [
        {"id": "o", "viewCount": n, "partition_dt": "2024-01-28"} for n in (8, 9, 9)
    ]
    legacy_table = snapshot_table(spark, mixed_lake.path, schemas.LEGACY_SNAPSHOTS)
    legacy_table.append(make_df(spark, legacy_table.schema, legacy_rows))
    uncompacted_df = migrate.read_all_columns(mixed_lake, ["2024-01-28"]).filter(
        "id = 'o'"
    )
    assert collect_sorted_rows(uncompacted_df, "view_count") == [(7,), (8,), (9,), (9,)]
    upkeep.compact(mixed_lake, ["2024-01-28"])
    compacted_df = mixed_lake.read(["2024-01-28"]).filter("id = 'o'")
    assert collect_sorted_rows(compacted_df, "view_count", "fetch_time") == [
        (7, "x"),
        (8, None),
        (9, None),
    ]
    assert len(upkeep.list_superseded_folders(spark, mixed_lake.path, date.max)) == 1
    assert (
        upkeep.list_superseded_folders(spark, mixed_lake.path, date(2024, 1, 1)) == []
    )


def test_non_hive_date_folders_are_migrated_and_reported(spark, mixed_lake, tmp_path):
    source_path = Path(mixed_lake.path)
    (source_path / "partition_dt=2024-01-28").rename(source_path / "2024-01-28")
    mixed_lake.append(
        make_snapshots_df(
            spark, make_snapshot("n", "2024-01-28 09:00:00", view_count=99)
        )
    )
    report_df = migrate.migrate_day_folders(
        str(source_path), snapshot_table(spark, str(tmp_path / "new"))
    )
    day_report_df = report_df.filter("partition_dt = '2024-01-28'")
    assert collect_sorted_rows(
        day_report_df, "folder", "source_rows", "day_rows", "peak_views"
    ) == [
        ("2024-01-28", 3, 4, 99),
        ("partition_dt=2024-01-28", 1, 4, 99),
    ]


@pytest.mark.parametrize(
    "name, content",
    [
        ("2024-02-30/a.orc", b"x"),
        ("loose.orc", b"x"),
        ("2024-01-01/a.orc", b""),
        ("2024-01-01/a", b"x"),
    ],
)
def test_migration_fails_on_misplaced_or_unreadable_file(
    spark, mixed_lake, tmp_path, name, content
):
    # Write a synthetic file that is misplaced, empty or not ORC.
    Path(mixed_lake.path, name).parent.mkdir(exist_ok=True)
    Path(mixed_lake.path, name).write_bytes(content)
    target = snapshot_table(spark, str(tmp_path / "new"))
    with pytest.raises(Exception, match="no day folder|is empty|FAILED_READ_FILE"):
        migrate.migrate_table(mixed_lake.path, target)
    assert not target.partitions()


def test_describe_columns_infers_schema_from_files(spark, mixed_lake):
    columns_df = upkeep.describe_columns(spark, {"lake": mixed_lake.path})
    assert set(collect_sorted_rows(columns_df)) >= {
        ("lake", "viewCount", "int", 6, 2),
        ("lake", "id", "string", 6, 6),
        ("lake", "partition_dt", "partition", 6, 6),
    }
    next(Path(mixed_lake.path).glob("*/*.orc")).write_bytes(b"")
    with pytest.raises(OSError, match="empty"):
        upkeep.describe_columns(spark, {"lake": mixed_lake.path})


def test_category_table_migration_is_idempotent(spark, tmp_path):
    legacy_df = make_df(
        spark, "id string, channelId string, fetchTime string", [("1", "c", NOON)]
    )
    legacy_df.write.orc(str(tmp_path / "old"))
    target = category_table(spark, str(tmp_path / "new"))
    for _ in range(2):
        assert migrate.migrate_table(str(tmp_path / "old"), target) == {"": 1}
    assert_rows(target.read(), [("1", None, None, "c", NOON)])


def test_validation_records_all_failed_rules_and_clears_corrected_rows(spark, tmp_path):
    categories_df = make_df(spark, schemas.CATEGORY_SNAPSHOTS, [{"id": "10"}])
    valid_row = make_snapshot("good", NOON, published_at=NOON, category_id="10")
    invalid_row = make_snapshot(
        "bad", NOON, partition_dt="2024-01-30", like_count=-1, category_id=""
    )
    paths = str(tmp_path / "valid"), str(tmp_path / "failed")
    failed_table = snapshot_table(spark, paths[1], FAILED_SNAPSHOT_SCHEMA)
    validate_snapshots(
        make_snapshots_df(spark, valid_row, invalid_row), categories_df, *paths
    )
    assert collect_sorted_rows(failed_table.read(), "broken_rules") == [
        (["wrong_day", "bad_published_at", "negative_counter", "unknown_category"],)
    ]
    assert collect_sorted_rows(
        snapshot_table(spark, paths[0]).read()
    ) == collect_sorted_rows(make_snapshots_df(spark, valid_row))
    validate_snapshots(
        make_snapshots_df(spark, make_snapshot("bad", "2024-01-30", published_at=NOON)),
        categories_df,
        *paths,
    )
    assert failed_table.read().count() == 0


def test_latest_state_merge_handles_late_data_replays_and_interruptions(
    spark, tmp_path, stopping
):
    state = LatestVideoState(spark, str(tmp_path))
    initial_rows = [
        make_snapshot("a", "2024-01-28 08:00:00", title="old"),
        make_snapshot("idle", "2024-01-05"),
    ]
    batch_df = make_snapshots_df(
        spark,
        make_snapshot("a", NOON, title="Z", view_count=None),
        make_snapshot("a", NOON, title=None, view_count=1),
        make_snapshot("a", "2024-01-20 00:00:00", title="late", view_count=99),
    )
    state.merge(make_snapshots_df(spark, *initial_rows))
    unchanged_files = read_data_files(tmp_path / "last_day=2024-01-05")
    with stopping(3):
        state.merge(batch_df)
    assert collect_sorted_rows(state.read(), "id") == [("a",), ("idle",)]
    state.merge(batch_df)
    state.merge(make_snapshots_df(spark, *initial_rows[:1]))
    assert_rows(
        state.read().filter("id = 'a'"),
        [("a", utc("2024-01-20"), utc(NOON), None, 1, None, None)],
    )
    assert read_data_files(tmp_path / "last_day=2024-01-05") == unchanged_files


def test_reregistering_discovers_new_partitions_and_keeps_existing_view(
    spark, table, tmp_path
):
    catalog.create_database(spark, "shelf", str(tmp_path / "it's a database"))
    catalog.register_table("shelf.videos", table)
    catalog.register_typed_view(spark, "shelf.typed", "shelf.videos")
    table.append(
        make_snapshots_df(spark, make_snapshot("c", "2024-01-31 08:00:00", tags="a;"))
    )
    assert spark.table("shelf.videos").count() == 4
    catalog.register_table("shelf.videos", table)
    catalog.register_table(
        "shelf.other", snapshot_table(spark, str(tmp_path / "other"))
    )
    catalog.register_typed_view(spark, "shelf.typed", "shelf.other")
    assert collect_sorted_rows(spark.table("shelf.typed")) == collect_sorted_rows(
        typed_videos(table.read())
    )


def test_sql_parameters_are_bound_not_interpolated(spark, table):
    views = {"seen": typed_videos(table.read())}
    query = "SELECT id FROM seen WHERE partition_dt < :day OR id = :video"
    params = {"day": date(2024, 1, 28), "video": "x' OR '1' = '1"}
    assert collect_sorted_rows(catalog.sql_over_views(spark, views, query, params)) == [
        ("b",)
    ]
