"""End-to-end tests that run jobs through the CLI, as a scheduler would."""

from __future__ import annotations

import shutil
from datetime import UTC, datetime, timedelta

import pytest

from chartlake.cli import build_parser, main
from chartlake.crosscheck import load_reference_sql
from chartlake.jobs import JOBS
from chartlake.sources.exports import export_path, read_export
from chartlake.sources.queue import TagQueue
from chartlake.sources.tables import category_table, snapshot_table
from tests.builders import collect_sorted_rows, make_snapshot, make_snapshots_df
from tests.comparing import data_dir, connect_duckdb


def run_cli(job: str, **options) -> int:
    return main([job, *(f"--{name}={value}" for name, value in options.items())])


def test_every_job_prints_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            main([job, "--help"])
        assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_day_defaults_to_yesterday():
    options = build_parser().parse_args(["queue-tags", "--videos=v", "--queue=q"])
    assert options.day == datetime.now(UTC).date() - timedelta(days=1)


def test_exit_code_is_one_on_failure_and_zero_on_empty_queue(spark, tmp_path):
    paths = {"queue": tmp_path / "queue", "trends": tmp_path / "trends"}
    responses_path = export_path(data_dir("sf0.001"), "interest_responses")
    assert run_cli("refresh", service=responses_path, **paths) == 0
    assert run_cli("refresh", service="no_such_module:service", **paths) == 1
    assert run_cli("queue-tags", videos=tmp_path / "missing", queue=paths["queue"]) == 1


def test_exits_with_one_and_keeps_tags_queued_when_all_lookups_fail(spark, tmp_path):
    videos = tmp_path / "videos"
    queue = TagQueue(spark, str(tmp_path / "queue"))
    unrecorded_snapshot = make_snapshot("v", "2020-02-02", tags="music")
    snapshot_table(spark, str(videos)).append(
        make_snapshots_df(spark, unrecorded_snapshot)
    )
    responses_path = export_path(data_dir("sf0.001"), "interest_responses")
    options = dict(
        queue=queue.root,
        trends=tmp_path / "t",
        service=responses_path,
        pause=0,
        backoff=0,
    )
    assert (
        run_cli(
            "catch-up", videos=videos, first="2020-02-01", last="2020-02-02", **options
        )
        == 1
    )
    assert run_cli("refresh", **options) == 1
    assert collect_sorted_rows(queue.pending.read(), "tag") == [("music",)]


def test_pipeline_from_ingestion_to_published_reports(spark, tmp_path):
    export_dir = data_dir("sf0.001")
    videos, categories, queue, trends, staged = (
        tmp_path / name
        for name in ("videos", "categories", "queue", "trends", "staged")
    )
    snapshot_table(spark, str(staged)).append(
        read_export(spark, export_dir, "video_snapshots")
    )
    day = "2024-01-29"
    date_range = {"first": "2024-01-28", "last": "2024-01-29"}
    service_options = {
        "service": export_path(export_dir, "interest_responses"),
        "pause": 0,
        "backoff": 0,
    }
    steps = {
        "ingest-charts": dict(
            pages=export_path(export_dir, "chart_pages"),
            videos=videos,
            rejects=tmp_path / "r1",
        ),
        "ingest-categories": dict(
            pages=export_path(export_dir, "category_pages"),
            categories=categories,
            rejects=tmp_path / "r2",
        ),
        "append": dict(staged=staged, videos=videos),
        "compact": dict(videos=videos, **date_range),
        "inventory": dict(videos=videos),
        "register": dict(videos=videos, staged=staged, categories=categories),
        "validate": dict(
            videos=videos,
            categories=categories,
            output=tmp_path / "valid",
            quarantine=tmp_path / "failing",
            **date_range,
        ),
        "merge-state": dict(staged=staged, state=tmp_path / "state"),
        "backfill-tags": dict(videos=videos, queue=queue, **date_range),
        "nightly": dict(
            videos=videos, queue=queue, trends=trends, day=day, **service_options
        ),
        "catch-up": dict(
            videos=videos, queue=queue, trends=trends, **date_range, **service_options
        ),
        "retry-failed": dict(queue=queue, trends=trends, **date_range),
        "publish": dict(
            videos=videos,
            categories=categories,
            trends=trends,
            output=tmp_path / "out",
            day=day,
        ),
        "publish-charts": {
            **dict(
                videos=videos, categories=categories, trends=trends, day="2024-01-28"
            ),
            **{
                "stop-words": export_path(export_dir, "stop_words"),
                "output": tmp_path / "out",
            },
        },
        "describe": dict(source=videos),
        "list-displaced": dict(source=videos),
        "import-backlog": dict(backlog=tmp_path / "no backlog", queue=queue),
        "release": dict(queue=queue),
        "show-report": dict(reports=tmp_path / "out", report="tags_popular", day=day),
        "rekey": dict(trends=trends, output=tmp_path / "rekeyed"),
        "export-wide": dict(
            trends=trends, tags="music;hip hop", output=tmp_path / "wide"
        ),
        "migrate-snapshots": dict(source=staged, output=tmp_path / "new" / "videos"),
        "migrate-categories": dict(
            source=categories, output=tmp_path / "new" / "categories"
        ),
        "backfill-reports": dict(videos=videos, output=tmp_path / "past", **date_range),
        "query": dict(
            name="reports.top_tags", export=export_dir, output=tmp_path / "top"
        ),
    }
    for job, options in steps.items():
        assert run_cli(job, **options) == 0, job
    assert set(collect_sorted_rows(TagQueue(spark, str(queue)).ledger(), "status")) == {
        ("done",)
    }
    assert len(list(tmp_path.glob("out/20240129/*.orc"))) == 9
    assert len(list(tmp_path.glob("out/20240128/chart_*.orc"))) == 7
    assert spark.read.orc(f"{tmp_path}/out/20240129/tags_trends.orc").count() > 0
    assert (
        spark.table("typed_videos").count()
        == snapshot_table(spark, str(videos)).read().count()
    )
    assert spark.read.parquet(f"{tmp_path}/wide").columns == [
        "hour",
        "music",
        "hip_hop",
        "as_of",
    ]


def test_analyze_runs_as_of_given_day(spark, tmp_path):
    export_dir = data_dir("sf0.001")
    videos = tmp_path / "videos"
    snapshot_table(spark, str(videos)).append(
        read_export(spark, export_dir, "video_snapshots")
    )
    options = {"videos": videos, "day": "2024-01-17"}
    assert (
        run_cli(
            "analyze",
            name="reports.weekly_tag_stats",
            output=tmp_path / "tags",
            **options,
        )
        == 0
    )
    expected = connect_duckdb(export_dir).sql("""
        SELECT tag, count(DISTINCT id), max(partition_dt::DATE)
        FROM (SELECT *, unnest(string_split(lower(tags), ';')) AS tag FROM video_snapshots)
        WHERE partition_dt BETWEEN '2024-01-10' AND '2024-01-17' GROUP BY tag
    """)
    assert set(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/tags"))) == set(
        expected.fetchall()
    )
    assert run_cli("analyze", name="analytics.chart_runs", **options) == 0
    assert run_cli("analyze", name="reports.category_popularity", **options) == 1


def test_streaming_jobs_process_all_available_input(spark, tmp_path):
    export_dir = data_dir("sf0.001")
    landing, categories, pages, puts = (
        tmp_path / name for name in ("landing", "categories", "pages", "puts")
    )
    snapshot_table(spark, str(landing)).append(
        read_export(spark, export_dir, "video_snapshots")
    )
    category_table(spark, str(categories)).append(
        read_export(spark, export_dir, "category_snapshots")
    )
    for input_dir, table in ((pages, "chart_pages"), (puts, "trend_puts")):
        input_dir.mkdir()
        shutil.copy(export_path(export_dir, table), input_dir)

    def run_and_check_row_count(
        job: str, output_option: str, table: str, query: str, **inputs
    ) -> None:
        root = tmp_path / job
        assert run_cli(job, **inputs, **{output_option: root}) == 0
        output_df = spark.read.load(
            f"{root}/{table}", "orc" if output_option == "queue" else "parquet"
        )
        assert output_df.count() == len(
            connect_duckdb(export_dir)
            .sql(load_reference_sql("streaming", query))
            .fetchall()
        )

    run_and_check_row_count(
        "follow-pages", "output", "readings", "stream_page_ingest", pages=pages
    )
    run_and_check_row_count(
        "follow-puts", "trends", "store", "stream_trend_upserts", puts=puts
    )
    run_and_check_row_count(
        "follow-tags", "queue", "pending", "stream_tag_queue", landing=landing
    )
    run_and_check_row_count(
        "follow-tag-counts",
        "output",
        "counts",
        "stream_weekly_tag_counts",
        landing=landing,
    )
    run_and_check_row_count(
        "follow-stays", "output", "stays", "stream_chart_sessions", landing=landing
    )
    inputs = {"landing": landing, "categories": categories}
    run_and_check_row_count(
        "follow-category-hours", "output", "counts", "stream_category_hours", **inputs
    )
