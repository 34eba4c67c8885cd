"""Tests for chart data published as of a historical date."""

from __future__ import annotations

import pyarrow as pa

from chartlake.crosscheck import load_reference_sql
from chartlake.plans.queries import publish_chart_data
from tests.awkward_export import write_export
from tests.comparing import assert_tables_equal, data_dir, connect_duckdb

# Maps each chart's source report to the SQL projection that produces the chart columns.
CHARTS = {
    "tag_cloud_words": "'words', word, NULL, NULL, relative_size",
    "top_tag_trends": "'tag_trends', tag, NULL, hour, interest",
    "tag_count_histogram": "'tag_usage', bin_start, NULL, NULL, proportion",
    "category_popularity": "'categories', category, NULL, NULL, number_of_videos",
    "leader_chart_points": "counter, title, id, hour, mean_value",
}


def expected_charts(export_dir: str) -> pa.Table:
    """Run each report's reference SQL shifted back five days, on snapshots up to that date."""
    connection = connect_duckdb(export_dir)
    connection.execute("""
        CREATE TABLE stored AS FROM video_snapshots WHERE partition_dt <= '2024-01-24';
        CREATE OR REPLACE VIEW video_snapshots AS FROM stored;
        CREATE TABLE charts (chart TEXT, label TEXT, id TEXT, hour TIMESTAMP, value DOUBLE)
    """)
    for report, columns in CHARTS.items():
        statement = (
            load_reference_sql("reports", report)
            .replace("01-29", "01-24")
            .replace("01-22", "01-17")
        )
        connection.execute(f"INSERT INTO charts SELECT {columns} FROM ({statement})")
    return connection.sql("FROM charts").to_arrow_table()


def test_chart_data_matches_reports_as_of_date(spark, tmp_path):
    for export_dir in (data_dir("sf0.01"), write_export(tmp_path)):
        expected = expected_charts(export_dir)
        assert len(set(expected["chart"].to_pylist())) >= 6
        assert_tables_equal(publish_chart_data(spark, export_dir).toArrow(), expected)


def test_publishes_empty_charts(spark, tmp_path):
    assert publish_chart_data(spark, write_export(tmp_path, empty=True)).count() == 0
