"""Physical plan tests for scan pruning, skew handling and avoiding Cartesian joins."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics import fetches, totals
from chartlake.lake.pages import chart_rows, parse_pages
from chartlake.operators.joins import lookup_join
from chartlake.reports import tags, videos
from chartlake.sources.exports import REPORT_WEEK, import_snapshots, read_export
from chartlake.trends import lookup, rows
from chartlake.trends.store import TrendStore, rekey_store
from tests.builders import make_df, make_snapshot, make_snapshots_df
from tests.comparing import data_dir

# Simulate a cluster workload: disable automatic broadcast joins, use many shuffle partitions
# and lower the AQE thresholds so that a few thousand rows for one key count as skew.
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as plan_buffer:
        df.explain("formatted")
    return plan_buffer.getvalue()


@pytest.fixture(scope="module")
def history(spark) -> DataFrame:
    return import_snapshots(spark, data_dir("sf0.001")).read()


@pytest.fixture(scope="module")
def exported(spark):
    return lambda table: read_export(spark, data_dir("sf0.001"), table)


def test_hourly_series_are_never_broadcast(spark, exported, tmp_path):
    service = lookup.create_replay_service(exported("interest_responses"))
    store = TrendStore(spark, str(tmp_path / "store"))
    for df in (
        lookup.enrich_with_trends(
            exported("tag_queue"), service, lookup.NO_WAIT_POLICY
        ),
        rekey_store(exported("trend_puts"), str(tmp_path / "log"), store),
    ):
        broadcast_inputs = re.findall(
            r"\) BroadcastExchange\nInput [^\n]*", get_physical_plan(df)
        )
        assert not re.search("points|answer|cells", "".join(broadcast_inputs))


def test_payloads_and_timestamps_are_parsed_once(history, exported):
    assert (
        get_physical_plan(chart_rows(parse_pages(exported("chart_pages")))).count(
            "from_json("
        )
        == 2
    )
    assert get_physical_plan(fetches.fetch_outages(history)).count("try_cast(") == 1


def test_key_date_range_filter_is_pushed_down_to_write_log_scan(exported):
    plan = get_physical_plan(
        rows.filter_by_key_date_range(
            exported("trend_puts"), "2024-01-29", "2024-01-29"
        )
    )
    assert "GreaterThanOrEqual(row_key,2024-01-29_)" in plan


def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark, configure):
    configure(SKEW_JOIN_CONF)
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    text = F.sha2(F.hex("id"), 256)
    facts_df = spark.range(40_000, numPartitions=8).select(
        skewed_key.alias("key"), text.alias("text")
    )
    counts_df = facts_df.groupBy("key").count()

    def uses_skew_join(joined_df: DataFrame) -> bool:
        aggregated_df = joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
        assert len(aggregated_df.collect()) == 20_001
        return "skew=true" in get_physical_plan(aggregated_df)

    assert uses_skew_join(lookup_join(facts_df, counts_df, "key"))
    assert not uses_skew_join(facts_df.join(counts_df, "key"))


def test_hot_trend_key_uses_skew_join_before_merging_cells(spark, configure):
    configure(SKEW_JOIN_CONF)
    puts_df = spark.range(20_000, numPartitions=8).selectExpr(
        "id AS put_id",
        "if(id % 3 = 0, 'hot', string(id)) AS row_key",
        "timestamp_seconds(id) AS put_time",
        "named_struct('date', '', 'tag', '') AS meta",
        "array(named_struct('label', 'a', 'reading', sha2(hex(id), 256))) AS cells",
    )
    merged_df = rows.describe_rows(puts_df)
    assert len(merged_df.collect()) == 13_334
    assert re.search(r"Join\(skew=true\) LeftSemi", get_physical_plan(merged_df))


def test_skewed_video_series_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(videos, "ROWS_PER_TASK", 10_000)
    snapshots = [
        make_snapshot("hot", title=f"title {n % 50}", like_count=1)
        for n in range(2_000)
    ]
    history_df = make_snapshots_df(spark, *snapshots).coalesce(1)
    series_df = videos.liked_series(
        history_df, REPORT_WEEK, videos.counter_leaders(history_df, REPORT_WEEK)
    )
    assert [
        n for _, n in series_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [10_000] * 10


def test_lookup_key_range_is_pushed_down_to_write_log_scan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    keys_df = make_df(
        spark, "row_key string", [("2024-01-25_live",), ("2024-01-26_music",)]
    )
    trends_df = rows.get_trend_rows(
        read_export(spark, data_dir("sf0.001"), "trend_puts"), keys_df
    )
    with redirect_stdout(StringIO()) as plan_buffer:
        trends_df.explain("formatted")
    pushed_filters = re.findall(r"PushedFilters: .*", plan_buffer.getvalue())
    assert pushed_filters and all(
        "GreaterThanOrEqual(row_key,2024-01-25_live)" in line for line in pushed_filters
    )
