"""Tests for the trend store, trend lookups, and the jobs that use them."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartlake import jobs, schemas
from chartlake.plans.refresh import (
    TrendTables,
    refresh_trends,
    requeue_failed,
    run_nightly_refresh,
    store_trends,
)
from chartlake.sources.queue import TagQueue
from chartlake.sources.tables import Table
from chartlake.trends import requests, rows
from chartlake.trends.key_ranges import KeyRanges, day_of_part
from chartlake.trends.lookup import (
    LOOKUP_RESULTS_SCHEMA,
    NO_WAIT_POLICY,
    InterestService,
    enrich_with_trends,
)
from chartlake.trends.requests import LookupPolicy
from chartlake.trends.series import pack_trend_rows
from chartlake.trends.store import TrendStore, rekey_store
from tests.builders import (
    DAY,
    assert_rows,
    read_data_files,
    make_df,
    jan,
    put,
    collect_sorted_rows,
    make_snapshot,
    make_snapshots_df,
    utc,
    capture_new_files,
)

KEY = "2024-01-29_music"
FIRST_HOUR = "value:2024-01-23_00"
LAST_HOUR = "value:2024-01-29_23"


def make_puts_df(spark, *puts):
    return make_df(spark, schemas.TREND_PUTS, puts)


def cells(trend_rows) -> dict:
    return {
        (k, label): v
        for k, label, v in collect_sorted_rows(
            rows.explode_value_cells(trend_rows), "row_key", "label", "reading"
        )
    }


def read_partition_files(store: Path, day: int) -> dict[str, bytes]:
    files = {
        name: data
        for name, data in read_data_files(store).items()
        if f"={jan(day)}/" in name
    }
    assert files
    return files


def make_logging_service(log_dir: Path) -> InterestService:
    """Build a fake service that logs requests to a file and simulates failures for specific tags."""
    log_path = str(log_dir / "requests.log")

    def fetch(request):
        with open(log_path, "a") as file:
            file.write(f"{time.time()}|{request.tag}\n")
        if request.tag == "down" or (request.tag == "flaky" and request.attempt < 3):
            raise requests.Refused("too many requests")
        if request.tag == "rare":
            return []
        start = datetime.fromisoformat(request.timeframe[:10] + "T00:00Z")
        hours = [0, 0] if request.tag == "garbled" else [-1, 0, 167]
        return [(start + timedelta(hours=h), ord(request.tag[0]), False) for h in hours]

    return InterestService(fetch)


def read_request_log(log_dir: Path) -> list[tuple[float, str]]:
    lines = (log_dir / "requests.log").read_text().splitlines()
    return sorted((float(ts), tag) for ts, tag in (line.split("|") for line in lines))


def make_tags_df(spark, *tags):
    return make_df(spark, "partition_dt date, tag string", [(DAY, tag) for tag in tags])


def test_upsert_is_independent_of_order_batching_and_duplicates(spark, tmp_path):
    rng = random.Random(2)
    puts = [
        put(
            n,
            rng.choice([KEY, KEY, "2024-01-28_live", "no day"]),
            f"2024-01-30 0{rng.randint(0, 2)}:00",
            {
                f"value:{k}": rng.choice([None, str(n)])
                for k in rng.sample(range(9), rng.randint(0, 3))
            },
            rng.choice([None, f"tag {n}"]),
        )
        for n in range(40)
    ]
    expected_cells, expected_tags = {}, {}
    for entry in sorted(puts, key=lambda entry: (entry["put_time"], entry["put_id"])):
        expected_cells |= {
            (entry["row_key"], label): reading for label, reading in entry["cells"]
        }
        expected_tags |= (
            {entry["row_key"]: entry["meta"]["tag"]} if entry["meta"] else {}
        )
    store = TrendStore(spark, str(tmp_path))
    shuffled = rng.sample(puts * 2, 80)
    for start in range(0, 80, 27):
        store.upsert(make_puts_df(spark, *shuffled[start : start + 27]))
    assert cells(store.rows()) == cells(make_puts_df(spark, *puts)) == expected_cells
    assert collect_sorted_rows(store.rows(), "row_key", "meta.tag") == sorted(
        expected_tags.items()
    )


def test_interrupted_upsert_preserves_cells_and_other_days(spark, tmp_path, stopping):
    store = TrendStore(spark, str(tmp_path))
    store.upsert(
        make_puts_df(
            spark,
            put(1, KEY, "2024-01-30", {"value:a": "1"}),
            put(2, "2024-01-28_x", "2024-01-30", {}),
        )
    )
    other_day_files = read_partition_files(tmp_path, 28)
    with stopping(3):
        store.upsert(make_puts_df(spark, put(3, KEY, "2024-01-30", {"value:b": "2"})))
    assert cells(store.rows()) == {(KEY, "value:a"): "1", (KEY, "value:b"): "2"}
    assert read_partition_files(tmp_path, 28) == other_day_files
    keys_df = make_df(
        spark, "row_key string", [(KEY,), (KEY,), ("2024-01-29_missing",)]
    )
    assert collect_sorted_rows(
        rows.get_trend_rows(store.rows(), keys_df), "row_key"
    ) == [(KEY,)]
    assert collect_sorted_rows(
        rows.filter_by_keys(store.rows(), [KEY, "absent"]), "row_key"
    ) == [(KEY,)]


def test_rekey_merges_key_variants_into_new_store(spark, tmp_path):
    old_store, new_store = (
        TrendStore(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    uppercase_put = put(
        1, "2024-01-29_MUSIC", "2024-01-31", {"value:a": None, "value:c": "3"}
    )
    old_store.upsert(
        make_puts_df(
            spark,
            uppercase_put,
            put(2, KEY, "2024-01-30", {"value:a": "1", "value:b": "2"}),
        )
    )
    files_before = read_data_files(tmp_path / "old")
    assert collect_sorted_rows(
        rekey_store(old_store.rows(), old_store.table.path, new_store),
        "row_key",
        "n_old_keys",
    ) == [(KEY, 2)]
    assert cells(new_store.rows()) == {
        (KEY, "value:a"): None,
        (KEY, "value:b"): "2",
        (KEY, "value:c"): "3",
    }
    assert read_data_files(tmp_path / "old") == files_before
    with pytest.raises(ValueError):
        rekey_store(old_store.rows(), old_store.table.path, old_store)


def test_pack_unpack_round_trip(spark, tmp_path):
    points = [
        (utc("2024-01-23") + timedelta(hours=h), h % 101, False) for h in range(168)
    ]
    store = TrendStore(spark, str(tmp_path))
    store.put(
        pack_trend_rows(
            make_df(spark, LOOKUP_RESULTS_SCHEMA, [(DAY, "Hip Hop", "ok", 1, points)])
        ),
        [str(DAY)],
    )
    assert_rows(
        rows.unpack_trend_rows(store.rows()), [(DAY, "hip_hop", *p[:2]) for p in points]
    )


def test_lookup_reports_outcome_per_tag(spark, tmp_path):
    tags_df = make_tags_df(
        spark, "music", "music", "flaky", "rare", "down", "garbled", None
    )
    results_df = enrich_with_trends(
        tags_df, make_logging_service(tmp_path), NO_WAIT_POLICY
    )
    assert collect_sorted_rows(results_df, "tag", "outcome", "attempt", "error") == [
        ("down", "failed", None, "Refused: too many requests"),
        ("flaky", "ok", 3, None),
        ("garbled", "failed", None, "ValueError: every point needs a time of its own"),
        ("music", "ok", 1, None),
        ("rare", "empty", 1, None),
    ]
    assert len(read_request_log(tmp_path)) == 6 + 3 + 6 + 1 + 1


def test_lookup_without_rate_limit_uses_default_parallelism(spark, tmp_path):
    tags_df = make_tags_df(spark, *(f"tag {n}" for n in range(100)))
    results_df = enrich_with_trends(
        tags_df, make_logging_service(tmp_path), NO_WAIT_POLICY
    )
    assert results_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(requests.time, "sleep", delays.append)
    request = requests.Request("tag", "week", 1)
    outcome = requests.fetch_with_retries(
        lambda _: 1 / 0, LookupPolicy(pause_seconds=0), 0, request
    )
    assert outcome[0] == "failed" and delays == [1, 2, 4, 8, 16]


def test_rate_limit_applies_across_tasks_and_retries(spark, tmp_path):
    policy = LookupPolicy(backoff_seconds=0, pause_seconds=0.25, lanes=3)
    tags_df = make_tags_df(spark, "flaky", *"abcdefg")
    assert (
        enrich_with_trends(tags_df, make_logging_service(tmp_path), policy).count() == 8
    )
    timestamps = [ts for ts, _ in read_request_log(tmp_path)]
    assert (
        len({int(ts / policy.pause_seconds) for ts in timestamps})
        == len(timestamps)
        == 10
    )


@pytest.fixture
def tables(spark, tmp_path) -> TrendTables:
    return TrendTables(spark, str(tmp_path / "trends"))


@pytest.fixture
def queue(spark, tmp_path) -> TagQueue:
    return TagQueue(spark, str(tmp_path / "queue"))


def test_backlog_is_stored_under_original_dates(spark, queue, tables, tmp_path):
    def enqueue_and_refresh(*items):
        queue.put(make_df(spark, "item string, partition_dt date, tag string", items))
        refresh_trends(
            queue, tables, make_logging_service(tmp_path), DAY, NO_WAIT_POLICY
        )

    enqueue_and_refresh(
        ("old", jan(2), "live"), ("new", DAY, "Music"), ("new", DAY, "down")
    )
    enqueue_and_refresh(("later", DAY, "music"), ("later", DAY, "Music"))
    counts_df = tables.series.read().groupBy("as_of", "tag", "failed").count()
    assert_rows(
        counts_df,
        [(jan(2), "live", False, 168), (DAY, "down", True, 1)]
        + [(DAY, tag, False, 168) for tag in ("Music", "music")],
    )
    stored_cells = cells(tables.store.rows())
    assert len(stored_cells) == 4 and stored_cells[KEY, LAST_HOUR] == str(ord("M"))
    assert stored_cells["2024-01-02_live", "value:2023-12-27_00"] == str(ord("l"))
    assert [tag for _, tag in read_request_log(tmp_path)].count("Music") == 1
    assert_rows(requeue_failed(queue, tables, [jan(2), DAY]), [(DAY, "down")])
    assert requeue_failed(queue, tables, [jan(2), DAY]).count() == 0


def test_retry_appends_series_without_rewriting_successful_ones(
    spark, tables, tmp_path
):
    service = make_logging_service(tmp_path)
    series_dir = tmp_path / "trends/series"
    no_retry_policy = LookupPolicy(retries=0, backoff_seconds=0, pause_seconds=0)
    store_trends(
        tables, service, no_retry_policy, make_tags_df(spark, "music", "flaky", "rare")
    )
    assert_rows(
        tables.series.read().filter("failed").select("tag"), [("flaky",), ("rare",)]
    )
    files_before = read_data_files(series_dir / "failed=false")
    store_trends(tables, service, NO_WAIT_POLICY, make_tags_df(spark, "flaky", "music"))
    assert files_before.items() < read_data_files(series_dir / "failed=false").items()
    expected = [("flaky", False, 168), ("music", False, 168), ("rare", True, 1)]
    assert_rows(tables.series.read().groupBy("tag", "failed").count(), expected)
    assert spark.read.parquet(str(series_dir)).count() == 2 * 168 + 1


@pytest.mark.parametrize("error", [requests.Outage, ConnectionRefusedError])
def test_outage_fails_run_and_leaves_items_pending(spark, queue, tables, error):
    def fetch(request):
        raise error("the service is down")

    queue.put(
        make_df(
            spark, "item string, partition_dt date, tag string", [("a", DAY, "music")]
        )
    )
    with pytest.raises(Exception, match="the service is down"):
        refresh_trends(queue, tables, InterestService(fetch), DAY, NO_WAIT_POLICY)
    assert queue.pending_folders() == ["item=a"] and queue.ledger().count() == 0


def test_colliding_tags_produce_same_cells_in_one_or_two_batches(spark, tmp_path):
    def fetch(request):
        hours = [0, 1] if request.tag == "music" else [1, 2]
        start = datetime.fromisoformat("2024-01-23T00:00Z")
        return [(start + timedelta(hours=h), ord(request.tag[0]), False) for h in hours]

    results = []
    for name, batches in {
        "one": [["music", "Music"]],
        "two": [["music"], ["Music"]],
    }.items():
        tables = TrendTables(spark, str(tmp_path / name))
        tables.store.upsert(
            make_puts_df(spark, put(1, KEY, "2024-01-30", {LAST_HOUR: "5"}))
        )
        for tags in batches:
            store_trends(
                tables,
                InterestService(fetch),
                NO_WAIT_POLICY,
                make_tags_df(spark, *tags),
            )
        results.append(cells(tables.store.rows()))
    assert results[0] == results[1] and sorted(results[0].values()) == ["5", "77", "77"]


def make_bulk_puts_df(spark, n_keys: int, put_id: int = 1):
    """Build one put per key for a single day, each with a high-entropy cell to limit compression."""
    return spark.range(n_keys, numPartitions=4).selectExpr(
        f"{put_id}L AS put_id",
        f"'{KEY}' || id AS row_key",
        "timestamp'2024-01-30' AS put_time",
        "named_struct('date', '', 'tag', '') AS meta",
        f"array(named_struct('label', 'value:{put_id}', 'reading', sha2(hex(id), 512))) AS cells",
    )


def test_write_amplification_does_not_grow_with_keys_per_day(spark, tmp_path):
    bytes_written = {}
    for n_keys in (6_400, 51_200):
        store_dir = tmp_path / str(n_keys)
        store = TrendStore(spark, str(store_dir), keys_per_part=200)
        store.upsert(make_bulk_puts_df(spark, n_keys))
        # Worst case: every key is in a different partition.
        min_keys = (
            store.table.read().groupBy("part").agg(F.min("row_key")).limit(10).collect()
        )
        batch_df = make_bulk_puts_df(spark, n_keys, 2).filter(
            F.col("row_key").isin([k for _, k in min_keys])
        )
        files = capture_new_files(partial(store.upsert, batch_df), store_dir)
        bytes_written[n_keys] = sum(map(len, files.values()))
        assert len(files) == 10 and len(store.table.partitions()) == n_keys // 200
        assert rows.explode_value_cells(store.rows()).count() == n_keys + 10
    assert bytes_written[51_200] < 1.3 * bytes_written[6_400]


def test_upsert_fails_on_corrupt_partition_despite_ignore_corrupt_files(
    spark, tmp_path, configure
):
    store = TrendStore(spark, str(tmp_path))
    store.upsert(make_bulk_puts_df(spark, 20))
    (parquet_file,) = tmp_path.glob("part=*/*/*.parquet")
    original_bytes = parquet_file.read_bytes()
    # Truncate the file to simulate corruption.
    parquet_file.write_bytes(original_bytes[:-20])
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.upsert(make_bulk_puts_df(spark, 1, 2))
    parquet_file.write_bytes(original_bytes)
    assert store.rows().count() == 20


def test_get_reads_only_partitions_of_requested_keys(spark, tmp_path):
    store = TrendStore(spark, f"{tmp_path}/store", keys_per_part=20)
    existing_keys = [f"{DAY}_music{n}" for n in (3, 77)]
    keys_df = make_df(
        spark,
        "row_key string",
        [(key,) for key in [*existing_keys * 2, "no day", "x", None]],
    )
    assert store.get(keys_df).isEmpty()
    store.upsert(make_bulk_puts_df(spark, 640))
    store.upsert(make_puts_df(spark, put(1, "no day", "2024-01-30", {})))
    matched_df = store.get(keys_df)
    assert collect_sorted_rows(matched_df, "row_key") == [
        (key,) for key in [*existing_keys, "no day"]
    ]
    assert len(matched_df.inputFiles()) <= 3 < 32 < len(store.rows().inputFiles())


def test_get_plans_only_with_key_ranges_of_requested_days(spark, tmp_path, monkeypatch):
    store = TrendStore(spark, str(tmp_path), 20)
    planned_days = set()
    original_assign = KeyRanges.assign
    store.upsert(make_bulk_puts_df(spark, 80))
    for hash_bits in range(256):
        (tmp_path / f"part={jan(1)}_h{hash_bits:08b}").mkdir()

    def spy_assign(ranges: KeyRanges, rows):
        planned_days.update(map(day_of_part, ranges.halved))
        return original_assign(ranges, rows)

    monkeypatch.setattr(KeyRanges, "assign", spy_assign)
    assert (
        store.get(make_df(spark, "row_key string", [(f"{DAY}_music3",)])).count() == 1
    )
    assert planned_days == {str(DAY)}


def test_get_series_accepts_raw_tags(spark, tables, tmp_path):
    tables.store.upsert(
        make_puts_df(spark, put(1, f"{DAY}_hip_hop", "2024-01-30", {LAST_HOUR: "7"}))
    )
    series_df = jobs.get_series(
        spark, f"{tmp_path}/trends", "Hip Hop;absent", jan(28), DAY
    )
    assert_rows(series_df, [(DAY, "hip_hop", utc("2024-01-29 23:00"), 7)])


def test_growing_partitions_split_without_losing_or_duplicating_keys(
    spark, tmp_path, stopping
):
    store = TrendStore(spark, str(tmp_path), keys_per_part=4)
    for put_id, n_keys in enumerate([3, 9, 60]):
        if n_keys == 60:
            with stopping(4):
                store.upsert(make_bulk_puts_df(spark, n_keys, put_id))
        store.upsert(make_bulk_puts_df(spark, n_keys, put_id))
    partition_sizes = [
        n for _, n in store.table.read().groupBy("part").count().collect()
    ]
    assert (
        sum(partition_sizes) == 60
        and len(partition_sizes) >= 12
        and max(partition_sizes) <= 12
    )
    cell_counts_df = store.rows().groupBy(F.size("cells")).count()
    assert_rows(cell_counts_df, [(3, 3), (2, 6), (1, 51)])


def test_put_rewrites_only_affected_partition(spark, tmp_path):
    store = TrendStore(spark, str(tmp_path), keys_per_part=20)
    store.upsert(make_bulk_puts_df(spark, 80))
    result_df = make_df(
        spark,
        LOOKUP_RESULTS_SCHEMA,
        [(DAY, "music7", "ok", 1, [(utc("2024-01-23"), 5, False)])],
    )
    assert len(store.table.partitions()) == 4
    assert (
        len(
            capture_new_files(
                partial(store.put, pack_trend_rows(result_df), [str(DAY)]), tmp_path
            )
        )
        == 1
    )
    assert len(cells(store.rows())) == 81 and store.rows().count() == 80
    with pytest.raises(ValueError, match="other days"):
        store.put(pack_trend_rows(result_df), ["2024-01-28"])


def test_day_in_four_hash_buckets_is_repartitioned_on_write(spark, tmp_path):
    store = TrendStore(spark, str(tmp_path))
    bucket_col = F.concat_ws("_", "key_day", F.pmod(F.xxhash64("row_key"), F.lit(4)))
    store.table.replace(
        rows.to_stored_rows(make_bulk_puts_df(spark, 40)).withColumn("part", bucket_col)
    )
    assert store.get(make_bulk_puts_df(spark, 3)).count() == 3
    store.upsert(make_bulk_puts_df(spark, 1, put_id=2))
    assert store.table.partitions() == [f"{DAY}_h"]
    assert len(cells(store.rows())) == 41 and store.rows().count() == 40


@pytest.mark.parametrize("owner, write", [(TrendStore, "put"), (Table, "replace")])
def test_nightly_refresh_interrupted_between_writes_does_not_repeat_requests(
    spark, queue, tables, tmp_path, stopping, owner, write
):
    future_put = put(
        1, KEY, "2999-01-01", {FIRST_HOUR: "1", "value:2024-01-24_00": "2"}
    )
    tables.store.upsert(
        make_puts_df(spark, future_put, put(2, "2024-01-28_x", "2024-01-29", {}))
    )
    other_day_files = read_partition_files(tmp_path / "trends/store", 28)
    history_df = make_snapshots_df(spark, make_snapshot("v", tags="music;rare"))

    def run_refresh():
        return run_nightly_refresh(
            history_df,
            queue,
            tables,
            make_logging_service(tmp_path),
            DAY,
            NO_WAIT_POLICY,
        )

    with stopping(1 if owner is TrendStore else 2, owner, write):
        run_refresh()
    assert queue.pending_folders() == [f"item=tags_{DAY}.orc"]
    assert_rows(run_refresh(), [(KEY, "music", 2, 3)])
    assert cells(tables.store.rows())[KEY, FIRST_HOUR] == str(ord("m"))
    assert tables.series.read().count() == 168 + 1
    assert sorted(tag for _, tag in read_request_log(tmp_path)) == ["music", "rare"]
    assert queue.pending_folders() == []
    assert read_partition_files(tmp_path / "trends/store", 28) == other_day_files


def test_rate_limited_lookups_are_saved_incrementally(
    spark, tables, tmp_path, stopping
):
    policy = LookupPolicy(
        backoff_seconds=0, pause_seconds=0.01, save_every_seconds=0.04
    )
    tags_df = make_tags_df(spark, *"abcdefghijkl")
    service = make_logging_service(tmp_path)
    with stopping(3, Table, "append"):
        store_trends(tables, service, policy, tags_df)
    assert 0 < tables.answered([DAY]).count() == len(read_request_log(tmp_path)) < 12
    store_trends(tables, service, policy, tags_df)
    assert sorted(tag for _, tag in read_request_log(tmp_path)) == list("abcdefghijkl")
    assert tables.store.rows().count() == 12
