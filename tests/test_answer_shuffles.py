"""Test that points move from the lookup log to the series table and store with minimal shuffling."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from chartlake import schemas
from chartlake.plans.refresh import TrendTables, store_trends
from chartlake.sources import scratch
from chartlake.sources.tables import Table
from chartlake.trends.lookup import (
    LOOKUP_RESULTS_SCHEMA,
    NO_WAIT_POLICY,
    InterestService,
)
from chartlake.trends.rows import describe_rows, unpack_trend_rows
from chartlake.trends.series import align_to_period, pack_trend_rows, count_packed_cells
from tests.builders import DAY, assert_rows, make_df, jan, put, collect_sorted_rows, utc

HOUR = utc("2024-01-25 00:00")
LABEL = "value:2024-01-25_00"
POINTS_TYPE_PATTERN = re.compile(r"array<(struct<ts:)?timestamp")


@pytest.fixture
def tables(spark, tmp_path) -> TrendTables:
    return TrendTables(spark, str(tmp_path))


@pytest.fixture
def shuffled(monkeypatch, configure) -> list[str]:
    """Capture the schema of every shuffle in the physical plan of each write."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_schemas = []

    def install_spy(target: object, name: str) -> None:
        original_write = getattr(target, name)

        def spy_write(first_arg, df: DataFrame, *args):
            shuffle_schemas.extend(
                shuffled_types(df._jdf.queryExecution().executedPlan())
            )
            return original_write(first_arg, df, *args)

        monkeypatch.setattr(target, name, spy_write)

    install_spy(Table, "_writer")
    install_spy(scratch, "_written")
    return shuffle_schemas


def shuffled_types(node) -> Iterator[str]:
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    if node.nodeName() == "Exchange":
        yield node.schema().catalogString()
    for i in range(node.children().size()):
        yield from shuffled_types(node.children().apply(i))


def run_lookup(spark, tables: TrendTables, *pairs: tuple):
    """Run `store_trends` with a stub service that returns one point per tag, with interest `ord(tag[0])`."""
    hour = HOUR
    service = InterestService(lambda request: [(hour, ord(request.tag[0]), False)])
    tags_df = make_df(spark, "partition_dt date, tag string", pairs)
    return store_trends(tables, service, NO_WAIT_POLICY, tags_df)


def test_shuffled_points_contain_only_timestamp_and_interest(spark, tables, shuffled):
    run_lookup(spark, tables, (DAY, "a"))
    run_lookup(spark, tables, (DAY, "b"))
    assert POINTS_TYPE_PATTERN.search(
        "".join(shuffled)
    ) and "is_partial" not in "".join(shuffled)
    assert_rows(
        tables.answered([DAY]).select("points.is_partial"), [([False],), ([False],)]
    )


def test_packs_and_aligns_null_empty_and_duplicate_points(spark):
    points_by_tag = {
        "none": None,
        "empty": [],
        "hollow": [None, (None, 1, False), (HOUR, None, True)],
        "twice": [(HOUR, 10, False), None, (HOUR, 9, True), (HOUR, 9, None)],
        None: [(HOUR, 3, False)],
    }
    rows = [
        {"partition_dt": DAY, "tag": tag, "points": points}
        for tag, points in points_by_tag.items()
    ]
    lookup_results_df = make_df(spark, LOOKUP_RESULTS_SCHEMA, rows * 2)
    cells_by_tag = {
        row.source_tag: row.cells
        for row in pack_trend_rows(lookup_results_df).collect()
    }
    assert cells_by_tag == {
        "twice": [(LABEL, "9"), (LABEL, "9"), (LABEL, "10")],
        None: None,
    }
    assert_rows(count_packed_cells(lookup_results_df), [(DAY, 3), (DAY, None)])
    totals_df = (
        align_to_period(lookup_results_df)
        .groupBy("tag", "failed")
        .agg({"*": "count", "interest": "sum"})
    )
    assert_rows(
        totals_df.select("tag", "failed", "count(1)", "sum(interest)"),
        [
            ("none", True, 2, None),
            ("empty", True, 2, None),
            ("hollow", False, 2 * 168, None),
            ("twice", False, 2 * 170, 2 * 28),
            (None, False, 2 * 168, 2 * 3),
        ],
    )


def test_new_nightly_run_shuffles_lookup_results_once_per_output(
    spark, tables, shuffled
):
    run_lookup(spark, tables, (jan(28), "a"))
    tables.answers.append(
        make_df(
            spark, LOOKUP_RESULTS_SCHEMA, [(DAY, "c", "failed", None, None, "refused")]
        )
    )
    shuffled.clear()
    run_lookup(spark, tables, (DAY, "a"), (DAY, "b"))
    keyed_row_shuffles = [schema for schema in shuffled if "meta:" in schema]
    lookup_shuffles = [
        schema
        for schema in shuffled
        if POINTS_TYPE_PATTERN.search(schema) and schema not in keyed_row_shuffles
    ]
    assert (len(lookup_shuffles), len(keyed_row_shuffles)) == (2, 1)


def test_results_for_unrequested_tags_are_skipped_unless_row_keys_collide(
    spark, tables
):
    # Simulate results left in the log by a run that stopped before writing its outputs.
    logged_results = [
        (DAY, tag, "ok", 1, [(HOUR, 7, False)], None) for tag in ("A", "other", None)
    ]
    tables.answers.append(make_df(spark, LOOKUP_RESULTS_SCHEMA, logged_results))
    pairs = [(DAY, "a"), (jan(28), "b"), (jan(28), "B"), (jan(28), None), (None, "c")]
    for _ in range(2):
        report = run_lookup(spark, tables, *pairs, *pairs)
        assert report.counts["rows_written"] == report.counts["cells_written"] == 2
        stored_df = unpack_trend_rows(tables.store.rows())
        assert_rows(stored_df, [(DAY, "a", HOUR, 7), (jan(28), "b", HOUR, ord("B"))])
        hour_counts_df = tables.series.read().groupBy("as_of", "tag").count()
        assert_rows(hour_counts_df, [(*pair, 168) for pair in pairs[:3]])


def test_cell_labels_are_formatted_after_final_shuffle(spark, tables, monkeypatch):
    plans, original_writer = {}, Table._writer

    def spy_writer(table: Table, df: DataFrame):
        plans[table.path] = df._jdf.queryExecution().executedPlan().toString()
        return original_writer(table, df)

    monkeypatch.setattr(Table, "_writer", spy_writer)
    run_lookup(spark, tables, (DAY, "a"))
    post_shuffle_plan, pre_shuffle_plan = plans[tables.store.table.path].split(
        "Exchange"
    )
    assert (
        "concat(value:" in post_shuffle_plan and "concat(value:" not in pre_shuffle_plan
    )


@pytest.mark.parametrize("copies", [1, 100])
def test_points_and_cells_inputs_store_identical_cells(spark, tmp_path, copies):
    points = [(utc("2024-01-26 00:00"), 100, False), None, (HOUR, 0, True)]
    lookup_results_df = make_df(
        spark,
        LOOKUP_RESULTS_SCHEMA,
        [(DAY, tag, "ok", 1, points, None) for tag in "ab"],
    )
    packed_df = (
        pack_trend_rows(lookup_results_df).crossJoin(spark.range(copies)).drop("id")
    )
    existing_puts = [put(1, f"{DAY}_a", "2024-01-30", {LABEL: "5", "x": None})]
    existing_puts += [put(2, f"{DAY}_c", "2024-01-30", None)]
    new_cells = [(LABEL, "0"), ("value:2024-01-26_00", "100")]
    for dropped_column in ("cells", "points"):
        store = TrendTables(spark, str(tmp_path / dropped_column)).store
        store.upsert(make_df(spark, schemas.TREND_PUTS, existing_puts))
        store.put(packed_df.drop(dropped_column), [str(DAY)])
        stored = describe_rows(store.rows()).orderBy("row_key").collect()
        assert [row.cells for row in stored] == [
            [*new_cells, ("x", None)],
            new_cells,
            [],
        ]


def test_empty_tag_list_writes_nothing(spark, tables):
    assert run_lookup(spark, tables).counts.total() == 0
    assert (
        collect_sorted_rows(tables.series.read())
        == collect_sorted_rows(tables.store.rows())
        == []
    )
