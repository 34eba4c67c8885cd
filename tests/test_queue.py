from __future__ import annotations

import os
import threading
from pathlib import Path

import pytest

from chartlake.plans.backlog import BACKLOG_SCHEMA, import_backlog, release_quarantined
from chartlake.plans.queue_tags import backfill_queue, queue_day
from chartlake.sources.faults import bisect_failures
from chartlake.sources.files import Files
from chartlake.sources.queue import TagQueue
from chartlake.streaming import drain
from chartlake.streaming.drain import ItemsPostponedError, drain_queue
from tests.builders import (
    DAY,
    SimulatedCrash,
    assert_rows,
    read_data_files,
    make_df,
    jan,
    collect_sorted_rows,
    make_snapshot,
    make_snapshots_df,
)

ITEMS = [
    ("a", jan(25), "x"),
    ("a", jan(26), "x"),
    ("b", jan(27), ""),
    ("c", jan(27), "y"),
    ("no tag", jan(27), None),
    ("no tag", None, "z"),
    ("no day", None, "z"),
]


def put(queue: TagQueue, rows) -> None:
    queue.put(make_df(queue.spark, "item string, partition_dt date, tag string", rows))


def corrupt_item_files(queue: TagQueue, item: str) -> None:
    """Overwrite an item's files with invalid ORC data."""
    for path in Path(queue.pending.path, f"item={item}").rglob("*.orc"):
        path.write_bytes(b"these bytes are not ORC")


class RecordingHandler:
    """A handler that records the items of each successful call and raises on the given items."""

    def __init__(self, *failing: str):
        self.failing, self.calls = set(failing), []

    def __call__(self, df) -> None:
        items = {item for item, in collect_sorted_rows(df, "item")}
        if items & self.failing:
            raise ValueError("the handler refuses")
        if items:
            self.calls.append(sorted(items))


@pytest.fixture
def queue(spark, tmp_path) -> TagQueue:
    queue = TagQueue(spark, str(tmp_path / "queue"))
    put(queue, ITEMS)
    return queue


def test_bisect_isolates_failures_in_few_calls():
    calls = []

    def action(members):
        calls.append(members)
        if {3, 700} & set(members):
            raise SimulatedCrash

    assert set(bisect_failures(range(1024), action, lambda _: True)) == {3, 700}
    assert len(calls) < 45


def test_rerun_overwrites_only_that_days_item(spark, queue):
    other_files = read_data_files(Path(queue.pending.path))
    history = make_snapshots_df(
        spark,
        make_snapshot("v", tags="Music;music;;Music"),
        make_snapshot("v", "2024-01-28", tags="no"),
    )
    assert_rows(
        queue_day(history, queue, DAY), [(DAY, "Music"), (DAY, "music"), (DAY, "")]
    )
    assert_rows(
        queue_day(make_snapshots_df(spark, make_snapshot("v", tags="new")), queue, DAY),
        [(DAY, "new")],
    )
    assert queue_day(history.limit(0), queue, DAY).count() == 0
    assert read_data_files(Path(queue.pending.path)) == other_files


def test_backfill_adds_only_missing_tags_after_crash_and_drain(spark, queue, stopping):
    history = make_snapshots_df(
        spark,
        *(make_snapshot("v", f"2024-01-{day}", tags="x;X") for day in (24, 25, 27)),
    )
    files_before = read_data_files(Path(queue.pending.path))
    with stopping(3):
        backfill_queue(history, queue, jan(25), DAY)
    assert backfill_queue(history, queue, jan(25), DAY).count() == 0
    added_df = (
        queue.pending.read()
        .filter("item LIKE '%backfill%'")
        .select("partition_dt", "tag")
    )
    assert_rows(added_df, [(jan(25), "X"), (jan(27), "x"), (jan(27), "X")])
    assert read_data_files(Path(queue.pending.path)).items() >= files_before.items()
    drain_queue(queue, RecordingHandler(), DAY)
    assert backfill_queue(history, queue, jan(25), DAY).count() == 0


def test_invalid_and_unreadable_items_are_quarantined_once(queue):
    corrupt_item_files(queue, "c")
    for _ in range(2):
        queue.quarantine_damaged(DAY)
    assert queue.pending_folders() == ["item=a", "item=b"]
    assert_rows(
        queue.quarantined(),
        [
            (DAY, "no tag", "null_tag", jan(27), None),
            (DAY, "no tag", "null_tag", None, "z"),
            (DAY, "no day", "null_day", None, "z"),
        ],
    )
    assert list(
        Path(queue.root).glob(f"quarantine/quarantined_on={DAY}/_unreadable/*/item=c")
    )
    assert queue.ledger().count() == 3


def test_drain_processes_each_valid_item_once_regardless_of_age(queue):
    corrupt_item_files(queue, "c")
    for path in Path(queue.pending.path, "item=a").rglob("*"):
        os.utime(path, (0, 0))
    handler = RecordingHandler()
    for _ in range(2):
        drain_queue(queue, handler, DAY)
    assert handler.calls == [["a", "b"]]
    assert queue.pending_folders() == []
    assert collect_sorted_rows(
        queue.ledger(), "item", "status", "reason", "n_rows", "n_tags", "first_day"
    ) == [
        ("a", "done", None, 2, 1, jan(25)),
        ("b", "done", None, 1, 1, jan(27)),
        ("c", "quarantined", "unreadable", 0, 0, None),
        ("no day", "quarantined", "null_day", 1, 1, None),
        ("no tag", "quarantined", "null_tag", 2, 1, jan(27)),
    ]


def test_requeued_item_is_reprocessed(queue):
    handler = RecordingHandler()
    drain_queue(queue, handler, DAY)
    put(queue, [("a", jan(25), "late")])
    drain_queue(queue, handler, DAY)
    assert handler.calls == [["a", "b", "c"], ["a"]]


@pytest.mark.parametrize("items_per_call", [1, 100])
def test_failing_item_does_not_block_other_items(queue, items_per_call):
    handler = RecordingHandler("b")
    drain_queue(queue, handler, DAY, items_per_call)
    assert handler.calls == [["a"], ["c"]]
    assert ("b", "handler_failed") in collect_sorted_rows(
        queue.quarantined(), "item", "reason"
    )


def test_infrastructure_error_fails_fast_and_leaves_items_pending(queue):
    calls = []

    def handler(df) -> None:
        calls.append(df)
        raise OSError("the storage is away")

    with pytest.raises(Exception, match="the storage is away"):
        drain_queue(queue, handler, DAY)
    assert len(calls) == 1 and queue.pending_folders() == ["item=a", "item=b", "item=c"]


@pytest.mark.parametrize("files_per_batch", [1, 10_000])
def test_ledger_is_independent_of_batch_size(
    spark, tmp_path, monkeypatch, files_per_batch
):
    monkeypatch.setattr(drain, "ITEMS_PER_BATCH", files_per_batch)
    queue = TagQueue(spark, str(tmp_path))
    put(queue, [("a", DAY, "not a number"), ("b", DAY, "7")])
    drain_queue(queue, lambda df: df.selectExpr("cast(tag AS INT)").collect(), DAY)
    assert collect_sorted_rows(queue.ledger(), "item", "reason") == [
        ("a", "handler_failed"),
        ("b", None),
    ]


def test_single_failing_item_is_quarantined(spark, tmp_path):
    queue = TagQueue(spark, str(tmp_path))
    put(queue, [("a", DAY, "x")])
    drain_queue(queue, RecordingHandler("a"), DAY)
    assert collect_sorted_rows(queue.ledger(), "item", "status") == [
        ("a", "quarantined")
    ]


def test_every_pending_entry_is_processed_or_quarantined(queue):
    pending_dir = Path(queue.pending.path)
    for item in ("a", "c"):
        min((pending_dir / f"item={item}").rglob("*.orc")).write_bytes(b"")
    with pytest.raises(OSError, match="empty files"):
        queue.queued()
    (pending_dir / "item=hollow").mkdir()
    (pending_dir / "notes.txt").write_text("not an item")
    handler = RecordingHandler()
    drain_queue(queue, handler, DAY)
    assert handler.calls == [["b"]] and not read_data_files(pending_dir)
    unreadable = collect_sorted_rows(
        queue.ledger().filter("reason = 'unreadable'"), "item"
    )
    assert unreadable == [("a",), ("c",), ("hollow",), ("notes.txt",)]


def test_processed_tags_are_deduplicated_without_reading_done_items(spark, queue):
    drain_queue(queue, RecordingHandler(), DAY)
    for path in Path(queue.root, "done").rglob("*.orc"):
        path.write_bytes(b"these made-up bytes are never read")
    tags_df = make_df(
        spark, "partition_dt date, tag string", [(jan(25), "x"), (jan(25), "new")]
    )
    assert_rows(queue.add_missing(tags_df, "test"), [(jan(25), "new")])
    assert queue.queued().count() == 5


@pytest.mark.parametrize("move", [3, 5, 7])
def test_interrupted_import_resumes_without_loss_or_duplicates(
    spark, tmp_path, stopping, move
):
    queue = TagQueue(spark, str(tmp_path / "queue"))
    backlog = tmp_path / "back log"
    put(queue, [("tags_2024-01-25.orc", jan(25), "already there")])
    for day in (25, 26, 27):
        df = make_df(spark, BACKLOG_SCHEMA, [(jan(day), "x"), (None, "")])
        df.coalesce(1).write.orc(str(backlog / f"tags_{jan(day)}.orc"))
    next(backlog.glob("tags_2024-01-27.orc/*.orc")).write_bytes(
        b"made-up bytes that are not ORC"
    )
    with stopping(move):
        import_backlog(str(backlog), queue, DAY)
    for _ in range(2):
        drain_queue(queue, RecordingHandler(), DAY)
        import_backlog(str(backlog), queue, DAY)
    expected = [
        (jan(25), "already there"),
        *((jan(d), t) for d in (25, 26) for t in ("x", "")),
    ]
    assert_rows(queue.done_items().drop("item"), expected)
    assert list(
        Path(queue.root).glob(f"quarantine/*={DAY}/_unreadable/*/tags_2024-01-27.orc")
    )
    assert not list(backlog.iterdir()) and not queue.pending_folders()


def test_quarantined_tags_are_released_once(queue):
    put(queue, [("tags_2024-01-27_b", None, tag) for tag in ("y", "z", "", "new")])
    put(
        queue,
        [
            ("tags_2024-02-30", None, "lost"),
            ("a late", jan(27), "z"),
            ("a late", None, "z"),
        ],
    )
    queue.quarantine_damaged(DAY)
    files_before = read_data_files(Path(queue.root, "quarantine"))
    expected = [(jan(27), "z", "a late"), (jan(27), "new", "tags_2024-01-27_b")]
    assert_rows(release_quarantined(queue), expected)
    assert release_quarantined(queue).count() == 0
    assert read_data_files(Path(queue.root, "quarantine")) == files_before


@pytest.mark.parametrize("move", [2, 4, 6, 7, 9])
def test_crash_while_moving_items_does_not_reprocess_them(queue, stopping, move):
    handler = RecordingHandler()
    with stopping(move):
        drain_queue(queue, handler, DAY)
    drain_queue(queue, handler, DAY)
    assert handler.calls == [["a", "b", "c"]]
    assert [item for item, in collect_sorted_rows(queue.ledger(), "item")] == [
        "a",
        "b",
        "c",
        "no day",
        "no tag",
    ]


def test_drain_succeeds_on_empty_queue(spark, tmp_path):
    queue = TagQueue(spark, str(tmp_path / "never written"))
    drain_queue(queue, RecordingHandler(), DAY)
    assert queue.ledger().count() == 0


def test_items_stay_pending_when_handler_also_fails_on_empty_input(queue):
    row_counts = []

    def handler(df) -> None:
        row_counts.append(df.count())
        os.environ["A_SETTING_THAT_IS_MISSING"]

    with pytest.raises(KeyError, match="A_SETTING_THAT_IS_MISSING"):
        drain_queue(queue, handler, DAY)
    assert row_counts == [4, 0] and queue.pending_folders() == [
        "item=a",
        "item=b",
        "item=c",
    ]


@pytest.mark.parametrize("items_per_call", [1, 100])
def test_items_stay_pending_when_all_fail_with_same_error(queue, items_per_call):
    with pytest.raises(ValueError, match="All 3 items failed alike"):
        drain_queue(queue, RecordingHandler("a", "b", "c"), DAY, items_per_call)
    assert queue.pending_folders() == ["item=a", "item=b", "item=c"]


def test_failing_item_is_quarantined_when_handler_requires_nonempty_input(queue):
    drain_queue(queue, lambda df: 1 / len(min(collect_sorted_rows(df, "tag"))[0]), DAY)
    assert collect_sorted_rows(
        queue.ledger().filter("reason = 'handler_failed'"), "item"
    ) == [("b",)]


def test_postponed_items_stay_pending_and_are_not_retried_in_same_run(queue):
    calls = []

    def handler(df) -> None:
        calls.append(df)
        raise ItemsPostponedError(["b"])

    drain_queue(queue, handler, DAY)
    assert len(calls) == 1 and queue.pending_folders() == ["item=b"]
    assert collect_sorted_rows(queue.ledger().filter("status = 'done'"), "item") == [
        ("a",),
        ("c",),
    ]


def test_items_are_moved_concurrently(queue, monkeypatch):
    barrier = threading.Barrier(3, timeout=30)
    original_move = Files.move

    def move_with_barrier(files: Files, source: str, target: str) -> None:
        if "/done/" in target:
            barrier.wait()
        original_move(files, source, target)

    monkeypatch.setattr(Files, "move", move_with_barrier)
    drain_queue(queue, RecordingHandler(), DAY)
    assert collect_sorted_rows(queue.done_items().select("item").distinct()) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def inject_read_failures(
    queue: TagQueue, monkeypatch, n_failures: int, content: bytes | None
) -> None:
    """Delete or corrupt item c's file after each of the first `n_failures` reads has listed it."""
    [path] = Path(queue.pending.path, "item=c").rglob("*.orc")
    valid_bytes = path.read_bytes()
    read_items = queue.read_items
    calls = []

    def flaky_read_items(folders):
        if path.parent.exists():
            path.write_bytes(valid_bytes)
        calls.append(read_items(folders))
        if len(calls) <= n_failures:
            (
                path.unlink()
                if content is None
                else path.write_bytes(content * len(valid_bytes))
            )
        return calls[-1]

    monkeypatch.setattr(queue, "read_items", flaky_read_items)


@pytest.mark.parametrize("content", [None, b"?"])
def test_transient_read_failure_does_not_mark_item_unreadable(
    queue, monkeypatch, content
):
    inject_read_failures(queue, monkeypatch, 1, content)
    [result] = queue.inspect(["item=c"])
    assert (result.reason, result.n_rows) == (None, 1)


def test_persistent_storage_error_fails_drain_without_quarantining_items(
    queue, monkeypatch
):
    pending_before = queue.pending_folders()
    inject_read_failures(queue, monkeypatch, 99, None)
    with pytest.raises(Exception, match="FAILED_READ_FILE.FILE_NOT_EXIST"):
        drain_queue(queue, RecordingHandler(), DAY)
    assert queue.pending_folders() == pending_before and queue.ledger().count() == 0


def test_unreadable_items_are_released_once_all_files_are_restored(spark, tmp_path):
    queue = TagQueue(spark, str(tmp_path / "queue"))
    backlog = tmp_path / "backlog"
    put(queue, [("a/b 1%", jan(25), "x"), ("a/b 1%", jan(26), "y"), ("lost", DAY, "z")])
    backlog_df = make_df(spark, BACKLOG_SCHEMA, [(None, "old")])
    backlog_df.coalesce(1).write.orc(str(backlog / "tags_2024-01-02.orc"))
    files = [path for path in tmp_path.rglob("*.orc") if path.is_file()]
    valid_bytes = {(path.parent.name, path.name): path.read_bytes() for path in files}
    for path in files:
        path.write_bytes(b"made-up bytes that are not ORC")
    import_backlog(str(backlog), queue, DAY)
    queue.quarantine_damaged(DAY)

    def restore_and_release(folder: str) -> list[tuple]:
        [path] = Path(queue.root, "quarantine").rglob(f"{folder}/*.orc")
        path.write_bytes(valid_bytes[folder, path.name])
        return collect_sorted_rows(release_quarantined(queue))

    assert len(queue.unreadable_entries()) == 3
    assert restore_and_release("partition_dt=2024-01-25") == []
    expected = [(jan(25), "x", "a/b 1%"), (jan(26), "y", "a/b 1%")]
    assert restore_and_release("partition_dt=2024-01-26") == expected
    dataset = "tags_2024-01-02.orc"
    assert restore_and_release(dataset) == [(jan(2), "old", dataset)]


def test_file_missing_during_import_causes_no_data_loss(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.ignoreMissingFiles": "true"})
    queue = TagQueue(spark, f"{tmp_path}/queue")
    dataset = tmp_path / f"backlog/tags_{DAY}.orc"
    for tag in ("music", "live"):
        make_df(spark, BACKLOG_SCHEMA, [(DAY, tag)]).coalesce(1).write.orc(
            str(dataset), "append"
        )
    file = next(dataset.glob("*.orc"))
    moved_path = tmp_path / "away"
    original_put = queue.put
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="FILE_NOT_EXIST"
    ):
        patch.setattr(
            queue, "put", lambda df: file.rename(moved_path) and original_put(df)
        )
        import_backlog(str(dataset.parent), queue, DAY)
    moved_path.rename(file)
    import_backlog(str(dataset.parent), queue, DAY)
    assert_rows(queue.queued(), [(DAY, "live"), (DAY, "music")])
