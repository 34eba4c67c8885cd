"""Spark session setup, tuning and concurrent job execution."""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark's default INT96 timestamps have no statistics, which scans need for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Speculative execution of a lookup task would send duplicate requests.
    "spark.speculation": "false",
}

# A week of hourly data takes up to 10 kB in memory, whether stored as one row or one row per hour.
SERIES_PER_TASK = 4_096

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
# Per-session stack of settings to restore, with one entry per active many_small_files context.
_saved_settings: dict[SparkSession, list[dict[str, str]]] = defaultdict(list)
_settings_lock = threading.Lock()


def start_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. The cluster sets memory and partitions."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def many_small_files(spark: SparkSession, writing: bool = False) -> Iterator[None]:
    """Temporarily tune parallelism for small files, which cost more to open than to read.

    By default Spark uses one listing task per directory and, when ``writing``, assigns a thousand
    small files to a single task. Contexts may overlap; the last to exit restores the settings.
    """
    with _settings_lock:
        previous = {
            key: spark.conf.get(key)
            for key in (_LISTING_PARALLELISM_SETTING, _MIN_PARTITION_SIZE_SETTING)
        }
        _saved_settings[spark].append(previous)
        spark.conf.set(
            _LISTING_PARALLELISM_SETTING, 2 * spark.sparkContext.defaultParallelism
        )
        if writing:
            spark.conf.set(_MIN_PARTITION_SIZE_SETTING, "16k")
    try:
        yield
    finally:
        with _settings_lock:
            for key, value in _saved_settings[spark].pop().items():
                spark.conf.set(key, value)


def estimate_num_tasks(spark: SparkSession, n_series: int) -> int:
    """Estimate the task count needed to limit the series per task while using every core.

    Spark sizes tasks by compressed bytes, which greatly underestimates the memory needed to sort
    hourly series. Such data is therefore partitioned by series count instead.
    """
    return max(
        math.ceil(n_series / SERIES_PER_TASK), spark.sparkContext.defaultParallelism
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    This keeps executors busy while one job waits on straggler tasks. The first failure is raised
    after all jobs have finished.
    """
    targets = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
