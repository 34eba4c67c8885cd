from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest
from pyspark.sql import SparkSession

from chartlake.session import start_session
from chartlake.sources.files import Files
from tests.builders import SimulatedCrash


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("chartlake tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def stopping(monkeypatch) -> Callable[..., AbstractContextManager]:
    """Provide a context manager that simulates a node failure on the n-th call to a method."""

    @contextmanager
    def crash_on_call(
        n: int, owner: object = Files, method: str = "move"
    ) -> Iterator[None]:
        original, calls = getattr(owner, method), []

        def call_or_crash(*args, **kwargs):
            calls.append(args)
            if len(calls) >= n:
                raise SimulatedCrash(f"stopped at call {n} of {method}")
            return original(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped at call"
        ):
            patch.setattr(owner, method, call_or_crash)
            yield

    return crash_on_call
