"""Aggregate metrics collected during a write, without an extra scan."""

from __future__ import annotations

from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class ObservedMetrics:
    """Metrics observed on a DataFrame. Write ``self.rows`` once, then look up each metric by name.

    Rows are counted exactly once provided there is no shuffle between ``self.rows`` and the write.
    Otherwise, a task that is rerun after losing its shuffle files would be double-counted.
    """

    def __init__(self, df: DataFrame, **aggregates: Column):
        self._named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        self._observation, self._plain = Observation(), df
        self.rows = df.observe(self._observation, *self._named)

    def __getitem__(self, name: str) -> Any:
        return self._values[name]

    @cached_property
    def _values(self) -> dict[str, Any]:
        # When Spark optimizes away an empty input, it drops the observation too.
        if self._observation._jo.getRow().length() == 0:
            return self._plain.limit(0).agg(*self._named).first().asDict()
        return self._observation.get
