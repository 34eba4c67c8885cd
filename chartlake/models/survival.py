"""Predict the probability that a charting video remains on the chart the next day."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.daily import (
    charts_next_day,
    video_day_window,
    days_since_previous,
    aggregate_by_video_day,
)
from chartlake.functions.times import DAY_SECONDS, timestamp_at_hour, parse_timestamp
from chartlake.operators.snapshots import filter_date_range
from chartlake.sources.scratch import materialize, scratch


def predict_survival(videos: DataFrame, as_of: date) -> DataFrame:
    """Return ``days_on_chart`` and ``probability`` for each video that charted on ``as_of``.

    A logistic regression is trained on every earlier (video, day), for which the next-day outcome
    is known. Rows after ``as_of`` are never read.
    """
    with scratch(videos.sparkSession) as keep:
        daily_features = keep(
            _build_daily_features(filter_date_range(videos, None, as_of))
        )
        training = daily_features.filter(F.col("partition_dt") < as_of)
        scoring = daily_features.filter(F.col("partition_dt") == as_of)
        n_rows, n_positive = training.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if 0 < n_positive < n_rows:
            probability = _fitted_probability(training)
        else:
            probability = F.lit((n_positive + 1) / (n_rows + 2))
        return materialize(
            scoring.select("id", "days_on_chart", probability.alias("probability"))
        )


def _fitted_probability(training: DataFrame) -> Column:
    """Fit a logistic regression of ``label`` on ``features`` and return a probability expression.

    The model itself is not sent to the tasks. It references the session, which Spark cannot
    serialize once any job in that session has used ``observe``.
    """
    vectors = training.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(vectors)
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(F.col("features")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + F.exp(-(log_odds + model.intercept)))


def _build_daily_features(videos: DataFrame) -> DataFrame:
    """Build end-of-day ``features`` and a next-day survival ``label`` for each (video, day)."""
    fetch_time = parse_timestamp("fetch_time")
    video_days = aggregate_by_video_day(
        videos,
        F.count("*").alias("fetches"),
        F.min(fetch_time).alias("first_fetch"),
        F.max(fetch_time).alias("last_fetch"),
    )
    days_on_chart = F.count("*").over(video_day_window())
    first_seen = _fraction_of_day("first_fetch")
    last_seen = _fraction_of_day("last_fetch")
    gap_days = days_since_previous()
    log_fetches = F.log("fetches")
    # A video that leaves the chart stops being fetched before midnight. The strength of that signal
    # depends on its average fetch frequency.
    avg_fetches = F.avg("fetches").over(video_day_window())
    features = [
        last_seen,
        last_seen * last_seen,
        first_seen,
        log_fetches,
        F.log1p((1 - last_seen) * avg_fetches),
        F.log(avg_fetches),
        F.log(days_on_chart),
        gap_days.isNull(),
        gap_days.eqNullSafe(1),
    ]
    return video_days.select(
        "id",
        "partition_dt",
        days_on_chart.alias("days_on_chart"),
        F.array([feature.cast("double") for feature in features]).alias("features"),
        charts_next_day().cast("double").alias("label"),
    )


def _fraction_of_day(timestamp_col: str) -> Column:
    """Return the elapsed fraction of ``partition_dt``, clamped to [0, 1], or 0.5 if unknown."""
    seconds = F.unix_seconds(timestamp_col) - F.unix_seconds(
        timestamp_at_hour("partition_dt", 0)
    )
    fraction = F.ifnull(seconds / DAY_SECONDS, F.lit(0.5))
    return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
