"""Queries that train and apply the models on an export."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from chartlake.models import categories, survival, topics
from chartlake.sources.exports import REPORT_DAY, read_export


def predict_video_category(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Use tags to predict the category of each video that is new in the report week."""
    videos = read_export(spark, data_dir, "video_snapshots")
    return categories.predict_categories(videos, as_of - timedelta(weeks=1))


def predict_chart_survival(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Predict the probability that each video charting on ``day`` also charts the next day."""
    return survival.predict_survival(
        read_export(spark, data_dir, "video_snapshots"), day
    )


def discover_tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the words in all tags and return each video's topic mixture."""
    return topics.discover_topics(read_export(spark, data_dir, "video_snapshots"))
