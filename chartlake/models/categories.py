"""Video category prediction from tags using naive Bayes.

The model is a table of counts per tag and category. Training is an aggregation and inference is a
join, so the model covers every tag and never has to fit on one machine.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import parse_date
from chartlake.operators.joins import lookup_join
from chartlake.operators.snapshots import video_tags
from chartlake.sources.scratch import materialize, scratch


def predict_categories(
    videos: DataFrame, cutoff_date: date, smoothing: float = 0.3
) -> DataFrame:
    """Return ``predicted_category_id`` for videos that first charted on or after ``cutoff_date``.

    The model is trained on earlier videos, each labelled with its smallest non-empty category id.
    A new video is assigned the most likely category among those seen with any of its tags, falling
    back to the majority class.
    """
    with scratch(videos.sparkSession) as keep:
        video_labels = keep(
            videos.groupBy("id", "category_id")
            .agg(F.min(parse_date()).alias("first_day"))
            .groupBy("id")
            .agg(
                F.min(F.nullif("category_id", F.lit(""))).alias("label"),
                (F.min("first_day") >= cutoff_date).alias("is_new"),
            )
        )
        training = video_labels.filter(~F.col("is_new") & F.col("label").isNotNull())
        new_videos = video_labels.filter("is_new").select("id")
        tags = keep(video_tags(videos))
        counts = keep(lookup_join(tags, training, "id").groupBy("tag", "label").count())
        classes = keep(_compute_class_stats(training, counts, smoothing))

        matches = lookup_join(
            lookup_join(tags, new_videos, "id", "left_semi"), counts, "tag"
        )
        predictions = _predict_best_class(matches, classes, smoothing)
        majority = (
            classes.orderBy(F.desc("log_prior"), "label")
            .limit(1)
            .select("label")
            .scalar()
        )
        return materialize(
            new_videos.join(predictions, "id", "left").select(
                "id", F.coalesce("label", majority).alias("predicted_category_id")
            )
        )


def _compute_class_stats(
    training: DataFrame, counts: DataFrame, smoothing: float
) -> DataFrame:
    """Compute each category's log prior and the log likelihood of a tag unseen in that category."""
    vocab_size = counts.agg(F.count_distinct("tag")).scalar()
    tag_totals = counts.groupBy("label").agg(F.sum("count").alias("uses"))
    priors = training.groupBy("label").agg(F.log(F.count("*")).alias("log_prior"))
    unseen_likelihood = F.try_divide(
        F.lit(smoothing), F.col("uses") + smoothing * vocab_size
    )
    return priors.join(tag_totals, "label", "left").select(
        "label", "log_prior", F.log(unseen_likelihood).alias("log_unseen")
    )


def _predict_best_class(
    matches: DataFrame, classes: DataFrame, smoothing: float
) -> DataFrame:
    """Return the highest-scoring category for each video.

    The score treats every known tag as unseen, then corrects for the tags seen in the category.
    """
    known_tags = matches.groupBy("id").agg(F.count_distinct("tag").alias("known_tags"))
    corrections = matches.groupBy("id", "label").agg(
        F.sum(F.log1p(F.col("count") / smoothing)).alias("bonus")
    )
    score = (
        F.col("log_prior") + F.col("known_tags") * F.col("log_unseen") + F.col("bonus")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    sort_key = F.struct((-F.round(score, 9)).alias("loss"), "label")
    return (
        lookup_join(corrections.join(known_tags, "id"), classes, "label")
        .groupBy("id")
        .agg(F.min(sort_key)["label"].alias("label"))
    )
