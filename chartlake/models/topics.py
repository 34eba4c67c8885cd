"""Topic modelling of video tags using non-negative matrix factorisation (NMF)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.tags import words
from chartlake.operators.factors import factor_sums, factorize
from chartlake.operators.joins import lookup_join
from chartlake.operators.ranking import top_k_per_group
from chartlake.reports.tags import STOP_WORDS
from chartlake.sources.scratch import Materializer, materialize, scratch

# Document frequency discount: the fraction of a word's first occurrence attributed to chance.
_CHANCE_USES = 0.9


def discover_topics(
    videos: DataFrame,
    k: int = 10,
    words_per_topic: int = 10,
    iterations: int = 6,
    stop_words: Collection[str] = STOP_WORDS,
    seed: int = 1,
) -> DataFrame:
    """Return each video's ``share`` of each ``topic``, with the topic's ``leading_words``.

    A video is represented by the set of words in the tags of all its rows. Its shares sum to 1 and
    are uniform if none of its words belongs to a topic.
    """
    with scratch(videos.sparkSession) as keep:
        texts = videos.select("id", "tags").distinct()
        tokens = keep(
            texts.select("id", F.explode(words(F.lower("tags"))).alias("word"))
            .filter(~F.col("word").isin(list(stop_words)))
            .distinct()
        )
        by_video, by_word = factorize(
            keep(_word_weights(tokens, keep)), k, iterations, seed, keep
        )
        uniform_mix = F.array_repeat(F.lit(1 / k), k)
        shares = (
            videos.select("id")
            .distinct()
            .join(_compute_topic_mixtures(by_video, by_word, k), "id", "left")
            .select(
                "id",
                F.posexplode(F.coalesce("mix", uniform_mix)).alias("topic", "share"),
            )
        )
        # The broadcast side has one row per topic.
        top_words = F.broadcast(_top_words_per_topic(by_word, words_per_topic))
        enriched = shares.join(top_words, "topic", "left")
        return materialize(enriched.select("id", "topic", "share", "leading_words"))


def _word_weights(tokens: DataFrame, keep: Materializer) -> DataFrame:
    """Return ``id``, ``word`` and ``value``, an IDF weight that is L2-normalised per video.

    No words are dropped. A word used by few videos says little about their similarity, so its IDF
    is scaled by the fraction of its occurrences not attributed to chance.
    """
    n_videos = tokens.select("id").distinct().count()
    doc_freq = F.col("count")
    discounted_idf = F.log1p(n_videos / doc_freq) * (doc_freq - _CHANCE_USES) / doc_freq
    idf = keep(
        tokens.groupBy("word").count().select("word", discounted_idf.alias("rarity"))
    )
    weighted = lookup_join(tokens, idf, "word")
    norms = weighted.groupBy("id").agg(
        F.sqrt(F.sum(F.pow("rarity", 2))).alias("length")
    )
    return lookup_join(weighted, norms, "id").select(
        "id", "word", (F.col("rarity") / F.col("length")).alias("value")
    )


def _compute_topic_mixtures(
    by_video: DataFrame, by_word: DataFrame, k: int
) -> DataFrame:
    """Return ``id`` and ``mix``, the fraction of the video's word weight in each topic."""
    topic_weights = by_word.agg(factor_sums(F.lit(1), k)).scalar()
    contributions = by_video.withColumn("topic_weights", topic_weights).select(
        "id", F.zip_with("factors", "topic_weights", lambda a, b: a * b).alias("parts")
    )
    return (
        contributions.withColumn(
            "whole", F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x)
        )
        .filter(F.col("whole") > 0)
        .select("id", F.transform("parts", lambda x: x / F.col("whole")).alias("mix"))
    )


def _top_words_per_topic(by_word: DataFrame, n: int) -> DataFrame:
    weights = by_word.select("word", F.posexplode("factors").alias("topic", "weight"))
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    return (
        top_k_per_group(
            weights.filter(F.col("weight") > 0), ["topic"], "weight", n, "word"
        )
        .groupBy("topic")
        .agg(ranked_words["word"].alias("leading_words"))
    )
