"""Validation and aggregation of free-text tags that users applied to movies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import TOP_K
from reelrank.functions.times import parse_instant
from reelrank.operators.ranking import top_k_per_group


def get_valid_tags(tags: DataFrame) -> DataFrame:
    """Return records with both ids and a non-blank tag, parsing ``tagged_at`` into ``tagged_time`` where possible."""
    return tags.filter(_get_rejection_reason().isNull()).withColumn(
        "tagged_time", parse_instant(F.col("tagged_at"))
    )


def get_invalid_tags(tags: DataFrame) -> DataFrame:
    """Return records that fail validation, each with its rejection ``reason``."""
    return tags.withColumn("reason", _get_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def count_tag_votes(tags: DataFrame) -> DataFrame:
    """Count distinct users per movie and tag as ``n_users``, ignoring case and extra spaces."""
    normalized_tag = F.lower(F.regexp_replace(F.trim("tag"), " {2,}", " ")).alias("tag")
    return (
        get_valid_tags(tags)
        .groupBy("movie_id", normalized_tag)
        .agg(F.count_distinct("user_id").alias("n_users"))
    )


def get_top_tags(tags: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` tags for each movie by distinct user count."""
    return top_k_per_group(
        count_tag_votes(tags), ["movie_id"], [F.desc("n_users"), "tag"], k
    )


def _get_rejection_reason() -> Column:
    return (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("movie_id").isNull(), "no_movie")
        .when(F.col("tag").isNull() | (F.trim("tag") == ""), "no_tag")
    )
