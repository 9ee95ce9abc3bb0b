"""Jobs that transform the stored tables into training and scoring input."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import SEED, SPLIT_WEIGHTS, MIN_SUPPORT_THRESHOLD
from reelrank.sources.dataset import Dataset

log = logging.getLogger(__name__)


def as_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored ratings to typed (user_id, movie_id, rating) rows for training."""
    return ops.as_ratings(Dataset(spark, data_dir).ratings)


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert integer sign-up profile ratings to typed (user_id, movie_id, rating) rows, dropping rows with nulls."""
    return ops.as_ratings(Dataset(spark, data_dir).profiles)


def append_profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored ratings with the complete profile rows for retraining, adding an ``origin`` column."""
    data = Dataset(spark, data_dir)
    n_rejected = data.profiles.filter(~ops.is_complete_rating()).count()
    log.log(
        logging.WARNING if n_rejected else logging.INFO,
        "%d profile rows were rejected for nulls",
        n_rejected,
    )
    stored_ratings = ops.as_ratings(data.ratings).withColumn("origin", F.lit("stored"))
    return stored_ratings.unionByName(
        ops.as_ratings(data.profiles).withColumn("origin", F.lit("profile"))
    )


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored ratings with the deduplicated feed events to build up-to-date training input."""
    data = Dataset(spark, data_dir)
    return ops.append_ratings(data.ratings, ops.clean_events(data.feed))


def split_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[int] = SPLIT_WEIGHTS,
    seed: int = SEED
) -> DataFrame:
    """Assign each rating to a split by a deterministic hash of its user and movie, so duplicates share a split."""
    return ops.add_split_name(Dataset(spark, data_dir).ratings, weights, seed)


def split_ratings_random(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED
) -> DataFrame:
    """Assign each rating to a split by a seeded per-row random value, stable across repartitioning and retries."""
    return ops.add_split_name(
        Dataset(spark, data_dir).ratings, weights, seed, method="random"
    )


def support_core(
    spark: SparkSession,
    data_dir: str,
    *,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    min_movies: int = ops.MIN_CORE_MOVIES
) -> DataFrame:
    """Apply k-core filtering to the ratings so that every remaining movie and user meets its minimum support."""
    return ops.support_core(Dataset(spark, data_dir).ratings, more_than, min_movies)


def filter_users(
    spark: SparkSession, data_dir: str, *, users: Sequence[int] | None = None
) -> DataFrame:
    """Filter the stored ratings to the given users, defaulting to all users in ``score_requests``."""
    data = Dataset(spark, data_dir)
    return ops.filter_users(
        data.ratings, data.requested_users() if users is None else users
    )


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with the most recently loaded title for each catalogue movie."""
    return ops.movie_titles(Dataset(spark, data_dir).movies)


def movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the movie ids of all catalogue rows and complete profile rows, adding an ``origin`` column."""
    data = Dataset(spark, data_dir)
    catalogue_ids = ops.select_movie_ids(data.movies).withColumn(
        "origin", F.lit("catalogue")
    )
    return catalogue_ids.unionByName(
        ops.select_movie_ids(ops.as_ratings(data.profiles)).withColumn(
            "origin", F.lit("profile")
        )
    )


def user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user id of every rating."""
    return ops.select_user_ids(Dataset(spark, data_dir).ratings)


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user-movie pair of every rating as prediction input."""
    return ops.select_rating_pairs(Dataset(spark, data_dir).ratings)


JOBS = (
    as_ratings,
    profile_ratings,
    append_profile_ratings,
    append_ratings,
    split_ratings,
    split_ratings_random,
    support_core,
    filter_users,
    movie_titles,
    movie_ids,
    user_ids,
    rating_pairs,
)
