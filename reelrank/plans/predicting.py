"""Jobs that generate user-movie pairs and predict their ratings with a stored model.

The ``users`` argument, where supported, overrides the user ids in ``score_requests``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import TOP_K
from reelrank.plans.models import select_stored_model
from reelrank.sources.dataset import Dataset
from reelrank.sources.literals import create_profile_ratings
from reelrank.sources.scratch import materialize


def predict_ratings(
    spark: SparkSession, data_dir: str, *, rank: int | None = None
) -> DataFrame:
    """Predict a rating for each ``rating_feed`` row whose user and movie are both in the model."""
    data = Dataset(spark, data_dir)
    return select_stored_model(data, rank).predict(ops.select_rating_pairs(data.feed))


def attach_titles(
    spark: SparkSession, data_dir: str, *, rank: int | None = None
) -> DataFrame:
    """Join movie titles to the feed predictions, dropping movies that are not in the catalogue."""
    titles = ops.movie_titles(Dataset(spark, data_dir).movies)
    with_titles = ops.attach_titles(predict_ratings(spark, data_dir, rank=rank), titles)
    return with_titles.select(*ops.RATING_KEY_COLUMNS, "prediction", "title")


def attach_rating_counts(
    spark: SparkSession, data_dir: str, *, rank: int | None = None
) -> DataFrame:
    """Join each movie's stored rating count to the feed predictions, dropping unrated movies."""
    movie_stats = materialize(
        ops.compute_movie_rating_stats(Dataset(spark, data_dir).ratings)
    )
    with_counts = ops.attach_rating_counts(
        predict_ratings(spark, data_dir, rank=rank), movie_stats
    )
    return with_counts.select(*ops.RATING_KEY_COLUMNS, "prediction", "n_ratings")


def preview_predictions(
    spark: SparkSession, data_dir: str, *, rank: int | None = None
) -> DataFrame:
    """Predict a rating for the lowest scorable movie id each user has rated, as a sanity check.

    ``in_first_three`` flags the first three users by id.
    """
    data = Dataset(spark, data_dir)
    model = select_stored_model(data, rank)
    scorable_ratings = ops.join_lookup(
        data.ratings, ops.select_movie_ids(model.movies), "movie_id", "left_semi"
    )
    predictions = materialize(
        model.predict(
            scorable_ratings.groupBy("user_id").agg(F.min("movie_id").alias("movie_id"))
        )
    )
    cutoff_user_id = (
        ops.preview_predictions(predictions, 3).agg(F.max("user_id")).scalar()
    )
    return predictions.withColumn("in_first_three", F.col("user_id") <= cutoff_user_id)


def score_existing_users(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Sequence[int] | None = None,
    rank: int | None = None,
    k: int | None = None,
) -> DataFrame:
    """Score unrated catalogue movies for each requested user with ratings, optionally keeping their top ``k``."""
    data = Dataset(spark, data_dir)
    model = select_stored_model(data, rank)
    rated_pairs = ops.get_rated_pairs_for_users(
        data.ratings, data.requested_users(users)
    )
    if k is None:
        return ops.score_unrated(
            model, ops.get_distinct_users(rated_pairs), data.movies, rated_pairs
        )
    filtered_model = model.for_users(ops.get_distinct_users(rated_pairs)).for_movies(
        ops.distinct_movie_ids(data.movies)
    )
    return ops.find_top_k_movies(filtered_model, rated_pairs, k).drop("list_position")


def top_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Sequence[int] | None = None,
    rank: int | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Return the global top ``k`` predictions for the requested users' unrated movies, with titles.

    Useful for spotting predictions that exceed the rating scale.
    """
    top_k = ops.get_top_predictions(
        score_existing_users(spark, data_dir, users=users, rank=rank, k=k), k
    )
    with_titles = ops.attach_titles(
        top_k, ops.movie_titles(Dataset(spark, data_dir).movies)
    )
    return with_titles.select(
        "list_position", *ops.RATING_KEY_COLUMNS, "title", "prediction"
    )


def score_catalogue_for_top_users(
    spark: SparkSession, data_dir: str, *, n_users: int = 3, rank: int | None = None
) -> DataFrame:
    """Score the full catalogue, including rated movies, for the users with the largest ids.

    ``is_preview`` flags each user's first row by movie id.
    """
    data = Dataset(spark, data_dir)
    model = select_stored_model(data, rank)
    users = _get_top_users(data, n_users)
    min_movie_id = (
        model.for_movies(ops.distinct_movie_ids(data.movies))
        .movies.agg(F.min("movie_id"))
        .scalar()
    )
    return ops.score_catalogue(model, users, data.movies).withColumn(
        "is_preview", F.col("movie_id") == min_movie_id
    )


def unrated_per_user(
    spark: SparkSession, data_dir: str, *, users: Sequence[int] | None = None
) -> DataFrame:
    """Return the unrated catalogue movies and their titles for each requested user with ratings."""
    data = Dataset(spark, data_dir)
    rated_pairs = ops.get_rated_pairs_for_users(
        data.ratings, data.requested_users(users)
    )
    return ops.unrated_per_user(
        ops.get_distinct_users(rated_pairs), ops.movie_titles(data.movies), rated_pairs
    )


def unrated_for_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    profile: Sequence[Sequence[int]] | None = None,
) -> DataFrame:
    """Return user-movie pairs for the catalogue movies not rated in a sign-up profile.

    ``profile`` holds rating triples. It defaults to the latest profile (highest user id) in ``new_user_ratings``.
    """
    data = Dataset(spark, data_dir)
    profile_ratings = (
        ops.as_ratings(data.profiles)
        if profile is None
        else create_profile_ratings(spark, profile)
    )
    latest_profile = profile_ratings.filter(
        F.col("user_id") == profile_ratings.agg(F.max("user_id")).first()[0]
    )
    return ops.unrated_for_profile(ops.distinct_movie_ids(data.movies), latest_profile)


def user_movie_grid(
    spark: SparkSession, data_dir: str, *, n_users: int = 3
) -> DataFrame:
    """Cross join the users with the largest ids with all catalogue movies, rated or not, as scoring input."""
    data = Dataset(spark, data_dir)
    return ops.user_movie_grid(
        _get_top_users(data, n_users), ops.distinct_movie_ids(data.movies)
    )


def _get_top_users(data: Dataset, n_users: int) -> DataFrame:
    return materialize(
        ops.select_user_ids(ops.get_top_user_ids(data.ratings, n_users, distinct=True))
    )


JOBS = (
    predict_ratings,
    attach_titles,
    attach_rating_counts,
    preview_predictions,
    score_existing_users,
    top_predictions,
    score_catalogue_for_top_users,
    unrated_per_user,
    unrated_for_profile,
    user_movie_grid,
)
