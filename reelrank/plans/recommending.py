"""Jobs that generate recommendations from a stored model or from tags.

Unless noted otherwise, each user is recommended the top ``k`` unrated catalogue movies by predicted
rating, among those with more than ``more_than`` ratings. Ties are broken by ascending id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import TOP_K, REGULARISATION, RETRAIN_RANK, MIN_SUPPORT_THRESHOLD
from reelrank.plans.models import MOVIES, select_stored_model
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import FIRST_RUN, Store


def recommend_for_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Recommend movies to every user with ratings and a factor vector, including titles and rating counts."""
    data = Dataset(spark, data_dir)
    eligible_movies = ops.eligible_movies(data.ratings, data.movies, more_than)
    recs = ops.recommend(
        select_stored_model(data, rank), data.ratings, eligible_movies, k
    )
    enriched_recs = ops.attach_movie_columns(recs, eligible_movies)
    return enriched_recs.select(
        *ops.RECOMMENDATION_KEY_COLUMNS, "movie_id", "title", "n_ratings", "prediction"
    )


def approx_recommend_for_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Compute approximate top-k recommendations, scoring most users against a reduced candidate set."""
    data = Dataset(spark, data_dir)
    eligible_movies = ops.eligible_movies(data.ratings, data.movies, more_than)
    return ops.find_approx_top_k_movies(
        select_stored_model(data, rank).for_movies(eligible_movies), data.ratings, k
    )


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    users: Sequence[int] | None = None,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Recommend movies to every requested user, falling back to the highest mean ratings for cold-start users."""
    data = Dataset(spark, data_dir)
    eligible_movies = ops.eligible_movies(data.ratings, data.movies, more_than)
    requested_users = data.requested_users(users)
    recs = ops.recommend_with_fallback(
        select_stored_model(data, rank),
        requested_users,
        data.ratings,
        eligible_movies,
        k,
    )
    with_titles = ops.attach_titles(recs, eligible_movies)
    return with_titles.select(
        *ops.RECOMMENDATION_KEY_COLUMNS,
        "movie_id",
        "title",
        "basis",
        F.col("prediction").alias("score"),
    )


def recommend_new_users_fold_in(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    reg: float = REGULARISATION,
) -> DataFrame:
    """Recommend movies to new users without retraining, by fitting their sign-up profiles to stored movie factors."""
    data = Dataset(spark, data_dir)
    eligible_movies = ops.eligible_movies(data.ratings, data.movies, more_than)
    new_profiles, _ = ops.split_new_and_existing_profiles(data.profiles, data.ratings)
    recs = ops.recommend_by_fold_in(
        select_stored_model(data, rank, RETRAIN_RANK, [MOVIES]),
        new_profiles,
        eligible_movies,
        k,
        reg,
    )
    return ops.attach_titles(recs, eligible_movies).select(
        *ops.RECOMMENDATION_KEY_COLUMNS, "movie_id", "title", "prediction"
    )


def recommend_rare_movies_by_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    at_most: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Recommend movies with too few ratings for the other jobs, by tag similarity to each user's liked movies."""
    data = Dataset(spark, data_dir)
    is_rare = (F.col("n_ratings") <= at_most).alias("rare")
    catalogue = ops.catalogue_counts(data.ratings, data.movies).select(
        "movie_id", is_rare
    )
    return ops.recommend_by_tags(data.tags, data.ratings, catalogue, k)


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Incrementally update the ``current_lists`` table from the rating feed and return the changed rows.

    The first run initialises the table from the stored ratings. Only changed rows are written, so
    rerunning on the same feed is a no-op and returns no rows. A different model requires a new table.
    """
    data = Dataset(spark, data_dir)
    model = select_stored_model(data, rank)
    ratings = data.ratings
    events = materialize(ops.as_ratings(ops.clean_events(data.feed)))
    old_eligible = ops.eligible_movies(ratings, data.movies, more_than)
    new_eligible = ops.eligible_movies(
        ops.append_ratings(ratings, events), data.movies, more_than
    )
    table = Store(spark, output_dir).table(
        "current_lists", ops.MATCH_SCHEMA, ops.RECOMMENDATION_KEY_COLUMNS
    )
    if not table.has(FIRST_RUN):
        table.replace(ops.recommend(model, ratings, old_eligible, k), FIRST_RUN)
    old_recs = table.read()
    new_recs = ops.update_recommendations(
        old_recs,
        model,
        ratings,
        events,
        new_eligible,
        new_eligible.join(old_eligible, "movie_id", "left_anti"),
        k,
    )
    changes = materialize(ops.diff_recommendations(old_recs, new_recs))
    updates = changes.withColumnsRenamed(
        {"new_movie_id": "movie_id", "new_prediction": "prediction"}
    )
    table.upsert(updates, delete_where=F.col("movie_id").isNull())
    return changes


def audience_for_movies(
    spark: SparkSession, data_dir: str, *, rank: int | None = None, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` users by predicted rating for each catalogue movie, excluding users who already rated it."""
    data = Dataset(spark, data_dir)
    model = select_stored_model(data, rank).for_movies(
        ops.distinct_movie_ids(data.movies)
    )
    return ops.find_top_k_users(model, data.ratings, k).select(
        "movie_id", "list_position", "user_id", "prediction"
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Explain each recommendation with the most similar catalogue movie that the user liked."""
    data = Dataset(spark, data_dir)
    model = select_stored_model(data, rank)
    recs = ops.recommend(
        model,
        data.ratings,
        ops.eligible_movies(data.ratings, data.movies, more_than),
        k,
    )
    return ops.explain(
        model.for_movies(ops.distinct_movie_ids(data.movies)), recs, data.ratings
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Count how often each catalogue movie is recommended, to reveal exposure concentration and coverage gaps."""
    data = Dataset(spark, data_dir)
    catalogue = materialize(ops.catalogue_counts(data.ratings, data.movies))
    recs = ops.recommend(
        select_stored_model(data, rank),
        data.ratings,
        ops.filter_min_support(catalogue, more_than),
        k,
    )
    return ops.compute_exposure(recs, catalogue)


JOBS = (
    recommend_for_all_users,
    approx_recommend_for_all_users,
    recommend_with_fallback,
    recommend_new_users_fold_in,
    recommend_rare_movies_by_tags,
    refresh_recommendations,
    audience_for_movies,
    explain_recommendations,
    recommendation_exposure,
)
