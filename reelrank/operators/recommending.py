"""Recommendation lists, as rows of ``(user_id, list_position, movie_id, prediction)``.

``eligible`` always refers to the movies that may be recommended, as returned by
:func:`reelrank.operators.catalogue.eligible_movies`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import LIKED_RATING_THRESHOLD, TOP_K, REGULARISATION
from reelrank.functions.vectors import COMPARISON_DECIMALS, score_sort_key, dot
from reelrank.operators.catalogue import (
    attach_movie_columns,
    distinct_movie_ids,
    unrated_per_user,
    user_movie_grid,
)
from reelrank.operators.joins import join_lookup
from reelrank.operators.model import FactorModel, ModelSet
from reelrank.operators.ranking import first_per_group, top_k_overall, top_k_per_group
from reelrank.operators.ratings import (
    RATING_KEY_COLUMNS,
    as_ratings,
    get_distinct_users,
    get_existing_users,
    filter_users,
    get_rated_pairs_for_users,
    partition_by_user,
    select_rating_pairs,
)
from reelrank.operators.refitting import refit_factors
from reelrank.operators.scoring import find_top_k_movies, normalize_vectors
from reelrank.sources.scratch import materialize

RECOMMENDATION_KEY_COLUMNS = ["user_id", "list_position"]


def recommend(
    model: FactorModel, ratings: DataFrame, eligible: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` eligible, unrated movies for every user who has a vector and a rating."""
    return find_top_k_movies(model.for_movies(eligible), ratings, k)


def recommend_per_model(
    models: ModelSet, ratings: DataFrame, eligible: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Run :func:`recommend` for each model and union the results, labelled by ``model_rank``."""
    recs_per_model = [
        recommend(models.of_rank(rank), ratings, eligible, k).withColumn(
            "model_rank", F.lit(rank)
        )
        for rank in models.ranks
    ]
    return reduce(DataFrame.unionByName, recs_per_model)


def recommend_with_fallback(
    model: FactorModel,
    users: DataFrame,
    ratings: DataFrame,
    eligible: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Recommend movies to distinct ``users``, falling back to average ratings for those without a vector.

    The ``basis`` column is ``model`` or ``average`` accordingly. The fallback is scored as a rank-1 model
    in which every user vector is ``[1]`` and every movie vector is ``[avg_rating]``.
    """
    rated_pairs = get_rated_pairs_for_users(ratings, users)
    cold_start_users = users.join(model.users, "user_id", "left_anti")
    fallback_model = FactorModel(
        cold_start_users.select("user_id", F.array(F.lit(1.0)).alias("features")),
        eligible.select("movie_id", F.array("avg_rating").alias("features")),
        rank=1,
    )
    model_recs = find_top_k_movies(
        model.for_users(users).for_movies(eligible), rated_pairs, k, raters_only=False
    )
    fallback_recs = find_top_k_movies(fallback_model, rated_pairs, k, raters_only=False)
    return model_recs.withColumn("basis", F.lit("model")).unionByName(
        fallback_recs.withColumn("basis", F.lit("average"))
    )


def split_new_and_existing_profiles(
    profiles: DataFrame, ratings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the complete rows of sign-up profiles into those of new users and those of users with ratings."""
    profile_ratings = as_ratings(profiles)
    existing_users = get_existing_users(profile_ratings, ratings)
    return join_lookup(
        profile_ratings, existing_users, "user_id", "left_anti"
    ), filter_users(profile_ratings, existing_users)


def recommend_by_fold_in(
    model: FactorModel,
    profiles: DataFrame,
    eligible: DataFrame,
    k: int = TOP_K,
    reg: float = REGULARISATION,
) -> DataFrame:
    """Recommend movies to new users without retraining, by fitting each profile to the model's movie vectors."""
    fold_in_model = FactorModel(
        refit_factors(profiles, "user_id", model.movies, model.rank, reg),
        model.movies,
        model.rank,
    )
    return find_top_k_movies(
        fold_in_model.for_movies(eligible), profiles, k, decimals=COMPARISON_DECIMALS
    )


def score_unrated(
    model: FactorModel, users: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Score each of the distinct ``users`` against every catalogue movie that they have not rated."""
    pairs = unrated_per_user(
        model.for_users(users).users, _get_catalogue_vectors(model, movies), ratings
    )
    return pairs.select(
        *RATING_KEY_COLUMNS, dot("features", "_movie", model.rank).alias("prediction")
    )


def score_catalogue(
    model: FactorModel, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Score each of the distinct ``users`` against every catalogue movie."""
    pairs = user_movie_grid(
        model.for_users(users).users, _get_catalogue_vectors(model, movies)
    )
    return pairs.select(
        *RATING_KEY_COLUMNS, dot("features", "_movie", model.rank).alias("prediction")
    )


def get_top_predictions(predictions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` highest predictions overall, breaking ties by lower ``movie_id``, then ``user_id``."""
    return top_k_overall(predictions, [F.desc("prediction"), "movie_id", "user_id"], k)


def preview_predictions(
    predictions: DataFrame, n: int, per_user: bool = False
) -> DataFrame:
    """Return the first ``n`` predictions ordered by user and movie, overall or per user."""
    preview = (
        top_k_per_group(predictions, ["user_id"], ["movie_id"], n)
        if per_user
        else top_k_overall(predictions, RATING_KEY_COLUMNS, n)
    )
    return preview.drop("list_position")


def update_recommendations(
    recs: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    new_ratings: DataFrame,
    eligible: DataFrame,
    newly_eligible: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Incrementally update ``recs``, computed from ``ratings``, to reflect ``new_ratings``.

    Only users who have since rated a movie on their list are rescored against all eligible movies. Other
    lists can change only through a newly eligible movie, so the remaining users are scored against just those.
    """
    all_rated_pairs = select_rating_pairs(ratings).unionByName(
        select_rating_pairs(new_ratings)
    )
    stale_users = materialize(
        get_distinct_users(
            recs.join(select_rating_pairs(new_ratings).distinct(), RATING_KEY_COLUMNS)
        )
    )
    recomputed_recs = recommend(
        model.for_users(stale_users),
        filter_users(all_rated_pairs, stale_users),
        eligible,
        k,
    )
    new_candidates = find_top_k_movies(
        model.for_users(get_distinct_users(ratings)).for_movies(newly_eligible),
        join_lookup(all_rated_pairs, newly_eligible, "movie_id", "left_semi"),
        k,
        raters_only=False,
    )
    # Previously refreshed lists may already contain newly eligible movies; drop them to avoid duplicates.
    existing_candidates = join_lookup(recs, newly_eligible, "movie_id", "left_anti")
    candidates = existing_candidates.unionByName(new_candidates).join(
        stale_users, "user_id", "left_anti"
    )
    return recomputed_recs.unionByName(
        top_k_per_group(candidates, ["user_id"], [F.desc("prediction"), "movie_id"], k)
    )


def diff_recommendations(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    """Return the list positions whose movie changed. A movie id is null where that side's list is too short."""
    before = old_recs.select(
        *RECOMMENDATION_KEY_COLUMNS, F.col("movie_id").alias("old_movie_id")
    )
    after = new_recs.select(
        *RECOMMENDATION_KEY_COLUMNS,
        F.col("movie_id").alias("new_movie_id"),
        F.col("prediction").alias("new_prediction")
    )
    return before.join(after, RECOMMENDATION_KEY_COLUMNS, "full").filter(
        ~F.col("old_movie_id").eqNullSafe(F.col("new_movie_id"))
    )


def compute_exposure(recs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each ``catalogue`` movie, add how many lists contain it, how many rank it first, and its share of all lists."""
    n_first = F.count_if(F.col("list_position") == 1).alias("n_first")
    exposure_counts = materialize(
        recs.groupBy("movie_id").agg(F.count("*").alias("n_lists"), n_first)
    )
    total_lists = exposure_counts.agg(F.sum("n_first")).scalar()
    with_counts = catalogue.join(exposure_counts, "movie_id", "left").fillna(
        0, ["n_lists", "n_first"]
    )
    return with_counts.withColumn("list_share", F.col("n_lists") / total_lists)


def explain(
    model: FactorModel,
    recs: DataFrame,
    ratings: DataFrame,
    min_liked_rating: float = LIKED_RATING_THRESHOLD,
) -> DataFrame:
    """For each recommendation, find the user's liked movie with the highest cosine similarity to it.

    ``because_movie_id`` and ``similarity`` are null if there is none. Lists have a fixed length,
    so the number of comparisons grows only linearly with the ratings.
    """
    unit_vectors = normalize_vectors(model.movies, model.rank)
    # Size tasks by the number of likes. These rows are small, so sizing by bytes would give each task too many comparisons to sort.
    liked_pairs = select_rating_pairs(
        partition_by_user(ratings.filter(F.col("rating") >= min_liked_rating))
    ).distinct()
    liked_movies = liked_pairs.toDF("user_id", "because_movie_id")
    recs_with_vectors = attach_movie_columns(
        recs, unit_vectors.toDF("movie_id", "_offered"), "left"
    )
    # Join the liked movies' vectors last, so that the shuffle by user carries only their ids.
    vector_pairs = join_lookup(
        recs_with_vectors.join(liked_movies.hint("merge"), "user_id", "left"),
        unit_vectors.toDF("because_movie_id", "_liked"),
        "because_movie_id",
        "left",
        skewed_like=ratings.select(F.col("movie_id").alias("because_movie_id")),
    )
    similarity = dot("_offered", "_liked", model.rank).alias("similarity")
    most_similar = first_per_group(
        vector_pairs.select(
            *RECOMMENDATION_KEY_COLUMNS, "movie_id", "because_movie_id", similarity
        ),
        RECOMMENDATION_KEY_COLUMNS,
        [score_sort_key("similarity", COMPARISON_DECIMALS).desc(), "because_movie_id"],
    )
    return most_similar.withColumn(
        "because_movie_id",
        F.when(F.col("similarity").isNotNull(), F.col("because_movie_id")),
    )


def _get_catalogue_vectors(model: FactorModel, movies: DataFrame) -> DataFrame:
    return model.for_movies(distinct_movie_ids(movies)).movies.withColumnRenamed(
        "features", "_movie"
    )
