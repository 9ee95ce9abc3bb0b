"""Jobs for model training, model selection and generating recommendations from the trained models.

Jobs that persist a model write ``user_factors`` and ``movie_factors`` to their output folder, using
the schema expected by the stored-model jobs.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import (
    ITERATIONS,
    TOP_K,
    RANKS,
    REGULARISATION,
    RETRAIN_RANK,
    SAMPLE_PROFILE,
    MIN_SUPPORT_THRESHOLD,
)
from reelrank.functions.lines import DELIVERY_FILES
from reelrank.plans.loading import load_deliveries, loaded_files
from reelrank.plans.models import MOVIES, save_model, select_stored_model
from reelrank.sources.dataset import Dataset
from reelrank.sources.literals import create_literal_df, create_profile_ratings
from reelrank.sources.scratch import materialize
from reelrank.sources.tables import Store

log = logging.getLogger(__name__)

SWEEP_SCHEMA = (
    "candidate int, model_rank int, reg double, n_train bigint, n_validation bigint, n_scored bigint, "
    "train_rmse double, validation_rmse double, is_best boolean, test_rmse double"
)


def train_als(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = RETRAIN_RANK,
    iterations: int = ITERATIONS,
    reg: float = REGULARISATION,
    mllib: bool = False,
) -> DataFrame:
    """Train an ALS model on all ratings, save it, and return the user and movie factors read back from storage.

    Set ``mllib`` to use Spark MLlib's solver, which suits data without skewed movie keys or 64-bit ids.
    """
    ratings = Dataset(spark, data_dir).ratings
    if mllib:
        model = ops.train_with_mllib(ratings, rank, iterations, reg)
    else:
        model, _ = ops.train_als(ratings, rank, iterations, reg)
    return _union_factors(save_model(model, Store(spark, output_dir)), ratings)


def retrain_with_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = RETRAIN_RANK,
) -> DataFrame:
    """Retrain on all ratings plus the new users' sign-up profiles, save the model and return its factors."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    profiles = _get_new_user_profiles(dataset, store)
    model, _ = ops.retrain_with_profile(
        dataset.ratings, profiles, rank, require_new=False
    )
    return _union_factors(
        save_model(model, store), ops.append_ratings(dataset.ratings, profiles)
    )


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "ratings",
    ranks: Sequence[int] = RANKS,
    split: str = "hash",
) -> DataFrame:
    """Split the given ratings table, train one model per rank, save the best and return the RMSE report.

    Fails if no rank has a finite validation RMSE.
    """
    store = Store(spark, output_dir)
    sweep = ops.sweep_ranks(
        Dataset(spark, data_dir).table(table, like="ratings"),
        sorted(ranks),
        method=split,
    )
    save_model(sweep.model, store)
    return store.publish("sweep_report", _build_sweep_report(spark, sweep)).drop(
        "candidate", "reg", "test_rmse"
    )


def sweep_ranks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ranks: Sequence[int] = RANKS,
) -> DataFrame:
    """Run ``train_and_select`` with a random row-level split."""
    return train_and_select(spark, data_dir, output_dir, ranks=ranks, split="random")


def holdout_rmse(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Select a rank by validation RMSE and report that model's RMSE on the held-out test split."""
    best = ops.sweep_ranks(
        Dataset(spark, data_dir).ratings, sorted(ranks), keep_model=False
    ).best
    row = (
        best.rank,
        best.test.n_ratings,
        best.test.n_scored,
        best.validation.rmse,
        best.test.rmse,
    )
    schema = "model_rank int, n_test bigint, n_scored bigint, validation_rmse double, test_rmse double"
    return create_literal_df(spark, [row], schema)


def tune_rank_and_regularisation(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = RANKS,
    regs: Sequence[float] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Run a grid search over rank and regularisation, and flag the candidate with the lowest validation RMSE."""
    sweep = ops.sweep_ranks(
        Dataset(spark, data_dir).ratings, sorted(ranks), sorted(regs), keep_model=False
    )
    return _build_sweep_report(spark, sweep).drop(
        "n_train", "n_validation", "test_rmse"
    )


def cross_validate_ranks(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = RANKS, folds: int = 5
) -> DataFrame:
    """Select the rank by k-fold cross-validation to avoid depending on a single split."""
    return ops.cross_validate(Dataset(spark, data_dir).ratings, sorted(ranks), folds)


def warm_start_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int | None = None,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Warm-start training from a stored model's movie factors, save the result and return per-iteration errors."""
    dataset = Dataset(spark, data_dir)
    model, metrics = ops.warm_start(
        dataset.ratings,
        select_stored_model(dataset, rank, RETRAIN_RANK, [MOVIES]),
        iterations,
    )
    save_model(model, Store(spark, output_dir))
    return metrics


def train_bias_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = ITERATIONS,
    reg: float = REGULARISATION,
) -> DataFrame:
    """Fit the global mean plus user and movie biases as a baseline for the factor models."""
    return ops.fit_biases(Dataset(spark, data_dir).ratings, iterations, reg)


def backtest_monthly_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = RETRAIN_RANK,
) -> DataFrame:
    """Predict each month's rating events with a model trained only on data received before that month.

    Writes the predictions to ``backtest``, and the monthly RMSE and scored event count to ``backtest_errors``.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    backtest_results = ops.backtest(
        dataset.ratings, ops.clean_events(dataset.feed), "month", rank=rank
    )
    columns = (
        "event_id",
        F.col("period_start").alias("month_start"),
        *ops.RATING_COLUMNS,
        "well_supported",
        "prediction",
    )
    predictions = store.publish("backtest", backtest_results.select(*columns))
    monthly_rmse = ops.rmse(predictions, "month_start")
    for row in sorted(store.publish("backtest_errors", monthly_rmse).collect()):
        log.info("Month from %s: RMSE %s over %d scored events", *row)
    return predictions


def train_and_score_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    users: Sequence[int] | None = None,
    ranks: Sequence[int] = RANKS,
) -> DataFrame:
    """Run a rank sweep and score the requested users' unrated catalogue movies with the best model.

    Writes each rank's validation RMSE, the best-model flag and the best model's test RMSE to ``sweep_report``.
    """
    dataset = Dataset(spark, data_dir)
    sweep = ops.sweep_ranks(dataset.ratings, sorted(ranks))
    Store(spark, output_dir).publish("sweep_report", _build_sweep_report(spark, sweep))
    rated_pairs = ops.get_rated_pairs_for_users(
        dataset.ratings, dataset.requested_users(users)
    )
    predictions = ops.score_unrated(
        sweep.model, ops.get_distinct_users(rated_pairs), dataset.movies, rated_pairs
    )
    return predictions.select(
        *ops.RATING_KEY_COLUMNS,
        F.lit(sweep.best.rank).alias("model_rank"),
        "prediction",
    )


def recommend_for_new_user(
    spark: SparkSession,
    data_dir: str,
    *,
    profile: Sequence[Sequence[int]] = SAMPLE_PROFILE,
    rank: int = RETRAIN_RANK,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
    require_new: bool = False,
) -> DataFrame:
    """Retrain with one user's ``(user_id, movie_id, rating)`` triples added and return their top-k recommendations.

    Only movies that are not in the profile and have more than ``more_than`` stored ratings are eligible.
    With ``require_new``, a user id that already has ratings is rejected. The stored ratings are not modified.
    """
    user_ids = {user_id for user_id, _, _ in profile}
    if len(user_ids) != 1:
        raise ValueError("A profile holds the ratings of exactly one user.")
    dataset = Dataset(spark, data_dir)
    profile_ratings = create_profile_ratings(spark, profile)
    rating_counts = materialize(
        ops.compute_movie_rating_stats(dataset.ratings).select("movie_id", "n_ratings")
    )
    counts_with_profile = rating_counts.union(
        profile_ratings.select("movie_id", F.lit(1))
    )
    model, train_score = ops.retrain_with_profile(
        dataset.ratings,
        profile_ratings,
        rank,
        require_new,
        movie_counts=counts_with_profile,
        users=user_ids,
    )
    eligible = ops.movie_titles(dataset.movies).join(
        ops.filter_min_support(rating_counts, more_than), "movie_id"
    )
    candidates = eligible.join(profile_ratings, "movie_id", "left_anti").withColumn(
        "user_id", F.lit(*user_ids)
    )
    top_k = ops.get_top_predictions(model.predict(candidates), k)
    return _add_train_rmse(
        top_k.select("list_position", "movie_id", "title", "n_ratings", "prediction"),
        train_score,
    )


def recommend_new_users_retrained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = RETRAIN_RANK,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Retrain once with all new users' sign-up profiles added and return top-k recommendations for each new user.

    Profiles of users who already have ratings are written to ``refused_profiles``. The stored ratings are not modified.
    """
    dataset = Dataset(spark, data_dir)
    profiles = _get_new_user_profiles(dataset, Store(spark, output_dir))
    model, _ = ops.retrain_with_profile(
        dataset.ratings, profiles, rank, require_new=False
    )
    eligible = ops.eligible_movies(dataset.ratings, dataset.movies, more_than)
    with_titles = ops.attach_titles(
        ops.recommend(model, profiles, eligible, k), eligible
    )
    return with_titles.select(
        *ops.RECOMMENDATION_KEY_COLUMNS, "movie_id", "title", "prediction"
    )


def train_and_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = RETRAIN_RANK,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Retrain on all ratings and overwrite the ``recommendations`` table with every user's top-k movies.

    The previous recommendations remain readable until the write completes.
    """
    dataset = Dataset(spark, data_dir)
    model, train_score = ops.train_als(dataset.ratings, rank)
    top_k = ops.recommend(
        model,
        dataset.ratings,
        ops.eligible_movies(dataset.ratings, dataset.movies, more_than),
        k,
    )
    return Store(spark, output_dir).publish(
        "recommendations", _add_train_rmse(top_k, train_score)
    )


def files_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = RETRAIN_RANK,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Load the delivery folders, train on the stored tables, and publish ``recommendations`` for every user.

    Loading is incremental: a folder is skipped once both its files are in ``loaded_files``. A restart
    reloads nothing, while later runs pick up new folders, corrected folders and late-arriving files.
    """
    store = Store(spark, output_dir)
    loaded_folders = (
        loaded_files(store)
        .groupBy("folder")
        .count()
        .filter(F.col("count") == len(DELIVERY_FILES))
    )
    lines = ops.join_lookup(
        Dataset(spark, data_dir).deliveries,
        materialize(loaded_folders),
        "folder",
        "left_anti",
    )
    ratings, movies = load_deliveries(lines, store)
    model, train_score = ops.train_als(ratings, rank)
    # Order by folder, then by line, so the latest title is resolved correctly across folders.
    eligible = ops.eligible_movies(
        ratings, movies.withColumn("row_key", F.struct("folder", "row_key")), more_than
    )
    with_titles = ops.attach_titles(
        ops.recommend(model, ratings, eligible, k), eligible
    )
    top_k = with_titles.select(
        *ops.RECOMMENDATION_KEY_COLUMNS, "movie_id", "title", "prediction"
    )
    return store.publish("recommendations", _add_train_rmse(top_k, train_score))


def _union_factors(model: ops.FactorModel, ratings: DataFrame) -> DataFrame:
    user_factors, movie_factors = (
        factors.join(
            ops.compute_rating_stats(ratings, f"{entity}_id"), f"{entity}_id"
        ).select(
            F.lit(entity).alias("side"),
            F.col(f"{entity}_id").alias("entity_id"),
            "n_ratings",
            "features",
        )
        for entity, factors in (("user", model.users), ("movie", model.movies))
    )
    return user_factors.unionByName(movie_factors)


def _get_new_user_profiles(dataset: Dataset, store: Store) -> DataFrame:
    new_profiles, rejected_profiles = ops.split_new_and_existing_profiles(
        dataset.profiles, dataset.ratings
    )
    n_rejected = ops.get_distinct_users(
        store.publish("refused_profiles", rejected_profiles)
    ).count()
    if n_rejected:
        log.warning(
            "%d profiles belong to users with ratings; see %s/refused_profiles",
            n_rejected,
            store.folder,
        )
    return new_profiles


def _build_sweep_report(spark: SparkSession, sweep: ops.SweepResult) -> DataFrame:
    """Build one row per candidate. Only the best reports test RMSE, to prevent model selection on the test set."""
    rows = []
    for candidate_number, candidate in enumerate(sweep.candidates, start=1):
        rank, reg, train, validation, test = candidate
        counts = train.n_ratings, validation.n_ratings, validation.n_scored
        is_best = candidate is sweep.best
        rows.append(
            (
                candidate_number,
                rank,
                reg,
                *counts,
                train.rmse,
                validation.rmse,
                is_best,
                test.rmse if is_best else None,
            )
        )
    return create_literal_df(spark, rows, SWEEP_SCHEMA)


def _add_train_rmse(df: DataFrame, train_score: ops.Score) -> DataFrame:
    return df.withColumn("train_rmse", F.lit(train_score.rmse).cast("double"))


JOBS = (
    train_als,
    retrain_with_profile,
    train_and_select,
    sweep_ranks,
    holdout_rmse,
    tune_rank_and_regularisation,
    cross_validate_ranks,
    warm_start_training,
    train_bias_baseline,
    backtest_monthly_retraining,
    train_and_score_users,
    recommend_for_new_user,
    recommend_new_users_retrained,
    train_and_recommend_all_users,
    files_to_recommendations,
)
