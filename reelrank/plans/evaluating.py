"""Jobs that evaluate the stored models and baseline predictors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank import operators as ops
from reelrank.defaults import TOP_K, RANKS, MIN_SUPPORT_THRESHOLD
from reelrank.plans.models import select_stored_model
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize


def actual_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    duplicates: str = "once",
) -> DataFrame:
    """Join each stored rating with the stored model's prediction."""
    dataset = Dataset(spark, data_dir)
    return ops.join_ratings_with_predictions(
        dataset.ratings, select_stored_model(dataset, rank), duplicates
    )


def rmse(spark: SparkSession, data_dir: str, *, rank: int | None = None) -> DataFrame:
    """Compute one stored model's RMSE on all stored ratings that it can score."""
    return ops.rmse(actual_vs_predicted(spark, data_dir, rank=rank))


def model_rmse(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Compute each stored model's RMSE on all ratings.

    Reports RMSE both with each rating counted once and with the duplicates that a join on user and movie produces.
    """
    dataset = Dataset(spark, data_dir)
    return ops.compute_rmse_with_duplicates(
        ops.ModelSet(*dataset.factors, ranks), dataset.ratings
    )


def best_rank(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Select the stored model with the lowest RMSE on the validation split."""
    dataset = Dataset(spark, data_dir)
    _, validation, _ = ops.split_ratings(dataset.ratings)
    return ops.select_best_rank(
        ops.compute_rmse_per_model(
            ops.ModelSet(*dataset.factors, ranks), materialize(validation)
        )
    )


def best_stored_rank(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Compare the stored models by RMSE on later rating events and flag the best."""
    dataset = Dataset(spark, data_dir)
    return ops.flag_best_candidate(
        ops.compute_rmse_per_model(
            ops.ModelSet(*dataset.factors, ranks), ops.clean_events(dataset.feed)
        )
    )


def rmse_by_support(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Compute a model's RMSE on later events, grouped by user and movie support (number of stored ratings)."""
    dataset = Dataset(spark, data_dir)
    return ops.compute_rmse_by_support(
        select_stored_model(dataset, rank),
        ops.clean_events(dataset.feed),
        dataset.ratings,
        more_than,
    )


def prediction_calibration(
    spark: SparkSession, data_dir: str, *, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Compare predicted and actual ratings in half-star bins to reveal bias and out-of-range predictions."""
    dataset = Dataset(spark, data_dir)
    return ops.compute_calibration(
        ops.ModelSet(*dataset.factors, ranks), dataset.ratings
    )


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = RANKS,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of each stored model's absolute error."""
    dataset = Dataset(spark, data_dir)
    return ops.estimate_error_quantiles(
        ops.ModelSet(*dataset.factors, ranks), dataset.ratings, percentiles
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many held-out ratings are excluded from RMSE because their user or movie is not in the train split."""
    return ops.build_cold_start_report(
        ops.add_split_name(Dataset(spark, data_dir).ratings)
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out RMSE of the global, user and movie mean baselines that a trained model must beat."""
    return ops.compute_baseline_rmse(
        ops.add_split_name(Dataset(spark, data_dir).ratings)
    )


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = RANKS,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Compute each stored model's precision, recall and NDCG at ``k`` against the movies that users later liked.

    Recommendations are generated only for users who liked at least one movie.
    """
    dataset = Dataset(spark, data_dir)
    likes = materialize(ops.get_new_liked_pairs(dataset.feed, dataset.ratings))
    users = ops.get_existing_users(likes, dataset.ratings)
    models = ops.ModelSet(*dataset.factors, ranks).for_users(users)
    eligible_movies = ops.eligible_movies(dataset.ratings, dataset.movies, more_than)
    recommendations = ops.recommend_per_model(
        models, ops.filter_users(dataset.ratings, users), eligible_movies, k
    )
    return ops.compute_ranking_metrics(
        recommendations,
        models.user_factors.select("model_rank", "user_id"),
        likes,
        ranks,
        k,
    )


def compare_model_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    ranks: Sequence[int] = RANKS,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Compute the overlap in users' top ``k`` recommendations for each pair of stored models."""
    dataset = Dataset(spark, data_dir)
    eligible_movies = ops.eligible_movies(dataset.ratings, dataset.movies, more_than)
    recommendations = ops.recommend_per_model(
        ops.ModelSet(*dataset.factors, ranks), dataset.ratings, eligible_movies, k
    )
    return ops.compute_recommendation_overlap(recommendations, ranks)


JOBS = (
    actual_vs_predicted,
    rmse,
    model_rmse,
    best_rank,
    best_stored_rank,
    rmse_by_support,
    prediction_calibration,
    approx_error_quantiles,
    cold_start_report,
    baseline_rmse,
    ranking_quality,
    compare_model_recommendations,
)
