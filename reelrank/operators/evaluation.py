"""Evaluation metrics for rating prediction and movie ranking."""

import math
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.defaults import LIKED_RATING_THRESHOLD, TOP_K, MIN_SUPPORT_THRESHOLD
from reelrank.functions.metrics import (
    coverage_status,
    prediction_error,
    root_mean_squared_error,
)
from reelrank.operators.joins import join_lookup
from reelrank.operators.model import FactorModel, ModelSet
from reelrank.operators.ratings import (
    RATING_KEY_COLUMNS,
    RATING_COLUMNS,
    select_rating_pairs,
    compute_rating_stats,
)
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import materialize

HELD_OUT_SPLITS = ("validation", "test")
COVERAGE_STATUSES = ("scored", "cold_user", "cold_movie", "cold_both")
BASELINE_PREDICTORS = ("global_mean", "user_mean", "movie_mean")

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def join_ratings_with_predictions(
    ratings: DataFrame, model: FactorModel, duplicates: str = "once"
) -> DataFrame:
    """Add a prediction to each rating, dropping ratings that the model cannot score.

    With ``duplicates="join"``, each of the ``d`` ratings of one pair appears ``d`` times, as it does
    when predictions are joined back to ratings by user and movie.
    """
    if duplicates == "once":
        return model.predict(ratings)
    if duplicates != "join":
        raise ValueError(f"duplicates is 'once' or 'join', not {duplicates!r}.")
    pair_counts = ratings.groupBy(*RATING_KEY_COLUMNS).agg(
        F.count("*").alias("_copies")
    )
    with_counts = join_lookup(
        model.predict(ratings), pair_counts, RATING_KEY_COLUMNS, skewed_like=ratings
    )
    exploded = with_counts.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    return exploded.select(*ratings.columns, "prediction")


def rmse(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_scored`` and the ``rmse`` of ``prediction`` against ``rating`` (null if empty), overall or per group."""
    return predictions.groupBy(*group_cols).agg(
        root_mean_squared_error().alias("rmse"), F.count("prediction").alias("n_scored")
    )


def compute_rmse_per_model(models: ModelSet, ratings: DataFrame) -> DataFrame:
    """Compute each model's ``n_scored`` and ``rmse``, which is null if the model cannot score any rating."""
    metrics = rmse(models.predict(ratings), "model_rank").select(
        "model_rank", "n_scored", "rmse"
    )
    return _fill_missing_ranks(models.ranks, metrics, counts=["n_scored"])


def flag_best_candidate(
    metrics: DataFrame, metric_col: str = "rmse", tiebreak_col: str = "model_rank"
) -> DataFrame:
    """Given one row per candidate, flag the lowest finite ``metric_col`` as ``is_best``.

    Ties go to the lowest ``tiebreak_col``.
    """
    finite_metric = F.when(F.col(metric_col) < math.inf, F.col(metric_col))
    row_number = F.row_number().over(
        Window.orderBy(finite_metric.asc_nulls_last(), tiebreak_col)
    )
    return metrics.withColumn("is_best", finite_metric.isNotNull() & (row_number == 1))


def select_best_rank(
    metrics: DataFrame, metric_col: str = "rmse", tiebreak_col: str = "model_rank"
) -> DataFrame:
    """Return the row flagged by :func:`flag_best_candidate`, or no rows if no candidate has a finite error."""
    return (
        flag_best_candidate(metrics, metric_col, tiebreak_col)
        .filter("is_best")
        .drop("is_best")
    )


def compute_rmse_with_duplicates(models: ModelSet, ratings: DataFrame) -> DataFrame:
    """Compute each model's RMSE, both unweighted and with each rating weighted by its pair's rating count.

    The weighted RMSE is what a join of ratings with predictions measures. Both are derived from each
    pair's count, mean and variance, which avoids the join's quadratic fan-out.
    """
    pair_stats = ratings.groupBy(*RATING_KEY_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.avg("rating").alias("rating"),
        F.var_pop("rating").alias("variance"),
    )
    pair_count = F.col("copies")
    squared_error = pair_count * (
        prediction_error() * prediction_error() + F.col("variance")
    )
    metrics = (
        models.predict(pair_stats, skewed_like=ratings)
        .groupBy("model_rank")
        .agg(
            F.sum(pair_count).alias("n_scored"),
            F.sqrt(F.sum(squared_error) / F.sum(pair_count)).alias("rmse"),
            F.sum(pair_count * pair_count).alias("n_joined"),
            F.sqrt(
                F.sum(pair_count * squared_error) / F.sum(pair_count * pair_count)
            ).alias("joined_rmse"),
        )
    )
    n_unscored = (ratings.agg(F.count("*")).scalar() - F.col("n_scored")).alias(
        "n_unscored"
    )
    filled_metrics = _fill_missing_ranks(
        models.ranks, metrics, counts=["n_scored", "n_joined"]
    )
    return filled_metrics.select(
        "model_rank", "n_scored", n_unscored, "rmse", "n_joined", "joined_rmse"
    )


def compute_calibration(models: ModelSet, ratings: DataFrame) -> DataFrame:
    """Compare predicted with actual ratings in half-star prediction bands; e.g. band 7 covers [3.5, 4)."""
    band = F.floor(F.col("prediction") * 2).alias("band")
    return (
        models.predict(ratings)
        .groupBy("model_rank", band)
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("prediction").alias("avg_prediction"),
            F.avg("rating").alias("avg_rating"),
            root_mean_squared_error().alias("rmse"),
        )
    )


def estimate_error_quantiles(
    models: ModelSet, ratings: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each model's absolute error from a mergeable sketch, without sorting."""
    estimates = F.percentile_approx(
        F.abs(prediction_error()), [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    quantiles = (
        models.predict(ratings)
        .groupBy("model_rank")
        .agg(
            F.count("*").alias("n_scored"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
    )
    exploded = quantiles.select(
        "model_rank", "n_scored", F.explode("estimates").alias("pct", "abs_error")
    )
    return exploded.select("model_rank", "pct", "n_scored", "abs_error")


def compute_rmse_by_support(
    model: FactorModel,
    new_ratings: DataFrame,
    ratings: DataFrame,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Break down the error on ``new_ratings`` by user and movie support (their rating counts in ``ratings``)."""

    def support_band(count_col: str) -> Column:
        return (
            F.when(F.col(count_col) > more_than, "high")
            .when(F.col(count_col) > 0, "low")
            .otherwise("none")
        )

    with_bands = _add_rating_stats(
        model.predict_all(new_ratings), ratings, skewed_like=new_ratings
    ).withColumns(
        {
            "user_band": support_band("user_count"),
            "movie_band": support_band("movie_count"),
        }
    )
    metrics = with_bands.cube("user_band", "movie_band").agg(
        F.count("*").alias("n_events"),
        F.count("prediction").alias("n_scored"),
        root_mean_squared_error().alias("rmse"),
        F.avg(F.abs(prediction_error())).alias("mae"),
    )
    return metrics.filter(F.col("n_events") > 0).fillna(
        "all", ["user_band", "movie_band"]
    )


def build_cold_start_report(split_ratings: DataFrame) -> DataFrame:
    """Count the held-out ratings per ``split_name`` by whether their user and movie appear in the training set."""
    coverage = coverage_status(
        F.col("user_count").isNotNull(), F.col("movie_count").isNotNull()
    ).alias("coverage")
    coverage_stats = (
        _get_holdout_with_train_stats(split_ratings)
        .groupBy("split_name", coverage)
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.avg("rating").alias("avg_rating"),
        )
    )
    grid = create_literal_df(
        split_ratings.sparkSession,
        product(HELD_OUT_SPLITS, COVERAGE_STATUSES),
        "split_name string, coverage string",
    )
    return grid.join(coverage_stats, grid.columns, "left").fillna(
        0, ["n_ratings", "n_users", "n_movies"]
    )


def compute_baseline_rmse(split_ratings: DataFrame) -> DataFrame:
    """Compute the held-out RMSE of predicting the training set's global mean, user mean or movie mean."""
    baseline_aggs = [
        F.struct(
            F.lit(predictor).alias("predictor"),
            F.count("*").alias("n_ratings"),
            F.count_if(
                F.col(predictor).isNull() & F.lit(predictor != "global_mean")
            ).alias("n_fallback"),
            root_mean_squared_error(F.coalesce(predictor, "global_mean")).alias("rmse"),
        )
        for predictor in BASELINE_PREDICTORS
    ]
    by_split = (
        _get_holdout_with_train_stats(split_ratings)
        .groupBy("split_name")
        .agg(F.array(*baseline_aggs).alias("results"))
    )
    metrics = by_split.select("split_name", F.inline("results"))
    grid = create_literal_df(
        split_ratings.sparkSession,
        product(BASELINE_PREDICTORS, HELD_OUT_SPLITS),
        "predictor string, split_name string",
    )
    return grid.join(metrics, grid.columns, "left").fillna(
        0, ["n_ratings", "n_fallback"]
    )


def get_new_liked_pairs(
    new_ratings: DataFrame,
    ratings: DataFrame,
    min_rating: float = LIKED_RATING_THRESHOLD,
) -> DataFrame:
    """Return the distinct pairs rated at least ``min_rating`` in ``new_ratings`` and absent from ``ratings``."""
    liked_pairs = materialize(
        select_rating_pairs(new_ratings.filter(F.col("rating") >= min_rating))
        .dropna()
        .distinct()
    )
    existing_pairs = join_lookup(
        select_rating_pairs(ratings), liked_pairs, RATING_KEY_COLUMNS, "left_semi"
    ).distinct()
    return liked_pairs.join(existing_pairs, RATING_KEY_COLUMNS, "left_anti")


def compute_ranking_metrics(
    recommendations: DataFrame,
    served_users: DataFrame,
    liked_pairs: DataFrame,
    ranks: Sequence[int],
    k: int = TOP_K,
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` per ``model_rank``, averaged over each model's served users.

    ``served_users`` holds ``(model_rank, user_id)``; users without a row in ``liked_pairs`` are excluded.
    """
    discounts = [1 / math.log2(position + 1) for position in range(1, k + 1)]
    ideal_dcg = F.element_at(
        F.lit([sum(discounts[:n]) for n in range(1, k + 1)]),
        F.least("n_liked", F.lit(k)).cast("int"),
    )
    hits = (
        recommendations.join(liked_pairs, RATING_KEY_COLUMNS)
        .groupBy("model_rank", "user_id")
        .agg(
            F.count("*").alias("hits"),
            F.sum(F.element_at(F.lit(discounts), F.col("list_position"))).alias("gain"),
        )
    )
    per_user = (
        served_users.join(
            liked_pairs.groupBy("user_id").agg(F.count("*").alias("n_liked")), "user_id"
        )
        .join(hits, ["model_rank", "user_id"], "left")
        .fillna(0, ["hits", "gain"])
    )
    metrics = per_user.groupBy("model_rank").agg(
        F.count("*").alias("n_users"),
        F.sum("hits").alias("n_hits"),
        F.avg(F.col("hits") / k).alias(f"precision_at_{k}"),
        F.avg(F.col("hits") / F.col("n_liked")).alias(f"recall_at_{k}"),
        F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )
    return _fill_missing_ranks(ranks, metrics, counts=["n_users", "n_hits"])


def compute_recommendation_overlap(
    recommendations: DataFrame, ranks: Sequence[int]
) -> DataFrame:
    """For each pair of models, count users by the number of movies that both models recommend to them."""

    def build_rank_aggs(rank: int) -> list[Column]:
        movie = F.when(F.col("model_rank") == rank, F.col("movie_id"))
        top_movie = F.when(F.col("list_position") == 1, movie)
        return [
            F.collect_list(movie).alias(f"list_{rank}"),
            F.max(top_movie).alias(f"first_{rank}"),
        ]

    comparisons = [
        F.struct(
            F.lit(a).alias("rank_a"),
            F.lit(b).alias("rank_b"),
            F.size(F.array_intersect(f"list_{a}", f"list_{b}")).alias("n_shared"),
            (F.col(f"first_{a}") == F.col(f"first_{b}")).alias("same_first"),
        )
        for a, b in combinations(sorted(ranks), 2)
    ]
    per_user = recommendations.groupBy("user_id").agg(
        *(column for rank in ranks for column in build_rank_aggs(rank))
    )
    served_by_both = per_user.select(F.inline(F.array(*comparisons))).filter(
        F.col("same_first").isNotNull()
    )
    return served_by_both.groupBy("rank_a", "rank_b", "n_shared").agg(
        F.count("*").alias("n_users"), F.count_if("same_first").alias("n_same_first")
    )


def _get_holdout_with_train_stats(split_ratings: DataFrame) -> DataFrame:
    """Return the held-out rows with the training set's user statistics, movie statistics and ``global_mean``."""
    # The rows are read several times, and recomputing the split hash costs more than materializing them.
    materialized = materialize(split_ratings.select(*RATING_COLUMNS, "split_name"))
    is_train = F.col("split_name") == "train"
    global_mean = materialized.filter(is_train).agg(F.avg("rating")).scalar()
    return _add_rating_stats(
        materialized.filter(~is_train), materialized.filter(is_train), materialized
    ).withColumn("global_mean", global_mean)


def _add_rating_stats(
    df: DataFrame, ratings: DataFrame, skewed_like: DataFrame
) -> DataFrame:
    """Add the rating count and mean of each row's user and movie, or nulls if absent from ``ratings``."""
    for entity in ("user", "movie"):
        stats = compute_rating_stats(ratings, f"{entity}_id").toDF(
            f"{entity}_id", f"{entity}_count", f"{entity}_mean"
        )
        df = join_lookup(df, materialize(stats), f"{entity}_id", "left", skewed_like)
    return df


def _fill_missing_ranks(
    ranks: Sequence[int], results: DataFrame, counts: list[str]
) -> DataFrame:
    """Return a row for every rank, filling the ``counts`` columns with zero for ranks without a result."""
    all_ranks = create_literal_df(
        results.sparkSession, [(rank,) for rank in ranks], "model_rank int"
    )
    return all_ranks.join(results, "model_rank", "left").fillna(0, counts)
