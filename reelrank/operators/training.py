"""Training, evaluation and selection of factor models. Candidates that use the same ratings are trained together."""

import logging
import math
from collections.abc import Collection, Sequence
from datetime import date
from itertools import islice, product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.defaults import (
    ITERATIONS,
    RANKS,
    REGULARISATION,
    RETRAIN_RANK,
    SEED,
    SPLIT_WEIGHTS,
    MIN_SUPPORT_THRESHOLD,
)
from reelrank.errors import ExistingUserError, NoUsableModelError
from reelrank.functions.hashing import pair_bucket
from reelrank.functions.times import period_start, utc_date
from reelrank.operators.als import Score, Setup, open_trainer
from reelrank.operators.joins import join_lookup
from reelrank.operators.model import FactorModel
from reelrank.operators.ratings import (
    RATING_KEY_COLUMNS,
    RATING_COLUMNS,
    append_ratings,
    get_existing_users,
)
from reelrank.operators.splits import TEST, TRAIN, VALIDATION, assign_split_index
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import materialize, get_shared_folder

log = logging.getLogger(__name__)

FOLD_SCHEMA = "model_rank int, fold int, n_heldout bigint, n_scored bigint, rmse double, mean_rmse double, is_best boolean"
ITERATION_SCHEMA = (
    "iteration int, train_rmse double, n_scored bigint, validation_rmse double"
)


class SweepCandidate(NamedTuple):
    """Hyperparameters and per-split scores of a model fitted on the train split."""

    rank: int
    reg: float
    train: Score
    validation: Score
    test: Score


class SweepResult(NamedTuple):
    """All candidates in evaluation order, the best candidate, and its model if requested."""

    candidates: list[SweepCandidate]
    best: SweepCandidate
    model: FactorModel | None


def train_als(
    ratings: DataFrame,
    rank: int = RETRAIN_RANK,
    iterations: int = ITERATIONS,
    reg: float = REGULARISATION,
    seed: int = SEED,
    movie_counts: DataFrame | None = None,
    users: Collection[int] | None = None,
) -> tuple[FactorModel, Score]:
    """Fit an ALS model on all ratings and return it with its training error.

    ``movie_counts`` is passed to :func:`open_trainer`. If ``users`` is given, only those users' factors are kept.
    """
    with open_trainer(
        ratings.select(*RATING_COLUMNS),
        [Setup(rank, reg)],
        seed,
        movie_counts=movie_counts,
    ) as trainer:
        fits = trainer.fit(iterations)
        score = Score.total(trainer.scores(fits)[0].values())
        log.info(
            "Fitted rank %d to %d ratings with RMSE %s",
            rank,
            score.n_ratings,
            score.rmse,
        )
        return trainer.model(fits[0], users), score


def train_with_mllib(
    ratings: DataFrame,
    rank: int = RETRAIN_RANK,
    iterations: int = ITERATIONS,
    reg: float = REGULARISATION,
    seed: int = SEED,
) -> FactorModel:
    """Fit an ALS model with ``pyspark.ml``, using the same objective as :func:`train_als`.

    Ids must be 32-bit, and each movie's ratings must fit in a single task.
    """
    spark = ratings.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        seed=seed,
        userCol="user_id",
        itemCol="movie_id",
    )
    return FactorModel.from_mllib(
        als.setNumBlocks(spark.sparkContext.defaultParallelism).fit(ratings)
    )


def retrain_with_profile(
    ratings: DataFrame,
    profile: DataFrame,
    rank: int = RETRAIN_RANK,
    require_new: bool = True,
    **train_kwargs,
) -> tuple[FactorModel, Score]:
    """Fit a model on all ratings plus a user profile, passing ``train_kwargs`` to :func:`train_als`.

    With ``require_new``, raises :class:`ExistingUserError` if the profile's user id already has ratings,
    because the profile would otherwise be merged with that user.
    """
    existing_user = (
        get_existing_users(profile, ratings).first() if require_new else None
    )
    if existing_user is not None:
        raise ExistingUserError(f"User {existing_user.user_id} already has ratings.")
    return train_als(append_ratings(ratings, profile), rank, **train_kwargs)


def sweep_ranks(
    ratings: DataFrame,
    ranks: Sequence[int] = RANKS,
    regs: Sequence[float] = (REGULARISATION,),
    *,
    iterations: int = ITERATIONS,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    method: str = "hash",
    keep_model: bool = True,
) -> SweepResult:
    """Grid search rank and regularisation on a single train split, selecting the lowest validation RMSE.

    The test split is used only for reporting. Raises :class:`NoUsableModelError` if no validation RMSE is finite.
    """
    configs = [Setup(rank, reg, (TRAIN,)) for rank, reg in product(ranks, regs)]
    ratings_with_split = ratings.withColumn(
        "part", assign_split_index(ratings, weights, seed, method)
    )
    with open_trainer(ratings_with_split, configs, seed) as trainer:
        fits = trainer.fit(iterations)
        candidates = [
            SweepCandidate(
                config.rank,
                config.reg,
                *(scores.get(split, Score()) for split in (TRAIN, VALIDATION, TEST)),
            )
            for config, scores in zip(configs, trainer.scores(fits), strict=True)
        ]
        for candidate in candidates:
            log.info(
                "Rank %d, regularisation %g: validation RMSE %s",
                *candidate[:2],
                candidate.validation.rmse,
            )
        best_index = argmin_finite(
            [candidate.validation.rmse for candidate in candidates]
        )
        if best_index is None:
            raise NoUsableModelError("No candidate has a finite validation error.")
        best = candidates[best_index]
        log.info(
            "Chose rank %d, regularisation %g: test RMSE %s",
            best.rank,
            best.reg,
            best.test.rmse,
        )
        return SweepResult(
            candidates, best, trainer.model(fits[best_index]) if keep_model else None
        )


def cross_validate(
    ratings: DataFrame,
    ranks: Sequence[int] = RANKS,
    n_folds: int = 5,
    iterations: int = ITERATIONS,
    reg: float = REGULARISATION,
    seed: int = SEED,
) -> DataFrame:
    """Run k-fold cross-validation for each rank and flag the rank with the lowest mean RMSE."""
    rank_fold_pairs = list(product(ranks, range(n_folds)))
    configs = [
        Setup(rank, reg, tuple(other for other in range(n_folds) if other != fold))
        for rank, fold in rank_fold_pairs
    ]
    with open_trainer(
        ratings.withColumn("part", pair_bucket(n_folds, seed)), configs, seed
    ) as trainer:
        scores = trainer.scores(trainer.fit(iterations))
    holdout_scores = {
        (rank, fold): fold_scores.get(fold, Score())
        for (rank, fold), fold_scores in zip(rank_fold_pairs, scores, strict=True)
    }
    mean_rmses = [
        _mean([holdout_scores[rank, fold].rmse for fold in range(n_folds)])
        for rank in ranks
    ]
    best_index = argmin_finite(mean_rmses)
    rows = [
        (
            rank,
            fold,
            score.n_ratings,
            score.n_scored,
            score.rmse,
            mean_rmses[ranks.index(rank)],
            ranks.index(rank) == best_index,
        )
        for (rank, fold), score in holdout_scores.items()
    ]
    return create_literal_df(ratings.sparkSession, rows, FOLD_SCHEMA)


def warm_start(
    ratings: DataFrame,
    initial_model: FactorModel,
    iterations: int = ITERATIONS,
    reg: float = REGULARISATION,
) -> tuple[FactorModel, DataFrame]:
    """Fit on the train split from ``initial_model``'s movie factors; return the new model and per-iteration RMSE."""
    ratings_with_split = ratings.withColumn("part", assign_split_index(ratings))
    with open_trainer(
        ratings_with_split,
        [Setup(initial_model.rank, reg, (TRAIN,))],
        start=initial_model.movies,
    ) as trainer:
        history = [fit for (fit,) in islice(trainer.iterate(), iterations)]
        scores = trainer.scores(history)
        model = trainer.model(history[-1])
    rows = []
    for iteration, split_scores in enumerate(scores, start=1):
        train_score = split_scores.get(TRAIN, Score())
        validation_score = split_scores.get(VALIDATION, Score())
        rows.append(
            (
                iteration,
                train_score.rmse,
                validation_score.n_scored,
                validation_score.rmse,
            )
        )
    return model, create_literal_df(ratings.sparkSession, rows, ITERATION_SCHEMA)


def train_as_of(
    ratings: DataFrame,
    events: DataFrame,
    cutoffs: Sequence[date],
    rank: int = RETRAIN_RANK,
    iterations: int = ITERATIONS,
    reg: float = REGULARISATION,
) -> list[FactorModel]:
    """Fit one model per cutoff on the ratings plus the events received before that cutoff.

    ``cutoffs`` must be UTC dates in ascending order.
    """
    configs = [
        Setup(rank, reg, tuple(range(period + 1))) for period in range(len(cutoffs))
    ]
    with open_trainer(
        _union_with_arrival_period(ratings, events, cutoffs), configs
    ) as trainer:
        return [trainer.model(fit) for fit in trainer.fit(iterations)]


def backtest(
    ratings: DataFrame,
    events: DataFrame,
    interval: str = "month",
    more_than: int = MIN_SUPPORT_THRESHOLD,
    **train_kwargs,
) -> DataFrame:
    """Score each period's events with a model trained only on data received before that period.

    Adds ``period_start``, ``prediction`` and ``well_supported``, which is true when both the user and the
    movie had more than ``more_than`` training rows. Events that their period's model cannot score are
    dropped. ``train_kwargs`` is passed to :func:`train_as_of`.
    """
    events_with_period = materialize(
        events.withColumn("period_start", period_start("received_at", interval))
    )
    cutoffs = sorted(
        row.period_start
        for row in events_with_period.select("period_start").distinct().collect()
    )
    predictions = events_with_period.filter(F.lit(False)).withColumn(
        "prediction", F.lit(0.0)
    )
    if not cutoffs:
        return predictions.withColumn("well_supported", F.lit(False))
    for cutoff, model in zip(
        cutoffs,
        train_as_of(ratings, events_with_period, cutoffs, **train_kwargs),
        strict=True,
    ):
        predictions = predictions.unionByName(
            model.predict(events_with_period.filter(F.col("period_start") == cutoff))
        )
    for key in RATING_KEY_COLUMNS:
        first_supported_periods = _find_first_supported_period(
            _union_with_arrival_period(ratings, events_with_period, cutoffs),
            key,
            more_than,
        ).toDF(key, f"_{key}_since")
        predictions = join_lookup(
            predictions,
            first_supported_periods,
            key,
            "left",
            skewed_like=events_with_period,
        )
    is_supported = (F.col("_user_id_since") < _assign_arrival_period(cutoffs)) & (
        F.col("_movie_id_since") < _assign_arrival_period(cutoffs)
    )
    return predictions.select(
        *events_with_period.columns,
        "prediction",
        is_supported.eqNullSafe(True).alias("well_supported"),
    )


def argmin_finite(errors: Sequence[float | None]) -> int | None:
    """Return the index of the lowest finite error (the first on ties), or ``None`` if no error is finite."""
    finite_errors = [
        (error, index)
        for index, error in enumerate(errors)
        if error is not None and math.isfinite(error)
    ]
    return min(finite_errors)[1] if finite_errors else None


def _mean(errors: list[float | None]) -> float | None:
    non_null_errors = [error for error in errors if error is not None]
    return fmean(non_null_errors) if non_null_errors else None


def _assign_arrival_period(cutoffs: Sequence[date]) -> Column:
    """Return an event's period index: the number of cutoffs on or before the UTC date it was received."""
    return sum((utc_date("received_at") >= cutoff).cast("int") for cutoff in cutoffs)


def _union_with_arrival_period(
    ratings: DataFrame, events: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    training_events = events.select(
        *RATING_COLUMNS, _assign_arrival_period(cutoffs).alias("part")
    ).filter(F.col("part") < len(cutoffs))
    return ratings.select(*RATING_COLUMNS, F.lit(0).alias("part")).unionByName(
        training_events
    )


def _find_first_supported_period(
    ratings_with_period: DataFrame, key: str, more_than: int
) -> DataFrame:
    """Return the first period in which each id's cumulative row count exceeds ``more_than``.

    Ids that never exceed the threshold are omitted.
    """
    cumulative_count = F.sum("count").over(Window.partitionBy(key).orderBy("part"))
    period_counts = (
        ratings_with_period.groupBy(key, "part")
        .count()
        .withColumn("so_far", cumulative_count)
    )
    return materialize(
        period_counts.filter(F.col("so_far") > more_than)
        .groupBy(key)
        .agg(F.min("part").alias("part"))
    )
