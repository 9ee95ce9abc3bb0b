"""Accuracy tests on a million ratings, with ``pyspark.ml`` as the reference. Jobs run concurrently, once each."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from reelrank import operators as ops
from reelrank.defaults import SAMPLE_PROFILE
from reelrank.plans import training
from reelrank.sources.dataset import Dataset
from reelrank.sources.literals import create_profile_ratings
from reelrank.sources.scratch import scratch_scope
from reelrank.streaming import retraining
from tests import brute_force
from tests.helpers import to_pandas, read_events, read_input

JOBS = (
    retraining.stream_model_log,
    training.cross_validate_ranks,
    training.backtest_monthly_retraining,
    training.train_and_score_users,
    training.train_and_select,
    training.holdout_rmse,
    training.recommend_for_new_user,
    training.recommend_new_users_retrained,
    training.train_and_recommend_all_users,
)


@pytest.fixture(scope="module")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def ratings(large_dir):
    return read_input(large_dir, "ratings")


@pytest.fixture(scope="module")
def result_of(session, large_dir):
    def run_job(job):
        with scratch_scope(session):
            return to_pandas(job(session, large_dir))

    with ThreadPoolExecutor(3) as pool:
        futures = {job: pool.submit(run_job, job) for job in JOBS}
        yield lambda job: futures[job].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def independent_vectors(session, large_dir):
    dataset = Dataset(session, large_dir)
    profiles = ops.append_ratings(
        create_profile_ratings(session, SAMPLE_PROFILE), dataset.profiles
    )
    model = ops.train_with_mllib(
        ops.append_ratings(
            dataset.ratings, profiles.join(dataset.ratings, "user_id", "left_anti")
        )
    )
    return [
        brute_force.as_vectors(to_pandas(factors), factors.columns[0])
        for factors in (model.users, model.movies)
    ]


def compute_rmse(predictions) -> float:
    return np.sqrt(((predictions.rating - predictions.prediction) ** 2).mean())


@pytest.mark.parametrize(
    ("job", "column", "deviations"),
    [
        (training.train_and_select, "train_rmse", 0.7),
        (training.train_and_select, "validation_rmse", 0.8),
        (training.holdout_rmse, "test_rmse", 0.8),
        (training.cross_validate_ranks, "rmse", 0.8),
        (training.recommend_for_new_user, "train_rmse", 0.7),
        (retraining.stream_model_log, "new_rmse", 0.8),
        (retraining.stream_model_log, "old_rmse", 0.8),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_rmse_is_well_below_rating_stddev(result_of, ratings, job, column, deviations):
    assert len(ratings) >= 1_000_000
    assert result_of(job)[column].max() < deviations * ratings.rating.std()


def test_holdout_rmse_is_close_to_validation_rmse(result_of):
    row = result_of(training.holdout_rmse).iloc[0]
    assert row.test_rmse == pytest.approx(row.validation_rmse, rel=0.05)


def test_rmse_on_future_ratings_is_below_threshold(result_of, ratings, large_dir):
    event_predictions = result_of(training.train_and_score_users).merge(
        read_events(large_dir), on=ops.RATING_KEY_COLUMNS
    )
    backtest_predictions = result_of(training.backtest_monthly_retraining).query(
        "well_supported"
    )
    assert compute_rmse(event_predictions) < 0.9 * ratings.rating.std()
    assert compute_rmse(backtest_predictions) < 0.8 * ratings.rating.std()


@pytest.mark.parametrize(
    ("job", "share"),
    [
        (training.recommend_for_new_user, 0.6),
        (training.recommend_new_users_retrained, 0.5),
        (training.train_and_recommend_all_users, 0.5),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_mllib_ranks_recommended_movies_highly(
    result_of, independent_vectors, ratings, large_dir, job, share
):
    user_factors, movie_factors = independent_vectors
    eligible_ids = np.array(
        sorted(
            brute_force.get_eligible_movies(ratings, read_input(large_dir, "movies"))
        )
    )
    movie_matrix = np.array([movie_factors[movie] for movie in eligible_ids])
    rated_by_user = brute_force.rated(read_input(large_dir, "new_user_ratings")) | {
        0: {row[1] for row in SAMPLE_PROFILE}
    }
    recommendations = (
        result_of(job)
        if "user_id" in result_of(job)
        else result_of(job).assign(user_id=0)
    )
    sampled = recommendations[
        recommendations.user_id.isin(
            recommendations.user_id.sample(2000, replace=True, random_state=0)
        )
    ]
    rated_by_user |= brute_force.rated(ratings[ratings.user_id.isin(sampled.user_id)])
    in_top_decile = []
    for user, recommended_ids in sampled.groupby("user_id").movie_id:
        threshold = np.quantile(
            (movie_matrix @ user_factors[user])[
                ~np.isin(eligible_ids, list(rated_by_user[user]))
            ],
            0.9,
        )
        in_top_decile += [
            user_factors[user] @ movie_factors[movie] >= threshold
            for movie in recommended_ids
        ]
    assert np.mean(in_top_decile) >= share
