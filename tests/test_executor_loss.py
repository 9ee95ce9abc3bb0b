"""Check that job results are unchanged after simulated executor loss (shuffle files and cached blocks lost mid-run)."""

import pytest

from reelrank.plans import (
    discovering,
    evaluating,
    loading,
    preparing,
    recommending,
    training,
)
from reelrank.streaming import ingestion
from tests.helpers import assert_same_rows


@pytest.mark.parametrize(
    "job, limits, options",
    [
        (loading.append_delivered_ratings, "spark", {}),
        (training.warm_start_training, "spark", {"iterations": 3}),
        (preparing.support_core, "spark", {}),
        (discovering.movies_rated_together, "spark", {}),
        (ingestion.stream_movie_rating_stats, "spark", {}),
        (evaluating.actual_vs_predicted, "outgrown", {}),
        (recommending.recommend_for_all_users, "outgrown", {}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_unchanged_after_executor_loss(
    spark, request, lose_executors, awkward_dir, job, limits, options
):
    request.getfixturevalue(limits)
    expected = job(spark, awkward_dir, **options).toArrow()
    lose_executors()
    assert_same_rows(job(spark, awkward_dir, **options), expected)
