"""Tests that run jobs on small tables and compare the results with hand-computed values."""

from math import log2, sqrt

import pytest
from pytest import approx

from reelrank.plans import discovering, evaluating, recommending, summaries
from tests.datasets import timestamp_at_day, add_row_keys, write_tables
from tests.helpers import collect_sorted_rows

# The prediction is the movie's first factor for user 1 and its second for user 2. User 3 has no vector.
USER_VECTORS = {1: (1, 0), 2: (0, 1)}
MOVIE_VECTORS = {10: (4, 3), 20: (3, 4), 30: (5, 0), 40: (0, 2)}
RATINGS = [
    (1, 10, 5),
    (1, 10, 2),
    (2, 20, 4),
    (2, 40, 5),
    (3, 10, 2),
    (3, 20, 1),
    (3, 30, 3.5),
    (3, 99, 7),
]
MOVIES = [(10, "Old"), (10, "Ten"), (20, "Twin"), (30, "Twin"), (40, "Forty"), (50, "")]
EVENTS = [
    (1, 1, 20, 5.0),
    (1, 1, 20, 5.0),
    (2, 1, 50, 4.0),
    (3, 2, 10, 4.0),
    (4, 2, 30, 1.0),
    (5, 4, 10, 3.0),
]

# (user, movie, rating) rows that the hash split assigns to train, validation and test.
TRAIN = [(1, 9, 1.0), (1, 2, 3.0), (2, 2, 5.0)]
VALIDATION = [(2, 9, 4.0), (1, 3, 1.0)]
TEST = [(5, 2, 5.0), (6, 4, 3.0)]


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    def to_factor_rows(vectors: dict) -> list[tuple]:
        return [
            (entity_id, 12, [*vector, *[0] * 10])
            for entity_id, vector in vectors.items()
        ]

    return write_tables(
        tmp_path_factory.mktemp("small"),
        ratings=add_row_keys(RATINGS),
        movies=add_row_keys(MOVIES),
        user_factors=to_factor_rows(USER_VECTORS),
        movie_factors=to_factor_rows(MOVIE_VECTORS),
        rating_feed=[(*event, None, timestamp_at_day(1)) for event in EVENTS],
        score_requests=[
            (request_id, user, timestamp_at_day(1))
            for request_id, user in enumerate([2, 3, 4, None])
        ],
    )


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("split"),
        ratings=add_row_keys(TRAIN + VALIDATION + TEST),
    )


def test_model_rmse(spark, small_dir):
    # The errors are 1 and -2 for the duplicate pair (doubled by join fan-out), and 0 and 3 for the other pairs.
    assert collect_sorted_rows(evaluating.model_rmse(spark, small_dir)) == [
        (4, 0, 8, None, 0, None),
        (8, 0, 8, None, 0, None),
        (12, 4, 4, approx(sqrt(14 / 4)), 6, approx(sqrt(19 / 6))),
    ]


def test_ranking_quality(spark, small_dir):
    # User 1 is recommended 30, 20, 40 (relevant: 20 and 50). User 2 is recommended 10, 30 (relevant: 10).
    user_1_ndcg = (1 / log2(3)) / (1 + 1 / log2(3))
    *unscored, scored = collect_sorted_rows(
        evaluating.ranking_quality(spark, small_dir, more_than=0)
    )
    assert unscored == [(rank, 0, 0, None, None, None) for rank in (4, 8)]
    assert scored == approx((12, 2, 2, 0.2, 0.75, (user_1_ndcg + 1) / 2))


def test_rmse_by_support(spark, small_dir):
    # The errors are 2 and 1 for movies with multiple ratings, and 1 for a movie with a single rating.
    metrics_by_support = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            evaluating.rmse_by_support(spark, small_dir, more_than=1)
        )
    }
    assert metrics_by_support == {
        ("high", "high"): (2, 2, approx(sqrt(2.5)), 1.5),
        ("high", "low"): (1, 1, 1, 1),
        ("high", "none"): (1, 0, None, None),
        ("none", "high"): (1, 0, None, None),
        ("high", "all"): (4, 3, approx(sqrt(2)), approx(4 / 3)),
        ("none", "all"): (1, 0, None, None),
        ("all", "high"): (3, 2, approx(sqrt(2.5)), 1.5),
        ("all", "low"): (1, 1, 1, 1),
        ("all", "none"): (1, 0, None, None),
        ("all", "all"): (5, 3, approx(sqrt(2)), approx(4 / 3)),
    }


def test_audit_ratings(spark, small_dir):
    assert collect_sorted_rows(summaries.audit_ratings(spark, small_dir)) == [
        ("conflicting_pair", 1, 7),
        ("empty_title", 1, 5),
        ("off_scale", 1, 8),
        ("repeated_movie", 1, 5),
        ("repeated_pair", 1, 7),
        ("shared_title", 2, 5),
        ("unknown_movie", 1, 8),
        ("unrated_movie", 1, 5),
    ]


def test_explain_recommendations(spark, small_dir):
    assert collect_sorted_rows(
        recommending.explain_recommendations(spark, small_dir, more_than=0)
    ) == [
        (1, 1, 30, 10, approx(0.8)),
        (1, 2, 20, 10, approx(0.96)),
        (1, 3, 40, 10, approx(0.6)),
        (2, 1, 10, 20, approx(0.96)),
        (2, 2, 30, 20, approx(0.6)),
    ]


def test_recommend_with_fallback(spark, small_dir):
    assert collect_sorted_rows(
        recommending.recommend_with_fallback(spark, small_dir, more_than=0)
    ) == [
        (2, 1, 10, "Ten", "model", 3),
        (2, 2, 30, "Twin", "model", 0),
        (3, 1, 40, "Forty", "average", 5),
        (4, 1, 40, "Forty", "average", 5),
        (4, 2, 30, "Twin", "average", 3.5),
        (4, 3, 10, "Ten", "average", 3),
        (4, 4, 20, "Twin", "average", 2.5),
    ]


def test_similar_movies(spark, small_dir):
    assert collect_sorted_rows(
        discovering.similar_movies(spark, small_dir, more_than=1)
    ) == [
        (10, 1, 20, approx(0.96)),
        (20, 1, 10, approx(0.96)),
        (30, 1, 10, approx(0.8)),
        (30, 2, 20, approx(0.6)),
        (40, 1, 20, approx(0.8)),
        (40, 2, 10, approx(0.6)),
    ]


def test_movies_rated_together(spark, small_dir):
    # The raters are {1, 3} for movie 10, {2, 3} for 20, {2} for 40, and {3} for both 30 and 99.
    assert collect_sorted_rows(
        discovering.movies_rated_together(spark, small_dir, k=2, more_than=0)
    ) == [
        (10, 1, 30, 1, 0.5),
        (10, 2, 99, 1, 0.5),
        (20, 1, 30, 1, 0.5),
        (20, 2, 40, 1, 0.5),
        (30, 1, 99, 1, 1),
        (30, 2, 10, 1, 0.5),
        (40, 1, 20, 1, 0.5),
        (99, 1, 30, 1, 1),
        (99, 2, 10, 1, 0.5),
    ]


def test_baseline_rmse(spark, split_dir):
    # The training set means are 3 overall, 2 and 5 for its two users, and 1 and 4 for its two movies.
    assert collect_sorted_rows(evaluating.baseline_rmse(spark, split_dir)) == [
        ("global_mean", "test", 2, 0, approx(sqrt(4 / 2))),
        ("global_mean", "validation", 2, 0, approx(sqrt(5 / 2))),
        ("movie_mean", "test", 2, 1, approx(sqrt(1 / 2))),
        ("movie_mean", "validation", 2, 1, approx(sqrt(13 / 2))),
        ("user_mean", "test", 2, 2, approx(sqrt(4 / 2))),
        ("user_mean", "validation", 2, 0, approx(sqrt(2 / 2))),
    ]


def test_cold_start_report(spark, split_dir):
    assert collect_sorted_rows(evaluating.cold_start_report(spark, split_dir)) == [
        ("test", "cold_both", 1, 1, 1, 3),
        ("test", "cold_movie", 0, 0, 0, None),
        ("test", "cold_user", 1, 1, 1, 5),
        ("test", "scored", 0, 0, 0, None),
        ("validation", "cold_both", 0, 0, 0, None),
        ("validation", "cold_movie", 1, 1, 1, 1),
        ("validation", "cold_user", 0, 0, 0, None),
        ("validation", "scored", 1, 1, 1, 4),
    ]


@pytest.mark.parametrize("by_joins", [False, True])
def test_rare_movies_are_scored_by_tag_similarity_to_liked_movies(
    spark, tmp_path, monkeypatch, by_joins
):
    if by_joins:
        monkeypatch.setattr("reelrank.operators.tag_matching.TASK_COSINES", 0)
    # Unit-length tag vectors over (dark, so funny): movie 10 is (0.6, 0.8), 20 and 50 are (1, 0), and 30 is (0, 1).
    tags = [(user, 10, "Dark") for user in (1, 2, 3, 3)] + [
        (user, 10, " so  funny") for user in (1, 2, 3, 4)
    ]
    tags += [
        (1, 20, "dark"),
        (None, 20, "odd"),
        (1, 20, " "),
        (1, 30, "SO FUNNY"),
        (1, 40, "odd"),
    ]
    tags += [(2, 50, "dark"), (1, 99, "dark")]
    ratings = [
        (1, 10, 4),
        (1, 10, 5),
        (2, 10, 5),
        (2, 20, 1),
        (2, 20, 4),
        (3, 10, 3.5),
        (3, 99, 5),
        (4, 10, 4),
    ]
    input_dir = write_tables(
        tmp_path,
        ratings=add_row_keys([*ratings, (4, 30, 1)]),
        movies=add_row_keys(MOVIES),
        movie_tags=[(*record, None) for record in tags],
    )
    result = sorted(
        recommending.recommend_rare_movies_by_tags(
            spark, input_dir, k=2, at_most=2
        ).collect()
    )
    assert [row[:3] for row in result] == [
        (1, 1, 30),
        (1, 2, 20),
        (2, 1, 50),
        (2, 2, 30),
        (4, 1, 20),
        (4, 2, 50),
    ]
    assert [row.score for row in result] == approx([0.8, 0.6, 1.6, 0.8, 0.6, 0.6])
