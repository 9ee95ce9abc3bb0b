"""Operators on a table small enough to work out by hand."""

import math

import numpy as np
import pytest

from reelrank import operators as ops
from reelrank.kernels.matching import ExactSearch
from reelrank.plans import predicting, recommending
from reelrank.sources.literals import create_literal_df, create_profile_ratings
from tests import brute_force
from tests.datasets import add_row_keys
from tests.helpers import (
    assert_same_rows,
    collect_ranked_lists,
    read_input,
    collect_sorted_rows,
)


@pytest.fixture
def ratings(spark):
    """The pair (3, 20) is repeated, and movie 99 is not in the catalogue."""
    rows = [
        (1, 10, 4),
        (1, 20, 2),
        (2, 10, 5),
        (2, 30, 3.5),
        (3, 20, 1),
        (3, 20, 3),
        (3, 99, 4.5),
        (4, 10, 3),
    ]
    return create_profile_ratings(spark, rows)


@pytest.fixture
def movies(spark):
    rows = [
        (10, "Draft"),
        (20, "Long Road"),
        (30, "Big Day"),
        (40, "Café Nord"),
        (50, "Harbor"),
        (10, "Harbor"),
    ]
    return create_literal_df(
        spark, add_row_keys(rows), "row_key bigint, movie_id bigint, title string"
    )


@pytest.fixture
def model(spark):
    """User 4 and movies 50 and 99 have no vector."""
    users = [(1, [1, 2]), (2, [2, 1]), (3, [1, 0])]
    movies = [(10, [2, 1]), (20, [1, 0.5]), (30, [1, 1]), (40, [0.5, 2])]
    return ops.FactorModel(
        create_literal_df(spark, users, "user_id bigint, features array<float>"),
        create_literal_df(spark, movies, "movie_id bigint, features array<float>"),
        rank=2,
    )


def test_any_table_can_be_projected_to_ratings(spark):
    orders = create_literal_df(
        spark, [("7", 1, 4), ("8", None, 2)], "customer string, item int, stars tinyint"
    )
    assert collect_sorted_rows(ops.as_ratings(orders, "customer", "item", "stars")) == [
        (7, 1, 4.0)
    ]


def test_support_counts_rows_and_is_strict(ratings):
    stats = ops.compute_movie_rating_stats(ratings)
    assert collect_sorted_rows(stats) == [
        (10, 3, 4.0),
        (20, 3, 2.0),
        (30, 1, 3.5),
        (99, 1, 4.5),
    ]
    assert [
        ops.filter_min_support(stats, more_than).count() for more_than in (2, 3)
    ] == [2, 0]


def test_histories_keep_repeats(ratings):
    assert collect_sorted_rows(ops.get_rated_movies_per_user(ratings)) == [
        (1, [10, 20]),
        (2, [10, 30]),
        (3, [20, 20, 99]),
        (4, [10]),
    ]
    assert ops.build_rating_histories(
        ops.filter_users(ratings, [3])
    ).first().history == [(20, 2), (99, 1)]


def test_with_too_many_huge_users_everyone_counts_as_hot(ratings, monkeypatch):
    for name, value in {"joins.SAMPLE_FRACTION": 1.0, "joins.SLICE_ROWS": 2}.items():
        monkeypatch.setattr(f"reelrank.operators.{name}", value)
    assert [part.count() for part in ops.split_hot_users(ratings)] == [5, 3]
    for name, value in {
        "ratings.MAX_HOT_KEYS": 1,
        "ratings.MAX_GATHERED_ROWS": 2,
    }.items():
        monkeypatch.setattr(f"reelrank.operators.{name}", value)
    assert [part.count() for part in ops.split_hot_users(ratings)] == [0, 8]


@pytest.mark.parametrize("distinct, expected", [(False, [4, 3, 3]), (True, [4, 3, 2])])
def test_the_largest_user_ids(ratings, distinct, expected):
    assert collect_sorted_rows(
        ops.get_top_user_ids(ratings, distinct=distinct)
    ) == list(enumerate(expected, start=1))


def test_unrated_movies(ratings, movies):
    unrated = {
        1: [30, 40, 50],
        2: [20, 40, 50],
        3: [10, 30, 40, 50],
        4: [20, 30, 40, 50],
    }
    pairs = ops.unrated_for_profile(ops.distinct_movie_ids(movies), ratings)
    assert collect_sorted_rows(pairs) == [
        (user, movie) for user, left in unrated.items() for movie in left
    ]


@pytest.mark.parametrize(
    "duplicates, n_rows, squared_error", [("once", 6, 4.25), ("join", 8, 8.25)]
)
def test_a_join_counts_a_repeated_pair_its_square(
    ratings, model, duplicates, n_rows, squared_error
):
    result = ops.rmse(
        ops.join_ratings_with_predictions(ratings, model, duplicates)
    ).first()
    assert tuple(result) == (pytest.approx(math.sqrt(squared_error / n_rows)), n_rows)


def test_unrated_movies_are_scored_where_both_vectors_exist(ratings, movies, model):
    expected = [
        (1, 30, 3.0),
        (1, 40, 4.5),
        (2, 20, 2.5),
        (2, 40, 3.0),
        (3, 10, 2.0),
        (3, 30, 1.0),
        (3, 40, 0.5),
    ]
    scored = ops.score_unrated(model, ops.get_distinct_users(ratings), movies, ratings)
    assert collect_sorted_rows(scored) == expected
    assert collect_sorted_rows(ops.get_top_predictions(scored, 3)) == [
        (1, 1, 40, 4.5),
        (2, 1, 30, 3.0),
        (3, 2, 40, 3.0),
    ]
    assert collect_sorted_rows(ops.preview_predictions(scored, 3)) == expected[:3]
    assert collect_sorted_rows(ops.preview_predictions(scored, 1, per_user=True)) == [
        expected[0],
        expected[2],
        expected[4],
    ]


@pytest.mark.parametrize("method", ["hash", "random"])
def test_splits_are_disjoint_exhaustive_and_independent_of_partitioning(spark, method):
    ratings = spark.range(3000).selectExpr(
        "id AS row_key", "id % 50 AS user_id", "id % 31 AS movie_id", "1D AS rating"
    )
    parts = [
        collect_sorted_rows(part)
        for part in ops.split_ratings(ratings, (5, 3, 2), 9, method)
    ]
    again = ops.split_ratings(ratings.repartition(3), (5, 3, 2), 9, method, stored=True)
    assert parts == [collect_sorted_rows(part) for part in again]
    assert sorted(row for part in parts for row in part) == collect_sorted_rows(ratings)
    assert [len(part) / 3000 for part in parts] == pytest.approx(
        [0.5, 0.3, 0.2], abs=0.05
    )
    train_pairs, test_pairs = ({row[1:3] for row in part} for part in parts[::2])
    assert train_pairs.isdisjoint(test_pairs) == (method == "hash")


@pytest.mark.parametrize(
    "options",
    [{"weights": (1, 1)}, {"weights": (0.6, 0.2, 0.2)}, {"method": "alphabetical"}],
)
def test_a_split_refuses_unusable_settings(ratings, options):
    with pytest.raises(ValueError):
        ops.split_ratings(ratings, **options)


def test_equal_vectors_tie_wherever_they_lie_in_the_matrix():
    random = np.random.default_rng(1)
    targets = np.tile(random.normal(size=12), (1003, 1))
    found = ExactSearch(targets).best(
        random.normal(size=(257, 12)), (np.array([0]), np.array([1])), 3
    )
    assert found.target.tolist() == [0, 2, 3] + [0, 1, 2] * 256


@pytest.mark.parametrize(
    "tables, limits",
    [("sample_dir", "spark"), ("awkward_dir", "spark"), ("awkward_dir", "outgrown")],
)
def test_fold_in_equals_a_plain_ridge_regression(spark, request, tables, limits):
    data_dir = request.getfixturevalue(tables)
    _ = request.getfixturevalue(limits)
    ratings, profiles = read_input(data_dir, "ratings"), read_input(
        data_dir, "new_user_ratings"
    )
    profiles = profiles[~profiles.user_id.isin(ratings.user_id)]
    vectors = brute_force.load_stored_vectors(data_dir, "movie", 4)
    rated = brute_force.rated(profiles)
    offered = brute_force.get_eligible_movies(ratings, read_input(data_dir, "movies"))
    expected = {
        user: [
            (movie, pytest.approx(score))
            for movie, score in brute_force.best(x, vectors, offered - rated[user])
        ]
        for user, x in brute_force.refit_factors(profiles, "user_id", vectors).items()
    }
    assert (
        collect_ranked_lists(recommending.recommend_new_users_fold_in(spark, data_dir))
        == expected
    )


def test_users_can_be_named_instead_of_requested(spark, sample_dir):
    everyone = predicting.score_existing_users(spark, sample_dir)
    named = predicting.score_existing_users(
        spark, sample_dir, users=[536, 356, 356, -1]
    )
    assert not named.isEmpty()
    assert_same_rows(named, ops.filter_users(everyone, [536, 356]))
