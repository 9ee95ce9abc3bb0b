"""Check randomized and approximate results against brute-force references, within their error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from reelrank import operators as ops
from reelrank.kernels.matching import ExactSearch
from reelrank.kernels.shortlists import ShortlistSearch
from reelrank.operators import similarity
from reelrank.plans import discovering, evaluating, preparing, recommending, summaries
from reelrank.sources.dataset import Dataset
from tests import brute_force
from tests.datasets import write_tables
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    collect_ranked_lists,
    read_input,
    collect_sorted_rows,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_random_split_is_proportional_per_group_and_deterministic(spark, sample_dir):
    ratings = Dataset(spark, sample_dir).ratings
    result = preparing.split_ratings_random(spark, sample_dir)
    assert_same_rows(result.drop("split_name"), ratings)
    assert_same_rows(
        ops.add_split_name(ratings.repartition(5), method="random"), result
    )

    rows = to_pandas(result)
    for group_key in (
        rows.row_key * 0,
        rows.user_id,
        rows.movie_id,
        rows.rating,
        rows.row_key * 10 // len(rows),
    ):
        for name, fraction in {"train": 0.6, "validation": 0.2, "test": 0.2}.items():
            in_split = (rows.split_name == name).groupby(group_key)
            assert (
                (in_split.sum() - fraction * in_split.size()).abs()
                <= 3 * np.sqrt(in_split.size())
            ).all()
    reseeded = to_pandas(
        preparing.split_ratings_random(spark, sample_dir, seed=1)
    ).merge(rows, on="row_key")
    assert (reseeded.split_name_x == reseeded.split_name_y).mean() == pytest.approx(
        0.44, abs=0.01
    )


def test_approx_distinct_raters_is_within_tolerance(spark, data_dir):
    users_by_movie = read_input(data_dir, "ratings").groupby("movie_id").user_id
    expected = [
        (movie, len(users), pytest.approx(users.nunique(), rel=0.03))
        for movie, users in users_by_movie
    ]
    assert (
        collect_sorted_rows(summaries.approx_distinct_raters(spark, data_dir))
        == expected
    )


def test_approx_error_quantiles_are_within_rank_error_bound(spark, data_dir):
    ratings = read_input(data_dir, "ratings")
    rows = collect_sorted_rows(evaluating.approx_error_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (rank, pct) for rank in (4, 8, 12) for pct in (50, 90, 95, 99)
    ]
    for rank, pct, n_scored, estimate in rows:
        vectors = (
            brute_force.load_stored_vectors(data_dir, side, rank)
            for side in ("user", "movie")
        )
        errors = np.abs(brute_force.compute_residuals(ratings, *vectors))
        tolerance = n_scored / 1000 + 1
        assert n_scored == len(errors)
        assert (errors < estimate - 1e-12).sum() <= n_scored * pct / 100 + tolerance
        assert (errors <= estimate + 1e-12).sum() >= n_scored * pct / 100 - tolerance


def test_approx_recommendations_have_high_recall(spark, data_dir):
    exact = collect_ranked_lists(recommending.recommend_for_all_users(spark, data_dir))
    approx = collect_ranked_lists(
        recommending.approx_recommend_for_all_users(spark, data_dir)
    )
    ratings = read_input(data_dir, "ratings")
    rated = brute_force.rated(ratings)
    eligible = brute_force.get_eligible_movies(ratings, read_input(data_dir, "movies"))
    users, movies = (
        brute_force.load_stored_vectors(data_dir, side, 12)
        for side in ("user", "movie")
    )

    assert {user: len(dict(entries)) for user, entries in approx.items()} == {
        user: len(exact[user]) for user in exact
    }
    for user, entries in approx.items():
        assert set(dict(entries)) <= eligible - rated[user]
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))
        assert all(
            math.isclose(score, users[user] @ movies[movie], abs_tol=1e-12)
            for movie, score in entries
        )
    assert (
        np.mean(
            [
                score >= exact[user][-1][1]
                for user in approx
                for _, score in approx[user]
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize("rank, shift", [(2, 0), (4, 0), (12, 0), (12, 1), (32, 0)])
def test_shortlist_search_has_high_recall_on_random_vectors(rank, shift):
    rng = np.random.default_rng(5)
    queries = rng.normal(shift, size=(1500, rank))
    targets = rng.normal(shift, size=(4000, rank)) * rng.lognormal(
        sigma=0.3, size=(4000, 1)
    )
    excluded = rng.integers(1500, size=30_000), rng.integers(4000, size=30_000)
    pivots = queries[:64] / np.linalg.norm(queries[:64], axis=1, keepdims=True)
    exact = ExactSearch(targets).best(queries, excluded, 5)
    approx = ShortlistSearch(targets, pivots).best(queries, excluded, 5)

    assert Counter(approx.query) == Counter(exact.query)
    assert (
        np.mean(approx.score >= exact.score[exact.position == 5][approx.query]) > 0.93
    )


def test_shortlist_search_avoids_exact_search_for_most_users(sample_root, monkeypatch):
    users, movies = (
        np.array(
            list(
                brute_force.load_stored_vectors(
                    str(sample_root / "sf0.1"), side, 12
                ).values()
            )
        )
        for side in ("user", "movie")
    )
    query_counts = []
    original_best = ExactSearch.best
    pivots = users[users.any(axis=1)][:64]
    monkeypatch.setattr(
        ExactSearch,
        "best",
        lambda *args: query_counts.append(len(args[1])) or original_best(*args),
    )
    search = ShortlistSearch(
        movies, pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    )
    search.best(users, (np.empty(0, int), np.empty(0, int)), 5)
    assert sum(query_counts) < 0.2 * len(users)


def test_falls_back_to_exact_search_when_best_target_is_not_shortlisted():
    # The last target is not on the shortlist, but scores 1.8 while all others score 1.
    targets = np.array([[1.0, 0.0]] * 99 + [[0.0, 1.8]])
    search = ShortlistSearch(targets, np.array([[1.0, 0.0]]))
    assert search.best(
        np.ones((1, 2)), (np.empty(0, int), np.empty(0, int)), 1
    ).score == pytest.approx([1.8])


def neighbour_precision(result, data_dir: str) -> float:
    vectors = {
        user: x
        for user, x in brute_force.load_stored_vectors(data_dir, "user", 12).items()
        if x.any()
    }
    user_index = {user: index for index, user in enumerate(vectors)}
    unit_vectors = np.array([x / np.linalg.norm(x) for x in vectors.values()])
    neighbours_by_user = collect_ranked_lists(
        result, "user_id", "similar_user_id", "similarity"
    )
    hits = []
    assert set(neighbours_by_user) == set(vectors)
    for user, entries in neighbours_by_user.items():
        cosines = unit_vectors @ unit_vectors[user_index[user]]
        neighbours, similarities = zip(*entries, strict=True)
        assert len(set(neighbours) - {user}) == len(neighbours) == 5
        assert list(similarities) == sorted(similarities, reverse=True)
        assert np.allclose(
            similarities,
            cosines[[user_index[other] for other in neighbours]],
            rtol=0,
            atol=1e-9,
        )
        hits += [
            value >= np.partition(np.delete(cosines, user_index[user]), -5)[-5] - 1e-9
            for value in similarities
        ]
    return np.mean(hits)


def test_approx_similar_users_is_exact_for_single_window(spark, awkward_dir):
    assert (
        neighbour_precision(
            discovering.approx_similar_users(spark, awkward_dir), awkward_dir
        )
        == 1
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_similar_users_finds_most_nearest_neighbours(spark, sample_root, scale):
    data_dir = str(sample_root / scale)
    assert (
        0.88
        < neighbour_precision(
            discovering.approx_similar_users(spark, data_dir), data_dir
        )
        < 1
    )


@pytest.mark.parametrize(
    "crowd", [slice(0), slice(None, None, 3)], ids=["unstructured", "a_third_equal"]
)
def test_approx_similar_users_reaches_target_precision_with_bounded_windows(
    spark, tmp_path, monkeypatch, crowd
):
    match_window = similarity._match_window
    window_size_limit = 2 * similarity.USERS_PER_WINDOW

    def match_bounded_window(members, rank, k):
        if len(members) >= window_size_limit:
            raise MemoryError(len(members))
        return match_window(members, rank, k)

    monkeypatch.setattr(similarity, "_match_window", match_bounded_window)
    vectors = np.random.default_rng(2).normal(size=(9000, 12))
    vectors[crowd], vectors[1] = vectors[0], 0
    data_dir = write_tables(
        tmp_path,
        user_factors=[(user - 700, 12, list(x)) for user, x in enumerate(vectors)],
    )
    assert (
        0.86
        < neighbour_precision(
            discovering.approx_similar_users(spark, data_dir), data_dir
        )
        < 1
    )


def test_clusters_are_compact_and_centroid_distances_are_exact(spark, sample_dir):
    vectors = brute_force.load_stored_vectors(sample_dir, "user", 12)
    rows = to_pandas(discovering.cluster_users_by_taste(spark, sample_dir))
    assert sorted(rows.user_id) == sorted(vectors)
    assert set(rows.segment) == set(range(8))

    points = np.array([vectors[user] for user in rows.user_id])
    centroids = np.array(
        [points[rows.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        rows.distance, distances[np.arange(len(rows)), rows.segment], atol=1e-9
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() > 0.97
    assert (rows.distance**2).sum() < 0.5 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("n_distinct", [1, 3, 8, 9])
def test_cluster_count_is_min_of_k_and_distinct_vectors(spark, tmp_path, n_distinct):
    values = [0.0] * 200 + [
        10.0 ** (3 * power - 12) for power in range(1, n_distinct)
    ] * 2
    data_dir = write_tables(
        tmp_path,
        user_factors=[(user, 12, [value] * 12) for user, value in enumerate(values)],
    )
    rows = collect_sorted_rows(discovering.cluster_users_by_taste(spark, data_dir))
    assignments = {(values[user], segment) for user, segment, _ in rows}
    assert len(assignments) == n_distinct
    assert len({segment for _, segment in assignments} & set(range(8))) == min(
        8, n_distinct
    )


@pytest.mark.parametrize(
    "job",
    [
        summaries.approx_distinct_raters,
        evaluating.approx_error_quantiles,
        recommending.approx_recommend_for_all_users,
        discovering.approx_similar_users,
        discovering.cluster_users_by_taste,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
