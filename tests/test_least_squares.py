"""Tests for the accuracy, batching and memory usage of the least-squares kernels run in training tasks."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from reelrank.kernels import least_squares
from reelrank.operators import als


def random_equations(n_ids: int, rank: int) -> np.ndarray:
    """Build normal equations for `n_ids` IDs with three random ratings each."""
    entries = np.random.default_rng(0).random((3 * n_ids, rank + 2))
    entries[:, -1] = 1
    equations = np.zeros((n_ids, least_squares.equation_width(rank)))
    least_squares.accumulate_equations(equations, np.arange(3 * n_ids) % n_ids, entries)
    return equations


def make_rating_block(
    users: np.ndarray, movies: np.ndarray, ratings: np.ndarray
) -> tuple[least_squares.BlockLayout, ...]:
    zeros = np.zeros(len(users), int)
    entries = dict(
        user_id=users,
        movie_id=movies,
        mean=ratings,
        part=zeros,
        n_ratings=zeros + 1,
        scatter=zeros * 0.0,
    )
    return least_squares.build_block_layouts(entries, np.unique(movies))


@pytest.mark.parametrize("rank", [1, 4, 12])
def test_batched_solve_matches_individual_solves(monkeypatch, rank):
    equations = random_equations(200, rank)
    expected = np.concatenate(
        [least_squares.solve(row[None], rank, 0.01) for row in equations]
    )
    monkeypatch.delattr(np.linalg, "solve")
    np.testing.assert_allclose(
        least_squares.solve(equations, rank, 0.01), expected, atol=1e-12
    )


def test_singular_system_does_not_affect_other_solutions():
    equations = random_equations(200, 4)
    expected = least_squares.solve(equations, 4, 0.01)
    equations[7, :-1], expected[7] = 1e60, 0.25
    np.testing.assert_allclose(
        least_squares.solve(equations, 4, 0.01), expected, atol=1e-12
    )


def test_half_star_layout_uses_under_six_bytes_per_rating():
    rows = np.arange(100_000)
    for layout in make_rating_block(rows // 100, rows % 500, rows % 10 / 2):
        assert sum(field.nbytes for field in layout) < 6 * len(rows)


def test_layout_is_lossless_for_many_users_and_high_precision_ratings():
    users = np.arange(70_000)
    by_user, by_movie = make_rating_block(users, users % 3, users / 7)
    np.testing.assert_array_equal(by_user.ids[by_movie.other] / 7, by_movie.mean)


def measure_peak_bytes(func: Callable) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_solving_many_movies_has_low_memory_overhead():
    equations = random_equations(100_000, 4)
    assert (
        measure_peak_bytes(lambda: least_squares.solve(equations, 4, 0.01))
        < 2 * 100_000 * 4 * 8
    )


def test_fitting_many_users_has_low_memory_overhead():
    rows = np.arange(500_000)
    movie_factors = np.random.default_rng(0).random((5, 4))
    by_user, _ = make_rating_block(rows // 5, rows % 5, rows % 7 / 2)
    regression = least_squares.Regression(by_user, (0,))
    assert (
        measure_peak_bytes(lambda: regression.fit(movie_factors, 0.01))
        < 3 * 100_000 * 4 * 8
    )

    ratings = (rows % 7 / 2).reshape(-1, 5)[by_user.ids]
    expected = np.linalg.solve(
        movie_factors.T @ movie_factors + 0.05 * np.eye(4), movie_factors.T @ ratings.T
    ).T
    np.testing.assert_allclose(
        regression.fit(movie_factors, 0.01), expected, atol=1e-10
    )


def measure_refit_peak_bytes(
    n_movies: int, n_common: int, rank: int, n_fits: int = 1
) -> int:
    """Return the peak bytes a task uses to emit partial aggregates for a block with one rating per movie."""
    rows = np.arange(n_movies)
    previous_factors = np.random.default_rng(0).random((n_movies, rank))
    block = make_rating_block(rows // 50, rows, rows % 7 / 2)
    fits = [als.BlockFit((0,), 0.01, previous_factors)] * n_fits
    return measure_peak_bytes(
        lambda: sum(
            map(len, als._compute_movie_partials(rows[:n_common], 3, fits, [block]))
        )
    )


def test_block_does_not_materialize_equations_for_all_movies():
    assert (
        measure_refit_peak_bytes(100_000, n_common=100, rank=12)
        < 100_000 * least_squares.equation_width(12) * 8
    )


def test_task_emits_partial_sums_without_full_copy():
    assert (
        measure_refit_peak_bytes(100_000, n_common=100_000, rank=12)
        < 1.5 * 100_000 * least_squares.equation_width(12) * 8
    )


@pytest.mark.parametrize("n_common", [0, 4000, 9001])
def test_batched_partials_produce_correct_factors_for_all_movies(monkeypatch, n_common):
    monkeypatch.setattr(als, "BATCH_BYTES", 10_000)
    rows = np.arange(20_000)
    rng = np.random.default_rng(0)
    users = rows // 7
    movies = rows % 9000
    ratings = rows % 11 / 2
    previous_factors = rng.random((9001, 3))
    by_user, by_movie = make_rating_block(users, movies, ratings)
    user_factors = least_squares.Regression(by_user, (0,)).fit(previous_factors, 0.01)[
        np.argsort(by_user.ids)
    ]
    equations = np.zeros((9001, least_squares.equation_width(3)))
    least_squares.accumulate_equations(
        equations,
        movies,
        np.column_stack([user_factors[users], ratings, np.ones(len(rows))]),
    )

    common_movies = rng.permutation(9001)[:n_common]
    fits = [als.BlockFit((0,), 0.01, previous_factors)]
    actual = np.full_like(previous_factors, np.nan)
    partials = als._compute_movie_partials(
        common_movies, 4, fits, [(by_user, by_movie)]
    )
    for batch in als._solve_stripes([(3, 0.01)], 9001, 4, partials):
        (row,) = batch.to_pylist()
        actual[row["stripe"] :: 4] = np.frombuffer(row["vectors"]).reshape(-1, 3)
    np.testing.assert_allclose(
        actual, least_squares.solve(equations, 3, 0.01), atol=1e-9
    )


def test_buffer_memory_stays_bounded_with_more_models_per_pass(monkeypatch):
    monkeypatch.setattr(als, "HELD_NUMBERS", 100_000)
    few_fits_peak, many_fits_peak = (
        measure_refit_peak_bytes(50_000, n_common=0, rank=4, n_fits=n_fits)
        for n_fits in (2, 24)
    )
    assert many_fits_peak < 1.2 * few_fits_peak


def measure_packing_peak_bytes(n_ratings: int) -> int:
    """Return the peak bytes a task uses to pack three blocks of `n_ratings` ratings each."""
    rows = np.arange(n_ratings)
    records = np.zeros(n_ratings, als.SINGLE_RECORD)
    records["user_id"], records["movie_id"], records["mean"] = (
        rows // 10,
        rows % 500,
        rows % 7 / 2,
    )
    batches = [
        pa.record_batch(
            {"block": [block], "merged": [False], "records": [chunk.tobytes()]}
        )
        for block in range(3)
        for chunk in np.split(records, 10)
    ]
    return measure_peak_bytes(
        lambda: sum(map(len, als._pack_blocks(np.arange(500), [0], batches)))
    )


def test_block_packing_uses_under_120_bytes_per_rating():
    assert measure_packing_peak_bytes(500_000) < 120 * 500_000


def test_compute_part_errors_has_low_memory_overhead():
    rows = np.arange(500_000)
    rng = np.random.default_rng(0)
    users = rows // 10
    movies = rows % 100_000
    means = rows % 7 / 2
    parts = rows % 3
    counts = 1 + 2 * (rows % 97 == 0)
    entries = dict(
        user_id=users,
        movie_id=movies,
        mean=means,
        part=parts,
        n_ratings=counts,
        scatter=counts - 1.0,
    )
    by_user, _ = least_squares.build_block_layouts(entries, np.arange(100_000))
    user_factors = rng.random((50_000, 4))
    movie_factors = rng.random((100_000, 4))
    args = (
        by_user,
        user_factors[by_user.ids],
        by_user.ids % 5 > 0,
        movie_factors,
        np.arange(100_000) % 4 > 0,
    )
    assert measure_peak_bytes(
        lambda: least_squares.compute_part_errors(*args)
    ) < 8 * len(rows)

    is_scored = (users % 5 > 0) & (movies % 4 > 0)
    residuals = means - (user_factors[users] * movie_factors[movies]).sum(axis=1)
    columns = (
        counts,
        counts * is_scored,
        (counts * residuals**2 + entries["scatter"]) * is_scored,
    )
    expected = np.column_stack([np.bincount(parts, values) for values in columns])
    np.testing.assert_allclose(
        least_squares.compute_part_errors(*args), expected, rtol=1e-10
    )
