"""Tests for training jobs: exact counts on edge-case tables and holdout accuracy on synthetic low-rank ratings."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from reelrank import operators as ops
from reelrank.errors import ExistingUserError, NoUsableModelError
from reelrank.plans import loading_sql, recommending, training
from reelrank.sources.dataset import Dataset
from reelrank.sources.tables import Store
from tests import brute_force
from tests.datasets import (
    add_row_keys,
    ground_truth_rating,
    make_low_rank_tables,
    write_tables,
)
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    collect_ranked_lists,
    read_events,
    read_input,
    collect_sorted_rows,
    run_sql,
)

# The synthetic noise alone gives an RMSE of 0.23; predicting the mean gives 0.75.
RMSE_THRESHOLD = 0.3


def extract_factor_vectors(
    factors_df,
) -> tuple[brute_force.Vectors, brute_force.Vectors]:
    factors = to_pandas(factors_df)
    return tuple(
        brute_force.as_vectors(factors[factors.side == side], "entity_id")
        for side in ("user", "movie")
    )


def assert_valid_recommendations(
    recommendations: dict, rated: dict[int, set[int]], eligible: set[int]
) -> None:
    """Assert that every user with candidates gets a full, sorted list of distinct, eligible, unrated movies."""
    assert set(recommendations) == {
        user for user, rated_movies in rated.items() if eligible - rated_movies
    }
    for user, entries in recommendations.items():
        recommended = {movie for movie, _ in entries}
        assert recommended <= eligible - rated[user]
        assert len(entries) == len(recommended) == min(5, len(eligible - rated[user]))
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))


def mean_regret(recommendations: dict, rated: dict[int, set[int]]) -> float:
    """Return the mean ground-truth rating gap between each user's ideal top five and their recommendations."""
    regrets = []
    for user, entries in recommendations.items():
        ideal_ratings = sorted(
            ground_truth_rating(user, movie)
            for movie in set(range(1, 101)) - rated[user]
        )[-5:]
        regrets.append(
            np.mean(ideal_ratings)
            - np.mean([ground_truth_rating(user, movie) for movie, _ in entries])
        )
    return np.mean(regrets)


def test_train_als_saves_least_squares_factors_for_every_id(
    spark, awkward_dir, output_dir
):
    ratings = read_input(awkward_dir, "ratings")
    result = training.train_als(spark, awkward_dir, output_dir)
    user_factors, movie_factors = extract_factor_vectors(result)

    counts = {
        (side, entity_id): n
        for side in ("user", "movie")
        for entity_id, n in Counter(ratings[f"{side}_id"]).items()
    }
    assert {
        (side, entity_id): n for side, entity_id, n, _ in collect_sorted_rows(result)
    } == counts
    for movie, expected in brute_force.refit_factors(
        ratings, "movie_id", user_factors
    ).items():
        np.testing.assert_allclose(movie_factors[movie], expected, atol=1e-4)

    recommendations = collect_ranked_lists(
        recommending.recommend_for_all_users(spark, [output_dir, awkward_dir])
    )
    assert recommendations
    for user, entries in recommendations.items():
        assert [score for _, score in entries] == pytest.approx(
            [user_factors[user] @ movie_factors[movie] for movie, _ in entries]
        )


@pytest.mark.parametrize("mllib, share", [(False, 0.5), (True, 0.7)])
def test_train_als_fits_sample_data(spark, sample_dir, mllib, share):
    ratings = read_input(sample_dir, "ratings")
    vectors = extract_factor_vectors(training.train_als(spark, sample_dir, mllib=mllib))
    assert brute_force.rmse(ratings, *vectors) < share * ratings.rating.std()


def test_interrupted_save_preserves_previous_model(
    spark, awkward_dir, output_dir, fail_write
):
    training.train_als(spark, awkward_dir, output_dir, rank=2, iterations=1)
    fail_write("user_factors")
    with pytest.raises(OSError, match="stopped"):
        training.train_als(spark, awkward_dir, output_dir, rank=3, iterations=1)
    for factors_df in Dataset(spark, output_dir).factors:
        assert collect_sorted_rows(factors_df.select("model_rank").distinct()) == [(2,)]


def test_train_and_select_saves_best_model_not_last(spark, planted_dir, output_dir):
    train, validation, _ = brute_force.split_ratings(read_input(planted_dir, "ratings"))
    report = to_pandas(
        training.train_and_select(spark, planted_dir, output_dir)
    ).set_index("model_rank")

    assert report.is_best.to_dict() == {4: True, 8: False, 12: False}
    assert report.validation_rmse[4] == report.validation_rmse.min() < RMSE_THRESHOLD
    user_factors, movie_factors = (
        to_pandas(df) for df in Dataset(spark, output_dir).factors
    )
    saved_vectors = brute_force.as_vectors(
        user_factors, "user_id"
    ), brute_force.as_vectors(movie_factors, "movie_id")
    assert brute_force.rmse(train, *saved_vectors) == pytest.approx(
        report.train_rmse[4], rel=1e-5
    )
    assert brute_force.rmse(validation, *saved_vectors) == pytest.approx(
        report.validation_rmse[4], rel=1e-5
    )


def test_split_sizes_and_scored_counts_are_exact(spark, sample_dir):
    train, validation, test = brute_force.split_ratings(
        read_input(sample_dir, "ratings")
    )
    report = to_pandas(training.train_and_select(spark, sample_dir))
    holdout = training.holdout_rmse(spark, sample_dir).first()

    expected = [
        len(train),
        len(validation),
        len(brute_force.filter_scorable(validation, train)),
    ]
    assert (
        report[["n_train", "n_validation", "n_scored"]].to_numpy().tolist()
        == [expected] * 3
    )
    assert (holdout.n_test, holdout.n_scored) == (
        len(test),
        len(brute_force.filter_scorable(test, train)),
    )
    assert holdout.model_rank == report[report.is_best].model_rank.item()
    assert holdout.validation_rmse == pytest.approx(report.validation_rmse.min())
    assert holdout.test_rmse == pytest.approx(holdout.validation_rmse, rel=0.05)


def test_test_split_does_not_leak_into_training_or_model_selection(
    spark, planted_dir, tmp_path
):
    ratings = read_input(planted_dir, "ratings")
    ratings.loc[brute_force.compute_hash_buckets(ratings) >= 8, "rating"] = 100.0
    corrupted_dir = write_tables(
        tmp_path, ratings=list(ratings.itertuples(index=False))
    )
    clean, corrupted = (
        training.holdout_rmse(spark, input_dir).first()
        for input_dir in (planted_dir, corrupted_dir)
    )

    assert (corrupted.model_rank, corrupted.validation_rmse) == pytest.approx(
        (clean.model_rank, clean.validation_rmse)
    )
    assert clean.test_rmse < RMSE_THRESHOLD and corrupted.test_rmse > 90


def test_sweep_ranks_on_random_split(spark, planted_dir):
    best = training.sweep_ranks(spark, planted_dir).where("is_best").first()
    train, validation, _ = ops.split_ratings(
        Dataset(spark, planted_dir).ratings, method="random"
    )
    assert (best.model_rank, best.n_train, best.n_validation) == (
        4,
        train.count(),
        validation.count(),
    )
    assert best.validation_rmse < RMSE_THRESHOLD


def test_model_selection_raises_without_finite_rmse(spark, empty_dir):
    with pytest.raises(NoUsableModelError):
        training.train_and_select(spark, empty_dir)


@pytest.mark.parametrize(
    "errors, winner",
    [
        ([0.9, 0.5, 0.5], 1),
        ([math.nan, None, 2.0], 2),
        ([math.nan, math.inf, None], None),
    ],
)
def test_selects_first_candidate_with_lowest_finite_rmse(spark, errors, winner):
    assert ops.argmin_finite(errors) == winner
    candidates = spark.createDataFrame(
        list(enumerate(errors)), "model_rank int, rmse double"
    )
    assert [row.model_rank for row in ops.select_best_rank(candidates).collect()] == (
        [] if winner is None else [winner]
    )


def test_grid_search_orders_candidates_and_beats_mean_baseline(spark, sample_dir):
    report = to_pandas(
        training.tune_rank_and_regularisation(spark, sample_dir)
    ).sort_values("candidate")
    grid = [(rank, reg) for rank in (4, 8, 12) for reg in (0.01, 0.1, 1.0)]

    assert list(zip(report.model_rank, report.reg, strict=True)) == grid
    assert report.candidate.tolist() == list(range(1, 10))
    assert all(
        rows.train_rmse.is_monotonic_increasing
        for _, rows in report.groupby("model_rank")
    )
    best_rmse = report[report.is_best].validation_rmse.item()
    assert (
        best_rmse
        == report.validation_rmse.min()
        < 0.75 * read_input(sample_dir, "ratings").rating.std()
    )


def test_cross_validation_holds_out_each_fold(spark, planted_dir):
    ratings = read_input(planted_dir, "ratings")
    fold_ids = brute_force.compute_hash_buckets(ratings, 5)
    report = to_pandas(training.cross_validate_ranks(spark, planted_dir))

    assert len(report.drop_duplicates(["model_rank", "fold"])) == len(report) == 15
    for row in report.itertuples():
        holdout = ratings[fold_ids == row.fold]
        train = ratings[fold_ids != row.fold]
        assert (row.n_heldout, row.n_scored) == (
            len(holdout),
            len(brute_force.filter_scorable(holdout, train)),
        )
        assert row.mean_rmse == pytest.approx(
            report[report.model_rank == row.model_rank].rmse.mean()
        )
        assert row.is_best == (row.model_rank == 4)
        # An RMSE below the noise floor would mean that the held-out fold leaked into the training data.
        assert 0.23 < row.rmse < 0.4


def test_backtest_scores_each_month_using_only_prior_data(
    spark, planted_dir, output_dir
):
    ratings = read_input(planted_dir, "ratings")
    events = read_events(planted_dir)
    result = to_pandas(
        training.backtest_monthly_retraining(spark, planted_dir, output_dir)
    )

    expected_report = []
    for month in (1, 2, 3):
        train = pd.concat([ratings, events[events.received_at.dt.month < month]])
        scorable = brute_force.filter_scorable(
            events[events.received_at.dt.month == month], train
        )
        user_counts, movie_counts = Counter(train.user_id), Counter(train.movie_id)
        expected = {
            row.event_id: min(user_counts[row.user_id], movie_counts[row.movie_id]) > 25
            for row in scorable.itertuples()
        }
        scored = result[result.month_start == date(2024, month, 1)]
        assert sorted(
            zip(scored.event_id, scored.well_supported, strict=True)
        ) == sorted(expected.items())
        rmse = np.sqrt(((scored.rating - scored.prediction) ** 2).mean())
        assert rmse < RMSE_THRESHOLD
        expected_report.append(
            (date(2024, month, 1), pytest.approx(rmse), len(scorable))
        )
    assert (
        collect_sorted_rows(Store(spark, output_dir).read("backtest_errors"))
        == expected_report
    )


def test_backtest_events_do_not_leak_into_same_or_earlier_month(
    spark, planted_dir, tmp_path
):
    tables = make_low_rank_tables()
    tables["rating_feed"] = [
        (*row[:3], 50.0, *row[4:]) if row[5].month >= 2 else row
        for row in tables["rating_feed"]
    ]
    clean_df, corrupted_df = (
        training.backtest_monthly_retraining(spark, input_dir)
        .where("month(month_start) <= 2")
        .drop("rating")
        for input_dir in (planted_dir, write_tables(tmp_path, **tables))
    )
    assert_same_rows(corrupted_df, clean_df)


def test_train_and_score_users_covers_all_scorable_unrated_pairs(
    spark, planted_dir, output_dir
):
    ratings = read_input(planted_dir, "ratings")
    train, _, _ = brute_force.split_ratings(ratings)
    rated = brute_force.rated(ratings)
    users = set(read_input(planted_dir, "score_requests").user_id) & set(train.user_id)
    rows = collect_sorted_rows(
        training.train_and_score_users(spark, planted_dir, output_dir)
    )

    assert [row[:3] for row in rows] == sorted(
        (u, m, 4) for u in users for m in set(train.movie_id) - rated[u]
    )
    assert (
        np.std(
            [
                prediction - ground_truth_rating(user, movie)
                for user, movie, _, prediction in rows
            ]
        )
        < 0.2
    )
    report = (
        Store(spark, output_dir)
        .read("sweep_report")
        .selectExpr("model_rank", "is_best", "test_rmse IS NOT NULL")
    )
    assert collect_sorted_rows(report) == [
        (4, True, True),
        (8, False, False),
        (12, False, False),
    ]


def test_new_user_recommendations_match_preferences(spark, planted_dir):
    reference_user = 14
    profile = [
        (0, movie, round(ground_truth_rating(reference_user, movie)))
        for movie in range(1, 29)
    ]
    result = training.recommend_for_new_user(
        spark, planted_dir, profile=profile
    ).collect()
    counts = Counter(read_input(planted_dir, "ratings").movie_id)

    assert [row.list_position for row in result] == [1, 2, 3, 4, 5]
    assert all(
        (row.title, row.n_ratings) == (f"Title {row.movie_id}", counts[row.movie_id])
        for row in result
    )
    assert all(row.movie_id > 28 and row.train_rmse < RMSE_THRESHOLD for row in result)
    assert (
        mean_regret(
            {reference_user: [(row.movie_id, row.prediction) for row in result]},
            {reference_user: set(range(1, 29))},
        )
        < 0.1
    )


def test_profile_must_belong_to_single_new_user(spark, planted_dir):
    with pytest.raises(ValueError, match="exactly one user"):
        training.recommend_for_new_user(
            spark, planted_dir, profile=[(0, 1, 5), (-1, 1, 5)]
        )
    with pytest.raises(ExistingUserError):
        training.recommend_for_new_user(
            spark, planted_dir, profile=[(1, 1, 5)], require_new=True
        )


def test_single_retraining_recommends_for_all_new_users(spark, planted_dir, output_dir):
    rated = brute_force.rated(
        read_input(planted_dir, "new_user_ratings").query("user_id != 1")
    )
    recommendations = collect_ranked_lists(
        training.recommend_new_users_retrained(spark, planted_dir, output_dir)
    )

    assert_valid_recommendations(recommendations, rated, set(range(1, 101)))
    assert mean_regret(recommendations, rated) < 0.1
    assert collect_sorted_rows(Store(spark, output_dir).read("refused_profiles")) == [
        (1, 1, 5.0)
    ]


def test_retraining_with_profiles_adds_only_new_users(spark, awkward_dir):
    ratings = read_input(awkward_dir, "ratings")
    profiles = read_input(awkward_dir, "new_user_ratings")
    train = pd.concat([ratings, profiles[~profiles.user_id.isin(ratings.user_id)]])
    user_factors, movie_factors = extract_factor_vectors(
        training.retrain_with_profile(spark, awkward_dir)
    )

    assert set(user_factors) == set(train.user_id)
    for movie, expected in brute_force.refit_factors(
        train, "movie_id", user_factors
    ).items():
        np.testing.assert_allclose(movie_factors[movie], expected, atol=1e-4)


def test_failed_run_preserves_published_recommendations(
    spark, planted_dir, output_dir, fail_write
):
    rated = brute_force.rated(read_input(planted_dir, "ratings"))
    recommendations = collect_ranked_lists(
        training.train_and_recommend_all_users(spark, planted_dir, output_dir)
    )
    assert_valid_recommendations(recommendations, rated, set(range(1, 101)))
    assert mean_regret(recommendations, rated) < 0.05

    fail_write("recommendations")
    with pytest.raises(OSError, match="stopped"):
        training.train_and_recommend_all_users(spark, planted_dir, output_dir, k=1)
    assert (
        collect_ranked_lists(Store(spark, output_dir).read("recommendations"))
        == recommendations
    )


def test_files_to_recommendations_resumes_without_reingesting(
    spark, awkward_dir, empty_dir, output_dir, fail_write
):
    ingested = run_sql(awkward_dir, loading_sql.INGEST_DATASET_SQL).to_pandas()
    ratings = ingested[ingested.table_name == "ratings"]
    movies = ingested[ingested.table_name == "movies"]
    titles = movies.sort_values(["folder", "row_key"]).groupby("movie_id").title.last()
    fail_write("recommendations")
    with pytest.raises(OSError, match="stopped"):
        training.files_to_recommendations(spark, awkward_dir, output_dir)

    for input_dir in (empty_dir, awkward_dir):
        result = training.files_to_recommendations(spark, input_dir, output_dir)
        assert_valid_recommendations(
            collect_ranked_lists(result),
            brute_force.rated(ratings),
            brute_force.get_eligible_movies(ratings, movies),
        )
        assert all(row.title == titles[row.movie_id] for row in result.collect())
        assert Store(spark, output_dir).read("ratings").count() == len(ratings)
    assert spark.read.parquet(f"{output_dir}/ratings/data/*").count() == len(ratings)


@pytest.mark.parametrize("limits", ["spark", "outgrown"])
def test_bias_baseline_matches_reference_implementation(
    spark, request, limits, awkward_dir
):
    request.getfixturevalue(limits)
    ratings = read_input(awkward_dir, "ratings")
    global_mean, user_bias = ratings.rating.mean(), 0
    for _ in range(10):
        movie_bias = (ratings.rating - global_mean - user_bias).groupby(
            ratings.movie_id
        ).transform("mean") / 1.01
        user_bias = (ratings.rating - global_mean - movie_bias).groupby(
            ratings.user_id
        ).transform("mean") / 1.01
    expected = [
        (
            side,
            entity_id,
            len(values),
            pytest.approx(values.iloc[0]),
            pytest.approx(global_mean),
        )
        for side, bias in (("movie", movie_bias), ("user", user_bias))
        for entity_id, values in bias.groupby(ratings[f"{side}_id"])
    ]
    assert (
        collect_sorted_rows(training.train_bias_baseline(spark, awkward_dir))
        == expected
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_als,
        training.train_bias_baseline,
        training.backtest_monthly_retraining,
        training.recommend_for_new_user,
        training.files_to_recommendations,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_ratings_produce_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_reads_ratings_from_named_catalog_table(spark, tmp_path):
    rows = add_row_keys(
        [
            (user, movie, ground_truth_rating(user, movie))
            for user in range(20)
            for movie in range(20)
        ]
    )
    ratings = Dataset(spark, write_tables(tmp_path, ratings=rows)).ratings
    ratings.selectExpr(
        "rating", "int(user_id)", "movie_id", "row_key", "'web' AS source"
    ).write.saveAsTable("stars")
    report = training.train_and_select(
        spark, "catalog:default", table="stars", ranks=[3]
    )
    assert collect_sorted_rows(report.select("model_rank", "is_best")) == [(3, True)]
