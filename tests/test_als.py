"""Tests that the ALS trainers solve the expected least-squares problems regardless of partitioning."""

from contextlib import contextmanager
from itertools import islice
from operator import length_hint

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS

from reelrank import operators as ops
from reelrank.operators import als
from reelrank.operators.partitioning import ARROW_BATCH_BYTES_CONF
from reelrank.plans import training
from reelrank.sources.dataset import Dataset
from reelrank.sources.literals import create_literal_df, create_profile_ratings
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    read_input,
    collect_sorted_rows,
    shrunken_limits,
)


@pytest.fixture
def many_blocks(monkeypatch):
    """Force multiple tasks with multiple blocks each, merging for hot users, and one training config per pass."""
    monkeypatch.setattr(als, "MIN_TASK_WORK", 700)
    monkeypatch.setattr(als, "BLOCK_RATINGS", 90)
    monkeypatch.setattr(als, "BUNDLE_RATINGS", 30)
    monkeypatch.setattr(als, "MAX_TASK_EQUATIONS", 2500)
    monkeypatch.setattr("reelrank.operators.joins.SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("reelrank.operators.joins.SLICE_ROWS", 40)


def reference_warm_start(data_dir: str, iterations: int) -> list[tuple]:
    train, validation, _ = brute_force.split_ratings(read_input(data_dir, "ratings"))
    stored_factors = brute_force.load_stored_vectors(data_dir, "movie", 4)
    movie_factors = {
        movie: stored_factors.get(movie, np.zeros(4)) for movie in train.movie_id
    }
    n_scored = len(brute_force.filter_scorable(validation, train))
    rows = []
    for iteration in range(1, iterations + 1):
        user_factors = brute_force.refit_factors(train, "user_id", movie_factors)
        movie_factors = brute_force.refit_factors(train, "movie_id", user_factors)
        train_rmse, validation_rmse = (
            brute_force.rmse(split, user_factors, movie_factors)
            for split in (train, validation)
        )
        rows.append((iteration, train_rmse, n_scored, validation_rmse))
    return rows


def test_warm_start_matches_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    result = training.warm_start_training(spark, data_dir)
    np.testing.assert_allclose(
        collect_sorted_rows(result), reference_warm_start(data_dir, 10), rtol=1e-9
    )


@pytest.mark.parametrize("limits", ["spark", "many_blocks", "outgrown"])
def test_warm_start_is_consistent_across_trainers(
    spark, request, limits, awkward_dir, output_dir
):
    request.getfixturevalue(limits)
    expected = reference_warm_start(awkward_dir, 3)
    result = training.warm_start_training(spark, awkward_dir, output_dir, iterations=3)
    np.testing.assert_allclose(collect_sorted_rows(result), expected, rtol=1e-9)

    train, _, _ = ops.split_ratings(Dataset(spark, awkward_dir).ratings)
    saved_model = ops.ModelSet(*Dataset(spark, output_dir).factors).of_rank(4)
    assert tuple(ops.rmse(saved_model.predict(train)).first()) == pytest.approx(
        (expected[-1][1], train.count()), rel=1e-5
    )


@pytest.mark.parametrize("limits", ["spark", "many_blocks", "outgrown"])
def test_configs_trained_together_each_match_reference(
    spark, request, limits, awkward_dir
):
    request.getfixturevalue(limits)
    ratings = Dataset(spark, awkward_dir).ratings
    ratings_with_part = ratings.withColumn("part", (ratings.row_key % 4).cast("int"))
    ratings_pdf = to_pandas(ratings_with_part)
    configs = [
        ops.Setup(2, 0.5, (0, 1)),
        ops.Setup(8, 0.01, (3,)),
        ops.Setup(1, 0.1, (0, 1)),
    ]
    with ops.open_trainer(ratings_with_part, configs) as trainer:
        first_fits, second_fits = islice(trainer.iterate(), 2)
        for index, (config, scores) in enumerate(
            zip(configs, trainer.scores(second_fits), strict=True)
        ):
            previous_model, model = trainer.model(first_fits[index]), trainer.model(
                second_fits[index]
            )
            train = ratings_pdf[ratings_pdf.part.isin(config.parts)]
            initial_factors = brute_force.as_vectors(
                to_pandas(previous_model.movies), "movie_id"
            )
            user_factors = brute_force.refit_factors(
                train, "user_id", initial_factors, config.reg
            )
            movie_factors = brute_force.refit_factors(
                train, "movie_id", user_factors, config.reg
            )
            for actual, expected in (
                (model.users, user_factors),
                (model.movies, movie_factors),
            ):
                assert dict(collect_sorted_rows(actual)) == {
                    entity_id: pytest.approx(list(x), abs=1e-8)
                    for entity_id, x in expected.items()
                }
            for part, part_ratings in ratings_pdf.groupby("part"):
                residuals = brute_force.compute_residuals(
                    part_ratings, user_factors, movie_factors
                )
                assert scores[part] == pytest.approx(
                    (len(part_ratings), len(residuals), residuals @ residuals)
                )


def test_block_and_join_trainers_match_with_same_seed(spark, awkward_dir):
    ratings = Dataset(spark, awkward_dir).ratings
    block_model, block_score = ops.train_als(ratings, rank=3, iterations=2)
    with shrunken_limits(spark):
        join_model, join_score = ops.train_als(ratings, rank=3, iterations=2)
    assert join_score == pytest.approx(block_score)
    assert_same_rows(join_model.predict(ratings), block_model.predict(ratings))


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the total task output size, in bytes, of each pass over the blocks."""
    sizes = []
    original_over_blocks = als.BlockTrainer._over_blocks

    @contextmanager
    def record_output_size(*args):
        with original_over_blocks(*args) as df:
            sizes.append(df.toArrow().nbytes)
            yield df

    monkeypatch.setattr(als.BlockTrainer, "_over_blocks", record_output_size)
    return sizes


def make_long_tailed_ratings(spark, n_ratings: int):
    """Generate skewed ratings: half for five popular movies, the rest for movies with two ratings each."""
    movie_id_expr = "if(id % 2 = 0, id % 5, 5 + id DIV 4) AS movie_id"
    return spark.range(n_ratings).selectExpr(
        "id % 301 AS user_id", movie_id_expr, "1 + id % 7 / 2 AS rating"
    )


def test_long_tail_shuffle_size_does_not_scale_with_task_count(
    spark, configure, monkeypatch, shuffled
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(als, "BUNDLE_RATINGS", 30)
    for min_task_work in (8000, 1000):
        monkeypatch.setattr(als, "MIN_TASK_WORK", min_task_work)
        with ops.open_trainer(
            make_long_tailed_ratings(spark, 8000), [ops.Setup(12)]
        ) as trainer:
            trainer.fit(1)
    single_task_bytes, multi_task_bytes = shuffled
    assert multi_task_bytes < 1.2 * single_task_bytes


def test_long_tail_movies_use_block_trainer_and_match_reference(
    spark, many_blocks, monkeypatch
):
    monkeypatch.setattr(als, "HELD_NUMBERS", 300)
    monkeypatch.setattr(als, "STRIPE_NUMBERS", 300)
    ratings = make_long_tailed_ratings(spark, 1000).union(
        create_profile_ratings(spark, [(-1, 5 + n // 2, n) for n in range(60)])
    )
    with ops.open_trainer(ratings, [ops.Setup(4)]) as trainer:
        assert isinstance(trainer, als.BlockTrainer)
        model = trainer.model(*trainer.fit(2))
    user_factors = brute_force.as_vectors(to_pandas(model.users), "user_id")
    expected = brute_force.refit_factors(to_pandas(ratings), "movie_id", user_factors)
    assert dict(collect_sorted_rows(model.movies)) == {
        movie_id: pytest.approx(list(x), abs=1e-8) for movie_id, x in expected.items()
    }


def test_large_partition_is_sent_to_python_in_small_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr(als, "MIN_TASK_WORK", 10**7)
    dataframe_cls = type(spark.range(0))
    oversized_batches = spark.sparkContext.accumulator(0)
    original_map_in_arrow = dataframe_cls.mapInArrow
    received_bytes = spark.sparkContext.accumulator(0)

    def record_batch_size(batch):
        received_bytes.add(batch.nbytes)
        oversized_batches.add(batch.nbytes > 12e6)
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    original_setting = spark.conf.get(ARROW_BATCH_BYTES_CONF, None)
    ratings = spark.range(1_500_000).selectExpr(
        "id DIV 9 AS user_id", "id % 50 AS movie_id", "id % 5 AS rating"
    )
    with ops.open_trainer(ratings, [ops.Setup(2)]) as trainer:
        trainer.fit(1)
    assert received_bytes.value > 50e6 and oversized_batches.value == 0
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) == original_setting


def test_training_recovers_from_cache_eviction(spark, many_blocks, awkward_dir):
    with ops.open_trainer(
        Dataset(spark, awkward_dir).ratings, [ops.Setup(4)]
    ) as trainer:
        (expected,) = trainer.fit(2)
        fits = trainer.iterate()
        next(fits)
        spark.catalog.clearCache()
        (recomputed,) = next(fits)
    np.testing.assert_allclose(recomputed.vectors, expected.vectors, atol=1e-9)


def test_validation_rmse_is_no_worse_than_mllib(spark, sample_dir):
    train, validation, _ = ops.split_ratings(Dataset(spark, sample_dir).ratings)
    mllib_model = ALS(
        rank=4, maxIter=10, regParam=0.01, seed=0, userCol="user_id", itemCol="movie_id"
    ).fit(train)
    model, _ = ops.train_als(train)
    mllib_metrics = ops.rmse(
        ops.FactorModel.from_mllib(mllib_model).predict(validation)
    ).first()
    metrics = ops.rmse(model.predict(validation)).first()

    assert tuple(mllib_metrics) == pytest.approx(
        tuple(ops.rmse(mllib_model.transform(validation).dropna()).first()), rel=1e-5
    )
    assert metrics.n_scored == mllib_metrics.n_scored
    assert metrics.rmse <= mllib_metrics.rmse


def test_training_ignores_rows_with_nulls_and_accepts_narrow_types(spark):
    rows = [
        (user, movie, (user + movie) % 5) for user in range(6) for movie in range(6)
    ]
    rows_with_nulls = [(None, 1, 3), (1, None, 3), (1, 1, None)]
    raw_ratings = create_literal_df(
        spark, rows_with_nulls + rows, "user_id int, movie_id smallint, rating tinyint"
    )
    _, expected = ops.train_als(
        create_profile_ratings(spark, rows), rank=2, iterations=2
    )
    assert ops.train_als(raw_ratings, rank=2, iterations=2)[1] == pytest.approx(
        expected
    )


def test_training_handles_extreme_ratings(spark):
    ratings = create_profile_ratings(
        spark, [(user, movie, 10**30) for user in range(6) for movie in range(6)]
    )
    model, score = ops.train_als(ratings, iterations=2)
    assert (model.users.count(), model.movies.count(), score.n_scored) == (6, 6, 36)


@pytest.mark.parametrize("rank, reg", [(0, 0.01), (4, 0.0)])
def test_training_config_requires_positive_rank_and_regularization(rank, reg):
    with pytest.raises(ValueError, match="positive"):
        ops.Setup(rank, reg)


def test_bundle_entries_emits_ratings_incrementally(monkeypatch):
    monkeypatch.setattr(als, "BUNDLE_RATINGS", 100)
    rows = [
        {"integers": [user % 3, user, 7, 0, 1], "reals": [4.0, 0.0]}
        for user in range(1050)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(70)
    emitted_users = []
    batch_iter = iter(batches)
    for bundles in als._bundle_entries(batch_iter):
        emitted_users += [
            user
            for entries in als._iter_block_entries([bundles])
            for user in entries["user_id"]
        ]
        assert 70 * (len(batches) - length_hint(batch_iter)) - len(emitted_users) < 70
    assert sorted(emitted_users) == list(range(1050))
