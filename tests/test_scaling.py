"""Plans and partition sizes: the properties that keep the jobs working on large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.operators import joins
from reelrank.plans import (
    discovering,
    evaluating,
    loading,
    predicting,
    preparing,
    recommending,
    summaries,
)

NUM_ROWS = 600_000


@pytest.fixture
def plan(capsys):
    def explain(rows: DataFrame) -> str:
        capsys.readouterr()
        rows.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(plan, monkeypatch):
    """Like ``plan``, preceded by the plans of all steps that the test has stored so far."""
    stored, write = [], DataFrameWriter.parquet

    def recording_write(writer: DataFrameWriter, path: str) -> None:
        stored.append(plan(writer._df))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return lambda rows: "".join(stored) + plan(rows)


@pytest.fixture
def unaided(configure) -> None:
    """Neither broadcasts nor adaptive execution may hide a skewed shuffle."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})


def max_partition_fraction(rows: DataFrame) -> float:
    """The share of all rows that the fullest partition holds."""
    sizes = (
        rows.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*rows.columns)))
        .collect()
    )
    return max(row[1] for row in sizes) / sum(row[1] for row in sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_hot_key_is_spread_and_no_row_is_lost(spark, unaided, how):
    user = "CASE WHEN id % 3 = 0 THEN 1 WHEN id > 9 THEN id END AS user_id"
    rows = spark.range(NUM_ROWS, numPartitions=16).selectExpr(user)
    lookup = spark.range(0 if how == "left_anti" else 1, NUM_ROWS, 2).selectExpr(
        "id AS user_id", "-id AS vector"
    )
    plain = rows.join(lookup, "user_id", how)
    salted = ops.join_lookup(rows, lookup, "user_id", how)

    assert (
        max_partition_fraction(plain) > 0.33 and max_partition_fraction(salted) < 0.15
    )
    digest = F.count("*"), F.sum(F.hash(*plain.columns))
    assert salted.agg(*digest).first() == plain.agg(*digest).first()


@pytest.mark.parametrize("offset", ["id * 30 - 999", "id * id * 1000"])
def test_one_huge_file_is_numbered_by_many_tasks(spark, unaided, offset):
    lines = spark.range(NUM_ROWS).selectExpr(
        "'a' AS folder", "'b' AS file_name", f"{offset} AS byte_offset", "id"
    )
    numbered = ops.add_line_numbers(lines.repartition(8))
    assert max_partition_fraction(numbered) < 0.1
    assert numbered.filter("line_number = id + 1").count() == NUM_ROWS


def test_rows_are_numbered_across_ranges(spark, unaided):
    numbered = ops.add_row_numbers(
        spark.range(NUM_ROWS).repartition(8), [F.desc("id")], "position", first=10
    )
    assert (
        numbered.filter(F.col("position") == NUM_ROWS + 9 - F.col("id")).count()
        == NUM_ROWS
    )


def test_a_hot_user_shrinks_to_their_distinct_movies(spark):
    ratings = spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 = 0, -1, id) AS user_id",
        "id % 100 AS movie_id",
        "double(id % 7) AS rating",
    )
    merged = ops.preaggregate_hot_users(ratings)
    assert merged.filter("user_id = -1").count() == 100
    totals = merged.selectExpr(
        "sum(n_ratings)", "sum(n_ratings * mean * mean + scatter)"
    ).first()
    assert tuple(totals) == pytest.approx(
        tuple(ratings.selectExpr("count(*)", "sum(rating * rating)").first())
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.ingest_dataset,
        summaries.user_rating_stats,
        predicting.score_existing_users,
        predicting.score_catalogue_for_top_users,
        predicting.user_movie_grid,
        recommending.recommend_for_all_users,
        recommending.recommend_with_fallback,
        recommending.audience_for_movies,
        evaluating.baseline_rmse,
        discovering.similar_movies,
        discovering.movies_rated_together,
    ],
    ids=lambda job: job.__name__,
)
@pytest.mark.parametrize("limits", ["spark", "outgrown"])
def test_no_step_is_a_cross_join_or_runs_python_row_by_row(
    spark, request, all_plans, awkward_dir, limits, job
):
    request.getfixturevalue(limits)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        all_plans(job(spark, awkward_dir)),
    )


def test_scans_read_only_what_is_needed(spark, plan, sample_dir):
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan(
        summaries.movie_rating_stats(spark, sample_dir)
    )
    assert "EqualTo(file_name,movies.csv)" in plan(
        loading.read_movies_csv(spark, sample_dir)
    )
    assert "In(user_id, [356,536])" in plan(
        preparing.filter_users(spark, sample_dir, users=[536, 356])
    )
    assert "ratings.parquet" not in plan(preparing.movie_titles(spark, sample_dir))
    lists = plan(recommending.recommend_for_all_users(spark, sample_dir))
    assert (
        "EqualTo(model_rank,12)" in lists
        and "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in lists
    )


@pytest.mark.parametrize(
    "job",
    [
        predicting.score_existing_users,
        predicting.unrated_per_user,
        predicting.top_predictions,
    ],
    ids=lambda job: job.__name__,
)
def test_requested_users_cost_one_shuffle_of_the_ratings(
    spark, configure, monkeypatch, all_plans, awkward_dir, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sampled, find_hot_keys = [], joins.find_hot_keys

    def recording(rows: DataFrame, key: str) -> dict:
        sampled.extend(
            {key for file in rows.inputFiles() if "/ratings.parquet/" in file}
        )
        return find_hot_keys(rows, key)

    monkeypatch.setattr(joins, "find_hot_keys", recording)
    assert all_plans(job(spark, awkward_dir)).count("/ratings.parquet]") == 1
    assert sampled == ["user_id"]


def test_splitting_needs_no_shuffle(spark, plan, sample_dir):
    for job in (preparing.split_ratings, preparing.split_ratings_random):
        assert "Exchange" not in plan(job(spark, sample_dir))


def test_limits_apply_before_the_shuffle(spark, plan, sample_dir):
    assert "TakeOrderedAndProject" in plan(summaries.top_user_ids(spark, sample_dir))
    assert "row_number(), 5, Partial" in plan(
        recommending.audience_for_movies(spark, sample_dir)
    )


def test_an_outgrown_catalogue_is_not_broadcast(
    spark, outgrown, all_plans, awkward_dir
):
    lists = all_plans(recommending.recommend_for_all_users(spark, awkward_dir))
    assert "FlatMapCoGroupsInArrow" in lists and "Broadcast" not in lists


@pytest.fixture
def task_loads(spark, monkeypatch):
    """Give an operator twelve million ratings a core, and return how many it first deals to a task by user."""

    class Dealt(Exception):
        pass

    def stop(rows: DataFrame, tasks: int, key: str) -> None:
        raise Dealt(tasks, key)

    def measure(operator) -> float:
        n_rows = 12_000_000 * spark.sparkContext.defaultParallelism
        ratings = spark.range(n_rows).selectExpr(
            "id DIV 9 AS user_id", "id % 50 AS movie_id", "5D AS rating"
        )
        monkeypatch.setattr(type(ratings), "repartition", stop)
        with pytest.raises(Dealt, match="user_id") as dealt:
            operator(ratings)
        return n_rows / dealt.value.args[0]

    return measure


def test_components_group_at_most_a_million_ratings_in_a_task(task_loads):
    assert task_loads(ops.rating_components) <= 1_000_000


def test_the_support_core_groups_at_most_a_million_ratings_in_a_task(task_loads):
    assert task_loads(ops.support_core) <= 1_000_000


def test_explanations_compare_at_most_a_million_likes_in_a_task(spark, task_loads):
    vectors = spark.range(50).selectExpr("id AS movie_id", "array(1D) AS features")
    model = ops.FactorModel(vectors.toDF("user_id", "features"), vectors, rank=1)
    lists = spark.range(50).selectExpr(
        "id AS user_id", "1 AS list_position", "id AS movie_id"
    )
    assert task_loads(lambda ratings: ops.explain(model, lists, ratings)) <= 1_000_000


def test_training_solves_the_movies_without_sorting_their_equations(
    spark, monkeypatch, plan
):
    ratings = spark.range(500).selectExpr(
        "id DIV 9 AS user_id", "id % 50 AS movie_id", "id % 5 AS rating"
    )
    plans, fetch = [], type(ratings).toArrow

    def recording_fetch(rows: DataFrame):
        plans.append(plan(rows).partition("InMemoryTableScan")[0])
        return fetch(rows)

    with ops.open_trainer(ratings, [ops.Setup(4), ops.Setup(8)]) as trainer:
        monkeypatch.setattr(type(ratings), "toArrow", recording_fetch)
        trainer.fit(1)
    (iteration,) = plans
    assert "Exchange" in iteration and "Sort" not in iteration


@pytest.mark.parametrize("user", ["id DIV 20", "if(id % 21 = 0, -1, id DIV 20)"])
def test_a_core_too_large_to_broadcast_is_joined_in_small_tasks(
    spark, unaided, configure, user
):
    configure({"spark.sql.shuffle.partitions": "1"})
    ratings = spark.range(2 * NUM_ROWS).selectExpr(
        f"{user} AS user_id", "id % 50 AS movie_id", "5D AS rating"
    )
    sizes = [
        row["count"]
        for row in ops.support_core(ratings)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 2 * NUM_ROWS and max(sizes) <= 1_000_000


@pytest.mark.parametrize("method", ["hash", "random"])
def test_a_sweep_neither_gathers_nor_sorts_an_input_split(
    spark, monkeypatch, plan, method
):
    ratings = spark.range(500).selectExpr(
        "id DIV 9 AS user_id", "id % 50 AS movie_id", "id % 5 AS rating"
    )
    plans, persist = [], type(ratings).persist

    def recording_persist(rows: DataFrame) -> DataFrame:
        plans.append(plan(rows).partition("\n\n")[0])
        return persist(rows)

    monkeypatch.setattr(type(ratings), "persist", recording_persist)
    ops.sweep_ranks(ratings, [2], iterations=1, method=method, keep_model=False)
    (blocks,) = plans
    _, exchange, before_it = blocks.partition("Exchange")
    assert exchange and not re.search("ObjectHashAggregate|Sort", before_it)
