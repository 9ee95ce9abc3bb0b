import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import jobs
from reelrank.llm.kd_tree import KdTree
from reelrank.llm.neighbours import (
    SearchConfig,
    chi_square_quantile,
    nearest_neighbours,
)
from reelrank.sources.literals import create_literal_df


def create_vectors_df(spark, rows):
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    ).withColumn("score", F.lit("extra"))


def verify_and_compute_recall(rows, matrix, query_ids, k=5):
    """Check scores and ranking against brute force, and return recall@k."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert sorted((row.query_id, row.rank) for row in rows) == [
        (i, rank + 1) for i in query_ids for rank in range(k)
    ]
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        _, _, ids, scores = zip(
            *sorted(row for row in rows if row.query_id == query_id), strict=True
        )
        assert scores == pytest.approx(
            np.sort(similarities[list(ids)])[::-1], abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:k]))
    return hits / len(rows)


@pytest.mark.parametrize(
    ("probability", "degrees", "quantile"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 8, 20.090)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, quantile):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        quantile, abs=1e-3
    )


@pytest.mark.parametrize("n_points", [1, 9, 1000])
def test_kd_tree_yields_all_points_in_distance_order(n_points):
    points = np.random.default_rng(0).integers(-3, 4, size=(n_points, 3)).astype(float)
    tree = KdTree(points, leaf_points=8)
    query = np.array([0.3, 5.0, -1.0])
    indices, distances = map(
        np.concatenate, zip(*tree.nearest_first(query), strict=True)
    )
    assert sorted(indices) == list(range(n_points))
    assert distances == pytest.approx(np.sort(np.square(points - query).sum(axis=1)))
    assert tree.leaf_distances(query)[tree.leaf_of(query[None])] == 0


def test_early_termination_skips_most_points_in_clustered_data(monkeypatch):
    rng = np.random.default_rng(0)
    visited_counts = []
    original_nearest_first = KdTree.nearest_first
    matrix = np.repeat(rng.normal(size=(200, 32)), 20, axis=0) + 0.1 * rng.normal(
        size=(4000, 32)
    )

    def counting_nearest_first(tree, point):
        for indices, distances in original_nearest_first(tree, point):
            visited_counts.append(len(indices))
            yield indices, distances

    monkeypatch.setattr(KdTree, "nearest_first", counting_nearest_first)
    points = pa.table({"vec_id": np.arange(4000), "embedding": matrix.tolist()})
    query = pa.table(
        {"query_id": [0], "embedding": matrix[:1].tolist(), "floor": [-math.inf]}
    )
    neighbours = SearchConfig(
        rng.normal(size=(32, 8)), 5, chi_square_quantile(0.98, 8)
    ).in_shard(points, query)
    assert len(neighbours) == 5 and max(neighbours["vec_id"].to_pylist()) < 20
    assert sum(visited_counts) < 200


def test_recall_on_sample_data(spark, sample_dir, sample_table):
    matrix = np.array(
        [
            row["embedding"]
            for row in sorted(sample_table("embeddings"), key=lambda row: row["vec_id"])
        ]
    )
    assert (
        verify_and_compute_recall(
            jobs.embedding_neighbours(spark, sample_dir).collect(),
            matrix,
            range(0, len(matrix), 50),
        )
        >= 0.9
    )


@pytest.mark.parametrize("n_centres", [60, 3000], ids=["clustered", "unstructured"])
def test_recall_across_cells_shards_and_query_blocks(spark, monkeypatch, n_centres):
    monkeypatch.setattr("reelrank.llm.neighbours.BLOCK_QUERIES", 64)
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(n_centres, 48)), 3000 // n_centres, axis=0)
    matrix = (
        (centres + 0.3 * rng.normal(size=(3000, 48))).astype(np.float32).astype(float)
    )
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 25 = 0"), shard_vectors=200
    ).collect()
    assert verify_and_compute_recall(rows, matrix, range(0, 3000, 25)) >= 0.95


def test_breaks_similarity_ties_by_lowest_id(spark):
    vectors_df = create_vectors_df(
        spark, [(i, [1.0, 2.0, 3.0] if i % 2 else [2.0, 4.0, 6.0]) for i in range(2000)]
    )
    rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (2, 1999)"), k=3, shard_vectors=100
    ).collect()
    assert [row.vec_id for row in sorted(rows)] == [0, 1, 3, 0, 1, 2]


def test_excludes_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e38, 3e38]),
        (2, [3e38, 3e38]),
        (3, [-1e-40, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)]
    )
    rows = sorted(
        nearest_neighbours(vectors_df, vectors_df, confidence=0.9999).collect()
    )
    assert [row[:3] for row in rows] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row.score for row in rows[:2]] == pytest.approx([math.sqrt(0.5), -1])


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    for vectors_df, query_df in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert nearest_neighbours(vectors_df, query_df).collect() == []
