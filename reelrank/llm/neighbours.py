"""Approximate cosine nearest neighbour search with a small index of stable projections (SRS; Sun et al., 2014).

Unit vectors are projected onto a few Gaussian directions, so the ratio of projected to true squared
distance follows a chi-square distribution. The search scans points in order of projected distance,
scores each on the full vectors, and terminates early once any point as close as the current k-th best
would have been seen with high probability.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import hash_bucket, uniform_draw
from reelrank.kernels.arrays import to_matrix, to_vector_column
from reelrank.llm.kd_tree import KdTree
from reelrank.llm.words import sizes_to_offsets, expand_ranges
from reelrank.operators.partitioning import explode_range, pieces
from reelrank.operators.ranking import top_k_per_group
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import materialize

# The upper levels of the kd-tree partition the space into cells, and are fitted on a fixed-size sample per cell.
MAX_CELLS = 4096
SAMPLES_PER_CELL = 32

LEAF_POINTS = 64

# Approximate maximum number of queries that a task runs against one shard.
BLOCK_QUERIES = 16_384

# Added to squared distances so that ties are not lost to floating-point rounding.
ROUNDING_TOLERANCE = 1e-12

NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"


class SearchConfig(NamedTuple):
    """Search parameters. ``stretch`` is the chi-square quantile used for early termination."""

    directions: np.ndarray
    k: int
    stretch: float

    def unpack(
        self, embeddings: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embeddings as a matrix, their L2 norms, and the projections of their unit vectors."""
        vectors = to_matrix(embeddings, len(self.directions))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return vectors, norms, vectors @ self.directions / norms[:, None]

    def reach(self, score: float) -> float:
        """Return the pruning bound: the squared projected distance a vector with this cosine is unlikely to exceed."""
        return self.stretch * (2 - 2 * score + ROUNDING_TOLERANCE)

    def in_shard(self, points: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's top ``k`` neighbours in a shard that meet its minimum score (``floor``)."""
        points = points.sort_by("vec_id")
        ids = points["vec_id"].to_numpy()
        query_ids = queries["query_id"].to_numpy()
        vectors, norms, projected = self.unpack(points["embedding"])
        tree = KdTree(projected, LEAF_POINTS)
        results = [(query_ids[:0], ids[:0], np.empty(0))]
        query_rows = zip(
            query_ids,
            queries["floor"].to_numpy(),
            *self.unpack(queries["embedding"]),
            strict=True,
        )
        for query_id, min_score, query_vector, query_norm, query_point in query_rows:
            best_ids, best_scores = ids[:0], np.empty(0)
            for rows, distances in tree.nearest_first(query_point):
                if distances[0] > self.reach(min_score):
                    break
                scores = np.einsum(
                    "ij,j->i", vectors.take(rows, axis=0), query_vector
                ) / (norms[rows] * query_norm)
                if scores.max() < min_score:
                    continue
                mask = (scores >= min_score) & (ids[rows] != query_id)
                best_ids = np.append(best_ids, ids[rows[mask]])
                best_scores = np.append(best_scores, scores[mask])
                top_k = np.lexsort((best_ids, -best_scores))[: self.k]
                best_ids = best_ids[top_k]
                best_scores = best_scores[top_k]
                min_score = best_scores[-1] if len(top_k) == self.k else min_score
            results.append((np.full(len(best_ids), query_id), best_ids, best_scores))
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["query_id", "vec_id", "score"],
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    n_projections: int = 8,
    confidence: float = 0.98,
    shard_vectors: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches its own id. Scores
    are exact cosine similarities, ties go to the lower id, and each true neighbour is found with a
    probability of at least ``confidence``.

    The upper levels of a kd-tree are fitted on a sample of at most 131,072 projections and partition all
    vectors into cells; cells larger than ``shard_vectors`` are split into shards. Tasks build the lower
    levels. Each query first searches one shard of its own cell, then only the shards that the early
    termination bound cannot prune. Pruning is less effective when the vectors have little structure.

    Rows are dropped if their id is null, or their vector is null, zero, not of the most common dimension,
    or has a null or non-finite component. Rows are deduplicated, other columns are ignored, and empty
    input gives an empty result.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1.")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(
        queries
    ).withColumnRenamed("vec_id", "query_id")
    most_common = (
        vectors.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if most_common is None:
        return _select_top_k(
            create_literal_df(vectors.sparkSession, [], NEIGHBOUR_SCHEMA), k
        )
    dimension, n_vectors = most_common
    directions = np.random.default_rng(seed).standard_normal((dimension, n_projections))
    config = SearchConfig(directions, k, chi_square_quantile(confidence, n_projections))
    vectors, queries = (
        df.filter(F.size("embedding") == dimension) for df in (vectors, queries)
    )

    # Among identical vectors, only the k + 1 lowest ids can appear in any result, so the rest are not indexed.
    id_rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    indexed = (
        vectors.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
        .distinct()
    )
    cell_tree = _fit_cells(vectors, n_vectors, shard_vectors, config, seed)
    indexed = materialize(indexed.withColumn("cell", _assign_cell(cell_tree, config)))
    queries = materialize(
        queries.distinct().withColumn("cell", _assign_cell(cell_tree, config))
    )
    n_shards = np.ones(cell_tree.n_leaves, np.int64)
    for cell, size in indexed.groupBy("cell").count().collect():
        n_shards[cell] = pieces(size, shard_vectors)

    indexed = indexed.withColumn("shard", _assign_shard("vec_id", n_shards))
    queries = queries.withColumns(
        {"shard": _assign_shard("query_id", n_shards), "floor": F.lit(-math.inf)}
    )
    query_counts = dict(queries.groupBy("cell").count().collect())
    max_local_queries = max(
        (pieces(size, int(n_shards[cell])) for cell, size in query_counts.items()),
        default=0,
    )
    local_results = materialize(
        _search_shards(indexed, queries, config, int(n_shards.sum()), max_local_queries)
    )
    kth_scores = (
        _select_top_k(local_results, k)
        .filter(F.col("rank") == k)
        .select("query_id", "score")
    )
    bounded_queries = queries.join(kth_scores, "query_id", "left").withColumn(
        "floor", F.coalesce("score", "floor")
    )
    routed_queries = _route_to_other_shards(
        bounded_queries, cell_tree, n_shards, config
    )
    routed_results = _search_shards(
        indexed, routed_queries, config, int(n_shards.sum()), sum(query_counts.values())
    )
    return _select_top_k(local_results.unionByName(routed_results), k)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert the chi-square CDF by bisection."""

    def cdf(x: float) -> float:
        powers = (degrees_of_freedom / 2 + step for step in range(int(x) + 50))
        return sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding",
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
    )
    is_valid = F.col("vec_id").isNotNull() & (
        F.nullif(squared_norm, F.lit(0.0)) < math.inf
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _fit_cells(
    vectors: DataFrame,
    n_vectors: int,
    shard_vectors: int,
    config: SearchConfig,
    seed: int,
) -> KdTree:
    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return to_vector_column(config.unpack(embeddings)[2])

    n_samples = SAMPLES_PER_CELL * min(pieces(n_vectors, shard_vectors), MAX_CELLS)
    oversampled = vectors.withColumn("draw", uniform_draw(seed, "vec_id")).filter(
        F.col("draw") < 2 * n_samples / n_vectors
    )
    sample = (
        oversampled.select("draw", project("embedding").alias("point"))
        .orderBy("draw")
        .limit(n_samples)
        .toArrow()
    )
    return KdTree(
        to_matrix(sample["point"], config.directions.shape[1]), SAMPLES_PER_CELL
    )


def _assign_cell(cell_tree: KdTree, config: SearchConfig) -> Column:
    @F.arrow_udf("int")
    def find_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(cell_tree.leaf_of(config.unpack(embeddings)[2]), pa.int32())

    return find_leaf("embedding")


def _assign_shard(id_column: str, n_shards: np.ndarray) -> Column:
    offset, count = (
        F.lit(per_cell)[F.col("cell")]
        for per_cell in (sizes_to_offsets(n_shards), n_shards)
    )
    return offset + F.pmod(F.hash(id_column), count)


def _route_to_other_shards(
    queries: DataFrame, cell_tree: KdTree, n_shards: np.ndarray, config: SearchConfig
) -> DataFrame:
    """Replicate each query to every shard within its pruning bound, except the one already searched."""
    queries = queries.select("query_id", "embedding", "floor", "shard")
    shard_offsets = sizes_to_offsets(n_shards)

    def replicate_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = pieces(BLOCK_QUERIES, int(shard_offsets[-1]))
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            target_shards = []
            points = config.unpack(chunk["embedding"])[2]
            for point, min_score, local_shard in zip(
                points,
                chunk["floor"].to_numpy(),
                chunk["shard"].to_numpy(),
                strict=True,
            ):
                candidate_cells = np.flatnonzero(
                    cell_tree.leaf_distances(point) <= config.reach(min_score)
                )
                shards = expand_ranges(
                    shard_offsets[candidate_cells], n_shards[candidate_cells]
                )
                target_shards.append(shards[shards != local_shard])
            replicated = chunk.drop_columns("shard").take(
                np.repeat(np.arange(len(chunk)), list(map(len, target_shards)))
            )
            yield replicated.append_column(
                "shard", pa.array(np.concatenate(target_shards))
            )

    return queries.mapInArrow(replicate_queries, queries.schema)


def _search_shards(
    indexed: DataFrame,
    queries: DataFrame,
    config: SearchConfig,
    n_shards: int,
    max_queries: int,
) -> DataFrame:
    """Search each shard one block of queries at a time. ``max_queries`` is the maximum query count per shard."""
    n_blocks = pieces(max_queries, BLOCK_QUERIES)

    def search_block(points: pa.Table, block_queries: pa.Table) -> pa.Table:
        return config.in_shard(points, block_queries)

    sides = (
        indexed.select(
            "shard", explode_range(n_blocks).alias("block"), "vec_id", "embedding"
        ),
        queries.select(
            "shard",
            hash_bucket("query_id", n_blocks).alias("block"),
            "query_id",
            "embedding",
            "floor",
        ),
    )
    point_groups, query_groups = (
        side.repartition(2 * n_shards, "shard", "block").groupBy("shard", "block")
        for side in sides
    )
    return point_groups.cogroup(query_groups).applyInArrow(
        search_block, NEIGHBOUR_SCHEMA
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
