"""Nearest-neighbour search by cosine similarity of model vectors."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import TOP_K, SEED
from reelrank.functions.vectors import COMPARISON_DECIMALS
from reelrank.kernels.arrays import to_matrix, to_vector_column
from reelrank.kernels.matching import ExactSearch
from reelrank.operators.model import FactorModel
from reelrank.operators.ranking import add_row_numbers, top_k_per_group
from reelrank.operators.scoring import (
    find_top_k_movies,
    find_top_k_users,
    sample_vectors,
    normalize_vectors,
)
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import materialize, release

log = logging.getLogger(__name__)

# Each round sorts the users by several hashes of HASH_BITS sign bits and compares them within windows.
ORDERINGS_PER_ROUND = 4
HASH_BITS = 62
USERS_PER_WINDOW = 512
MAX_ROUNDS = 32

# Number of users whose exact neighbours serve as the ground truth for estimating recall.
RECALL_SAMPLE_SIZE = 256

NEIGHBOUR_COLUMNS = ["user_id", "list_position", "similar_user_id", "similarity"]
NEIGHBOUR_SCHEMA = (
    "user_id bigint, list_position int, similar_user_id bigint, similarity double"
)


def find_similar_movies(
    model: FactorModel, eligible: DataFrame, k: int = TOP_K
) -> DataFrame:
    """For each movie with a non-zero vector, return the top ``k`` other eligible movies by cosine similarity."""
    unit_vectors = normalize_vectors(model.movies, model.rank)
    candidates = unit_vectors.join(eligible, "movie_id", "left_semi")
    neighbours = _find_exact_neighbours(
        unit_vectors, candidates, model.rank, k, COMPARISON_DECIMALS
    )
    return neighbours.toDF(
        "movie_id", "list_position", "similar_movie_id", "similarity"
    )


def find_similar_users(
    model: FactorModel, k: int = TOP_K, target_recall: float = 0.9, seed: int = SEED
) -> DataFrame:
    """For each user with a non-zero vector, return ``k`` approximate nearest neighbours by cosine similarity.

    Users are sorted by a random-hyperplane locality-sensitive hash (Charikar, 2002), which places similar
    users close together, and compared exactly within windows of that order. Windows are assigned by row
    number, so they stay balanced however many users share a vector. Rounds with new orderings run until
    the recall measured on a sample reaches ``target_recall``. The window size is fixed and the rounds are
    capped, so the cost per user is bounded. A warning is logged if the last round misses the target.
    """
    users = materialize(normalize_vectors(model.users, model.rank))
    n_users = users.count()
    window_size = max(USERS_PER_WINDOW, k + 1)
    if n_users < 2:
        return create_literal_df(users.sparkSession, [], NEIGHBOUR_SCHEMA)
    sample = sample_vectors(users, "user_id", RECALL_SAMPLE_SIZE, seed)
    thresholds = _compute_kth_similarity(users, sample, model.rank, k)
    rng = np.random.default_rng(seed)
    neighbours = None
    for round_number in range(1, MAX_ROUNDS + 1):
        hyperplanes = _sample_hyperplanes(
            to_matrix(sample["features"], model.rank), rng
        )
        previous = neighbours
        candidates = _find_window_neighbours(
            users, n_users, hyperplanes, window_size, k
        )
        neighbours = materialize(
            _merge_neighbours(
                candidates if previous is None else candidates.unionByName(previous), k
            )
        )
        if previous is not None:
            release(previous)
        (recall,) = (
            neighbours.join(thresholds, "user_id")
            .selectExpr("avg(int(similarity >= bar))")
            .first()
        )
        log.info(
            "Wave %d has found %.1f%% of the sampled neighbours",
            round_number,
            100 * recall,
        )
        if recall >= target_recall:
            return neighbours
    log.warning(
        "Only %.1f%% of the sampled neighbours were found in %d waves",
        100 * recall,
        MAX_ROUNDS,
    )
    return neighbours


def _find_exact_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    rank: int,
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Find each query's top ``k`` targets, both ``(id, features)``. Self-matches are excluded by marking them as rated."""
    model = FactorModel(
        queries.toDF("user_id", "features"), targets.toDF("movie_id", "features"), rank
    )
    return find_top_k_movies(
        model, _build_self_pairs(model.users), k, decimals=decimals
    )


def _compute_kth_similarity(
    users: DataFrame, sample: pa.Table, rank: int, k: int
) -> DataFrame:
    """Return ``(user_id, bar)``, where ``bar`` is the similarity of each sampled user's exact ``k``-th neighbour."""
    sampled_users = users.sparkSession.createDataFrame(sample)
    model = FactorModel(users, sampled_users.toDF("movie_id", "features"), rank)
    exact_neighbours = find_top_k_users(
        model, _build_self_pairs(sampled_users), k, raters_only=False
    )
    return materialize(
        exact_neighbours.groupBy(F.col("movie_id").alias("user_id")).agg(
            F.min("prediction").alias("bar")
        )
    )


def _build_self_pairs(users: DataFrame) -> DataFrame:
    return users.select("user_id", F.col("user_id").alias("movie_id"))


def _sample_hyperplanes(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw hyperplanes that bisect random pairs of sampled users, so that the splits follow the data distribution."""
    first, second = rng.choice(sample, (2, ORDERINGS_PER_ROUND, HASH_BITS))
    return first - second


def _find_window_neighbours(
    users: DataFrame, n_users: int, hyperplanes: np.ndarray, window_size: int, k: int
) -> DataFrame:
    """Find each user's ``k`` nearest neighbours within their window of each ordering."""
    rank = hyperplanes.shape[-1]

    @F.arrow_udf("array<bigint>")
    def compute_hash_codes(features: pa.Array) -> pa.Array:
        sign_bits = to_matrix(features, rank) @ hyperplanes.mT > 0
        return to_vector_column((sign_bits @ (1 << np.arange(HASH_BITS))).T)

    hashed = users.select(
        "*", F.posexplode(compute_hash_codes("features")).alias("ordering", "code")
    )
    numbered = add_row_numbers(
        hashed, ["ordering", "code", "user_id"], "place", first=0
    )
    # The last window takes the remainder, so that no window is undersized.
    window_number = F.least(
        F.floor(F.col("place") % n_users / window_size),
        F.lit(n_users // window_size - 1),
    )
    windowed = numbered.select(
        "user_id", "features", "ordering", window_number.alias("window")
    )
    windows = windowed.groupBy("ordering", "window")
    return windows.applyInArrow(
        lambda members: _match_window(members, rank, k), NEIGHBOUR_SCHEMA
    )


def _match_window(members: pa.Table, rank: int, k: int) -> pa.Table:
    sorted_members = members.sort_by("user_id")
    ids = sorted_members["user_id"].to_numpy()
    vectors = to_matrix(sorted_members["features"], rank)
    matches = ExactSearch(vectors).best(vectors, barred=np.diag_indices(len(ids)), k=k)
    return pa.table(
        [ids[matches.query], matches.position, ids[matches.target], matches.score],
        NEIGHBOUR_COLUMNS,
    )


def _merge_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates and keep each user's top ``k``. A user has at most ``k`` candidates per ordering."""
    deduplicated = candidates.drop("list_position").repartition("user_id").distinct()
    return top_k_per_group(
        deduplicated, ["user_id"], [F.desc("similarity"), "similar_user_id"], k
    ).select(*NEIGHBOUR_COLUMNS)
