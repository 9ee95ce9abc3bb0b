"""Top-k scoring of user-movie pairs without materializing the full cross join.

Tasks multiply batches of user vectors by the movie matrix, mask each user's rated movies, and
emit only the top results. A catalogue within the size limit is broadcast. A larger one is sharded:
each (user block, movie shard) tile is scored separately, and the per-shard results are merged.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import TOP_K, SEED
from reelrank.functions.hashing import hash_bucket, uniform_draw
from reelrank.functions.vectors import score_sort_key, divide, length
from reelrank.kernels.arrays import flatten_list_column, to_matrix
from reelrank.kernels.matching import ExactSearch, Pairs
from reelrank.kernels.shortlists import ShortlistSearch
from reelrank.operators.joins import join_lookup
from reelrank.operators.model import FactorModel
from reelrank.operators.partitioning import explode_range, pieces
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.ratings import (
    get_distinct_users,
    select_movie_ids,
    select_rating_pairs,
)
from reelrank.sources.scratch import materialize

# Maximum movie vectors held by one task, and the number of users scored against a shard at a time.
SHARD_MOVIES = 200_000
BLOCK_USERS = 50_000

# Number of pivots (sampled user vectors) that each get a shortlist in an approximate search.
NUM_PIVOTS = 64

MATCH_SCHEMA = "user_id bigint, list_position int, movie_id bigint, prediction double"

# Given sorted movie ids, their vectors and batches of (user_id, features, rated), yields matches.
Matcher = Callable[
    [np.ndarray, np.ndarray, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def find_top_k_movies(
    model: FactorModel,
    ratings: DataFrame,
    k: int = TOP_K,
    *,
    decimals: int | None = None,
    raters_only: bool = True,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies by prediction, breaking ties by lower ``movie_id``.

    If ``decimals`` is set, predictions equal to that many places are tied. If ``raters_only`` is true,
    users without a row in ``ratings`` are excluded.
    """
    return _lists(
        model,
        ratings,
        k,
        partial(ExactSearch, decimals=decimals),
        decimals,
        raters_only,
    )


def find_approx_top_k_movies(
    model: FactorModel, ratings: DataFrame, k: int = TOP_K, seed: int = SEED
) -> DataFrame:
    """Approximate :func:`find_top_k_movies` by scoring most users only against a similar pivot's shortlist.

    The cost per user grows with the square root of the catalogue size. Predictions are exact and lists are full-length.
    """
    pivots = sample_vectors(
        normalize_vectors(model.users, model.rank), "user_id", NUM_PIVOTS, seed
    )
    if not len(pivots):
        return find_top_k_movies(model, ratings, k)
    return _lists(
        model,
        ratings,
        k,
        partial(ShortlistSearch, pivots=to_matrix(pivots["features"], model.rank)),
    )


def find_top_k_users(
    model: FactorModel, ratings: DataFrame, k: int = TOP_K, *, raters_only: bool = True
) -> DataFrame:
    """Return each movie's top ``k`` users by prediction, excluding its raters and breaking ties by lower ``user_id``."""
    matches, _ = _scan(model, ratings, partial(_match_users, k), raters_only)
    return top_k_per_group(matches, ["movie_id"], [F.desc("prediction"), "user_id"], k)


def normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """L2-normalize ``features`` so that dot products are cosine similarities. Zero vectors are dropped."""
    nonzero_vectors = vectors.withColumn("_length", length("features", rank)).filter(
        F.col("_length") > 0
    )
    return nonzero_vectors.withColumn(
        "features", divide("features", "_length", rank)
    ).drop("_length")


def sample_vectors(vectors: DataFrame, key: str, size: int, seed: int) -> pa.Table:
    """Collect a reproducible random sample of at most ``size`` rows to the driver."""
    return vectors.orderBy(uniform_draw(seed, key), key).limit(size).toArrow()


def _lists(
    model: FactorModel,
    ratings: DataFrame,
    k: int,
    make_search: Callable,
    decimals: int | None = None,
    raters_only: bool = True,
) -> DataFrame:
    matches, is_sharded = _scan(
        model, ratings, partial(_match_movies, make_search, k), raters_only
    )
    if not is_sharded:
        return matches
    return top_k_per_group(
        matches,
        ["user_id"],
        [score_sort_key("prediction", decimals).desc(), "movie_id"],
        k,
    )


def _scan(
    model: FactorModel, ratings: DataFrame, matcher: Matcher, raters_only: bool
) -> tuple[DataFrame, bool]:
    """Apply ``matcher`` to all users and movies. Return the matches and whether the catalogue was sharded."""
    catalogue = model.movies.limit(SHARD_MOVIES + 1).toArrow()
    if len(catalogue) > SHARD_MOVIES:
        return _score_shards(model, ratings, matcher, raters_only), True
    spark = ratings.sparkSession
    broadcast_catalogue = spark.sparkContext.broadcast(
        _extract_ids_and_vectors(catalogue, model.rank)
    )
    # Collect only candidate movies, so each user's rated set is bounded by the catalogue size checked above.
    candidates = spark.createDataFrame(catalogue.select(["movie_id"])).withColumn(
        "offered", F.col("movie_id")
    )
    rated_sets = (
        select_rating_pairs(ratings)
        .join(F.broadcast(candidates), "movie_id", "left")
        .groupBy("user_id")
        .agg(F.collect_set("offered").alias("rated"))
    )
    # Use a sort-merge join: the sets are already partitioned by user and are far larger than Spark estimates.
    users = model.users.join(
        rated_sets.hint("merge"), "user_id", "inner" if raters_only else "left"
    )
    return (
        users.mapInArrow(
            lambda batches: matcher(*broadcast_catalogue.value, batches), MATCH_SCHEMA
        ),
        False,
    )


def _score_shards(
    model: FactorModel, ratings: DataFrame, matcher: Matcher, raters_only: bool
) -> DataFrame:
    rank = model.rank
    movies = materialize(model.movies)
    users = materialize(
        model.for_users(get_distinct_users(ratings)).users
        if raters_only
        else model.users
    )
    n_shards = pieces(movies.count(), SHARD_MOVIES)
    n_blocks = pieces(users.count(), BLOCK_USERS)
    shard = hash_bucket("movie_id", n_shards).alias("shard")
    block = hash_bucket("user_id", n_blocks).alias("block")
    rated_sets = (
        join_lookup(
            select_rating_pairs(ratings),
            select_movie_ids(movies),
            "movie_id",
            "left_semi",
        )
        .groupBy("user_id", shard)
        .agg(F.collect_set("movie_id").alias("rated"))
    )
    user_side = users.select("*", block, explode_range(n_shards).alias("shard")).join(
        rated_sets, ["user_id", "shard"], "left"
    )
    movie_side = movies.select("*", shard, explode_range(n_blocks).alias("block"))

    def match_tile(tile_users: pa.Table, tile_movies: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            matcher(*_extract_ids_and_vectors(tile_movies, rank), [tile_users])
        )

    tiles = user_side.groupBy("block", "shard").cogroup(
        movie_side.groupBy("block", "shard")
    )
    return tiles.applyInArrow(match_tile, MATCH_SCHEMA)


def _extract_ids_and_vectors(
    movies: pa.Table, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    sorted_movies = movies.sort_by("movie_id")
    return sorted_movies["movie_id"].to_numpy(), to_matrix(
        sorted_movies["features"], rank
    )


def _match_movies(
    make_search: Callable,
    k: int,
    movies: np.ndarray,
    vectors: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    search = make_search(vectors)
    for batch in batches:
        matches = search.best(
            to_matrix(batch["features"], vectors.shape[1]),
            _get_rated_indices(batch, movies),
            k,
        )
        yield _build_match_batch(
            batch["user_id"].to_numpy()[matches.query],
            matches.position,
            movies[matches.target],
            matches.score,
        )


def _match_users(
    k: int, movies: np.ndarray, vectors: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (unsorted_batch.sort_by("user_id") for unsorted_batch in batches):
        user_indices, movie_indices = _get_rated_indices(batch, movies)
        matches = ExactSearch(to_matrix(batch["features"], vectors.shape[1])).best(
            vectors, (movie_indices, user_indices), k
        )
        yield _build_match_batch(
            batch["user_id"].to_numpy()[matches.target],
            matches.position,
            movies[matches.query],
            matches.score,
        )


def _get_rated_indices(batch: pa.RecordBatch, movies: np.ndarray) -> Pairs:
    user_indices, rated_movie_ids = flatten_list_column(batch["rated"])
    return user_indices, np.searchsorted(movies, rated_movie_ids)


def _build_match_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["user_id", "list_position", "movie_id", "prediction"]
    )
