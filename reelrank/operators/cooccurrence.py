"""Item-item co-occurrence: movies rated by the same users, computed from user histories alone.

The co-occurrence counts form a symmetric movie-by-movie matrix, whose upper triangle is computed in
square tiles. Each task accumulates the histories of its partition of users into one tile, and only tiles
are shuffled. This avoids generating a row per pair of a user's movies or truncating histories, and
spreads hot movies across all tasks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import TOP_K, MIN_SUPPORT_THRESHOLD
from reelrank.functions.hashing import hash_bucket
from reelrank.kernels.arrays import sum_by_key
from reelrank.kernels.cooccurrence import accumulate_cooccurrences
from reelrank.kernels.matching import top_k_indices
from reelrank.operators.joins import join_lookup
from reelrank.operators.partitioning import pieces, choose_task_count
from reelrank.operators.ranking import add_row_numbers, top_k_per_group
from reelrank.operators.ratings import (
    filter_min_support,
    compute_movie_rating_stats,
    select_rating_pairs,
)
from reelrank.sources.scratch import materialize

# A tile spans at most this many movies per dimension (64 MB of counts), and is shuffled in row stripes.
TILE_MOVIES = 4096
MIN_STRIPES = 32

# Minimum and maximum number of ratings that one task accumulates into its tile.
TASK_RATINGS = (100_000, 10_000_000)

STRIPE_KEY = ["row_shard", "column_shard", "first"]
STRIPE_SCHEMA = "row_shard int, column_shard int, first int, counts binary"
OVERLAP_SCHEMA = "movie_id bigint, other_movie_id bigint, n_both bigint, overlap double"


def top_cooccurring_movies(
    ratings: DataFrame, k: int = TOP_K, more_than: int = MIN_SUPPORT_THRESHOLD
) -> DataFrame:
    """Return each movie's ``k`` most similar movies, considering only those with more than ``more_than`` ratings.

    ``n_both`` counts the users who rated both movies. ``overlap`` is the Jaccard similarity: ``n_both``
    divided by the number of users who rated either.
    """
    supported_movies = filter_min_support(
        compute_movie_rating_stats(ratings), more_than
    )
    indexed_movies = add_row_numbers(supported_movies, ["movie_id"], "index", first=0)
    n_movies, n_ratings = indexed_movies.agg(F.count("*"), F.sum("n_ratings")).first()
    n_shards = pieces(n_movies, TILE_MOVIES)
    width = pieces(n_movies, n_shards)
    shard = F.floor(F.col("index") / width).cast("int")
    slot = (F.col("index") % width).cast("smallint")
    movie_slots = indexed_movies.select(
        "movie_id", shard.alias("shard"), slot.alias("slot")
    )
    histories = materialize(
        join_lookup(select_rating_pairs(ratings), movie_slots, "movie_id")
        .groupBy("user_id", "shard")
        .agg(F.sort_array(F.collect_set("slot")).alias("slots"))
    )
    shard_movies = (
        histories.select("shard", F.explode("slots").alias("slot"))
        .groupBy("shard", "slot")
        .agg(F.count("*").alias("n_raters"))
        .join(movie_slots, ["shard", "slot"])
        .groupBy("shard")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", "movie_id", "n_raters"))
            ).alias("movies")
        )
    )
    n_tasks = choose_task_count(
        ratings.sparkSession,
        (n_ratings or 0) * n_shards,
        *TASK_RATINGS,
        bulky_output=True,
    )
    candidates = (
        _count_shared_raters(histories, n_shards, width, n_tasks)
        .join(shard_movies.toDF("row_shard", "row_movies"), "row_shard")
        .join(shard_movies.toDF("column_shard", "column_movies"), "column_shard")
        .mapInArrow(partial(_top_k_from_stripes, width, k), OVERLAP_SCHEMA)
    )
    top_matches = top_k_per_group(
        candidates, ["movie_id"], [F.desc("overlap"), "other_movie_id"], k
    )
    return top_matches.select(
        "movie_id", "list_position", "other_movie_id", "n_both", "overlap"
    )


def _count_shared_raters(
    histories: DataFrame, n_shards: int, width: int, n_tasks: int
) -> DataFrame:
    """Return the co-occurrence counts as tile stripes, given each user's ``slots`` in each movie ``shard``."""
    row_histories = histories.toDF("user_id", "row_shard", "rows")
    if n_shards == 1:
        tile_inputs = row_histories.withColumn("column_shard", F.col("row_shard"))
    else:
        tile_inputs = row_histories.join(
            histories.toDF("user_id", "column_shard", "columns"), "user_id"
        )
        tile_inputs = tile_inputs.filter("row_shard <= column_shard")
    n_tiles = n_shards * (n_shards + 1) // 2
    tile_id = F.expr("column_shard * (column_shard + 1) DIV 2 + row_shard")
    tasks_per_tile = pieces(n_tasks, n_tiles)
    partition_id = tile_id * tasks_per_tile + hash_bucket("user_id", tasks_per_tile)
    stripe_height = pieces(width, max(MIN_STRIPES, tasks_per_tile))
    return (
        tile_inputs.repartitionById(n_tiles * tasks_per_tile, partition_id.cast("int"))
        .mapInArrow(partial(_count_tile, width, stripe_height), STRIPE_SCHEMA)
        .repartition(*STRIPE_KEY)
        .sortWithinPartitions(*STRIPE_KEY)
        .mapInArrow(_sum_stripes, STRIPE_SCHEMA)
    )


def _count_tile(
    width: int, stripe: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((width, width), np.int32)
    tile_key = None
    for batch in batches:
        tile_key = batch["row_shard"][0].as_py(), batch["column_shard"][0].as_py()
        accumulate_cooccurrences(
            counts,
            batch["rows"],
            None if tile_key[0] == tile_key[1] else batch["columns"],
        )
    if tile_key is not None:
        for first_row in range(0, width, stripe):
            yield _stripe_row(
                (*tile_key, first_row),
                counts[
                    first_row : first_row + stripe,
                    _first_column(*tile_key, first_row) :,
                ],
            )


def _first_column(row_shard: int, column_shard: int, first_row: int) -> int:
    """Return a stripe's first stored column. In a diagonal tile, all columns before ``first_row`` are empty."""
    return first_row if row_shard == column_shard else 0


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, counts in sum_by_key(batches, STRIPE_KEY, "counts", np.int32):
        yield _stripe_row(key, counts)


def _stripe_row(key: tuple[int, int, int], counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*(np.int32([value]) for value in key), [counts.tobytes()]],
        names=[*STRIPE_KEY, "counts"],
    )


def _top_k_from_stripes(
    width: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for stripe in batch.to_struct_array():
            key = [stripe[name].as_py() for name in STRIPE_KEY]
            counts = np.frombuffer(stripe["counts"].as_buffer(), np.int64).reshape(
                -1, width - _first_column(*key)
            )
            row_movies = stripe["row_movies"].values.slice(
                stripe["first"].as_py(), len(counts)
            )
            column_movies = stripe["column_movies"].values[_first_column(*key) :]
            _, movie_ids, n_raters = (
                field.to_numpy() for field in row_movies.flatten()
            )
            _, other_ids, n_other_raters = (
                field.to_numpy() for field in column_movies.flatten()
            )
            n_both = counts[: len(movie_ids), : len(other_ids)]
            jaccard = n_both / (n_raters[:, None] + n_other_raters - n_both)
            yield _top_k_per_row(movie_ids, other_ids, n_both, jaccard, k)
            yield _top_k_per_row(other_ids, movie_ids, n_both.T, jaccard.T, k)


def _top_k_per_row(
    movie_ids: np.ndarray,
    other_ids: np.ndarray,
    n_both: np.ndarray,
    jaccard: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    top_indices = top_k_indices(
        np.ascontiguousarray(np.where(n_both > 0, jaccard, -np.inf)), k
    )
    row_idx = np.nonzero(top_indices >= 0)[0]
    col_idx = top_indices[top_indices >= 0]
    columns = [
        movie_ids[row_idx],
        other_ids[col_idx],
        n_both[row_idx, col_idx],
        jaccard[row_idx, col_idx],
    ]
    return pa.record_batch(
        columns, names=["movie_id", "other_movie_id", "n_both", "overlap"]
    )
