"""Tag-based recommendations for cold-start movies, which have too few ratings for a factor model."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import LIKED_RATING_THRESHOLD, TOP_K
from reelrank.kernels.arrays import flatten_list_column
from reelrank.kernels.tag_profiles import ProfileSearch
from reelrank.operators.joins import join_lookup
from reelrank.operators.ranking import top_k_per_group
from reelrank.operators.ratings import (
    RATING_KEY_COLUMNS,
    select_movie_ids,
    select_rating_pairs,
)
from reelrank.operators.tags import count_tag_votes
from reelrank.sources.scratch import materialize

# Per-task limits on tag profile entries and on movie-to-candidate cosine similarities.
TASK_ENTRIES = 2_000_000
TASK_COSINES = 1 << 24

# Scores equal to this many decimal places are tied.
SCORE_DECIMALS = 9

RECOMMENDATION_COLUMNS = {
    "user_id": "bigint",
    "list_position": "int",
    "movie_id": "bigint",
    "score": "double",
}


def recommend_by_tags(
    tags: DataFrame, ratings: DataFrame, catalogue: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unrated candidates by tag similarity to the movies that they liked.

    ``catalogue`` has one ``(movie_id, rare)`` row per movie, and the rare movies are the candidates. A movie's
    profile counts the users per tag, and a score is the sum of the cosine similarities to all liked profiles.
    Only positive scores are returned, with ties broken by lower ``movie_id``.

    If the similarities fit within the per-task limits, they are held in memory and only sets of movie ids
    are shuffled. Larger catalogues fall back to joins, which give the same results.
    """
    tag_weights = _build_shared_tag_weights(tags, catalogue)
    n_entries, n_movies, n_candidates = tag_weights.agg(
        F.count("*"),
        F.count_distinct("movie_id"),
        F.count_distinct(F.when(F.col("rare"), F.col("movie_id"))),
    ).first()
    fits_in_memory = (
        n_entries <= TASK_ENTRIES and n_movies * n_candidates <= TASK_COSINES
    )
    return (
        _recommend_in_memory(tag_weights, ratings, k)
        if fits_in_memory
        else _recommend_with_joins(tag_weights, ratings, k)
    )


def _build_shared_tag_weights(tags: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return L2-normalized tag profiles as ``(movie_id, tag, weight, rare)``, with ``tag`` as a numeric id.

    Only tags that a candidate shares with another movie are kept.
    """
    votes = materialize(
        join_lookup(
            count_tag_votes(tags), materialize(catalogue), "movie_id", skewed_like=tags
        )
    )
    norms = votes.groupBy("movie_id").agg(
        F.sqrt(F.sum(F.pow("n_users", 2))).alias("length")
    )
    tag_usage = votes.groupBy("tag").agg(
        (F.bool_or("rare") & (F.count("*") > 1)).alias("shared")
    )
    shared_tags = materialize(
        tag_usage.filter("shared").select(
            "tag", F.monotonically_increasing_id().alias("number")
        )
    )
    votes_with_norms = join_lookup(
        join_lookup(votes, shared_tags, "tag"), norms, "movie_id", skewed_like=votes
    )
    return materialize(
        votes_with_norms.selectExpr(
            "movie_id", "number AS tag", "n_users / length AS weight", "rare"
        )
    )


def _recommend_in_memory(
    tag_weights: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    table = tag_weights.toArrow().sort_by("tag")
    broadcast_profiles = ratings.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )
    is_liked = F.col("rating") >= LIKED_RATING_THRESHOLD
    is_rare = F.col("rare")
    histories = (
        ratings.join(
            F.broadcast(tag_weights.select("movie_id", "rare").distinct()), "movie_id"
        )
        .filter(is_liked | is_rare)
        .groupBy("user_id")
        .agg(
            F.collect_set(F.when(is_liked, F.col("movie_id"))).alias("liked"),
            F.collect_set(F.when(is_rare, F.col("movie_id"))).alias("barred"),
        )
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ProfileSearch(*broadcast_profiles.value)
        for batch in batches:
            pairs = flatten_list_column(batch["liked"]), flatten_list_column(
                batch["barred"]
            )
            matches = search.best(len(batch), *pairs, k, SCORE_DECIMALS)
            user_ids = batch["user_id"].to_numpy()[matches.query]
            movie_ids = search.candidates[matches.target]
            yield pa.record_batch(
                [user_ids, matches.position, movie_ids, matches.score],
                names=list(RECOMMENDATION_COLUMNS),
            )

    return histories.mapInArrow(
        match_batches, ", ".join(map(" ".join, RECOMMENDATION_COLUMNS.items()))
    )


def _recommend_with_joins(
    tag_weights: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Score candidates by their dot product with the sum of each user's liked profiles.

    This equals the sum of the cosine similarities, without generating movie pairs.
    """
    liked_pairs = select_rating_pairs(
        ratings.filter(F.col("rating") >= LIKED_RATING_THRESHOLD)
    ).distinct()
    liked_tag_weights = join_lookup(
        liked_pairs, tag_weights, "movie_id", skewed_like=ratings
    )
    user_profiles = materialize(
        liked_tag_weights.groupBy("user_id", "tag").agg(F.sum("weight").alias("taste"))
    )
    candidate_weights = tag_weights.filter("rare")
    scores = (
        join_lookup(user_profiles, candidate_weights, "tag")
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(F.expr("sum(taste * weight) AS score"))
    )
    rated_pairs = join_lookup(
        select_rating_pairs(ratings),
        select_movie_ids(candidate_weights).distinct(),
        "movie_id",
        "left_semi",
    )
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "movie_id"]
    return top_k_per_group(
        scores.join(rated_pairs, list(RATING_KEY_COLUMNS), "left_anti"),
        ["user_id"],
        order_by,
        k,
    ).select(*RECOMMENDATION_COLUMNS)
