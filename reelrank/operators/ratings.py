"""Projections, filters and statistics of ratings: rows of ``(user_id, movie_id, rating)``.

Ratings may contain duplicates. A user may rate a movie many times, and every row counts unless stated otherwise.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import MIN_SUPPORT_THRESHOLD
from reelrank.operators.joins import MAX_HOT_KEYS, find_hot_keys, join_lookup
from reelrank.operators.partitioning import choose_task_count
from reelrank.operators.ranking import top_k_overall
from reelrank.sources.scratch import materialize

RATING_KEY_COLUMNS = ["user_id", "movie_id"]
RATING_COLUMNS = ["user_id", "movie_id", "rating"]
HISTORY_TYPE = "array<struct<movie_id bigint, times bigint>>"

# Maximum rows of a single user that one task may receive without pre-aggregation.
MAX_GATHERED_ROWS = 500_000

# Minimum and maximum rows per task when partitioning by user. Each task groups and sorts its rows,
# which takes about 350 bytes of memory per row.
ROWS_PER_TASK_RANGE = (50_000, 1_000_000)

# The HyperLogLog sketch has 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def is_complete_rating() -> Column:
    """Return a predicate that is true when ``user_id``, ``movie_id`` and ``rating`` are all non-null."""
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
    )


def as_ratings(
    df: DataFrame,
    user_col: str = "user_id",
    movie_col: str = "movie_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Select and cast columns to the ratings schema, dropping rows where any of the three is null."""
    return df.select(
        F.col(user_col).cast("bigint").alias("user_id"),
        F.col(movie_col).cast("bigint").alias("movie_id"),
        F.col(rating_col).cast("double").alias("rating"),
    ).filter(is_complete_rating())


def append_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Union the complete ratings of both inputs, keeping duplicates."""
    return as_ratings(ratings).unionByName(as_ratings(new_ratings))


def select_user_ids(df: DataFrame) -> DataFrame:
    """Select ``user_id``, keeping duplicates."""
    return df.select("user_id")


def select_movie_ids(df: DataFrame) -> DataFrame:
    """Select ``movie_id``, keeping duplicates."""
    return df.select("movie_id")


def select_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Select ``(user_id, movie_id)``, keeping duplicates."""
    return ratings.select(*RATING_KEY_COLUMNS)


def get_distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids in ``df``."""
    return select_user_ids(df).filter(F.col("user_id").isNotNull()).distinct()


def filter_users(df: DataFrame, users: DataFrame | Iterable[int]) -> DataFrame:
    """Keep the rows belonging to ``users``, given as ids or as a DataFrame of distinct ``user_id`` values."""
    if isinstance(users, DataFrame):
        return join_lookup(df, select_user_ids(users), "user_id", "left_semi").select(
            *df.columns
        )
    id_literals = ", ".join(f"{user_id:d}L" for user_id in users)
    return df.filter(f"user_id IN ({id_literals})" if id_literals else "false")


def filter_min_support(
    df: DataFrame, threshold: int = MIN_SUPPORT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``n_ratings`` is strictly above ``threshold``."""
    return df.filter(F.col("n_ratings") > threshold)


def compute_rating_stats(ratings: DataFrame, key: str) -> DataFrame:
    """Compute the rating count and mean rating per ``key``."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def compute_movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute the rating count and mean rating of each rated movie."""
    return compute_rating_stats(ratings, "movie_id")


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Count each movie's ratings exactly and estimate its distinct users with a fixed-size HyperLogLog sketch."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.least(estimate, F.count("*")).alias("approx_users"),
    )


def compute_rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the rating count and sum per group. Unlike means, these can be re-aggregated."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def split_hot_users(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into those of regular users, which need no pre-aggregation, and those of hot users."""
    hot_user_counts = find_hot_keys(ratings, "user_id")
    # If the hot key list is full and every entry exceeds the threshold, an unlisted user might exceed it too.
    hot_keys_truncated = (
        len(hot_user_counts) >= MAX_HOT_KEYS
        and min(hot_user_counts.values()) > MAX_GATHERED_ROWS
    )
    is_hot = (
        F.lit(True)
        if hot_keys_truncated
        else F.col("user_id").isin(list(hot_user_counts))
    )
    return ratings.filter(~is_hot), ratings.filter(is_hot)


def preaggregate_hot_users(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each hot user's ratings to one row per movie and ``keys``. Other users skip this shuffle.

    ``rating`` is replaced by ``n_ratings`` (the number of ratings the row represents), their ``mean``, and
    ``scatter`` (the sum of squared deviations from that mean).
    """
    regular_ratings, hot_ratings = split_hot_users(ratings)
    aggregated = hot_ratings.groupBy(*RATING_KEY_COLUMNS, *keys).agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean"),
        (F.count("*") * F.var_pop("rating")).alias("scatter"),
    )
    return aggregated.union(
        regular_ratings.select(
            *RATING_KEY_COLUMNS, *keys, F.lit(1), "rating", F.lit(0.0)
        )
    )


def partition_by_user(ratings: DataFrame) -> DataFrame:
    """Repartition the output of :func:`preaggregate_hot_users` by user, in a single balanced shuffle.

    Downstream aggregations and windows by user, or by user and movie, need no further shuffle.
    """
    n_tasks = choose_task_count(
        ratings.sparkSession, ratings.count(), *ROWS_PER_TASK_RANGE
    )
    return preaggregate_hot_users(ratings).repartition(n_tasks, "user_id")


def build_rating_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's movies into a sorted ``history`` array of ``(movie_id, times)``.

    The array has one entry per distinct movie, regardless of how often the user rated it.
    """
    pair_counts = ratings.groupBy(*RATING_KEY_COLUMNS).agg(F.count("*").alias("times"))
    history = F.sort_array(F.collect_list(F.struct("movie_id", "times"))).cast(
        HISTORY_TYPE
    )
    return pair_counts.groupBy("user_id").agg(history.alias("history"))


def get_rated_movies_per_user(ratings: DataFrame) -> DataFrame:
    """Return each user's ``movie_ids`` in ascending order, with one element per rating.

    A hot user's duplicates are shuffled as counts and expanded only in the output row. If even
    that row would be too large, use :func:`build_rating_histories`.
    """
    regular_ratings, hot_ratings = split_hot_users(ratings)
    regular_user_movies = regular_ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids")
    )
    repeated_ids = F.transform(
        "history", lambda entry: F.array_repeat(entry.movie_id, entry.times.cast("int"))
    )
    return regular_user_movies.union(
        build_rating_histories(hot_ratings).select("user_id", F.flatten(repeated_ids))
    )


def get_top_user_ids(
    ratings: DataFrame, k: int = 3, distinct: bool = False
) -> DataFrame:
    """Return the ``k`` largest user ids. Unless ``distinct`` is set, a user can appear once per row."""
    return top_k_overall(
        get_distinct_users(ratings) if distinct else select_user_ids(ratings),
        [F.desc("user_id")],
        k,
    )


def get_existing_users(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct users in ``df`` who have a rating, materialized to avoid rescanning the ratings."""
    return materialize(
        get_distinct_users(filter_users(ratings, get_distinct_users(df)))
    )


def get_rated_pairs_for_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return deduplicated rating pairs for distinct ``users``, materialized so a job scans the ratings only once."""
    return materialize(select_rating_pairs(filter_users(ratings, users)).distinct())
