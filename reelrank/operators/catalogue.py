"""Movie catalogue lookups, rating statistics and generation of unrated user-movie pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import MIN_SUPPORT_THRESHOLD
from reelrank.functions.hashing import hash_bucket
from reelrank.operators.joins import can_broadcast, join_lookup
from reelrank.operators.partitioning import explode_range, pieces, choose_task_count
from reelrank.operators.ratings import (
    RATING_KEY_COLUMNS,
    get_distinct_users,
    filter_min_support,
    select_movie_ids,
    compute_movie_rating_stats,
    select_rating_pairs,
    compute_rating_totals,
)
from reelrank.sources.scratch import materialize

# For the cross join with users, the catalogue is hash-bucketed into pages of about this many movie ids.
PAGE_MOVIES = 1024

# Minimum and maximum number of user-movie pairs a task should produce.
PAIRS_PER_TASK = (100_000, 20_000_000)


def distinct_movie_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` values in the catalogue."""
    return select_movie_ids(movies).distinct()


def movie_titles(movies: DataFrame) -> DataFrame:
    """Deduplicate the catalogue to one ``(movie_id, title)`` per movie, keeping the row with the highest ``row_key``."""
    return movies.groupBy("movie_id").agg(
        F.max(F.struct("row_key", "title"))["title"].alias("title")
    )


def attach_movie_columns(
    df: DataFrame, movies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per movie to a DataFrame that is expensive to compute, such as scores.

    If the join needs a shuffle, ``df`` is materialised first so that skew detection does not recompute it.
    """
    return join_lookup(
        df if can_broadcast(movies) else materialize(df), movies, "movie_id", how
    )


def attach_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title`` from a lookup table with one row per movie. Unmatched rows are dropped."""
    return attach_movie_columns(df, titles.select("movie_id", "title"))


def attach_rating_counts(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``n_ratings`` from a lookup table with one row per movie. Movies with no ratings are dropped."""
    return attach_movie_columns(df, stats.select("movie_id", "n_ratings"))


def eligible_movies(
    ratings: DataFrame,
    movies: DataFrame,
    support_threshold: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Return the catalogue movies eligible for recommendation: those with more than ``support_threshold`` ratings.

    The result, ``(movie_id, title, n_ratings, avg_rating)``, is materialised because it requires a scan
    of the ratings and most jobs use it several times.
    """
    supported_movies = filter_min_support(
        compute_movie_rating_stats(ratings), support_threshold
    )
    return materialize(movie_titles(movies).join(supported_movies, "movie_id"))


def catalogue_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``n_ratings`` for every catalogue movie, with 0 for unrated movies."""
    counts = compute_movie_rating_stats(ratings).select("movie_id", "n_ratings")
    return (
        distinct_movie_ids(movies)
        .join(counts, "movie_id", "left")
        .fillna(0, ["n_ratings"])
    )


def movie_overview(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count, mean rating, catalogue row count and title of each movie in either table."""
    listings = movies.groupBy("movie_id").agg(
        F.count("*").alias("n_listed"), F.max_by("title", "row_key").alias("title")
    )
    return (
        compute_movie_rating_stats(ratings)
        .join(listings, "movie_id", "full")
        .fillna(0, ["n_ratings", "n_listed"])
    )


def user_rating_stats(
    ratings: DataFrame,
    movies: DataFrame,
    support_threshold: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """Summarise each user's ratings and count the catalogue movies they have not rated.

    ``n_unseen`` and ``n_candidates`` (unrated movies above the support threshold) are computed by subtracting
    the user's rated movies from the catalogue totals, which avoids generating the unrated pairs.
    """
    is_supported = (F.col("n_ratings") > support_threshold).alias("supported")
    movie_support = materialize(
        catalogue_counts(ratings, movies).select("movie_id", is_supported)
    )
    catalogue_size, n_supported = movie_support.agg(
        F.count("*"), F.count_if("supported")
    ).first()
    pairs = join_lookup(
        compute_rating_totals(ratings, *RATING_KEY_COLUMNS),
        movie_support,
        "movie_id",
        "left",
        skewed_like=ratings,
    )
    return pairs.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        (F.sum("rating_sum") / F.sum("n_ratings")).alias("avg_rating"),
        F.count("*").alias("n_movies"),
        (catalogue_size - F.count("supported")).alias("n_unseen"),
        (n_supported - F.count_if("supported")).alias("n_candidates"),
    )


def user_movie_grid(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Cross join users and movies, keeping the columns of both. Each input must have one row per id."""
    return _cross_join_paged(users, materialize(movies), None)


def unrated_per_user(
    users: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the pairs of :func:`user_movie_grid` that do not appear in ``ratings``.

    Rated movies are removed from each page before it is exploded, which avoids shuffling the much larger
    set of pairs. For a small subset of users, pass the result of :func:`get_rated_pairs_for_users` as ``ratings``.
    """
    materialized_movies = materialize(movies)
    rated_pairs = join_lookup(
        select_rating_pairs(ratings),
        select_movie_ids(materialized_movies),
        "movie_id",
        "left_semi",
    )
    return _cross_join_paged(users, materialized_movies, rated_pairs)


def unrated_for_profile(movies: DataFrame, profile: DataFrame) -> DataFrame:
    """Pair each user in ``profile`` with the movies they have not rated in it. ``movies`` must have one row per id."""
    return unrated_per_user(get_distinct_users(profile), movies, profile)


def _cross_join_paged(
    users: DataFrame, movies: DataFrame, excluded_pairs: DataFrame | None
) -> DataFrame:
    """Join each user to every catalogue page, repartition for the output size, and explode the pages into pairs."""
    n_movies = movies.count()
    n_pages = pieces(n_movies, PAGE_MOVIES)
    page_id = hash_bucket("movie_id", n_pages).alias("_page")
    user_pages = users.withColumn("_page", explode_range(n_pages))
    movie_ids = F.col("_movies")
    if excluded_pairs is not None:
        exclusions = excluded_pairs.groupBy("user_id", page_id).agg(
            F.collect_set("movie_id").alias("_gaps")
        )
        user_pages = user_pages.join(
            exclusions.hint("merge"), ["user_id", "_page"], "left"
        )
        movie_ids = F.coalesce(F.array_except("_movies", "_gaps"), "_movies")

    pages = movies.groupBy(page_id).agg(F.collect_list("movie_id").alias("_movies"))
    repartition_args = (
        choose_task_count(
            users.sparkSession, users.count() * n_movies, *PAIRS_PER_TASK
        ),
        "user_id",
        "_page",
    )
    if can_broadcast(pages):
        joined_pages = user_pages.repartition(*repartition_args).join(
            F.broadcast(pages), "_page"
        )
    else:
        joined_pages = join_lookup(user_pages, pages, "_page").repartition(
            *repartition_args
        )
    pairs = joined_pages.select(*users.columns, F.explode(movie_ids).alias("movie_id"))
    if movies.columns == ["movie_id"]:
        return pairs
    # Movie ids are about uniformly distributed in both ``pairs`` and ``movies``, so estimate skew from ``movies``.
    return join_lookup(pairs, movies, "movie_id", skewed_like=movies).select(
        *users.columns, *movies.columns
    )
