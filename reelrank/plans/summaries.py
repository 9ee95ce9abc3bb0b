"""Jobs that compute summary statistics for the stored ratings, movies and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import operators as ops
from reelrank.defaults import TOP_K, MIN_SUPPORT_THRESHOLD
from reelrank.sources.dataset import Dataset


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean for every rated movie, including movies missing from the catalogue."""
    return ops.compute_movie_rating_stats(Dataset(spark, data_dir).ratings)


def filter_min_support(
    spark: SparkSession, data_dir: str, *, more_than: int = MIN_SUPPORT_THRESHOLD
) -> DataFrame:
    """Return the rating count and mean for movies with strictly more than ``more_than`` ratings."""
    return ops.filter_min_support(movie_rating_stats(spark, data_dir), more_than)


def top_rated_movies(
    spark: SparkSession, data_dir: str, *, more_than: int = MIN_SUPPORT_THRESHOLD
) -> DataFrame:
    """Rank catalogue movies with more than ``more_than`` ratings by mean rating, breaking ties by ascending id."""
    data = Dataset(spark, data_dir)
    eligible_movies = ops.eligible_movies(data.ratings, data.movies, more_than)
    ranked_movies = ops.add_row_numbers(
        eligible_movies, [F.desc("avg_rating"), "movie_id"], "list_position"
    )
    return ranked_movies.withColumn("list_position", F.col("list_position").cast("int"))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per movie, to detect support inflated by duplicate ratings."""
    return ops.estimate_distinct_raters(Dataset(spark, data_dir).ratings)


def rated_movies_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated movie ids into an array in ascending order, keeping duplicates.

    The array is stored in a single row. Use ``rating_histories`` if a user's duplicate ratings are unbounded.
    """
    return ops.get_rated_movies_per_user(Dataset(spark, data_dir).ratings)


def rating_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each user's rated movies as (movie, count) entries, so duplicates do not grow the array."""
    return ops.build_rating_histories(Dataset(spark, data_dir).ratings)


def user_rating_stats(
    spark: SparkSession, data_dir: str, *, more_than: int = MIN_SUPPORT_THRESHOLD
) -> DataFrame:
    """Compute each user's rating statistics and the number of catalogue movies left to score."""
    data = Dataset(spark, data_dir)
    return ops.user_rating_stats(data.ratings, data.movies, more_than)


def top_user_ids(
    spark: SparkSession, data_dir: str, *, k: int = 3, distinct: bool = False
) -> DataFrame:
    """Return the ``k`` largest user ids across all rating rows. Users are ranked by id, not by activity."""
    return ops.get_top_user_ids(Dataset(spark, data_dir).ratings, k, distinct)


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the ratings and movies.

    Counts off-scale, duplicate and conflicting ratings; unknown, unrated and duplicate movies;
    and empty or duplicate titles.
    """
    data = Dataset(spark, data_dir)
    return ops.audit_ratings(data.ratings, data.movies)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie rating graph. Predictions across components are meaningless."""
    return ops.rating_components(Dataset(spark, data_dir).ratings)


def movie_top_tags(spark: SparkSession, data_dir: str, *, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` tags for each catalogue movie, ranked by distinct user count."""
    data = Dataset(spark, data_dir)
    with_titles = ops.attach_titles(
        ops.get_top_tags(data.tags, k), ops.movie_titles(data.movies)
    )
    return with_titles.select("movie_id", "list_position", "title", "tag", "n_users")


JOBS = (
    movie_rating_stats,
    filter_min_support,
    top_rated_movies,
    approx_distinct_raters,
    rated_movies_per_user,
    rating_histories,
    user_rating_stats,
    top_user_ids,
    audit_ratings,
    rating_graph_components,
    movie_top_tags,
)
