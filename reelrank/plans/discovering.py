"""Jobs that find similar movies and similar users."""

from pyspark.sql import DataFrame, SparkSession

from reelrank import operators as ops
from reelrank.defaults import TOP_K, MIN_SUPPORT_THRESHOLD
from reelrank.plans.models import MOVIES, USERS, select_stored_model
from reelrank.sources.dataset import Dataset


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """For each catalogue movie, find the top ``k`` movies by factor similarity.

    Only movies with more than ``more_than`` ratings are candidates.
    """
    dataset = Dataset(spark, data_dir)
    model = select_stored_model(dataset, rank, sides=[MOVIES]).for_movies(
        ops.distinct_movie_ids(dataset.movies)
    )
    return ops.find_similar_movies(
        model, ops.eligible_movies(dataset.ratings, dataset.movies, more_than), k
    )


def movies_rated_together(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    more_than: int = MIN_SUPPORT_THRESHOLD,
) -> DataFrame:
    """For each movie, find the top ``k`` movies by Jaccard similarity of their raters.

    Only movies with more than ``more_than`` ratings are included. No model is required.
    """
    return ops.top_cooccurring_movies(Dataset(spark, data_dir).ratings, k, more_than)


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    k: int = TOP_K,
    target_recall: float = 0.9,
) -> DataFrame:
    """Find each user's approximate nearest neighbours by factor similarity."""
    return ops.find_similar_users(
        select_stored_model(Dataset(spark, data_dir), rank, sides=[USERS]),
        k,
        target_recall,
    )


def cluster_users_by_taste(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int | None = None,
    segments: int = ops.SEGMENTS,
) -> DataFrame:
    """Cluster users into segments by their factor vectors."""
    return ops.cluster_users(
        select_stored_model(Dataset(spark, data_dir), rank, sides=[USERS]), segments
    )


JOBS = (
    similar_movies,
    movies_rated_together,
    approx_similar_users,
    cluster_users_by_taste,
)
