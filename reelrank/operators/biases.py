"""Baseline model that predicts the global mean plus a user bias and a movie bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import ITERATIONS, REGULARISATION
from reelrank.operators.joins import join_lookup
from reelrank.operators.ratings import partition_by_user
from reelrank.sources.scratch import (
    cached,
    new_scratch_folder,
    materialize,
    scratch_scope,
)


def fit_biases(
    ratings: DataFrame, iterations: int = ITERATIONS, reg: float = REGULARISATION
) -> DataFrame:
    """Return ``(side, entity_id, n_ratings, bias, global_mean)`` for every user and movie.

    Biases start at zero. Each iteration sets every movie's bias, and then every user's, to its mean
    residual divided by ``1 + reg``.

    The ratings are cached partitioned and sorted by user, so user biases are computed and joined back
    without a shuffle. Each iteration shuffles only per-movie sums.
    """
    if iterations < 1:
        raise ValueError("Training takes at least one iteration.")
    spark = ratings.sparkSession
    n_ratings = F.col("n_ratings")
    global_mean = F.lit(ratings.agg(F.avg("rating")).first()[0]).cast("double")

    def compute_biases(df: DataFrame, key: str) -> DataFrame:
        """Compute one bias per ``key``, holding the other side's ``bias`` column in ``df`` fixed."""
        bias = (
            F.sum(n_ratings * (F.col("mean") - global_mean - F.col("bias")))
            / F.sum(n_ratings)
            / (1 + reg)
        )
        return df.groupBy(key).agg(
            F.sum(n_ratings).alias("n_ratings"), bias.alias("bias")
        )

    def to_output_schema(biases: DataFrame, side: str) -> DataFrame:
        entity_id = F.col(f"{side}_id").alias("entity_id")
        return biases.select(
            F.lit(side).alias("side"),
            entity_id,
            "n_ratings",
            "bias",
            global_mean.alias("global_mean"),
        )

    result_folder = new_scratch_folder(spark)
    sorted_ratings = (
        partition_by_user(ratings).drop("scatter").sortWithinPartitions("user_id")
    )
    with scratch_scope(spark), cached(sorted_ratings) as cached_ratings:
        with_user_bias = cached_ratings.withColumn("bias", F.lit(0.0))
        for _ in range(iterations):
            movie_biases = materialize(compute_biases(with_user_bias, "movie_id"))
            user_biases = compute_biases(
                join_lookup(cached_ratings, movie_biases.drop("n_ratings"), "movie_id"),
                "user_id",
            )
            with_user_bias = cached_ratings.join(
                user_biases.drop("n_ratings").hint("merge"), "user_id"
            )
        return materialize(
            to_output_schema(user_biases, "user").unionByName(
                to_output_schema(movie_biases, "movie")
            ),
            result_folder,
        )
