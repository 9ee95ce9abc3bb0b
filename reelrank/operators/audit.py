"""Data quality checks for issues that tables without constraints allow and that silently distort training or joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalogue import movie_titles
from reelrank.operators.ratings import RATING_KEY_COLUMNS

RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Run eight data quality checks in one pass over the ratings and return ``(check_name, n_found, n_checked)``."""
    pair_stats = ratings.groupBy(*RATING_KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("rating").isin(RATING_SCALE)).alias("n_off_scale"),
        (F.min("rating") != F.max("rating")).alias("conflicting"),
    )
    movie_stats = pair_stats.groupBy("movie_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_off_scale").alias("n_off_scale"),
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated"),
        F.count_if("conflicting").alias("n_conflicting"),
    )
    listing_counts = movies.groupBy("movie_id").agg(F.count("*").alias("n_listings"))
    movie_checks = _evaluate_checks(
        movie_stats.join(listing_counts, "movie_id", "full"),
        off_scale=(F.sum("n_off_scale"), F.sum("n_rows")),
        unknown_movie=(
            _sum_if(F.col("n_listings").isNull(), "n_rows"),
            F.sum("n_rows"),
        ),
        repeated_pair=(F.sum("n_repeated"), F.sum("n_pairs")),
        conflicting_pair=(F.sum("n_conflicting"), F.sum("n_pairs")),
        repeated_movie=(F.count_if(F.col("n_listings") > 1), F.count("n_listings")),
        unrated_movie=(F.count_if(F.col("n_rows").isNull()), F.count("n_listings")),
    )
    title_checks = _evaluate_checks(
        movie_titles(movies).groupBy("title").agg(F.count("*").alias("n_movies")),
        empty_title=(_sum_if(F.col("title") == "", "n_movies"), F.sum("n_movies")),
        shared_title=(_sum_if(F.col("n_movies") > 1, "n_movies"), F.sum("n_movies")),
    )
    return movie_checks.unionByName(title_checks).fillna(0)


def _evaluate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Compute ``(n_found, n_checked)`` for all checks in a single aggregation and return one row per check."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            n_found.alias("n_found"),
            n_checked.alias("n_checked"),
        )
        for name, (n_found, n_checked) in checks.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)))
