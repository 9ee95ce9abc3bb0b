"""Error metrics over the ``rating`` and ``prediction`` columns. Rows with a null prediction are ignored."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prediction_error(prediction: Column | None = None) -> Column:
    """Return the residual: rating minus prediction."""
    return F.col("rating") - (F.col("prediction") if prediction is None else prediction)


def root_mean_squared_error(prediction: Column | None = None) -> Column:
    """Return the RMSE aggregate, which is null if there are no predictions."""
    return F.sqrt(F.avg(prediction_error(prediction) * prediction_error(prediction)))


def coverage_status(user_known: Column, movie_known: Column) -> Column:
    """Label a user-movie pair as scored, or as a cold start for the user, the movie or both."""
    return (
        F.when(user_known & movie_known, "scored")
        .when(movie_known, "cold_user")
        .when(user_known, "cold_movie")
        .otherwise("cold_both")
    )
