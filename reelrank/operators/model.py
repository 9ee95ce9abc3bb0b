"""Factor models: a vector per user and per movie, whose dot product predicts a rating.

Predictions are not clipped to the rating scale.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import RANKS
from reelrank.functions.metrics import coverage_status
from reelrank.functions.vectors import dot
from reelrank.operators.joins import join_lookup


@dataclass(frozen=True)
class FactorModel:
    """A single model: ``users`` holds ``(user_id, features)`` and ``movies`` holds ``(movie_id, features)``."""

    users: DataFrame
    movies: DataFrame
    rank: int

    @classmethod
    def from_mllib(cls, model: ALSModel) -> "FactorModel":
        """Convert a ``pyspark.ml`` ALS model to a ``FactorModel`` for evaluation and serving."""
        users = model.userFactors.select(
            F.col("id").cast("bigint").alias("user_id"), "features"
        )
        movies = model.itemFactors.select(
            F.col("id").cast("bigint").alias("movie_id"), "features"
        )
        return cls(users, movies, model.rank)

    def for_users(self, users: DataFrame) -> "FactorModel":
        """Keep only the vectors of the given distinct users."""
        return replace(
            self, users=self.users.join(users.select("user_id"), "user_id", "left_semi")
        )

    def for_movies(self, movies: DataFrame) -> "FactorModel":
        """Keep only the vectors of the given distinct movies."""
        return replace(
            self,
            movies=self.movies.join(movies.select("movie_id"), "movie_id", "left_semi"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with a ``user_id`` and a ``movie_id``, dropping rows that lack either vector."""
        return self._with_vectors(pairs, "inner").select(
            *pairs.columns, self._prediction
        )

    def predict_all(self, pairs: DataFrame) -> DataFrame:
        """Predict without dropping rows: if a vector is missing, ``coverage`` says which and ``prediction`` is null."""
        coverage = coverage_status(
            F.col("_user").isNotNull(), F.col("_movie").isNotNull()
        ).alias("coverage")
        return self._with_vectors(pairs, "left").select(
            *pairs.columns, coverage, self._prediction
        )

    def factor_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the factors in the schemas of the ``user_factors`` and ``movie_factors`` tables."""
        rank = F.lit(self.rank).alias("model_rank")
        return self.users.select("user_id", rank, "features"), self.movies.select(
            "movie_id", rank, "features"
        )

    @property
    def _prediction(self) -> Column:
        return dot("_user", "_movie", self.rank).alias("prediction")

    def _with_vectors(self, pairs: DataFrame, how: str) -> DataFrame:
        with_user_vector = join_lookup(
            pairs, self.users.withColumnRenamed("features", "_user"), "user_id", how
        )
        movies = self.movies.withColumnRenamed("features", "_movie")
        return join_lookup(with_user_vector, movies, "movie_id", how, skewed_like=pairs)


@dataclass(frozen=True)
class ModelSet:
    """Several models stored in one pair of factor tables, keyed by ``model_rank``."""

    user_factors: DataFrame
    movie_factors: DataFrame
    ranks: Sequence[int] = RANKS

    def of_rank(self, rank: int) -> FactorModel:
        """Return the model with the given rank."""
        rank_filter = F.col("model_rank") == rank
        users = self.user_factors.filter(rank_filter).select("user_id", "features")
        return FactorModel(
            users,
            self.movie_factors.filter(rank_filter).select("movie_id", "features"),
            rank,
        )

    def for_users(self, users: DataFrame) -> "ModelSet":
        """Keep only the vectors of the given distinct users."""
        return replace(
            self,
            user_factors=self.user_factors.join(
                users.select("user_id"), "user_id", "left_semi"
            ),
        )

    def predict(
        self, pairs: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Return each row once per model that has both its vectors, adding ``model_rank`` and ``prediction``.

        All models are scored in one pass over ``pairs``.
        """
        skew_source = pairs if skewed_like is None else skewed_like
        rank_filter = F.col("model_rank").isin(list(self.ranks))
        users = self.user_factors.filter(rank_filter).withColumnRenamed(
            "features", "_user"
        )
        movies = self.movie_factors.filter(rank_filter).withColumnRenamed(
            "features", "_movie"
        )
        with_user_vector = join_lookup(pairs, users, "user_id", skewed_like=skew_source)
        with_vectors = join_lookup(
            with_user_vector,
            movies,
            ["movie_id", "model_rank"],
            skewed_like=skew_source,
        )
        prediction_exprs = [
            F.when(F.col("model_rank") == rank, dot("_user", "_movie", rank))
            for rank in self.ranks
        ]
        return with_vectors.select(
            *pairs.columns,
            "model_rank",
            F.coalesce(*prediction_exprs).alias("prediction")
        )
