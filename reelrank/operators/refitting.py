"""Fit user or movie factors to the ratings while holding the other side's factors fixed.

An id's ratings are never collected in one task. Spark aggregates its normal equations, a fixed number of sums
described in :mod:`reelrank.kernels.least_squares`, before and after the shuffle, and only these are solved.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import REGULARISATION
from reelrank.functions.vectors import components
from reelrank.kernels import least_squares
from reelrank.kernels.arrays import to_matrix, to_vector_column
from reelrank.operators.joins import join_lookup

OPPOSITE_KEY = {"user_id": "movie_id", "movie_id": "user_id"}


def aggregate_normal_equations(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, rank: int
) -> DataFrame:
    """Return ``(key, equations)``, aggregated over the ratings whose opposite key has a vector in ``fixed_factors``."""
    terms = [*components("features", rank), "rating"]
    sum_exprs = [
        f"sum({terms[i]} * {terms[j]})" for i in range(rank) for j in range(i, rank + 1)
    ]
    equations = F.expr(f"array({', '.join(sum_exprs)}, double(count(*)))").alias(
        "equations"
    )
    return (
        join_lookup(ratings, fixed_factors, OPPOSITE_KEY[key])
        .groupBy(key)
        .agg(equations)
    )


def add_equations(df: DataFrame, key: str, rank: int) -> DataFrame:
    """Sum the ``equations`` arrays element-wise per ``key``."""
    sum_exprs = [
        f"sum(equations[{i}])" for i in range(least_squares.equation_width(rank))
    ]
    return df.groupBy(key).agg(
        F.expr(f"array({', '.join(sum_exprs)})").alias("equations")
    )


def solve_normal_equations(
    df: DataFrame, rank: int, reg: float = REGULARISATION
) -> DataFrame:
    """Solve each row's ``equations``, adding the rating count as ``n_ratings`` and the solution as ``features``."""

    @F.arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        packed = to_matrix(equations, least_squares.equation_width(rank))
        return to_vector_column(least_squares.solve(packed, rank, reg))

    return df.withColumns(
        {
            "n_ratings": F.element_at("equations", -1).cast("bigint"),
            "features": solve("equations"),
        }
    )


def refit_factors(
    ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    rank: int,
    reg: float = REGULARISATION,
) -> DataFrame:
    """Return the least-squares ``(key, features)`` for each id with a rating that joins to ``fixed_factors``."""
    return solve_normal_equations(
        aggregate_normal_equations(ratings, key, fixed_factors, rank), rank, reg
    ).select(key, "features")
