"""Double-precision vector arithmetic on fixed-length array columns.

Sums are unrolled so Spark can generate code for them; higher-order array functions would be
interpreted row by row. Each function takes column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used to compare cosine similarities and solved vectors, to tolerate floating-point error.
COMPARISON_DECIMALS = 9


def components(vector: str, rank: int) -> list[str]:
    """Return a SQL expression for each component of a vector."""
    return [f"double(get({vector}, {i}))" for i in range(rank)]


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vectors, or null if either is null."""
    return _sum_component_terms("{} * {}", left, right, rank)


def length(vector: str, rank: int) -> Column:
    """Return the L2 norm of a vector."""
    return F.sqrt(dot(vector, vector, rank))


def distance(left: str, right: str, rank: int) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(_sum_component_terms("pow({} - {}, 2)", left, right, rank))


def divide(vector: str, divisor: str, rank: int) -> Column:
    """Divide each component of a vector by a scalar."""
    return F.expr(
        "array("
        + ", ".join(
            f"{component} / {divisor}" for component in components(vector, rank)
        )
        + ")"
    )


def score_sort_key(score: str, decimals: int | None) -> Column:
    """Return a sort key that compares scores rounded to ``decimals`` places, or exactly if ``None``."""
    return F.col(score) if decimals is None else F.rint(F.col(score) * 10.0**decimals)


def _sum_component_terms(template: str, left: str, right: str, rank: int) -> Column:
    return F.expr(
        " + ".join(
            [
                "0D",
                *map(template.format, components(left, rank), components(right, rank)),
            ]
        )
    )
