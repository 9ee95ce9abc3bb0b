"""Repeatable pseudo-random values. A retried task or another partitioning gives the same ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_bucket(buckets: int, seed: int) -> Column:
    """Place a ``user_id`` and ``movie_id`` pair in one of ``buckets``.

    The bucket is the first eight hex digits of the MD5 of ``seed:user:movie``, modulo ``buckets``,
    which any other system can reproduce.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), "user_id", "movie_id"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast(
        "int"
    )


def hash_bucket(column: Column | str, buckets: int) -> Column:
    """Spread the values of a column evenly over ``0 .. buckets - 1``."""
    return F.pmod(F.xxhash64(column), F.lit(buckets))


def uniform_draw(seed: int, *columns: Column | str) -> Column:
    """Draw a number in ``[0, 1)`` that depends only on the seed and the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)
