"""Train, validation and test splits. A row's split is computed from the row alone, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.defaults import SEED, SPLIT_WEIGHTS
from reelrank.functions.hashing import pair_bucket, uniform_draw
from reelrank.sources.scratch import materialize

SPLIT_NAMES = ("train", "validation", "test")
TRAIN, VALIDATION, TEST = range(3)


def assign_split_index(
    ratings: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    method: str = "hash",
) -> Column:
    """Assign each rating to ``TRAIN``, ``VALIDATION`` or ``TEST`` in proportion to ``weights``.

    ``hash`` buckets by user and movie, so duplicate ratings cannot leak across splits; it requires
    integer weights. ``random`` derives a value for each row from all of its columns, so identical rows
    need a unique key such as ``row_key`` to be assigned independently.
    """
    if len(weights) != len(SPLIT_NAMES) or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(
            f"Three weights are needed, none negative and not all zero, but got {weights}."
        )
    if method == "hash":
        if any(weight != int(weight) for weight in weights):
            raise ValueError(f"A hash split needs whole weights, but got {weights}.")
        bucket_to_split = F.concat(
            *(F.array_repeat(F.lit(split), int(n)) for split, n in enumerate(weights))
        )
        return bucket_to_split[pair_bucket(int(sum(weights)), seed)]
    if method == "random":
        random_value = uniform_draw(seed, *sorted(ratings.columns)) * sum(weights)
        return (random_value >= weights[TRAIN]).cast("int") + (
            random_value >= weights[TRAIN] + weights[VALIDATION]
        ).cast("int")
    raise ValueError(f"The split method is 'hash' or 'random', not {method!r}.")


def add_split_name(
    ratings: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    method: str = "hash",
) -> DataFrame:
    """Add each rating's ``split_name``."""
    return ratings.withColumn(
        "split_name",
        F.lit(list(SPLIT_NAMES))[assign_split_index(ratings, weights, seed, method)],
    )


def split_ratings(
    ratings: DataFrame,
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    method: str = "hash",
    stored: bool = False,
) -> list[DataFrame]:
    """Return the train, validation and test sets, which together contain each rating exactly once.

    Hashing a row costs more than materializing it, so set ``stored`` if the splits are read repeatedly.
    """
    with_split = ratings.withColumn(
        "_split", assign_split_index(ratings, weights, seed, method)
    )
    with_split = materialize(with_split) if stored else with_split
    return [
        with_split.filter(F.col("_split") == split).drop("_split")
        for split in (TRAIN, VALIDATION, TEST)
    ]
