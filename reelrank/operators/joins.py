"""Skew-aware joins for data in which one user, movie or folder accounts for a large share of the rows."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.partitioning import pieces

# A key with more rows than this is hot, and is salted into buckets of about this size.
SLICE_ROWS = 10_000
MAX_SALT_BUCKETS = 4096

# Hot keys are detected by sampling. Any beyond MAX_HOT_KEYS are left to Spark's adaptive skew join.
SAMPLE_FRACTION = 0.002
MAX_HOT_KEYS = 256


def find_hot_keys(rows: DataFrame, key: str) -> dict[Any, int]:
    """Return the hottest values of ``key`` with estimated row counts. A missed key affects skew, not correctness."""
    sample_counts = (
        rows.select(key).sample(SAMPLE_FRACTION, seed=0).dropna().groupBy(key).count()
    )
    hot_keys = sample_counts.filter(
        F.col("count") > SLICE_ROWS * SAMPLE_FRACTION
    ).orderBy(F.desc("count"))
    return {
        value: int(count / SAMPLE_FRACTION)
        for value, count in hot_keys.limit(MAX_HOT_KEYS).collect()
    }


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for ``rows``."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(rows: DataFrame) -> bool:
    """Tell whether Spark sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_in_bytes(rows) <= threshold


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    A lookup within the broadcast threshold is broadcast. Otherwise both sides are shuffled: hot values
    of the first join key are salted across several tasks, and their lookup rows are replicated for
    every salt. ``skewed_like`` is a cheaper DataFrame with the same hot keys as ``rows``, to sample
    instead. ``tasks`` sets the partition count when it exceeds ``spark.sql.shuffle.partitions``.
    """

    def repartition_if_needed(df: DataFrame, *partition_cols: str) -> DataFrame:
        needs_more_partitions = tasks is not None and tasks > int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return df.repartition(tasks, *partition_cols) if needs_more_partitions else df

    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)
    hot_keys = find_hot_keys(rows if skewed_like is None else skewed_like, join_keys[0])
    if not hot_keys:
        return repartition_if_needed(rows, *join_keys).join(lookup, join_keys, how)
    n_salt_buckets = min(pieces(max(hot_keys.values()), SLICE_ROWS), MAX_SALT_BUCKETS)
    buckets_for_key = F.when(
        F.col(join_keys[0]).isin(list(hot_keys)), n_salt_buckets
    ).otherwise(1)
    # Salt by input partition ID: it separates even identical rows and is deterministic across task retries.
    salted_rows = rows.withColumn("_slice", F.spark_partition_id() % buckets_for_key)
    replicated_lookup = lookup.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), buckets_for_key - 1))
    )
    return (
        repartition_if_needed(salted_rows, *join_keys, "_slice")
        .join(replicated_lookup, [*join_keys, "_slice"], how)
        .drop("_slice")
    )
