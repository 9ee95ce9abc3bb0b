"""Task sizing for compute-bound stages, where Spark's sizing by input bytes is a poor fit."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Beyond this many tasks in a stage, scheduling and shuffle overhead outweigh the gains.
MAX_TASKS = 100_000

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def pieces(total: int, chunk_size: int) -> int:
    """Return the number of chunks of at most ``chunk_size`` needed to hold ``total``, with a minimum of one."""
    return max(1, -(-total // chunk_size))


def choose_task_count(
    spark: SparkSession,
    total_work: int,
    min_per_task: int,
    max_per_task: int,
    bulky_output: bool = False,
) -> int:
    """Choose the number of tasks to split ``total_work`` across.

    Uses one task per core as long as each gets about ``min_per_task`` or more, and adds tasks once they
    would exceed ``max_per_task``. Set ``bulky_output`` if each task emits a large, fixed-size output:
    more tasks then mean more shuffle data, so this growth is capped at the session's shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    task_limit = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        if bulky_output
        else MAX_TASKS
    )
    return max(
        min(cores, pieces(total_work, min_per_task)),
        min(task_limit, pieces(total_work, max_per_task)),
    )


def round_up_to_full_waves(spark: SparkSession, n_tasks: int) -> int:
    """Round up a count of equal-duration tasks so that the last of several waves leaves no core idle."""
    wave_size = min(n_tasks, spark.sparkContext.defaultParallelism)
    return wave_size * pieces(n_tasks, wave_size)


@contextmanager
def limited_batches(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``n_bytes``, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_CONF, n_bytes)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def explode_range(count: int) -> Column:
    """Repeat a row once for each number in ``0 .. count - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("bigint")))
