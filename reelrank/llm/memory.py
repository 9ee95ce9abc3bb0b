"""Limit the off-heap memory used by text processing, which accumulates over an executor's lifetime."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from reelrank.llm.words import SLICE_BYTES

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``SLICE_BYTES``, unless the session already sets a batch size.

    Spark's default batches hold tens of megabytes of documents, and both the JVM and Python retain buffers for reuse.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


@contextmanager
def batch_size_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, revert any batch size that :func:`limit_text_batches` set inside the block."""
    was_unset = spark.conf.get(BATCH_BYTES_SETTING, None) is None
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(BATCH_BYTES_SETTING)


def release_freed_memory() -> None:
    """Release unused Arrow pool memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
