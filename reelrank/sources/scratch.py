"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.filesystem import escape_glob, resolve_path

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_owned_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch folder path, under the active :func:`scratch_scope` if there is one."""
    return f"{_scope_folder.get() or get_shared_folder(spark)}/reelrank-{uuid4().hex}"


def materialize(
    rows: DataFrame, folder: str | None = None, session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read it back, using ``session`` if given.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = session or rows.sparkSession
    output_path = folder or new_scratch_folder(spark)
    rows.write.parquet(output_path)
    materialized_df = spark.read.schema(rows.schema).parquet(escape_glob(output_path))
    if folder is None:
        _owned_folders[materialized_df] = output_path
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the files backing a DataFrame that :func:`materialize` created without an explicit ``folder``."""
    _delete_folder(materialized_df.sparkSession, _owned_folders.pop(materialized_df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the ``with`` block's scratch data under one new folder, and delete it on exit.

    To keep a result after exit, write it to a table or to a :func:`new_scratch_folder` path obtained before entry.
    """
    folder = new_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_folder(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, path = resolve_path(spark, scratch_folder)
    fs.delete(path, True)
