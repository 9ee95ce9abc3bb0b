"""Metadata operations on any file system Spark supports (local, HDFS, object stores)."""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder, with its fully qualified path."""

    path: str
    name: str
    is_folder: bool


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders matching a glob pattern, sorted by path."""
    fs, hadoop_path = resolve_path(spark, pattern)
    entries = []
    for status in fs.globStatus(hadoop_path) or ():
        path = status.getPath().toString()
        entries.append(FileEntry(path, path.rpartition("/")[2], status.isDirectory()))
    return sorted(entries)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_note`."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve_path(spark, path)
    _, temp_path = resolve_path(
        spark, f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
