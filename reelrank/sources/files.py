"""Read delivered text files into rows of ``(folder, file_name, byte_offset, line_text)``.

The ``csv_lines`` table has the same schema, so every loading job accepts either input.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.lines import DELIVERY_FILES, movie_record, rating_record
from reelrank.sources.filesystem import FileEntry, escape_glob, glob, resolve_path
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import new_scratch_folder, materialize

LINES_SCHEMA = "folder string, file_name string, byte_offset bigint, line_text string"

# Spark's readers skip files whose names start with one of these prefixes.
HIDDEN_PREFIXES = (".", "_")


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files in parallel. ``folder`` is the name of each file's parent folder.

    Spark's reader does not expose line offsets, so ``byte_offset`` holds the line's index in its file,
    which sorts the same way: its index within its split plus the line count of all preceding splits.
    The lines are materialized first, because two scans of a file may split it differently.
    """
    if not paths:
        return create_literal_df(spark, [], LINES_SCHEMA)
    split_keys = ["file_path", "file_block_start"]
    read_order = F.monotonically_increasing_id().alias("serial")
    lines = materialize(
        _scan(spark, paths).select(
            *(f"_metadata.{name}" for name in split_keys), read_order, "value"
        )
    )

    path_parts = F.split(
        F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))), "/"
    )
    line_offset = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    ) - F.col("size")
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .withColumn("shift", line_offset - F.col("first_serial"))
        .withColumns(
            {
                "folder": F.element_at(path_parts, -2),
                "file_name": F.element_at(path_parts, -1),
            }
        )
    )
    return lines.join(split_offsets, split_keys, "left").selectExpr(
        "folder", "file_name", "serial + shift AS byte_offset", "value AS line_text"
    )


def read_folders(
    spark: SparkSession, patterns: list[str], suffix: str = ""
) -> DataFrame:
    """Read files ending in ``suffix`` from the folders matching ``patterns``, non-recursively."""
    files = [
        file
        for file in _list_files(spark, _list_folders(spark, patterns))
        if file.name.endswith(suffix)
    ]
    hidden_files = [file for file in files if file.name.startswith(HIDDEN_PREFIXES)]
    lines = read_lines(
        spark,
        [file.path for file in files if not file.name.startswith(HIDDEN_PREFIXES)],
    )
    return (
        lines.unionByName(_read_hidden_files(spark, hidden_files))
        if hidden_files
        else lines
    )


def read_files_by_name(
    spark: SparkSession, patterns: list[str], name: str
) -> DataFrame:
    """Read the file named ``name`` from every folder matching ``patterns``."""
    files = _list_files(spark, _list_folders(spark, patterns))
    return read_lines(spark, [file.path for file in files if file.name == name])


def read_deliveries(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Read the ratings and movies files from every folder matching ``patterns``.

    Adds one placeholder row with an empty file name per folder, so that folders containing neither
    file still appear in load reports.
    """
    folders = _list_folders(spark, patterns)
    lines = read_lines(
        spark,
        [
            file.path
            for file in _list_files(spark, folders)
            if file.name in DELIVERY_FILES
        ],
    )
    return lines.unionByName(
        create_literal_df(
            spark, [(folder.name, "", 0, "") for folder in folders], LINES_SCHEMA
        )
    )


def read_ratings_file(
    spark: SparkSession, path: str, header: bool = False
) -> DataFrame:
    """Read a ratings file as ``(user_id, movie_id, rating)``. A malformed line fails the job."""
    return _read_records(spark, path, header, rating_record(F.col("line_text")))


def read_movies_file(
    spark: SparkSession, path: str, header: bool = False, quoted: bool = True
) -> DataFrame:
    """Read a movies file as ``(movie_id, title)``. A malformed line fails the job."""
    return _read_records(
        spark, path, header, movie_record(F.col("line_text"), quoted)
    ).drop("title_cut")


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    # recursiveFileLookup disables partition discovery, so a folder such as day=1 is not treated as a partition.
    return spark.read.text(
        [escape_glob(path) for path in paths], recursiveFileLookup=True
    )


def _read_records(
    spark: SparkSession, path: str, header: bool, record: Column
) -> DataFrame:
    lines = (
        read_lines(spark, [path]) if header else _scan(spark, [path]).toDF("line_text")
    )
    is_header = F.col("byte_offset") == 0 if header else F.lit(False)
    error_expr = F.raise_error(
        F.concat(F.lit(f"Malformed line in {path.rpartition('/')[2]}: "), "line_text")
    )
    # Validate in a filter so the check still runs when all parsed columns are pruned, e.g. by count().
    validated = lines.filter(
        F.when(is_header, False).when(record.isNull(), error_expr).otherwise(True)
    )
    return validated.select(record.alias("record")).select("record.*")


def _list_folders(spark: SparkSession, patterns: list[str]) -> list[FileEntry]:
    folders = []
    for pattern in patterns:
        matches = [entry for entry in glob(spark, pattern) if entry.is_folder]
        if not matches:
            raise FileNotFoundError(f"No folder matches {pattern}.")
        folders += matches
    duplicate_names = [
        name
        for name, count in Counter(folder.name for folder in folders).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"A delivery is known by its folder's name, but these names repeat: {duplicate_names}."
        )
    return folders


def _list_files(spark: SparkSession, folders: list[FileEntry]) -> list[FileEntry]:
    entries = (
        entry
        for folder in folders
        for entry in glob(spark, f"{escape_glob(folder.path)}/*")
    )
    return [entry for entry in entries if not entry.is_folder]


def _read_hidden_files(spark: SparkSession, files: list[FileEntry]) -> DataFrame:
    """Read hidden files, which Spark skips, by having executors copy them to shared storage under non-hidden names."""
    fs, staging_path = resolve_path(spark, new_scratch_folder(spark))
    fs.mkdirs(staging_path)
    staging_uri = fs.makeQualified(staging_path).toString()
    manifest = create_literal_df(
        spark,
        [
            (str(index), file.path, *file.path.split("/")[-2:])
            for index, file in enumerate(files)
        ],
        "copy_name string, path string, folder string, file_name string",
    )

    def copy_to_staging(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                source = file["path"]
                target = f"{staging_uri}/{file['copy_name']}"
                arrow_fs.copy_files(
                    source.removeprefix("file:"), target.removeprefix("file:")
                )
            yield batch

    manifest.mapInArrow(copy_to_staging, manifest.schema).count()
    lines = read_lines(spark, [staging_uri]).select(
        F.col("file_name").alias("copy_name"), "byte_offset", "line_text"
    )
    return lines.join(manifest, "copy_name").select(
        "folder", "file_name", "byte_offset", "line_text"
    )
