"""Corpus table readers and column expressions shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import estimate_size_in_bytes
from reelrank.sources.filesystem import escape_glob

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]*"

# A Parquet file of up to UNSPLIT_FILE_BYTES usually has a single row group, so only one task can read it.
# Partitions smaller than MIN_TASK_BYTES are not worth the task overhead.
UNSPLIT_FILE_BYTES = 128 << 20
MIN_TASK_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if a few unsplittable files would leave most cores idle."""
    docs = read_table(spark, data_dir, "documents")
    n_files = len(docs.inputFiles())
    n_bytes = estimate_size_in_bytes(docs)
    n_partitions = min(spark.sparkContext.defaultParallelism, n_bytes // MIN_TASK_BYTES)
    is_unsplittable = n_bytes <= n_files * UNSPLIT_FILE_BYTES
    return (
        docs.repartition(n_partitions)
        if is_unsplittable and n_partitions > 2 * n_files
        else docs
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_key() -> Column:
    """Build the join key column ``key`` from a row's id and a hash of its text.

    The key is never null, so rows with a null or duplicate id still join to their own results.
    Rows share a key only if both id and text match.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting the input columns in ``row`` to avoid clashes with intermediate columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def replace_text(docs: DataFrame, row: Column, text: Column) -> Column:
    """Replace the text in a row struct of ``docs``, and update ``n_chars`` to match if that column exists."""
    updated_row = row.withField("text", text)
    if "n_chars" not in docs.columns:
        return updated_row
    length = F.length(text).cast(docs.schema["n_chars"].dataType)
    return updated_row.withField(
        "n_chars",
        F.when(text.eqNullSafe(row["text"]), row["n_chars"]).otherwise(length),
    )
