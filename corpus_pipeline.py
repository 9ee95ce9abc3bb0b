"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve their input
columns, regardless of name. Texts are processed in full, and empty input produces empty output.
Stages that send text to Python workers set a small Arrow batch size unless the session has one configured.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.corpus import read_documents, read_table
from reelrank.llm.jobs import (
    build_default_mixture,
    pack_default_sequences,
    fit_default_toxicity_model,
)
from reelrank.llm.line_chunks import strip_repeated_chunks
from reelrank.llm.memory import batch_size_scope, limit_text_batches
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.toxicity import drop_toxic
from reelrank.sources.scratch import new_scratch_folder, materialize, scratch_scope

# Similarity threshold for treating two documents as near duplicates.
NEAR_DUPLICATE_THRESHOLD = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier using the ``labels`` table and drop toxic documents. Null texts and duplicates are kept."""
    limit_text_batches(spark)
    return drop_toxic(
        docs, fit_default_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and drop documents emptied as a result.

    This applies to every document, so near duplicates are kept minus their shared passages. Null texts are kept.
    """
    limit_text_batches(spark)
    return strip_repeated_chunks(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id. Null or wordless texts are kept."""
    limit_text_batches(spark)
    return drop_near_duplicates(
        docs, shingle_words=5, threshold=NEAR_DUPLICATE_THRESHOLD
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so each source, including null, reaches its target share of words."""
    return build_default_mixture(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into token id sequences. A null text yields only its end token."""
    limit_text_batches(spark)
    return pack_default_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor
    recomputes at most part of one stage. Only the final output is retained after the run.
    """
    docs = read_documents(spark, sf_dir)
    result_folder = new_scratch_folder(spark)
    with scratch_scope(spark), batch_size_scope(spark):
        stage_folders = [
            *(new_scratch_folder(spark) for _ in STAGES[1:]),
            result_folder,
        ]
        for (_, stage), folder in zip(STAGES, stage_folders, strict=True):
            with scratch_scope(spark):
                docs = materialize(stage(spark, docs, sf_dir), folder)
    return docs
