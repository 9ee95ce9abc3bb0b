"""Weighted mixing of data sources, in blocks of a fixed number of words.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each output shard
samples its number of slots per source, a permutation per source and epoch maps slots to block indexes,
and a join on that index fetches the blocks. Text is only shuffled when the requested output needs it.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.corpus import WHITE_SPACE, WORD, document_key, replace_text
from reelrank.llm.draws import allocate_capped_shares, permute, sample_shard_counts
from reelrank.llm.words import expand_ranges
from reelrank.operators.partitioning import pieces, choose_task_count
from reelrank.operators.ranking import first_per_group
from reelrank.sources.literals import create_literal_df
from reelrank.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Limits the size of the mixing plan, which has one row per source and is sent to every task.
MAX_SOURCES = 1_000_000

# Approximate documents per bucket when computing offsets, so that no task has to process an entire source.
BUCKET_DOCUMENTS = 1024

SOURCES_SCHEMA = "source string, source_index bigint, n_documents bigint, source_size bigint, target double"
SLOT_COLUMNS = ["shard", "position", "source_index", "epoch", "block", "room"]


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    ``sources`` has each source's size and target. ``layout`` has one row per document, with its ``size`` and
    its ``start`` offset within its source. ``spans`` has one row per document span in a sampled block.
    """

    docs: DataFrame
    sources: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, taken)`` per document; ``taken`` includes repeats."""
        join_keys = ["key", "source_index", "start"]
        sampled = self.spans.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        doc_usage = (
            self.layout.join(sampled, join_keys, "left")
            .fillna(0, "taken")
            .join(F.broadcast(self.sources), "source_index")
        )
        return doc_usage.select(
            "key.doc_id", "source", "size", "source_size", "target", "taken"
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as ``(shard, position, source, epoch, n_words, doc_ids, text)``, one row per block."""
        span = F.struct(
            "first_word",
            "n_words",
            "start",
            "shard",
            "position",
            "source_index",
            "epoch",
        )
        sampled_docs = self._rows().join(
            self.spans.groupBy("key").agg(F.collect_list(span).alias("spans")), "key"
        )
        span_texts = sampled_docs.select(
            "key", F.inline(F.arrays_zip("spans", _extract_span_texts().alias("text")))
        )
        blocks = (
            span_texts.select("key", "text", "spans.*")
            .groupBy("shard", "position", "source_index", "epoch")
            .agg(
                F.sum("n_words").alias("n_words"),
                F.sort_array(
                    F.collect_list(F.struct("start", "key.doc_id", "text"))
                ).alias("parts"),
            )
        )
        content_cols = F.col("parts.doc_id").alias("doc_ids"), F.array_join(
            "parts.text", "\n"
        ).alias("text")
        blocks_with_source = blocks.join(F.broadcast(self.sources), "source_index")
        return blocks_with_source.select(
            "shard", "position", "source", "epoch", "n_words", *content_cols
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row for each time a document is sampled.

        A partially sampled document keeps only the words that fall in sampled blocks.
        """
        samples = self.spans.groupBy("key", "start", "size", "epoch").agg(
            (F.sum("n_words") == F.col("size")).alias("whole"),
            F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias(
                "spans"
            ),
        )
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(
            F.array_join(_extract_span_texts(), "")
        )
        sampled_docs = (
            self._rows().join(samples, "key").select("row", text.alias("text"))
        )
        return sampled_docs.select(
            replace_text(self.docs, F.col("row"), F.col("text")).alias("row")
        ).select("row.*")

    def _rows(self) -> DataFrame:
        return first_per_group(
            self.docs.select(_document_key_with_source(), F.struct("*").alias("row")),
            ["key"],
            ["key"],
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample ``total_share`` times the word count of ``docs``, allocated across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (unlisted sources are excluded) or a sequence
    cycled over the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed. Each source's last block is trimmed to meet its
    target to the nearest word. Blocks are sampled without replacement within an epoch. Results are
    deterministic regardless of input partitioning.

    A null source is treated as its own source, and null ids are preserved. Texts that are null or have no
    words have size 0 and are never sampled, long texts span multiple blocks, and duplicate rows count as
    separate documents. Other columns do not affect sampling. Empty input gives an empty mixture, and more
    than ``MAX_SOURCES`` sources raises ``ValueError``.
    """
    if total_share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "total_share cannot be negative, and max_epochs, block_words and shard_blocks start at 1."
        )
    spark = docs.sparkSession
    word_count = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(_document_key_with_source(), word_count.alias("size"))
    )
    totals = (
        doc_sizes.groupBy("key.source")
        .agg(F.count("*"), F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources.")
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, doc_counts, sizes = ([row[column] for row in totals] for column in range(3))
    targets = allocate_capped_shares(
        total_share * sum(sizes),
        _resolve_weights(names, weights),
        max_epochs * np.array(sizes),
    )
    plan = zip(
        names, range(len(names)), doc_counts, sizes, targets.tolist(), strict=True
    )
    sources = create_literal_df(spark, plan, SOURCES_SCHEMA)

    layout = materialize(_assign_document_offsets(doc_sizes, sources, seed))
    target_words = np.rint(targets).astype(np.int64)
    slots = _sample_slots(
        spark, np.array(sizes, np.int64), target_words, block_words, shard_blocks, seed
    )
    return Mixture(docs, sources, layout, _compute_spans(layout, slots, block_words))


def _document_key_with_source() -> Column:
    return (
        document_key().withField("source", F.col("source").cast("string")).alias("key")
    )


def _resolve_weights(names: list[str | None], weights: Weights) -> np.ndarray:
    if isinstance(weights, Mapping):
        resolved = [weights.get(name, 0) for name in names]
    else:
        resolved = list(islice(cycle(weights), len(names)))
    if len(resolved) < len(names) or not all(
        0 <= weight < np.inf for weight in resolved
    ):
        raise ValueError("Weights must be given, finite and not negative.")
    return np.array(resolved, float)


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Compute each document's ``start`` in its source: its bucket's word offset plus its offset in the bucket."""
    key_hash = F.xxhash64(F.lit(seed), "key")
    bucket = F.pmod(key_hash, F.ceil(F.col("n_documents") / BUCKET_DOCUMENTS))
    docs = doc_sizes.join(F.broadcast(sources), F.expr("key.source <=> source"))
    docs = docs.select(
        "key", "size", "source_index", key_hash.alias("draw"), bucket.alias("bucket")
    )

    def count_preceding_words(partition_cols: list[str], *order_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    bucket_keys = ["source_index", "bucket"]
    buckets = docs.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    buckets = buckets.select(
        *bucket_keys,
        count_preceding_words(["source_index"], "bucket").alias("bucket_start"),
    )
    start = F.col("bucket_start") + count_preceding_words(bucket_keys, "draw", "key")
    return docs.join(buckets, bucket_keys).select(
        "key", "source_index", "size", start.alias("start")
    )


def _sample_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    target_words: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a block to each shard slot, with a word limit (``room``) that keeps the source within its target."""
    n_full_blocks = sizes // block_words
    blocks_per_epoch = -(-sizes // block_words)
    full_epochs, remaining_words = np.divmod(target_words, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch - (-remaining_words // block_words)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = sample_shard_counts(shard, shard_blocks, quotas, seed)
            source = np.repeat(np.arange(len(counts)), counts)
            epoch, block = np.divmod(
                expand_ranges(offsets, counts), blocks_per_epoch[source]
            )
            capacity = np.minimum(
                block_words,
                target_words[source] - epoch * sizes[source] - block * block_words,
            )
            for run in np.split(
                np.arange(len(source)),
                np.flatnonzero(np.diff(source) | np.diff(epoch)) + 1,
            ):
                source_index = source[run[0]]
                permutation_key = [seed, source[run[0]], epoch[run[0]]]
                # Permute only full blocks, so a source's final partial block stays at the end of each epoch.
                full_slots = run[block[run] < n_full_blocks[source_index]]
                block[full_slots] = permute(
                    block[full_slots], int(n_full_blocks[source_index]), permutation_key
                )
            position = np.random.default_rng([seed, shard]).permutation(len(source))
            yield pa.record_batch(
                [np.full(len(source), shard), position, source, epoch, block, capacity],
                SLOT_COLUMNS,
            )

    n_shards = pieces(int(quotas.sum()), shard_blocks) if quotas.any() else 0
    shards = spark.range(
        n_shards, numPartitions=choose_task_count(spark, n_shards, 16, 1024)
    )
    return shards.mapInArrow(
        generate_slots, ", ".join(f"{name} bigint" for name in SLOT_COLUMNS)
    )


def _compute_spans(layout: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    overlapping_blocks = F.expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    spans = layout.filter("size > 0").withColumn("block", F.explode(overlapping_blocks))
    # Force a sort-merge join: Spark estimates the slots' size from the small shard range and would broadcast them.
    spans = spans.join(slots.hint("merge"), ["source_index", "block"])
    block_start = F.col("block") * block_words - F.col("start")
    start = F.greatest(block_start, F.lit(0))
    end = F.least(block_start + F.col("room"), "size")
    return (
        spans.withColumns({"first_word": start, "n_words": end - start})
        .filter("n_words > 0")
        .drop("room")
    )


def _extract_span_texts() -> Column:
    """Extract each of ``spans`` from ``row.text``, preserving the whitespace after each word."""

    def slice_spans(words: Column) -> Column:
        def get_span_text(span: Column) -> Column:
            return F.array_join(
                F.slice(
                    words,
                    span["first_word"].cast("int") + 1,
                    span["n_words"].cast("int"),
                ),
                "",
            )

        return F.transform("spans", get_span_text)

    # Wrap the words in a one-element array so the text is tokenized once, not once per span.
    return F.transform(
        F.array(F.regexp_extract_all("row.text", F.lit(WORD + WHITE_SPACE), 0)),
        slice_spans,
    )[0]
