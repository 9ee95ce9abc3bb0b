"""Flag text whose compression ratio is too low (repetition) or too high (noise) for its length."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import (
    Words,
    as_struct,
    factorize_tuples,
    apply_text_udf,
    offsets_to_segment_ids,
    expand_ranges,
    segment_sums,
)


class CompressionBand(NamedTuple):
    """The expected range of compression ratios (compressed / raw size) for prose of ``n_bytes`` bytes."""

    n_bytes: int
    low: float
    high: float


# Ratios for prose at zstandard level 3, with a margin. Longer texts compress better, so the thresholds decrease.
PROSE_BANDS = (
    CompressionBand(64, 0.40, 1.30),
    CompressionBand(128, 0.37, 1.08),
    CompressionBand(256, 0.34, 0.91),
    CompressionBand(512, 0.32, 0.82),
    CompressionBand(1024, 0.30, 0.77),
    CompressionBand(4096, 0.26, 0.71),
    CompressionBand(16_384, 0.22, 0.67),
    CompressionBand(65_536, 0.18, 0.65),
    CompressionBand(1_048_576, 0.15, 0.65),
)
COMPRESSION_LEVEL = 3

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WORDS = 3

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COMPRESSION_SCHEMA = "ratio double, side int, n_chunks bigint, n_repetitive_chunks bigint, n_noisy_chunks bigint"


def evaluate_quality(
    docs: DataFrame,
    bands: Sequence[CompressionBand] = PROSE_BANDS,
    chunk_bytes: int = 1024,
    max_bad_chunk_fraction: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add word counts, compression metrics, ``base_failed``, ``kept`` and the rejection ``reason``.

    A text fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them are in duplicate trigrams. Otherwise it is kept if its ratio is within the band for its length
    and at most ``max_bad_chunk_fraction`` of its ``chunk_bytes``-sized chunks fall outside their band.
    The full-text ratio detects long-range repetition; chunk ratios detect bad sections that the average hides.
    Thresholds are interpolated between bands, and texts shorter than the first band skip the ratio check.

    Rows are evaluated independently on their full text, without a shuffle, so duplicates are preserved and
    empty input yields empty output. Null or empty text has zero counts and a null ratio, and fails the base
    rules. Values equal to a threshold pass. Existing columns with the same names are overwritten.
    """
    counts = apply_text_udf(
        count_words, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    compression = apply_text_udf(
        partial(measure_compression, bands=sorted(bands), chunk_bytes=chunk_bytes),
        COMPRESSION_SCHEMA,
    )
    too_short = counts["n_words"] < min_words
    too_repetitive = (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    too_many_bad_chunks = (
        compression["n_repetitive_chunks"] + compression["n_noisy_chunks"]
        > max_bad_chunk_fraction * compression["n_chunks"]
    )
    reason = (
        F.when(too_short, "few_words")
        .when(too_repetitive, "repeated_words")
        .when(compression["side"] < 0, "repetitive")
        .when(compression["side"] > 0, "incompressible")
        .when(too_many_bad_chunks, "bad_chunks")
    )
    metric_cols = {
        name: compression[name]
        for name in ("ratio", "n_chunks", "n_repetitive_chunks", "n_noisy_chunks")
    }
    status_cols = {
        "base_failed": too_short | too_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return docs.withColumns(
        {name: counts[name] for name in COUNT_COLUMNS} | status_cols | metric_cols
    )


def count_words(texts: pa.Array) -> pa.Array:
    """Count words, word code points, symbols, duplicate lines and words in duplicate trigrams for each text."""
    words = Words.of(texts)
    ngram_columns, ngram_offsets = words.windows(REPEAT_WORDS)
    ngram_ids = factorize_tuples(
        [offsets_to_segment_ids(ngram_offsets), *ngram_columns]
    )
    order = np.argsort(ngram_ids)
    duplicate_indices = np.flatnonzero(np.diff(ngram_ids[order]) == 0)
    starts = expand_ranges(words.bounds[:-1], np.diff(ngram_offsets))[
        order[np.append(duplicate_indices, duplicate_indices + 1)]
    ]
    in_duplicate_ngram = np.zeros(len(words.codes), bool)
    in_duplicate_ngram[starts[:, None] + np.arange(REPEAT_WORDS)] = True
    lines_per_text = (
        [line for line in data.split(b"\n") if line.strip()]
        for data in _as_bytes(texts)
    )
    return as_struct(
        n_words=np.diff(words.bounds),
        word_chars=words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        n_symbols=words.totals(
            pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()
        ),
        n_dup_lines=pa.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], pa.int64()
        ),
        n_repeat_words=segment_sums(in_duplicate_ngram, words.bounds),
    )


def measure_compression(
    texts: pa.Array, bands: Sequence[CompressionBand], chunk_bytes: int
) -> pa.Array:
    """Compute full-text and per-chunk compression metrics. ``side`` is -1 below the text's band, 1 above, else 0."""
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
    }
    params = zstandard.ZstdCompressionParameters(
        compression_level=COMPRESSION_LEVEL, **frame_options
    )
    compress = zstandard.ZstdCompressor(compression_params=params).compress
    band_sizes, lows, highs = np.array(bands).T

    def evaluate_ratios(buffers: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.maximum([len(buffer) for buffer in buffers], 1)
        ratios = np.array([len(compress(buffer)) for buffer in buffers]) / sizes
        low, high = (
            np.interp(np.log(sizes), np.log(band_sizes), thresholds)
            for thresholds in (lows, highs)
        )
        return ratios, ((ratios > high).astype(np.int32) - (ratios < low)) * (
            sizes >= band_sizes[0]
        )

    encoded_texts = _as_bytes(texts)
    chunks = []
    chunk_offsets = [0]
    for data in encoded_texts:
        if len(data) > chunk_bytes:
            # The last chunk may overlap the previous one so that all chunks have the same length.
            starts = [
                *range(0, len(data) - chunk_bytes, chunk_bytes),
                len(data) - chunk_bytes,
            ]
            chunks += [data[start : start + chunk_bytes] for start in starts]
        chunk_offsets.append(len(chunks))
    (ratios, sides), (_, chunk_sides), chunk_offsets = (
        evaluate_ratios(encoded_texts),
        evaluate_ratios(chunks),
        np.array(chunk_offsets),
    )
    return as_struct(
        ratio=pa.array(
            ratios, mask=np.array([not data for data in encoded_texts], bool)
        ),
        side=sides,
        n_chunks=np.diff(chunk_offsets),
        n_repetitive_chunks=segment_sums(chunk_sides < 0, chunk_offsets),
        n_noisy_chunks=segment_sums(chunk_sides > 0, chunk_offsets),
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
