"""Deduplicate passages across a corpus using content-defined chunking of lines.

A rolling hash over two line hashes assigns a value to every line break, and a chunk ends at each strict
local minimum. Each boundary depends on only four lines, so a passage is split the same way wherever it
appears. Chunks have three lines on average and at least two, except that a passage-length line is a
chunk by itself. Lines at the edge of a passage share a chunk with the surrounding text, so each match
is extended over adjacent identical lines.

A passage of only a few lines may contain no complete chunk, so every line also generates two candidate
windows: the shortest passage-length runs of lines that start and end with it. These cover any passage,
regardless of the surrounding text.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.corpus import WORD, document_key, to_keyed_rows, replace_text
from reelrank.llm.words import apply_text_udf
from reelrank.operators.joins import join_lookup
from reelrank.sources.scratch import materialize

# Polynomial rolling hash parameters: base, Mersenne prime modulus and window size in lines.
BASE = 1_000_003
MODULUS = (1 << 61) - 1
ROLLING_WINDOW_LINES = 2

# A run of identical lines has no local minimum, so force a boundary after this many lines.
MAX_CHUNK_LINES = 16

# A line or a run of lines with more words than this is a passage.
PASSAGE_WORDS = 50


class Chunk(NamedTuple):
    """The byte range of a chunk, and the wider range from ``low`` to ``high`` over which a match may extend."""

    start: int
    end: int
    low: int
    high: int


class DuplicateCandidate(NamedTuple):
    """The byte range of a suspected duplicate chunk, with its first occurrence's bytes and surrounding context."""

    start: int
    end: int
    before: bytes
    original: bytes
    after: bytes


CHUNK_TYPE = pa.struct(
    [*((name, pa.int32()) for name in Chunk._fields), ("digest", pa.int64())]
)
REMOVAL_TYPE = pa.struct(
    [("text", pa.string()), ("n_chunks", pa.int64()), ("n_lines", pa.int64())]
)

# The parts of a first occurrence that candidates are compared with, mapped to their start and end offset fields.
COMPARED_PARTS = {
    "before": ("low", "start"),
    "original": ("start", "end"),
    "after": ("end", "high"),
}


def remove_repeated_chunks(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """Remove duplicate chunks and return ``(doc_id, text, n_removed_chunks, n_removed_lines)`` for every row.

    A chunk is a duplicate if it occurs more than once, within or across documents. With ``keep_first``, the
    occurrence with the lowest id and offset is kept. Hashes only identify candidates: a chunk is removed
    if its bytes equal the first occurrence's, along with any adjacent lines the two have in common.
    Without ``keep_first``, the first occurrence is also removed, but not its adjacent lines. Isolated short
    duplicate lines are kept, and lines are never partially removed.

    Windows are matched like chunks, so every duplicate run of whole lines with over ``PASSAGE_WORDS`` words
    is removed unless it overlaps its first occurrence. A run matched only by windows counts as one chunk.

    Texts are chunked in full. Null and empty texts, and those with a single short line, are returned unchanged.
    Null ids sort first, and exact duplicate rows count as one document and get identical results. Other columns
    are ignored, and empty input produces empty output.
    """
    deduplicated = _deduplicate_chunks(docs.select("doc_id", "text"), keep_first)
    return deduplicated.select(
        "row.doc_id", "text", "n_removed_chunks", "n_removed_lines"
    )


def strip_repeated_chunks(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """Apply :func:`remove_repeated_chunks`, keeping all columns and dropping rows whose words are all removed."""
    deduplicated = _deduplicate_chunks(docs, keep_first)
    updated_row = replace_text(docs, F.col("row"), F.col("text"))
    should_keep = (F.col("n_removed_chunks") == 0) | F.col("text").rlike(WORD)
    # Use inline because a filter would be pushed down, causing the removal UDF to run twice.
    return deduplicated.select(F.inline(F.when(should_keep, F.array(updated_row))))


def split_into_chunks(data: bytes) -> list[Chunk]:
    """Split a text into chunks, ignoring blank lines and short lines with no short neighbour."""
    return _build_chunks(data, *_find_nonblank_lines(data))


def remove_matching_chunks(
    data: bytes, nominees: Iterable[DuplicateCandidate]
) -> tuple[str, int, int]:
    """Remove byte-identical candidates and adjacent matching lines; return the text and removed chunk/line counts."""
    chunk_spans = {(chunk.start, chunk.end) for chunk in split_into_chunks(data)}
    verified = (
        candidate
        for candidate in nominees
        if data[candidate.start : candidate.end] == candidate.original
    )
    matches = sorted(
        (*_extend_match(data, match), (match.start, match.end) in chunk_spans)
        for match in verified
    )
    padded = data + b"\n"
    kept_segments = []
    chunk_counts = []
    position = 0
    for start, end, is_chunk in matches:
        if start >= position:
            kept_segments.append(padded[position:start])
            chunk_counts.append(0)
        chunk_counts[-1] += is_chunk
        position = max(position, end + 1)
    remaining = b"".join([*kept_segments, padded[position:]])
    return (
        remaining[:-1].decode(),
        sum(max(n, 1) for n in chunk_counts),
        padded.count(b"\n") - remaining.count(b"\n"),
    )


def _find_nonblank_lines(data: bytes) -> tuple[list[tuple[int, int]], list[int]]:
    """Return the byte ranges of non-blank lines and their word counts, capped at ``PASSAGE_WORDS + 1``."""
    spans, word_counts, start = [], [], 0
    for line in data.split(b"\n"):
        if n_words := len(line.split(None, PASSAGE_WORDS)):
            spans.append((start, start + len(line)))
            word_counts.append(n_words)
        start += len(line) + 1
    return spans, word_counts


def _build_chunks(
    data: bytes, spans: list[tuple[int, int]], word_counts: list[int]
) -> list[Chunk]:
    hashes = [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans]
    long_lines = [
        line for line, n_words in enumerate(word_counts) if n_words > PASSAGE_WORDS
    ]
    runs = [
        [
            prev_long + 1 + boundary
            for boundary in _find_chunk_boundaries(hashes[prev_long + 1 : next_long])
        ]
        for prev_long, next_long in pairwise([-1, *long_lines, len(spans)])
    ]
    return [
        Chunk(spans[start][0], spans[end - 1][1], spans[low][0], spans[high - 1][1])
        for start, end, low, high in sorted(_iter_chunk_line_ranges(runs))
    ]


def _iter_passage_windows(
    spans: list[tuple[int, int]], word_counts: list[int]
) -> Iterator[tuple[int, int]]:
    """For each line, yield the byte ranges of the shortest passages that start and that end with it."""
    word_offsets = [0, *accumulate(word_counts)]
    for line, (start, end) in enumerate(spans):
        if (
            last_line := bisect_right(word_offsets, word_offsets[line] + PASSAGE_WORDS)
            - 1
        ) < len(spans):
            yield start, spans[last_line][1]
        if (
            first_line := bisect_left(
                word_offsets, word_offsets[line + 1] - PASSAGE_WORDS
            )
            - 1
        ) >= 0:
            yield spans[first_line][0], end


def _find_candidate_chunks(data: bytes) -> list[Chunk]:
    """Return a text's chunks and windows. Windows need no context, since other windows cover the adjacent lines."""
    spans, word_counts = _find_nonblank_lines(data)
    chunks = _build_chunks(data, spans, word_counts)
    windows = set(_iter_passage_windows(spans, word_counts)) - {
        (chunk.start, chunk.end) for chunk in chunks
    }
    return sorted([*chunks, *(Chunk(start, end, start, end) for start, end in windows)])


def _find_chunk_boundaries(hashes: list[int]) -> list[int]:
    """Return the start line of each chunk in a run of short lines, followed by the run's length."""
    rolling = list(_iter_rolling_hashes(hashes))
    starts = [0]
    for line in range(2, len(hashes) - 1):
        n_lines = line - starts[-1]
        if (
            n_lines >= MAX_CHUNK_LINES
            or n_lines >= 2
            and rolling[line] < min(rolling[line - 1], rolling[line + 1])
        ):
            starts.append(line)
    return [*starts, len(hashes)]


def _iter_chunk_line_ranges(
    runs: list[list[int]],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(start, end, low, high)`` line numbers for each run's chunks and for the long lines between runs.

    Surrounding text can only shift the boundary after a passage's outermost line. A passage edge therefore lies
    within the adjacent chunk plus one line, and never beyond a long line, which is matched separately.
    """
    for boundaries in runs:
        padded = [boundaries[0], *boundaries, boundaries[-1]]
        for prev_start, start, end, next_end in zip(
            padded, boundaries, boundaries[1:], padded[3:], strict=False
        ):
            if end - start > 1:
                yield start, end, max(prev_start - 1, boundaries[0]), min(
                    next_end + 1, boundaries[-1]
                )
    for prev_run, next_run in pairwise(runs):
        yield prev_run[-1], next_run[0], max(prev_run[-2] - 1, prev_run[0]), min(
            next_run[1] + 1, next_run[-1]
        )


def _extend_match(data: bytes, match: DuplicateCandidate) -> tuple[int, int]:
    # Read one byte past the original's context to check that the outermost line ends at the same position.
    before = data[max(match.start - len(match.before) - 1, 0) : match.start]
    after = data[match.end : match.end + len(match.after) + 1]
    return match.start - _count_matching_line_bytes(
        before[::-1], match.before[::-1]
    ), match.end + _count_matching_line_bytes(after, match.after)


def _count_matching_line_bytes(data: bytes, other: bytes) -> int:
    """Count the bytes of matching lines after both inputs' leading newline, through the last non-blank match."""
    n_matching_bytes = position = 0
    for line, other_line in zip(
        data.split(b"\n")[1:], other.split(b"\n")[1:], strict=False
    ):
        if line != other_line:
            break
        position += len(line) + 1
        if line.strip():
            n_matching_bytes = position
    return n_matching_bytes


def _iter_rolling_hashes(hashes: list[int]) -> Iterator[int]:
    rolling_hash = 0
    outgoing_weight = BASE**ROLLING_WINDOW_LINES
    for incoming, outgoing in zip(
        hashes, [0] * ROLLING_WINDOW_LINES + hashes, strict=False
    ):
        rolling_hash = (
            rolling_hash * BASE + incoming - outgoing * outgoing_weight
        ) % MODULUS
        yield rolling_hash


def _deduplicate_chunks(docs: DataFrame, keep_first: bool) -> DataFrame:
    """Remove duplicate chunks and return ``(row, text, n_removed_chunks, n_removed_lines)``.

    Candidates are found by digest alone. The bytes of each first occurrence are then extracted and
    joined to the candidate documents for an exact comparison.
    """
    chunks_col = apply_text_udf(
        _chunk_batch,
        "array<struct<start int, end int, low int, high int, digest bigint>>",
    )
    chunks = materialize(docs.select(document_key(), chunks_col.alias("chunks")))
    chunks = chunks.select("*", F.inline("chunks")).drop("chunks")
    occurrence = F.struct(*chunks.drop("digest").columns)
    occurrence_bounds = chunks.groupBy("digest").agg(
        F.min(occurrence).alias("first"), F.max(occurrence).alias("last")
    )
    duplicate_digests = occurrence_bounds.filter(
        _is_after_first_occurrence(F.col("last"))
    )
    first_occurrences = duplicate_digests.select(
        "first.key", F.struct("digest", "first").alias("chunk")
    )

    # Both joins use full rows, so Spark shuffles the corpus once and reuses the exchange.
    keyed_rows = to_keyed_rows(docs)
    first_docs = keyed_rows.join(
        first_occurrences.groupBy("key").agg(F.collect_list("chunk").alias("chunks")),
        "key",
    )
    schema = first_occurrences.select(
        "chunk.*", *(F.lit(b"").alias(part) for part in COMPARED_PARTS)
    ).schema
    is_later = _is_after_first_occurrence(occurrence)
    matches = join_lookup(
        chunks, first_docs.mapInArrow(_originals, schema), "digest"
    ).filter(is_later | F.lit(not keep_first))
    before, after = (
        F.when(is_later, F.col(side)).otherwise(F.lit(b"")).alias(side)
        for side in ("before", "after")
    )
    candidates = matches.groupBy("key").agg(
        F.collect_set(F.struct("start", "end", before, "original", after)).alias(
            "nominees"
        )
    )

    removal_udf = F.arrow_udf(
        _remove_chunks_batch, "text string, n_chunks bigint, n_lines bigint"
    )
    result = removal_udf(
        F.when(F.col("nominees").isNotNull(), F.col("row.text").cast("binary")),
        "nominees",
    )
    return keyed_rows.join(candidates, "key", "left").select(
        "row",
        F.coalesce(result["text"], "row.text").alias("text"),
        result["n_chunks"].alias("n_removed_chunks"),
        result["n_lines"].alias("n_removed_lines"),
    )


def _is_after_first_occurrence(occurrence: Column) -> Column:
    """Check that an occurrence does not overlap the first one, which can happen for windows over repeating lines."""
    return (occurrence["key"] != F.col("first.key")) | (
        occurrence["start"] > F.col("first.end")
    )


def _digest(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - (1 << 63)


def _chunk_batch(texts: pa.Array) -> pa.Array:
    chunks_per_text = [
        [
            (*chunk, _digest(data[chunk.start : chunk.end]))
            for chunk in _find_candidate_chunks(data)
        ]
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]
    return pa.array(chunks_per_text, pa.list_(CHUNK_TYPE))


def _originals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["row"].field("text").cast(pa.large_binary()).to_pylist()
        chunks, row_indexes = (
            batch["chunks"].flatten(),
            batch["chunks"].value_parent_indices().to_pylist(),
        )
        result = pa.RecordBatch.from_struct_array(chunks)
        for part, fields in COMPARED_PARTS.items():
            spans = zip(
                row_indexes,
                *(chunks.field("first").field(name).to_pylist() for name in fields),
                strict=True,
            )
            result = result.append_column(
                part,
                pa.array([texts[i][start:end] for i, start, end in spans], pa.binary()),
            )
        yield result


def _remove_chunks_batch(texts: pa.Array, nominees: pa.Array) -> pa.Array:
    results = [
        (
            remove_matching_chunks(
                data.as_py(),
                (DuplicateCandidate(**fields) for fields in candidates.as_py()),
            )
            if data.is_valid
            else (None, 0, 0)
        )
        for data, candidates in zip(texts, nominees, strict=True)
    ]
    return pa.array(results, REMOVAL_TYPE)
