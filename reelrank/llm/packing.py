"""Pack documents into training sequences using bounded-space best-fit bin packing (Csirik and Johnson, 2001)."""

from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.encoding import ID_TYPE, TextEncoder
from reelrank.llm.memory import release_freed_memory
from reelrank.llm.words import iter_text_slices
from reelrank.sources.scratch import materialize

WINDOW_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<doc_id bigint, start bigint, length bigint, doc_tokens bigint, offset bigint>>, "
    "leftover boolean"
)

# Sequence id layout, from high to low bits: task index, merged-leftovers flag, serial number.
TASK_SHIFT = 33
MERGED_BIT = 1 << 32

# Number of partitions whose leftovers are merged by a single task.
MERGED_PARTITIONS = 16

BATCH_WINDOWS = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece after ``length`` tokens."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class OpenWindows:
    """A best-fit packer with a fixed number of open windows (bins)."""

    def __init__(self, count: int, size: int, max_padding: int):
        self.size = size
        self.max_padding = max_padding
        self.windows: list[Window] = [[] for _ in range(count)]
        self.room = np.full(count, size)

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Assign each piece to the window with the tightest fit, yielding windows as they close."""
        for piece in pieces:
            while len(piece.ids) > self.size:
                head, piece = piece.cut(self.size)
                yield [head]
            if len(piece.ids) > self.room.max():
                fullest = self.room.argmin()
                if self.room[fullest] > self.max_padding:
                    head, piece = piece.cut(int(self.room[fullest]))
                    self.windows[fullest].append(head)
                yield self._close(fullest)
            best_fit = np.where(
                self.room >= len(piece.ids), self.room, self.size + 1
            ).argmin()
            # Copy the slice so that a short piece does not keep a long document in memory.
            self.windows[best_fit].append(piece._replace(ids=piece.ids.copy()))
            self.room[best_fit] -= len(piece.ids)
            if self.room[best_fit] == 0:
                yield self._close(best_fit)

    def leftovers(self) -> list[Window]:
        """Return the non-empty windows that are still open."""
        return [window for window in self.windows if window]

    def _close(self, index: int) -> Window:
        window, self.windows[index], self.room[index] = (
            self.windows[index],
            [],
            self.size,
        )
        return window


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_tokens: int = 4096,
    open_windows: int = 64,
    max_padding: int = 32,
) -> DataFrame:
    """Tokenise documents, append ``eos_id`` to each, and pack them into sequences of at most ``sequence_tokens``.

    Each partition streams its documents through ``open_windows`` windows. When a document fits in none,
    the fullest window is emitted; if it would need more than ``max_padding`` pad tokens, the document is
    split to fill it. Only the windows still open at the end of a partition are shuffled and merged.

    Returns ``(sequence_id, n_tokens, ids, pieces)``, with ``ids`` as little-endian 32-bit integers.
    Every input token belongs to exactly one piece: null or empty text yields only ``eos_id``, long text
    spans multiple sequences, duplicate rows are packed separately, and a null ``doc_id`` is preserved.
    Ties go to the lowest window index. Other columns are ignored, and empty input yields no sequences.
    """
    if min(sequence_tokens, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "sequence_tokens and open_windows must be positive, and max_padding not negative."
        )
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(WINDOW_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        first_id = TaskContext.get().partitionId() << TASK_SHIFT
        packer = OpenWindows(open_windows, sequence_tokens, max_padding)
        yield from _to_batches(
            packer.pack(_encode_documents(batches, tokenizer_definition, eos_id)),
            first_id + open_windows,
            schema,
        )
        yield from _to_batches(packer.leftovers(), first_id, schema, leftover=True)
        release_freed_memory()

    def merge_group(group_key: tuple, table: pa.Table) -> pa.Table:
        windows = _merge_leftovers(
            _iter_window_pieces(table.sort_by("sequence_id")),
            open_windows,
            sequence_tokens,
            max_padding,
        )
        return pa.Table.from_batches(
            _to_batches(
                windows, group_key[0].as_py() << TASK_SHIFT | MERGED_BIT, schema
            ),
            schema,
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    packed = materialize(texts.mapInArrow(pack_partition, WINDOW_SCHEMA))
    merge_group_id = F.floor(
        F.shiftright("sequence_id", TASK_SHIFT) / MERGED_PARTITIONS
    )
    merged = (
        packed.where("leftover")
        .withColumn("merger", merge_group_id)
        .groupBy("merger")
        .applyInArrow(merge_group, WINDOW_SCHEMA)
    )
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def explode_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, slicing ``ids`` to that piece."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    byte_offset, byte_length = (
        F.col(name).cast("int") * ID_TYPE.itemsize for name in ("offset", "length")
    )
    return pieces.withColumn("ids", F.substring("ids", byte_offset + 1, byte_length))


def _merge_leftovers(
    pieces: Iterable[Piece], count: int, size: int, max_padding: int
) -> Iterator[Window]:
    """Repack pieces by best-fit decreasing, then consolidate the remainder with a single-window packer."""
    packer = OpenWindows(count, size, max_padding)
    final_packer = OpenWindows(1, size, max_padding)
    yield from packer.pack(sorted(pieces, key=lambda piece: -len(piece.ids)))
    yield from final_packer.pack(
        piece for window in packer.leftovers() for piece in window
    )
    yield from final_packer.leftovers()


def _encode_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_definition: str, eos_id: int
) -> Iterator[Piece]:
    encoder = None
    eos_suffix = np.array([eos_id], ID_TYPE)
    for batch in batches:
        encoder = encoder or TextEncoder(tokenizer_definition)
        for row_slice in iter_text_slices(batch["text"]):
            for doc_id, ids in zip(
                batch["doc_id"][row_slice].to_pylist(),
                encoder.encode(batch["text"][row_slice]),
                strict=True,
            ):
                yield Piece(doc_id, 0, len(ids) + 1, np.concatenate([ids, eos_suffix]))


def _iter_window_pieces(windows: pa.Table) -> Iterator[Piece]:
    for window in windows.to_pylist():
        ids = np.frombuffer(window["ids"], ID_TYPE)
        for piece in window["pieces"]:
            yield Piece(
                piece["doc_id"],
                piece["start"],
                piece["doc_tokens"],
                ids[piece["offset"] :][: piece["length"]],
            )


def _to_batches(
    windows: Iterable[Window], first_id: int, schema: pa.Schema, leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    def to_row(sequence_id: int, window: Window) -> dict:
        pieces, offset = [], 0
        for doc_id, start, doc_tokens, ids in window:
            pieces.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        ids = b"".join(piece.ids for piece in window)
        return {
            "sequence_id": sequence_id,
            "n_tokens": offset,
            "ids": ids,
            "pieces": pieces,
            "leftover": leftover,
        }

    rows = (to_row(*indexed_window) for indexed_window in enumerate(windows, first_id))
    while batch_rows := list(islice(rows, BATCH_WINDOWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
