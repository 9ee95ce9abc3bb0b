"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(column: ArrowColumn, rank: int) -> np.ndarray:
    """Convert a vector column to a float64 matrix."""
    return (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), rank)
    )


def to_vector_column(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to a vector column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def flatten_list_column(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into parallel arrays of row indices and values. Null lists are skipped."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(column)), lengths),
        pc.list_flatten(column).to_numpy(),
    )


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, remaining))
            batch = batch.slice(len(buffer[-1]))
            remaining = remaining - len(buffer[-1])
            if not remaining:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], batch_size
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_binary_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at the indices in ``starts`` and encode each slice as one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def sum_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], column: str, dtype: type
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Sum the binary-encoded arrays in ``column`` per key, one sum in memory at a time. Rows must be sorted by key."""
    rows = (
        row
        for batch in batches
        for row in zip(
            zip(*(batch[key].to_pylist() for key in keys), strict=True),
            batch[column],
            strict=True,
        )
    )
    for key, group in groupby(rows, itemgetter(0)):
        arrays = (np.frombuffer(value.as_buffer(), dtype) for _, value in group)
        total = next(arrays).astype(np.promote_types(dtype, np.int64))
        for array in arrays:
            total += array
        yield key, total
