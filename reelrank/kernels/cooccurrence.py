"""Co-occurrence counts (users who rated both movies) for one tile of the movie-by-movie matrix."""

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import flatten_list_column

# Approximate number of increments per batch, sized to fit in the CPU cache.
INCREMENTS_PER_STEP = 1 << 16


def accumulate_cooccurrences(
    counts: np.ndarray, rows: pa.Array, columns: pa.Array | None
) -> None:
    """For each user, increment ``counts[r, c]`` for every ``r`` in their ``rows`` and ``c`` in their ``columns``.

    If ``columns`` is ``None``, each element of a user's sorted ``rows`` is paired with the elements after it.
    """
    row_user, row = flatten_list_column(rows)
    column_user, column = (
        (row_user, row) if columns is None else flatten_list_column(columns)
    )
    user_bounds = np.searchsorted(column_user, np.arange(len(rows) + 1))
    order = np.argsort(row, kind="stable")
    row_offsets = row[order].astype(np.int64) * counts.shape[1]
    column_starts = order + 1 if columns is None else user_bounds[row_user[order]]
    n_pairs = user_bounds[row_user[order] + 1] - column_starts
    pair_offsets = np.cumsum(n_pairs) - n_pairs
    batch_bounds = np.flatnonzero(
        np.diff(pair_offsets // INCREMENTS_PER_STEP, prepend=-1, append=-1)
    )
    flat_counts = counts.reshape(-1)
    one = counts.dtype.type(1)
    for start, end in zip(batch_bounds, batch_bounds[1:], strict=False):
        entry_idx = np.repeat(
            column_starts[start:end] - pair_offsets[start:end], n_pairs[start:end]
        )
        entry_idx += np.arange(
            pair_offsets[start], pair_offsets[start] + len(entry_idx)
        )
        np.add.at(
            flat_counts,
            np.repeat(row_offsets[start:end], n_pairs[start:end])
            + column.take(entry_idx),
            one,
        )
