"""Batched ridge regression for user or movie factors.

An id's factor vector ``x`` minimises ``sum((rating - x . y)**2) + reg * n * |x|**2`` over its ``n`` ratings,
where ``y`` is the other side's fixed factor vector. Its *normal equations* are packed as the row-major upper
triangle of the summed outer products of ``[*y, rating]``, with ``n`` replacing the last element.
Normal equations are additive across ratings, so one id can be aggregated across many tasks.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Approximate number of entries per batch, sized so their vectors fit in the CPU cache.
ENTRIES_PER_STEP = 4096

# Approximate number of linear systems built and solved per batch, regardless of the number of ids.
SYSTEMS_PER_STEP = 1024

# Minimum number of systems for which vectorized elimination is faster than solving them individually.
MIN_BATCHED_SYSTEMS = 64

# A system is re-solved with partial pivoting if a pivot falls below this fraction of its diagonal entry.
MIN_PIVOT_RATIO = 1e-8


def equation_width(rank: int) -> int:
    """Return the length of one id's packed normal equations."""
    return (rank + 1) * (rank + 2) // 2


def solve(equations: np.ndarray, rank: int, reg: float) -> np.ndarray:
    """Solve each row of packed normal equations. Ids without ratings get a zero vector."""
    rows, columns = np.triu_indices(rank + 1)
    packed_idx = np.empty((rank + 1, rank + 1), int)
    packed_idx[rows, columns] = packed_idx[columns, rows] = np.arange(len(rows))
    factors = np.empty((len(equations), rank, 1))
    for start in range(0, len(equations), SYSTEMS_PER_STEP):
        batch = slice(start, start + SYSTEMS_PER_STEP)
        products = equations[batch].take(packed_idx[:rank], axis=1)
        factors[batch] = _solve_ridge(
            products[:, :, :rank], products[:, :, rank:], reg, equations[batch, -1]
        )
    return factors[:, :, 0]


def accumulate_equations(
    equations: np.ndarray, slots: np.ndarray, entries: np.ndarray
) -> None:
    """Accumulate each entry ``[*y, mean rating, n_ratings]`` into the row of ``equations`` given by ``slots``."""
    rows, columns = np.triu_indices(entries.shape[1] - 1)
    for start in range(0, len(entries), ENTRIES_PER_STEP):
        batch = slice(start, start + ENTRIES_PER_STEP)
        terms = entries[batch].take(rows, axis=1) * entries[batch].take(columns, axis=1)
        terms[:, -1] = 1
        flat_idx = slots[batch, None].astype(np.int64) * len(rows) + np.arange(
            len(rows)
        )
        np.add.at(
            equations.reshape(-1, copy=False),
            flat_idx.ravel(),
            (terms * entries[batch, -1:]).ravel(),
        )


class BlockLayout(NamedTuple):
    """A block's entries grouped by user or movie id, with ids sorted by entry count.

    Ids with the same entry count are contiguous and form a stack of equal-sized matrices. ``partners`` lists
    the rows of the other side's factor matrix that the block references, and ``other`` is each entry's index
    into it. Each entry is one rating, except those indexed by ``merged``, which aggregate ``n_ratings``
    duplicates into a ``mean`` and a sum of squared deviations (``scatter``).
    """

    ids: np.ndarray
    sizes: np.ndarray
    partners: np.ndarray
    other: np.ndarray
    part: np.ndarray
    mean: np.ndarray
    merged: np.ndarray
    n_ratings: np.ndarray
    scatter: np.ndarray


def build_block_layouts(
    entries: dict[str, np.ndarray], movie_ids: np.ndarray
) -> tuple[BlockLayout, BlockLayout]:
    """Build a block's user and movie layouts. Movies are identified by their index in the sorted ``movie_ids``."""
    user_ids, user_sizes, user_idx = _index_by_frequency(entries["user_id"])
    rated_ids, movie_sizes, movie_idx = _index_by_frequency(entries["movie_id"])
    movie_rows = np.searchsorted(movie_ids, rated_ids).astype(np.int32)
    part = _downcast_lossless(entries["part"], np.int8, np.int16)
    is_merged = entries["n_ratings"] > 1
    mean = _downcast_lossless(entries["mean"], np.float16, np.float32)
    user_idx = _downcast_lossless(user_idx, np.uint16)
    movie_idx = _downcast_lossless(movie_idx, np.uint16)

    def build_layout(
        ids: np.ndarray,
        sizes: np.ndarray,
        partners: np.ndarray,
        id_idx: np.ndarray,
        other: np.ndarray,
    ) -> BlockLayout:
        order = (
            np.sort(id_idx.astype(np.int64) << 32 | np.arange(len(id_idx))) & 0xFFFFFFFF
        )
        merged = np.flatnonzero(is_merged[order])
        merged_stats = (
            entries[name][order[merged]] for name in ("n_ratings", "scatter")
        )
        return BlockLayout(
            ids,
            sizes,
            partners,
            other[order],
            part[order],
            mean[order],
            merged,
            *merged_stats
        )

    user_rows = np.arange(len(user_ids), dtype=np.int32)
    return build_layout(
        user_ids, user_sizes, movie_rows, user_idx, movie_idx
    ), build_layout(movie_rows, movie_sizes, user_rows, movie_idx, user_idx)


class Regression:
    """Fits user or movie factors using only the entries in the given ``parts``."""

    def __init__(self, side: BlockLayout, parts: tuple[int, ...]):
        self.side = side
        # Mask entries from other parts with index -1, which selects the zero padding row after the last vector.
        part_mask = (
            np.isin(np.arange(int(side.part.max()) + 1), parts).astype(np.int32) - 1
        ).take(side.part)
        self._other = side.other | part_mask
        self._mean = side.mean.astype(
            np.promote_types(side.mean.dtype, np.float32), copy=False
        )
        self._starts = np.concatenate([[0], np.cumsum(side.sizes)])
        self.counts = side.sizes + np.add.reduceat(
            part_mask, self._starts[:-1], dtype=np.int32
        )
        id_idx = np.searchsorted(self._starts, side.merged, "right") - 1
        np.add.at(
            self.counts, id_idx, (side.n_ratings - 1) * (part_mask[side.merged] == 0)
        )

    def fit(self, fixed_factors: np.ndarray, reg: float) -> np.ndarray:
        """Solve for each id's factors with the other side fixed. The block must contain all of the id's ratings."""
        rank = fixed_factors.shape[1]
        n_dual = int(np.searchsorted(self.side.sizes, rank))
        factors = np.empty((len(self.counts), rank, 1))
        products = np.empty(
            (SYSTEMS_PER_STEP + ENTRIES_PER_STEP // rank, rank, rank + 1)
        )
        n_solved = n_dual
        for start, end, stack in self._stacks(fixed_factors):
            design = stack[:, :, :rank]
            target = stack[:, :, rank:]
            if start < n_dual:
                # The dual system is smaller when an id has fewer entries than the rank, as most users do.
                weights = _solve_ridge(
                    np.einsum("nik,njk->nij", design, design),
                    target,
                    reg,
                    self.counts[start:end],
                )
                np.einsum("nik,nij->nkj", design, weights, out=factors[start:end])
                continue
            np.matmul(design.mT, stack, out=products[start - n_solved : end - n_solved])
            if end - n_solved >= SYSTEMS_PER_STEP or end == len(factors):
                systems = products[: end - n_solved]
                factors[n_solved:end] = _solve_ridge(
                    systems[:, :, :rank],
                    systems[:, :, rank:],
                    reg,
                    self.counts[n_solved:end],
                )
                n_solved = end
        return factors[:, :, 0]

    def add_equations(
        self, equations: np.ndarray, slots: np.ndarray, fixed_factors: np.ndarray
    ) -> None:
        """Add this block's partial normal equations to each id's slot in ``equations``. Slot -1 skips the id."""
        rank = fixed_factors.shape[1]
        triu_idx = np.flatnonzero(np.triu(np.ones((rank, rank + 1))))
        products = np.empty(
            (min(len(slots), SYSTEMS_PER_STEP + ENTRIES_PER_STEP), rank, rank + 1)
        )
        n_processed = 0
        for start, end, stack in self._stacks(fixed_factors):
            np.matmul(
                stack[:, :, :rank].mT,
                stack,
                out=products[start - n_processed : end - n_processed],
            )
            if end - n_processed >= SYSTEMS_PER_STEP or end == len(slots):
                selected = np.flatnonzero(slots[n_processed:end] >= 0)
                sums = products.reshape(len(products), -1)[selected].take(
                    triu_idx, axis=1
                )
                equations[slots[n_processed + selected]] += np.column_stack(
                    [sums, self.counts[n_processed + selected]]
                )
                n_processed = end

    def entries(
        self, fixed_factors: np.ndarray, selected: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``selected`` ids' unaggregated entries, as ids and rows for :func:`accumulate_equations`."""
        side, sizes = self.side, self.side.sizes[selected]
        entry_idx = np.repeat(
            self._starts[1:][selected] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        in_parts = self._other[entry_idx] >= 0
        ids = np.repeat(side.ids[selected], sizes)[in_parts]
        entry_idx = entry_idx[in_parts]
        n_ratings = np.ones(len(entry_idx))
        is_merged = np.isin(entry_idx, side.merged)
        n_ratings[is_merged] = side.n_ratings[
            np.searchsorted(side.merged, entry_idx[is_merged])
        ]
        return ids, np.column_stack(
            [
                fixed_factors[side.partners[side.other[entry_idx]]],
                side.mean[entry_idx],
                n_ratings,
            ]
        )

    def _stacks(
        self, fixed_factors: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield runs of ids with the same entry count, each as a stack of matrices with rows ``[*y, rating]``."""
        side, offsets = self.side, self._starts
        padded_factors = np.pad(fixed_factors.take(side.partners, axis=0), (0, 1))
        batch_bounds = _run_bounds(offsets[:-1] // ENTRIES_PER_STEP)
        stack_bounds = np.union1d(batch_bounds, _run_bounds(side.sizes))
        for low, high in pairwise(np.searchsorted(stack_bounds, batch_bounds).tolist()):
            start = offsets[stack_bounds[low]]
            stop = offsets[stack_bounds[high]]
            rows = padded_factors.take(self._other[start:stop], axis=0)
            rows[:, -1] = self._mean[start:stop]
            if len(side.merged):
                merged = slice(*np.searchsorted(side.merged, (start, stop)))
                rows[side.merged[merged] - start] *= np.sqrt(
                    side.n_ratings[merged, None]
                )
            for stack_start, stack_end in pairwise(
                stack_bounds[low : high + 1].tolist()
            ):
                stack = rows[offsets[stack_start] - start : offsets[stack_end] - start]
                yield stack_start, stack_end, stack.reshape(
                    stack_end - stack_start, -1, padded_factors.shape[1]
                )


def compute_part_errors(
    side: BlockLayout,
    factors: np.ndarray,
    known: np.ndarray,
    fixed_factors: np.ndarray,
    fixed_known: np.ndarray,
) -> np.ndarray:
    """Return one row per part: rating count, scored count (both factors known), and sum of squared errors."""
    id_idx = np.repeat(np.arange(len(side.ids), dtype=np.int32), side.sizes)
    sums = np.zeros((int(side.part.max()) + 1, 3))
    for start in range(0, len(id_idx), ENTRIES_PER_STEP):
        batch = slice(start, start + ENTRIES_PER_STEP)
        merged = slice(*np.searchsorted(side.merged, (start, batch.stop)))
        rows = id_idx[batch]
        fixed_rows = side.partners[side.other[batch]]
        merged_idx = side.merged[merged] - start
        residual = side.mean[batch] - np.einsum(
            "ij,ij->i",
            factors.take(rows, axis=0),
            fixed_factors.take(fixed_rows, axis=0),
        )
        weight = np.ones(len(residual))
        weight[merged_idx] = side.n_ratings[merged]
        squared_error = weight * residual * residual
        squared_error[merged_idx] += side.scatter[merged]
        is_scored = known[rows] & fixed_known[fixed_rows]
        for column, values in enumerate(
            (weight, weight * is_scored, np.where(is_scored, squared_error, 0))
        ):
            sums[:, column] += np.bincount(side.part[batch], values, len(sums))
    return sums


def _solve_ridge(
    gram: np.ndarray, rhs: np.ndarray, reg: float, counts: np.ndarray
) -> np.ndarray:
    diagonal = np.einsum("ijj->ij", gram)
    diagonal += reg * np.maximum(counts, 1)[:, None]
    if len(gram) < MIN_BATCHED_SYSTEMS:
        return _solve_each(gram, rhs)
    with np.errstate(all="ignore"):
        solutions, pivots = _solve_batched_gaussian(gram, rhs)
    ill_conditioned = ~(pivots > MIN_PIVOT_RATIO * diagonal.T).all(axis=0)
    if ill_conditioned.any():
        solutions[ill_conditioned] = _solve_each(
            gram[ill_conditioned], rhs[ill_conditioned]
        )
    return solutions


def _solve_batched_gaussian(
    gram: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve a batch of positive definite systems with vectorized Gaussian elimination.

    Returns the solutions, shaped like ``rhs``, and one row of pivots per elimination step.
    """
    n_systems, size, _ = gram.shape
    reduced = np.empty((size, size + 1, n_systems))
    pivots = np.empty((size, n_systems))
    for i in range(size):
        row = reduced[i, i:]
        row[:-1], row[-1] = gram[:, i, i:].T, rhs[:, i, 0]
        if i:
            row -= np.einsum("jn,jkn->kn", reduced[:i, i] * pivots[:i], reduced[:i, i:])
        pivots[i] = row[0]
        row[1:] /= pivots[i]
    solutions = reduced[:, size]
    for i in range(size - 1, 0, -1):
        solutions[:i] -= reduced[:i, i] * solutions[i]
    return solutions.T[:, :, None], pivots


def _solve_each(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(gram, rhs)
    except np.linalg.LinAlgError:
        # Extreme ratings can swamp the regularisation term and leave the matrix numerically singular.
        return np.linalg.pinv(np.nan_to_num(gram), hermitian=True) @ rhs


def _downcast_lossless(values: np.ndarray, *dtypes: type) -> np.ndarray:
    """Downcast values, such as half-star ratings, to the first of ``dtypes`` that represents them exactly, if any."""
    for dtype in dtypes:
        with np.errstate(over="ignore"):
            downcast = values.astype(dtype)
        if np.array_equal(downcast, values):
            return downcast
    return values


def _index_by_frequency(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys by ascending frequency, their counts, and each element's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes)
    order = np.argsort(counts)
    return (
        encoded.dictionary.to_numpy()[order],
        counts[order],
        np.argsort(order).astype(np.int32)[codes],
    )


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative values, followed by the end of the last run."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-1))
