"""Approximate maximum inner product search that scores each query against a subset of the targets."""

from itertools import pairwise

import numpy as np

from reelrank.kernels.matching import (
    SCORES_PER_STEP,
    ExactSearch,
    Matches,
    Pairs,
    top_k_indices,
    rowwise_dot,
)

# Shortlist size as a multiple of the square root of the target count.
SHORTLIST_FACTOR = 6

# Assumed maximum cosine similarity between the query and target components orthogonal to a
# pivot. A value of 1 would make the search exact.
ALIGNMENT = 0.6

_ANGLES = np.linspace(0, np.pi / 2, 32)


class ShortlistSearch:
    """Scores each query against the shortlist of its nearest pivot (a unit vector) by cosine similarity.

    Each pivot also estimates an upper bound on the score of targets outside its shortlist, by query
    angle. A query falls back to exact search if its ``k``-th score is below that bound or it exhausts
    the shortlist, so outlier queries increase runtime rather than reduce accuracy.
    """

    def __init__(self, targets: np.ndarray, pivots: np.ndarray):
        self._pivots, self._targets = pivots, targets
        self._everything = ExactSearch(targets)
        size = min(int(SHORTLIST_FACTOR * np.sqrt(len(targets))), len(targets))
        squared_norms = np.einsum("ij,ij->i", targets, targets)
        self._listed = np.empty((len(pivots), size), np.int64)
        self._reach = np.empty((len(pivots), len(_ANGLES)))
        # Index of each target in each shortlist, or -1 if absent.
        self._places = np.full((len(pivots), len(targets)), -1, np.int32)
        for pivot_idx, pivot in enumerate(pivots):
            projections = targets @ pivot
            orthogonal = ALIGNMENT * np.sqrt(
                np.maximum(squared_norms - projections * projections, 0)
            )
            order = np.argsort(-projections)
            shortlist = np.sort(order[:size])
            remaining = order[size:]
            # Only targets on the Pareto frontier of (projection, orthogonal component) can score highest at any angle.
            frontier = remaining[
                orthogonal[remaining] >= np.maximum.accumulate(orthogonal[remaining])
            ]
            score_bounds = np.outer(np.cos(_ANGLES), projections[frontier]) + np.outer(
                np.sin(_ANGLES), orthogonal[frontier]
            )
            self._listed[pivot_idx], self._reach[pivot_idx] = (
                shortlist,
                score_bounds.max(axis=1, initial=0),
            )
            self._places[pivot_idx, shortlist] = np.arange(size)

    def best(self, queries: np.ndarray, barred: Pairs, k: int) -> Matches:
        """Return up to ``k`` matches per query, excluding the (query, target) pairs in ``barred``."""
        if k > self._listed.shape[1]:
            return self._everything.best(queries, barred, k)
        norms = np.linalg.norm(queries, axis=1)
        projections = queries @ self._pivots.T
        nearest_pivot = projections.argmax(axis=1)
        angles = np.arccos(
            np.clip(projections.max(axis=1) / np.where(norms > 0, norms, 1), -1, 1)
        )
        top_idx, score_bounds = self._pick(queries, nearest_pivot, angles, barred, k)

        targets = np.take(
            self._listed, nearest_pivot[:, None] * self._listed.shape[1] + top_idx
        )
        scores = np.column_stack(
            [rowwise_dot(queries, self._targets[column]) for column in targets.T]
        )
        is_resolved = (
            (top_idx[:, -1] >= 0)
            & (angles < _ANGLES[-1])
            & (scores.min(axis=1) >= norms * score_bounds)
        )
        query, position = np.nonzero(
            np.broadcast_to(is_resolved[:, None], top_idx.shape)
        )
        column = np.lexsort((targets, -scores))[query, position]
        matches = (
            query,
            position.astype(np.int32) + 1,
            targets[query, column],
            scores[query, column],
        )

        fallback_idx = np.flatnonzero(~is_resolved)
        exclusion_idx = np.flatnonzero(~is_resolved[barred[0]])
        fallback_exclusions = (
            np.searchsorted(fallback_idx, barred[0][exclusion_idx]),
            barred[1][exclusion_idx],
        )
        exact_matches = self._everything.best(
            queries[fallback_idx], fallback_exclusions, k
        )
        return Matches(
            *map(
                np.concatenate,
                zip(
                    matches,
                    exact_matches._replace(query=fallback_idx[exact_matches.query]),
                    strict=True,
                ),
            )
        )

    def _pick(
        self,
        queries: np.ndarray,
        nearest_pivot: np.ndarray,
        angles: np.ndarray,
        barred: Pairs,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k shortlist indices and estimated score bound (per unit norm) for other targets."""
        size = self._listed.shape[1]
        order = np.argsort(nearest_pivot)
        shortlist_idx = self._places.take(
            (nearest_pivot * len(self._targets))[barred[0]] + barred[1]
        )
        shortlisted = np.flatnonzero(shortlist_idx >= 0)
        excluded_cells = np.sort(
            np.argsort(order)[barred[0][shortlisted]] * size
            + shortlist_idx[shortlisted]
        )
        top_idx = np.empty((len(queries), k), np.int64)
        score_bounds = np.empty(len(queries))
        batch_starts = np.arange(0, len(queries), max(1, SCORES_PER_STEP // size))
        for start, end in pairwise(
            np.union1d(
                batch_starts,
                np.flatnonzero(np.diff(nearest_pivot[order], append=-1)) + 1,
            )
        ):
            rows = order[start:end]
            pivot_idx = nearest_pivot[order[start]]
            scores = queries[rows] @ self._targets[self._listed[pivot_idx]].T
            excluded_slice = slice(
                *np.searchsorted(excluded_cells, (start * size, end * size))
            )
            scores.put(excluded_cells[excluded_slice] - start * size, -np.inf)
            top_idx[rows], score_bounds[rows] = top_k_indices(scores, k), np.interp(
                angles[rows], _ANGLES, self._reach[pivot_idx]
            )
        return top_idx, score_bounds
