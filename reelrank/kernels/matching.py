"""The highest dot products between two bounded sets of vectors."""

from typing import NamedTuple

import numpy as np

# Scores are computed for this many pairs at a time, which keeps them in the processor's cache.
SCORES_PER_STEP = 100_000
MIN_QUERIES_PER_STEP = 16

Pairs = tuple[np.ndarray, np.ndarray]


class Matches(NamedTuple):
    """Matches as parallel arrays: the query's row, the position from 1, the target's row, the score."""

    query: np.ndarray
    position: np.ndarray
    target: np.ndarray
    score: np.ndarray


class ExactSearch:
    """Finds each query's best targets by scoring all of them. Of tied targets, the earlier one wins.

    With ``decimals``, scores that agree to that many places tie.
    """

    def __init__(self, targets: np.ndarray, decimals: int | None = None):
        self.targets = targets
        self.decimals = decimals
        self._transposed = np.ascontiguousarray(targets.T)
        _, first, inverse = np.unique(
            targets, axis=0, return_index=True, return_inverse=True
        )
        self._copies = np.flatnonzero(first[inverse] != np.arange(len(targets)))
        self._originals = first[inverse[self._copies]]

    def best(self, queries: np.ndarray, barred: Pairs, k: int) -> Matches:
        """Return up to ``k`` matches per query, none of them a ``barred`` (query, target) pair."""
        order = np.argsort(barred[0], kind="stable")
        barred_query = barred[0][order]
        barred_target = barred[1][order]
        picks = np.empty((len(queries), min(k, len(self.targets))), np.int64)
        step = max(MIN_QUERIES_PER_STEP, SCORES_PER_STEP // max(1, len(self.targets)))
        for start in range(0, len(queries), step):
            scores = self._scores(queries[start : start + step])
            here = slice(*np.searchsorted(barred_query, (start, start + step)))
            scores[barred_query[here] - start, barred_target[here]] = -np.inf
            picks[start : start + step] = top_k_indices(scores, k)
        query, position = np.nonzero(picks >= 0)
        target = picks[query, position]
        return Matches(
            query,
            position.astype(np.int32) + 1,
            target,
            rowwise_dot(queries[query], self.targets[target]),
        )

    def _scores(self, queries: np.ndarray) -> np.ndarray:
        scores = queries @ self._transposed
        # A matrix product may add up different columns in different orders, but equal vectors must tie.
        scores[:, self._copies] = scores[:, self._originals]
        if self.decimals is not None:
            np.rint(np.multiply(scores, 10.0**self.decimals, out=scores), out=scores)
        return scores


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the columns of each row's ``k`` highest scores, or -1 where only minus infinity is left.

    The earlier column wins a tie. The winning scores are overwritten.
    """
    rows = np.arange(len(scores))
    picks = np.empty((len(scores), min(k, scores.shape[1])), np.int64)
    for position in range(picks.shape[1]):
        best = scores.argmax(axis=1)
        picks[:, position] = np.where(scores[rows, best] > -np.inf, best, -1)
        scores[rows, best] = -np.inf
    return picks


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot products of corresponding rows, added up in the same order as the column expression."""
    total = np.zeros(len(left))
    for component in range(left.shape[1]):
        total += left[:, component] * right[:, component]
    return total
