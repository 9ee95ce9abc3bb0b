"""Top-k search by summed cosine similarity over the sparse tag profiles of a bounded catalogue."""

from itertools import pairwise

import numpy as np

from reelrank.kernels.matching import SCORES_PER_STEP, Matches, Pairs, top_k_indices


class ProfileSearch:
    """Scores ``rare`` movies against users' liked movies. Expects unit-norm profiles as entries sorted by tag."""

    def __init__(
        self,
        movie_id: np.ndarray,
        tag: np.ndarray,
        weight: np.ndarray,
        rare: np.ndarray,
    ):
        self.movies, row = np.unique(movie_id, return_inverse=True)
        self.candidates = np.unique(movie_id[rare])
        column = np.searchsorted(self.candidates, movie_id)
        self.cosines = np.zeros((len(self.movies), len(self.candidates)))
        for entry_idx in np.split(
            np.arange(len(tag)), np.flatnonzero(np.diff(tag)) + 1
        ):
            rare_idx = entry_idx[rare[entry_idx]]
            self.cosines[np.ix_(row[entry_idx], column[rare_idx])] += np.outer(
                weight[entry_idx], weight[rare_idx]
            )

    def best(
        self, n_users: int, liked: Pairs, barred: Pairs, k: int, decimals: int
    ) -> Matches:
        """Return each user's top ``k`` positive-score candidates. ``(user, movie id)`` pairs must be sorted by user."""
        liked_rows = np.searchsorted(self.movies, liked[1])
        excluded_columns = np.searchsorted(self.candidates, barred[1])
        user_bounds = np.searchsorted(liked[0], np.arange(n_users + 1))
        top_idx = np.empty((n_users, min(k, len(self.candidates))), np.int64)
        top_scores = np.empty(top_idx.shape)
        batch_size = max(1, SCORES_PER_STEP // max(1, len(self.candidates)))
        for start in range(0, n_users, batch_size):
            batch, spans = slice(start, start + batch_size), pairwise(
                user_bounds[start : start + batch_size + 1]
            )
            scores = np.array(
                [
                    self.cosines[liked_rows[first:end]].sum(axis=0)
                    for first, end in spans
                ]
            )
            sort_keys = np.where(scores > 0, scores.round(decimals), -np.inf)
            excluded_slice = slice(
                *np.searchsorted(barred[0], (start, start + batch_size))
            )
            sort_keys[
                barred[0][excluded_slice] - start, excluded_columns[excluded_slice]
            ] = -np.inf
            top_idx[batch] = top_k_indices(sort_keys, k)
            top_scores[batch] = np.take_along_axis(scores, top_idx[batch], axis=1)
        user, position = np.nonzero(top_idx >= 0)
        return Matches(
            user,
            position.astype(np.int32) + 1,
            top_idx[user, position],
            top_scores[user, position],
        )
