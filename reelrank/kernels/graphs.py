"""In-memory algorithms for subgraphs of the rating graph. Callers must bound the number of edges."""

import numpy as np


def find_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and, for each, the smallest node id in its connected component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def find_pruned_movies(
    user_id: np.ndarray,
    movie_id: np.ndarray,
    user_degrees: np.ndarray,
    support_threshold: int,
    min_movies: int,
) -> np.ndarray:
    """Prune edges until convergence and return the movies left with at most ``support_threshold`` users.

    The subgraph must contain all edges of its movies. ``user_degrees`` is the movie count of each edge's user,
    including movies outside the subgraph, which are assumed to be retained.
    """
    _, first_edge, user_idx = np.unique(user_id, return_index=True, return_inverse=True)
    movies, movie_idx, n_users = np.unique(
        movie_id, return_inverse=True, return_counts=True
    )
    n_movies = user_degrees[first_edge]
    while (
        is_pruned := (n_users[movie_idx] <= support_threshold)
        | (n_movies[user_idx] < min_movies)
    ).any():
        np.subtract.at(n_users, movie_idx[is_pruned], 1)
        np.subtract.at(n_movies, user_idx[is_pruned], 1)
        user_idx = user_idx[~is_pruned]
        movie_idx = movie_idx[~is_pruned]
    return movies[n_users <= support_threshold]
