"""Brute-force reference implementations of the jobs that cannot be expressed in SQL."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd

from tests.helpers import read_input

Vectors = dict[int, np.ndarray]


def compute_hash_buckets(ratings: pd.DataFrame, n_buckets: int = 10) -> np.ndarray:
    keys = (
        f"0:{user}:{movie}"
        for user, movie in zip(ratings.user_id, ratings.movie_id, strict=True)
    )
    return np.array(
        [int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % n_buckets for key in keys]
    )


def split_ratings(
    ratings: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    bucket = compute_hash_buckets(ratings)
    return (
        ratings[bucket < 6],
        ratings[(bucket >= 6) & (bucket < 8)],
        ratings[bucket >= 8],
    )


def filter_scorable(df: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    return df[df.user_id.isin(train.user_id) & df.movie_id.isin(train.movie_id)]


def as_vectors(factors: pd.DataFrame, id_col: str) -> Vectors:
    return {
        id_: np.array(features, float)
        for id_, features in zip(factors[id_col], factors.features, strict=True)
    }


def load_stored_vectors(data_dir: str, entity: str, rank: int) -> Vectors:
    factors = read_input(data_dir, f"{entity}_factors")
    return as_vectors(factors[factors.model_rank == rank], f"{entity}_id")


def refit_factors(
    ratings: pd.DataFrame, id_col: str, fixed_factors: Vectors, reg: float = 0.01
) -> Vectors:
    fixed_col = "movie_id" if id_col == "user_id" else "user_id"
    vectors = {}
    for entity_id, rows in ratings[
        ratings[fixed_col].isin(list(fixed_factors))
    ].groupby(id_col):
        design = np.array([fixed_factors[fixed_id] for fixed_id in rows[fixed_col]])
        gram = design.T @ design + reg * len(rows) * np.eye(design.shape[1])
        vectors[entity_id] = np.linalg.solve(
            gram, design.T @ rows.rating.to_numpy(float)
        )
    return vectors


def compute_residuals(
    ratings: pd.DataFrame, users: Vectors, movies: Vectors
) -> np.ndarray:
    triples = zip(ratings.user_id, ratings.movie_id, ratings.rating, strict=True)
    return np.array(
        [
            rating - users[u] @ movies[m]
            for u, m, rating in triples
            if u in users and m in movies
        ]
    )


def rmse(ratings: pd.DataFrame, users: Vectors, movies: Vectors) -> float:
    return float(np.sqrt(np.mean(compute_residuals(ratings, users, movies) ** 2)))


def get_eligible_movies(ratings: pd.DataFrame, movies: pd.DataFrame) -> set[int]:
    return {
        movie for movie, count in Counter(ratings.movie_id).items() if count > 25
    } & set(movies.movie_id)


def rated(ratings: pd.DataFrame) -> dict[int, set[int]]:
    return {user: set(movies) for user, movies in ratings.groupby("user_id").movie_id}


def best(
    vector: np.ndarray, movies: Vectors, candidates: set[int], k: int = 5
) -> list[tuple[int, float]]:
    scores = [
        (movie, float(vector @ movies[movie]))
        for movie in candidates
        if movie in movies
    ]
    return sorted(scores, key=lambda entry: (-round(entry[1], 9), entry[0]))[:k]


def compute_support_core(
    pairs: set[tuple[int, int]], threshold: int, min_movies: int
) -> set[tuple[int, int]]:
    while True:
        per_user, per_movie = Counter(user for user, _ in pairs), Counter(
            movie for _, movie in pairs
        )
        core = {
            (user, movie)
            for user, movie in pairs
            if per_user[user] >= min_movies and per_movie[movie] > threshold
        }
        if core == pairs:
            return core
        pairs = core


def summarize_components(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int, int, int]]:
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for user, movie in pairs:
        parent[find(("user", user))] = find(("movie", movie))
    edges_by_root = {}
    for user, movie in pairs:
        edges_by_root.setdefault(find(("user", user)), []).append((user, movie))
    components = [tuple(zip(*edges, strict=True)) for edges in edges_by_root.values()]
    return sorted(
        (min(users), len(set(users)), len(set(movies)), len(users))
        for users, movies in components
    )
