"""A balanced kd-tree over a bounded number of low-dimensional points."""

from collections.abc import Iterator

import numpy as np

# Initial batch sizes for the leaves visited and the points yielded; both grow as a search proceeds.
INITIAL_LEAVES = 2
INITIAL_POINTS = 16
MAX_POINTS = 512


class KdTree:
    """Splits at the median of the highest-variance axis until no leaf has more than ``leaf_points`` points.

    The children of node ``n`` are ``2n`` and ``2n + 1``. The leaf bounding boxes cover the whole space, so a tree
    built on a sample can assign any other point to a leaf. All distances are squared.
    """

    def __init__(self, points: np.ndarray, leaf_points: int):
        self.points = points
        self.depth = (max(len(points) - 1, 0) // leaf_points).bit_length()
        self.n_leaves = 1 << self.depth
        self.axis, self.cut = np.zeros(self.n_leaves, int), np.zeros(self.n_leaves)
        low = np.full((2 * self.n_leaves, points.shape[1]), -np.inf)
        high = -low
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, self.n_leaves):
            rows = rows_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            axis = points[rows].var(axis=0).argmax()
            mid = len(rows) // 2
            rows = rows[np.argpartition(points[rows, axis], mid)]
            rows_by_node[left], rows_by_node[right] = rows[:mid], rows[mid:]
            self.axis[node], self.cut[node] = axis, points[rows[mid], axis]
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = self.cut[node]
        self.leaves = list(rows_by_node.values())
        self.low, self.high = low[self.n_leaves :], high[self.n_leaves :]

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] >= self.cut[node]
            )
        return node - self.n_leaves

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return np.square(np.clip(point, self.low, self.high) - point).sum(axis=1)

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indexes and distances, nearest first. Leaves are visited lazily."""
        box_distances = self.leaf_distances(point)
        unvisited, n_leaves, n_points = (
            np.argsort(box_distances),
            INITIAL_LEAVES,
            INITIAL_POINTS,
        )
        rows, distances = np.empty(0, int), np.empty(0)
        while len(unvisited):
            new_rows = np.concatenate(
                [self.leaves[leaf] for leaf in unvisited[:n_leaves]]
            )
            unvisited, n_leaves = unvisited[n_leaves:], 4 * n_leaves
            deltas = self.points.take(new_rows, axis=0) - point
            rows = np.append(rows, new_rows)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            order = np.argsort(distances)
            rows, distances = rows[order], distances[order]
            n_ready = np.searchsorted(
                distances,
                box_distances[unvisited[0]] if len(unvisited) else np.inf,
                "right",
            )
            while n_ready:
                batch_size = min(n_points, n_ready)
                yield rows[:batch_size], distances[:batch_size]
                rows = rows[batch_size:]
                distances = distances[batch_size:]
                n_ready = n_ready - batch_size
                n_points = min(2 * n_points, MAX_POINTS)
