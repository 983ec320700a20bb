"""A random-projection forest for maximum inner product search (MIPS) over a bounded set of vectors.

Based on Dasgupta and Freund, "Random projection trees and low dimensional manifolds", 2008. An extra coordinate gives
all vectors the same norm, which reduces MIPS to nearest-neighbor search (Bachrach et al., 2014).
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tollbook.llm.batches import segment_ids

_CALIBRATION_QUERIES = 256


class Forest(NamedTuple):
    """A forest of complete binary trees. Root indices start at `trees`, and node i has children 2i and 2i + 1.

    Each row of `members` holds the point indices of one leaf, padded with the last index if the leaf is one short.
    """

    trees: int
    scale: float
    normals: np.ndarray
    thresholds: np.ndarray
    members: np.ndarray

    @classmethod
    def grow(cls, vectors: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Build trees of the given `depth`, splitting each node at the median along a line through two of its points."""
        rng = np.random.default_rng(seed)
        max_abs = float(np.abs(vectors).max())
        scale = max_abs * np.linalg.norm(vectors / np.float64(max_abs), axis=1).max()
        points = _augment_vectors(vectors, scale)
        normals = np.zeros((trees << depth, points.shape[1]), np.float32)
        thresholds = np.zeros(trees << depth, np.float32)
        members = []
        for root in range(trees, 2 * trees):
            order = np.arange(len(points))
            for level in range(depth):
                bounds = _split_boundaries(len(points), level)
                nodes = slice(root << level, (root + 1) << level)
                pivot_a, pivot_b = points[
                    order[rng.integers(bounds[:-1], bounds[1:], (2, 1 << level))]
                ]
                normals[nodes] = l2_normalize(
                    pivot_a - pivot_b + 1e-6 * rng.standard_normal(pivot_a.shape)
                )
                node = segment_ids(np.diff(bounds))
                projections = np.einsum("ij,ij->i", points[order], normals[nodes][node])
                sort_idx = np.lexsort((projections, node))
                order = order[sort_idx]
                projections = projections[sort_idx]
                split_idx = _split_boundaries(len(points), level + 1)[1::2]
                thresholds[nodes] = (
                    projections[split_idx - 1] + projections[split_idx]
                ) / 2
            bounds = _split_boundaries(len(points), depth)
            positions = np.minimum(
                bounds[:-1, None] + np.arange(np.diff(bounds).max()),
                bounds[1:, None] - 1,
            )
            members.append(order[positions])
        return cls(
            trees,
            scale,
            normals,
            thresholds,
            np.vstack(members).astype(np.min_scalar_type(len(points))),
        )

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Transform stored vectors into the forest's augmented space."""
        return _augment_vectors(vectors, self.scale)

    def nearest_leaves(self, points: np.ndarray, num_leaves: int) -> np.ndarray:
        """Return the first `num_leaves` leaves of `walk` for each vector from `Forest.points` or `transform_queries`."""
        return np.column_stack(list(itertools.islice(self.walk(points), num_leaves)))

    def walk(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse all leaves in best-first order, yielding the next leaf for every point at each step.

        Each point has one priority queue shared across all trees, initialized with their roots. A step pops the
        lowest-cost node and descends on the point's side of each hyperplane, enqueuing the sibling with the squared
        margin added to its cost. The queues are rows of one array, so each step is vectorized over all points.
        """
        num_leaves = len(self.members)
        rows = np.arange(len(points))
        queues = np.zeros((len(points), num_leaves), np.int32)
        costs = np.full((len(points), num_leaves), np.inf, np.float32)
        queues[:, : self.trees], costs[:, : self.trees] = (
            np.arange(self.trees, 2 * self.trees),
            0,
        )
        lengths = np.full(len(points), self.trees)
        for _ in range(num_leaves):
            best_idx = costs[:, : lengths.max()].argmin(axis=1)
            node = queues[rows, best_idx]
            cost = costs[rows, best_idx]
            costs[rows, best_idx] = np.inf
            while len(active := np.flatnonzero(node < num_leaves)):
                margin = (
                    np.einsum("ij,ij->i", points[active], self.normals[node[active]])
                    - self.thresholds[node[active]]
                )
                node[active] = 2 * node[active] + (margin > 0)
                queues[active, lengths[active]], costs[active, lengths[active]] = (
                    node[active] ^ 1,
                    cost[active] + margin**2,
                )
                lengths[active] += 1
            yield node - num_leaves

    def leaves_for_recall(
        self, vectors: np.ndarray, k: int, recall: float, seed: int
    ) -> int:
        """Estimate how many leaves to visit to reach the target recall@k, querying a sample of the indexed `vectors`."""
        query_ids = np.random.default_rng(seed).permutation(len(vectors))[
            :_CALIBRATION_QUERIES
        ]
        rows = np.arange(len(query_ids))[:, None]
        queries = transform_queries(vectors[query_ids])
        scores = queries @ self.points(vectors).T
        scores[rows, query_ids[:, None]] = np.inf
        num_neighbors = min(k + 1, len(vectors))
        neighbors = np.array(
            [
                np.argpartition(-row, num_neighbors - 1)[:num_neighbors].copy()
                for row in scores
            ]
        )
        retrieved = np.zeros(scores.shape, bool)
        retrieved[rows, query_ids[:, None]] = True
        for num_visited, leaf in enumerate(self.walk(queries), start=1):
            retrieved[rows, self.members[leaf]] = True
            if np.count_nonzero(~retrieved[rows, neighbors]) <= (1 - recall) * len(
                query_ids
            ) * (num_neighbors - 1):
                return num_visited
        return len(self.members)


def transform_queries(queries: np.ndarray) -> np.ndarray:
    """Transform queries into the forest's augmented space by L2-normalizing them and appending a zero."""
    return np.pad(l2_normalize(queries), ((0, 0), (0, 1))).astype(np.float32)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm, avoiding overflow and underflow for extreme component values."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _augment_vectors(vectors: np.ndarray, scale: float) -> np.ndarray:
    scaled = vectors.astype(np.float64).clip(-scale, scale) / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    ).astype(np.float32)


def _split_boundaries(num_points: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * num_points >> level
