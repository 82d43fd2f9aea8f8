"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate.

Based on Liu, Ting and Zhou, "Isolation Forest", 2008. The trees are stored as complete binary trees in
arrays, so traversal is vectorized over a batch of points, one level at a time.
"""

import math

import numpy as np


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / i for i in range(2, num_points + 1))


class IsolationForest:
    """Ensemble of random trees, each fit on its own ``tree_rows`` rows of ``sample``. Deterministic given ``seed``."""

    def __init__(self, sample: np.ndarray, trees: int, tree_rows: int, seed: int):
        self._tree_rows = min(tree_rows, len(sample))
        self._height = math.ceil(math.log2(max(self._tree_rows, 2)))
        num_leaves = 1 << self._height
        # Node n has children 2n and 2n + 1. Unsplit nodes route all points to the left child.
        self._features = np.zeros((trees, num_leaves), dtype=np.uint8)
        self._splits = np.full((trees, num_leaves), np.inf)
        self._paths = np.zeros((trees, num_leaves))
        rng = np.random.default_rng(seed)
        for tree_index in range(trees):
            self._grow(
                tree_index,
                1,
                sample[rng.permutation(len(sample))[: self._tree_rows]],
                rng,
            )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score: near 1 for outliers, and 0.5 or less for inliers."""
        path_lengths = np.zeros(len(points))
        row_indices = np.arange(len(points))
        for features, thresholds, leaf_path_lengths in zip(
            self._features, self._splits, self._paths
        ):
            nodes = np.ones(len(points), dtype=np.intp)
            for _ in range(self._height):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            path_lengths += leaf_path_lengths[nodes - len(leaf_path_lengths)]
        expected_length = len(self._paths) * average_path_length(self._tree_rows)
        return (
            2 ** (-path_lengths / expected_length)
            if expected_length
            else np.full(len(points), 0.5)
        )

    def _grow(
        self, tree_index: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self._height or not len(splittable_features):
            leftmost_leaf = (node << (self._height - depth)) - (1 << self._height)
            self._paths[tree_index, leftmost_leaf] = depth + average_path_length(
                len(points)
            )
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._features[tree_index, node], self._splits[tree_index, node] = (
            feature,
            threshold,
        )
        self._grow(tree_index, 2 * node, points[values <= threshold], rng)
        self._grow(tree_index, 2 * node + 1, points[values > threshold], rng)
