"""An isolation forest; see Liu, Ting and Zhou, "Isolation Forest" (2008).

Random splits isolate outliers sooner than inliers, so a short average path length indicates an anomaly.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, stored one per row, in which node ``i`` has children ``2i`` and ``2i + 1``.

    A node that stops splitting early routes every point left, down to a leaf that stores the node's path length.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    usual_path_length: float

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, max_samples: int, seed: int = 0
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of the points."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        height = math.ceil(math.log2(max(sample_size, 2)))
        features = np.zeros((num_trees, 1 << height), np.int64)
        splits = np.full((num_trees, 1 << height), np.inf)
        path_lengths = np.zeros((num_trees, 1 << height))
        for tree in range(num_trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, samples = stack.pop()
                varying_features = (samples != samples[:1]).any(axis=0).nonzero()[0]
                if depth == height or not len(varying_features):
                    path_lengths[tree, (node << height - depth) - (1 << height)] = (
                        depth + _expected_depth(len(samples))
                    )
                    continue
                feature = features[tree, node] = varying_features[
                    rng.integers(len(varying_features))
                ]
                splits[tree, node] = rng.uniform(
                    samples[:, feature].min(), samples[:, feature].max()
                )
                goes_right = samples[:, feature] > splits[tree, node]
                stack += [
                    (2 * node, depth + 1, samples[~goes_right]),
                    (2 * node + 1, depth + 1, samples[goes_right]),
                ]
        return cls(features, splits, path_lengths, _expected_depth(sample_size))

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1; inliers score about 0.5 or less.

        Every point scores 0.5 if the trees were fitted on fewer than two samples.
        """
        if not self.usual_path_length:
            return np.full(len(points), 0.5)
        num_leaves = self.path_lengths.shape[1]
        total_path_lengths = np.zeros(len(points))
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[row_offsets + features[nodes]] > splits[nodes]
                )
            total_path_lengths += path_lengths[nodes - num_leaves]
        return np.exp2(
            -total_path_lengths / len(self.features) / self.usual_path_length
        )


def _expected_depth(n: int) -> float:
    """Return the average path length in a random tree over ``n`` points."""
    return (
        2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
        if n > 2
        else max(n - 1, 0)
    )
