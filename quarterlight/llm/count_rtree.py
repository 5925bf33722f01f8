"""An R-tree over the count vectors of sets, for generating candidate pairs in a set similarity join.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group. Within a group,
two sets can share at most the smaller of their counts, so the sum of the element-wise minima bounds their overlap.
The bound for the upper corners of two bounding boxes holds for all points in them, which prunes whole subtrees. See
Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

GROUPS = 64
FANOUT = 8

_PAIRS_PER_BATCH = 4096


class _BoundingBoxes(NamedTuple):
    """One tree level: each bounding box's upper corner and minimum set size."""

    corners: np.ndarray
    smallest: np.ndarray


def count_vectors(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return one count vector per set, given the sets' concatenated token hashes and their lengths."""
    flat_indices = (np.arange(len(lengths)) * GROUPS).repeat(lengths) + (
        tokens % GROUPS
    ).astype(np.int64)
    return (
        np.bincount(flat_indices, minlength=len(lengths) * GROUPS)
        .reshape(-1, GROUPS)
        .astype(np.int32)
    )


class CountRTree:
    """A packed R-tree of at least one point. The children of box ``i`` start at ``i * FANOUT`` in the level below.

    A point may omit tokens that are unique to its set, but ``sizes`` must be the full set sizes.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = _bulk_load_order(points, np.arange(len(points)))
        self.levels = [_BoundingBoxes(points[self.order], sizes[self.order])]
        while len(self.levels[-1].smallest) > 1:
            corners, min_sizes = self.levels[-1]
            starts = np.arange(0, len(min_sizes), FANOUT)
            self.levels.append(
                _BoundingBoxes(
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                )
            )

    def join(
        self, other: "CountRTree", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs whose Jaccard similarity may reach the threshold. A self-join emits each pair once."""
        left = right = np.zeros(1, np.int64)
        left_child, right_child = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
        for height in reversed(range(max(len(self.levels), len(other.levels)))):
            left_boxes = self._level(height)
            right_boxes = other._level(height)
            left = (left[:, None] * FANOUT + left_child).ravel()
            right = (right[:, None] * FANOUT + right_child).ravel()
            is_valid = (left < len(left_boxes.smallest)) & (
                right < len(right_boxes.smallest)
            )
            if other is self:
                is_valid &= left <= right if height else left < right
            left, right = left[is_valid], right[is_valid]
            overlaps = _overlap_upper_bounds(
                left_boxes.corners, left, right_boxes.corners, right
            )
            is_candidate = is_similar(
                overlaps,
                left_boxes.smallest[left] + right_boxes.smallest[right],
                threshold,
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return self.order[left], other.order[right]

    def _level(self, height: int) -> _BoundingBoxes:
        return self.levels[min(height, len(self.levels) - 1)]


def is_similar(overlap, summed_sizes, threshold: Fraction):
    """Check whether Jaccard similarity reaches the threshold, using integer arithmetic on arrays or Spark columns."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


def _overlap_upper_bounds(
    left_corners: np.ndarray,
    left: np.ndarray,
    right_corners: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    bounds = np.empty(len(left), np.int64)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        bounds[batch] = np.minimum(
            left_corners[left[batch]], right_corners[right[batch]]
        ).sum(axis=1, dtype=np.int32)
    return bounds


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for top-down bulk loading: bisect along the highest-variance dimension, at a subtree boundary."""
    if len(indices) <= FANOUT:
        return indices
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split = subtree_size * max(1, len(indices) // subtree_size // 2)
    node_points = points[indices]
    indices = indices[
        node_points[:, node_points.var(axis=0).argmax()].argsort(kind="stable")
    ]
    return np.concatenate(
        (
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        )
    )
