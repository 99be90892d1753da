"""An R-tree over count vectors that gives upper bounds on the Jaccard similarity of sets.

Hashing tokens into buckets maps each set to a point: its token count per bucket. The intersection
size of two sets is at most the sum of the element-wise minima, and the union size is at least the
sum of the maxima. The corners of a bounding box give the same bounds for every point inside it.
"""

from collections.abc import Sequence

import numpy as np

FAN_OUT = 8
MAX_GROUPS = 1024


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Map sets of 64-bit hashes to count vectors. A median set has about two tokens per bucket."""
    n_buckets = min(sorted(map(len, sets))[len(sets) // 2] // 2 + 8, MAX_GROUPS)
    counts = (
        np.bincount((tokens >> 16) % n_buckets, minlength=n_buckets) for tokens in sets
    )
    return np.array(list(counts), np.int32)


class CountTree:
    """A packed R-tree. The children of node i start at index ``i * FAN_OUT`` in the next level."""

    def __init__(self, points: np.ndarray):
        self._order = _order_by_proximity(points, np.arange(len(points)))
        low = high = points[self._order]
        self._levels = [(low, high)]
        while len(low) > FAN_OUT:
            offsets = np.arange(0, len(low), FAN_OUT)
            low = np.minimum.reduceat(low, offsets)
            high = np.maximum.reduceat(high, offsets)
            self._levels.insert(0, (low, high))

    def candidates(self, point: np.ndarray, threshold_pct: int) -> np.ndarray:
        """Return indices of points whose similarity to ``point`` may reach ``threshold_pct``."""
        nodes = np.zeros(1, int)
        for low, high in self._levels:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(low)]
            max_intersection = np.minimum(point, high[nodes]).sum(axis=1)
            min_union = np.maximum(point, low[nodes]).sum(axis=1)
            nodes = nodes[100 * max_intersection >= threshold_pct * min_union]
        return self._order[nodes]


def _order_by_proximity(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for spatial locality by recursively splitting on the highest-variance axis."""
    if len(indices) <= FAN_OUT:
        return indices
    axis = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, axis], kind="stable")]
    # Splitting at a power of two keeps the halves in separate nodes.
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_order_by_proximity(points, half) for half in np.split(indices, [split])]
    )
