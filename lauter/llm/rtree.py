"""An R-tree over count vectors, used to find candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of two vectors' element-wise minima is an upper bound on their sets' overlap. The same sum against
a bounding box's upper corner bounds the overlap with every set inside, so subtrees can be pruned.
"""

from collections.abc import Sequence

import numpy as np

FANOUT = 16

_MIN_GROUP_BITS, _MAX_GROUP_BITS = 4, 12


def group_counts(tokens: np.ndarray, bits: int) -> np.ndarray:
    """Count 64-bit token hashes per bucket, using their top ``bits`` bits as the bucket index."""
    return np.bincount(
        (tokens >> np.uint64(64 - bits)).view(np.int64), minlength=1 << bits
    )


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build each set's count vector. About one bucket per token of a median set keeps the bound tight."""
    median_size = int(np.median([len(tokens) for tokens in sets]))
    bits = min(max(median_size.bit_length(), _MIN_GROUP_BITS), _MAX_GROUP_BITS)
    points = np.stack([group_counts(tokens, bits).astype(np.uint32) for tokens in sets])
    return points.astype(np.min_scalar_type(points.max()))


class RTree:
    """A packed R-tree: the children of node ``i`` start at ``i * FANOUT`` one level down."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _packing_order(np.arange(len(points)), points, sizes)
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][0]) > FANOUT:
            upper_bounds, min_sizes = self._levels[0]
            starts = np.arange(0, len(upper_bounds), FANOUT)
            parent_level = np.maximum.reduceat(
                upper_bounds, starts
            ), np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, parent_level)

    def search(self, query: np.ndarray, percent: int, mask: np.ndarray) -> np.ndarray:
        """Return indices within ``mask`` whose Jaccard similarity to ``query`` may reach ``percent``."""
        query_size = int(query.sum())
        nodes = np.arange(FANOUT)
        for height, (upper_bounds, min_sizes) in zip(
            range(len(self._levels))[::-1], self._levels
        ):
            nodes = nodes[nodes < len(upper_bounds)]
            if not height:
                nodes = nodes[mask[self._order[nodes]]]
            overlap = np.minimum(upper_bounds[nodes], query).sum(axis=1, dtype=np.int64)
            union = query_size + np.maximum(min_sizes[nodes] - overlap, 0)
            nodes = nodes[100 * overlap >= percent * union]
            if height:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return self._order[nodes]


def _packing_order(
    indices: np.ndarray, points: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Order points for locality by recursively splitting on set size or the widest dimension."""
    if len(indices) <= FANOUT:
        return indices
    widest_coords = points[indices, np.ptp(points[indices], axis=0).argmax()]
    indices = indices[
        np.argsort(max(sizes[indices], widest_coords, key=np.ptp), kind="stable")
    ]
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_packing_order(half, points, sizes) for half in halves])
