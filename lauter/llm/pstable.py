"""Multi-probe p-stable locality-sensitive hashing (LSH).

Based on Datar et al., "Locality-sensitive hashing scheme based on p-stable distributions" (2004),
and Lv et al., "Multi-probe LSH" (2007). Each hash quantizes a point's Gaussian projection into a
slot, and a bucket is a tuple of slots. A query also probes the adjacent buckets across its nearest
slot boundaries.
"""

import heapq
import math
from dataclasses import dataclass, replace

import numpy as np

MAX_HASHES = 32
MAX_PROBES = 256

# Target bucket size: hashes are added until a typical query's bucket has about this many rows.
BUCKET_ROWS = 128

# Slot width, as a multiple of the RMS distance between queries and their true neighbours.
_SLOT_WIDTH = 3.0


@dataclass(frozen=True)
class Hashing:
    """Hash functions for a set of LSH tables. The first three arrays are indexed by (table, hash)."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, n_hashes: int, width: float, n_probes: int
    ) -> "Hashing":
        rng = np.random.default_rng(0)
        shape = (n_tables, n_hashes)
        return cls(
            rng.normal(size=(*shape, dimension)) / width,
            rng.random(shape),
            rng.integers(2**62, size=shape),
            perturbation_sets(n_hashes, n_probes),
        )

    @classmethod
    def single_bucket(cls, dimension: int) -> "Hashing":
        """Return a scheme with no hashes, so all rows share one bucket and the search is exact."""
        return cls.draw(dimension, n_tables=1, n_hashes=0, width=1.0, n_probes=1)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket key in each table."""
        return self._keys(self._positions(points))

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket keys each query probes in each table, most promising first."""
        projections = self._positions(points)
        slot_offsets = projections - np.floor(projections)
        boundaries = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=2), axis=2
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        probe_deltas = (
            np.take_along_axis(key_deltas, boundaries, axis=2) @ self.perturbations.T
        )
        return self._keys(projections)[:, :, None] + probe_deltas

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.einsum("nd,thd->nth", points, self.directions) + self.shifts

    def _keys(self, projections: np.ndarray) -> np.ndarray:
        return (np.floor(projections).astype(np.int64) * self.multipliers).sum(axis=2)


def perturbation_sets(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return a 0/1 row per probe marking the slot boundaries it crosses, nearest boundary first.

    The probability that a bucket contains a neighbour decreases with the squared distances to the
    crossed boundaries, so probes are ordered by their expected sum. The first probe is unperturbed.
    """
    n_boundaries = 2 * n_hashes
    rank = np.arange(1, n_hashes + 1)
    near_cost = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    cost = np.concatenate([near_cost, (1 - rank / (n_hashes + 1) + near_cost)[::-1]])
    masks, heap = [], [(0.0, ())]
    while heap and len(masks) < n_probes:
        _, crossed = heapq.heappop(heap)
        # The two boundaries of a slot have mirrored ranks and cannot both be crossed.
        is_valid = not any(
            n_boundaries - 1 - boundary in crossed for boundary in crossed
        )
        if is_valid:
            masks.append(np.isin(np.arange(n_boundaries), crossed))
        if (next_boundary := max(crossed, default=-1) + 1) < n_boundaries:
            shifted = (*crossed[:-1], next_boundary)
            expanded = (*crossed, next_boundary)
            for successor in {shifted, expanded} if is_valid else {shifted}:
                heapq.heappush(heap, (cost[list(successor)].sum(), successor))
    return np.array(masks, np.int64)


def tune_hashing(
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    n_rows: int,
    n_tables: int,
    recall: float,
) -> Hashing:
    """Return the most selective scheme, with the fewest probes, that meets ``recall`` on the pairs.

    Row ``i`` of ``neighbours`` is a true neighbour of row ``i`` of ``queries``, and ``sample`` is a
    representative sample of the ``n_rows`` indexed points.
    """
    dimension = sample.shape[1]
    width = _SLOT_WIDTH * max(
        np.sqrt(((queries - neighbours) ** 2).sum(axis=1).mean()), 1e-6
    )
    distances = np.sqrt(
        np.maximum(2 - 2 * np.unique(queries, axis=0) @ sample.T, 1e-18)
    )
    collision_probs = _collision_probability(width / distances)
    hash_limit = 1
    while hash_limit < MAX_HASHES:
        if (
            n_rows * np.median((collision_probs**hash_limit).mean(axis=1))
            <= BUCKET_ROWS
        ):
            break
        hash_limit += 1

    for n_hashes in range(hash_limit, 0, -1):
        hashing = Hashing.draw(dimension, n_tables, n_hashes, width, MAX_PROBES)
        hits = (hashing.probes(queries) == hashing.buckets(neighbours)[:, :, None]).any(
            axis=1
        )
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if meets_recall.any():
            return replace(
                hashing,
                perturbations=hashing.perturbations[: meets_recall.argmax() + 1],
            )
    return Hashing.single_bucket(dimension)


def _collision_probability(ratio: np.ndarray) -> np.ndarray:
    """Return the probability that two points share a slot; ``ratio`` is slot width / distance."""
    prob_within_width = np.vectorize(math.erf)(ratio / math.sqrt(2))
    return prob_within_width + math.sqrt(2 / math.pi) / ratio * np.expm1(
        -(ratio**2) / 2
    )
