"""Spherical k-means with centroids on the Earth's surface and Euclidean (chord) distances.

Each iteration costs a full scan, so centroids are initialized by clustering the points
pre-aggregated into 100 km grid cells, of which fewer than 80,000 intersect the Earth's surface.
Lloyd's algorithm then refines them on all points, usually converging in one or two iterations.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.functions.geo import AXES, EARTH_RADIUS_M, to_cartesian, cube

_SUMMARY_EDGE_M = 100_000.0
_N_INITS = 12
_STEPS_PER_INIT = 20
_POSITION_TOLERANCE_M = 1e-3


def assign_hubs(points: DataFrame, count: int, tolerance: float = 0.001) -> DataFrame:
    """Add each point's nearest ``hub`` (0-based), ``hub_latitude`` and ``hub_longitude``.

    There are ``count`` hubs, or one per distinct position if there are fewer, and no hub is empty.
    Moving the hubs to their cluster means would reduce the sum of squared distances by a fraction of
    at most ``tolerance``. ``points`` is scanned once per iteration, so it should be materialized.
    """
    cartesian_points = points.withColumns(to_cartesian())
    centroids = _run_lloyd_iterations(
        cartesian_points, _init_centroids(cartesian_points, count), count, tolerance
    )
    latitudes = np.degrees(
        np.arctan2(centroids[:, 2], np.hypot(centroids[:, 0], centroids[:, 1]))
    )
    longitudes = np.degrees(np.arctan2(centroids[:, 1], centroids[:, 0]))
    return _with_nearest_hub(cartesian_points, centroids).select(
        *points.columns,
        "hub",
        F.lit(latitudes.round(10).tolist())[F.col("hub")].alias("hub_latitude"),
        F.lit(longitudes.round(10).tolist())[F.col("hub")].alias("hub_longitude"),
    )


def _with_nearest_hub(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as ``hub`` and the squared distance to it as ``cost``."""

    def squared_distance(centroid: list[float]) -> Column:
        terms = (
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(AXES, centroid)
        )
        return F.expr(" + ".join(terms))

    return (
        points.withColumn("costs", F.array(*map(squared_distance, centroids.tolist())))
        .withColumn("cost", F.array_min("costs"))
        .withColumn("hub", (F.array_position("costs", F.col("cost")) - 1).cast("int"))
    )


def _position_sums() -> Column:
    return F.array(*(F.sum(axis) for axis in AXES)).alias("sums")


def _run_lloyd_iterations(
    points: DataFrame, centroids: np.ndarray, count: int, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm, dropping empty clusters and reseeding from the farthest points."""
    cost = F.sum("cost").alias("cost")
    farthest = F.max(F.array("cost", *AXES)).alias("farthest")
    while True:
        cluster_stats = (
            _with_nearest_hub(points, centroids)
            .groupBy("hub")
            .agg(_position_sums(), cost, farthest)
        )
        clusters = sorted(cluster_stats.collect())
        if not clusters:
            return centroids
        active_centroids = centroids[[cluster.hub for cluster in clusters]]
        sums = np.array([cluster.sums for cluster in clusters])
        updated_centroids = _project_to_surface(sums, active_centroids)

        shifts = np.linalg.norm(updated_centroids - active_centroids, axis=1)
        cost_reduction = (np.linalg.norm(sums, axis=1) / EARTH_RADIUS_M) @ shifts**2
        total_cost = sum(cluster.cost for cluster in clusters)
        has_converged = (
            cost_reduction <= tolerance * total_cost
            or shifts.max() < _POSITION_TOLERANCE_M
        )

        outliers = sorted((cluster.farthest for cluster in clusters), reverse=True)[
            : count - len(clusters)
        ]
        new_seeds = [
            point
            for squared_distance, *point in outliers
            if squared_distance > _POSITION_TOLERANCE_M**2
        ]
        if has_converged and len(active_centroids) == len(centroids) and not new_seeds:
            return centroids
        centroids = np.vstack([updated_centroids, *new_seeds])


def _init_centroids(points: DataFrame, count: int) -> np.ndarray:
    """Return the centroids from the best of several k-means runs on the per-cell aggregates."""
    cells = sorted(
        points.groupBy(cube(_SUMMARY_EDGE_M)).agg(_position_sums()).collect()
    )
    if not cells:
        return np.array([[0.0, 0.0, EARTH_RADIUS_M]])
    sums = np.array([row.sums for row in cells])
    rng = np.random.default_rng(0)
    runs = [_cluster_summary(sums, min(count, len(sums)), rng) for _ in range(_N_INITS)]
    return max(runs, key=lambda centroids: (sums @ centroids.T).max(axis=1).sum())


def _cluster_summary(
    sums: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster the weighted cells, seeding with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    cell_centres = _project_to_surface(sums, sums)
    weights = np.linalg.norm(sums, axis=1)
    centroids = np.empty((count, len(AXES)))
    costs = weights * (2 * EARTH_RADIUS_M) ** 2
    for i in range(count):
        candidates = rng.choice(cell_centres, size=4, p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, weights * ((cell_centres - candidates[:, None]) ** 2).sum(axis=2)
        )
        best = candidate_costs.sum(axis=1).argmin()
        centroids[i], costs = candidates[best], candidate_costs[best]
    for _ in range(_STEPS_PER_INIT):
        labels = (cell_centres @ centroids.T).argmax(axis=1)
        cluster_sums = np.column_stack(
            [np.bincount(labels, axis_sums, count) for axis_sums in sums.T]
        )
        centroids = _project_to_surface(cluster_sums, centroids)
    return centroids


def _project_to_surface(sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    """Project each position sum onto the Earth's surface, using ``fallback`` for near-zero sums."""
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(norms > 1, sums * EARTH_RADIUS_M / np.maximum(norms, 1), fallback)
