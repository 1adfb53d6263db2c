"""Compare the spatial operators with a brute-force pairwise distance matrix."""

import random
from collections import Counter

import numpy as np
import pytest

from lauter.functions.geo import EARTH_RADIUS_M, distance_m
from lauter.operators.density import density_clusters
from lauter.operators.kmeans import assign_hubs
from lauter.operators.neighbours import find_candidate_pairs, nearest_neighbours
from lauter.plans.geo.proximity import geo_hubs, listing_points
from lauter.sources.inputs import read_input
from tests.support import collect_multiset, create_dataframe, to_unit_vectors

POINTS_SCHEMA = "id string, latitude double, longitude double"
DEGREES_PER_METRE = 1 / 111_194.9266


def make_skewed_points():
    """Generate clusters of widely varying density, including at a pole and across the antimeridian."""
    rng = random.Random(0)

    def generate_cluster(size, centre_lat, centre_lon, stddev_m):
        for _ in range(size):
            latitude, longitude = (
                rng.gauss(x, stddev_m * DEGREES_PER_METRE)
                for x in (centre_lat, centre_lon)
            )
            yield latitude, (longitude + 180) % 360 - 180

    def generate_diagonal_line(start_lat, east_offset_m):
        """Yield a dense diagonal line. Adjacent lines' bounding boxes are closer than their points."""
        for step in range(60):
            yield start_lat + step * DEGREES_PER_METRE, 30 + (
                step + east_offset_m
            ) * DEGREES_PER_METRE

    positions = [
        *generate_cluster(150, 40, -70, 1),
        *generate_cluster(150, 40, -70, 300),
        *generate_cluster(200, 40, -70, 4000),
        *generate_cluster(80, -20, 180, 1500),
        *[(40.001, -70.0)] * 30,
        *[(90 - rng.random() / 50, rng.uniform(-180, 180)) for _ in range(50)],
        *[(90.0, 0.0), (90.0, 100.0), (-20.0, 180.0), (-20.0, -180.0), (5.0, 5.0)],
        *[
            point
            for offset_m in (0, 555.8)
            for point in generate_diagonal_line(0.0, offset_m)
        ],
        *[
            point
            for offset_m in (0, 556.3)
            for point in generate_diagonal_line(0.1, offset_m)
        ],
    ]
    rng.shuffle(positions)
    return [(f"p{index:04}", *position) for index, position in enumerate(positions)]


def pairwise_distances_metres(points):
    vectors = to_unit_vectors(*list(zip(*points))[1:])
    chord_lengths = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    distances = np.floor(2 * EARTH_RADIUS_M * np.arcsin(chord_lengths / 2) + 0.5)
    np.fill_diagonal(distances, np.inf)
    return distances


def test_great_circle_distances(spark):
    rows = [(0, 179.5, 0, -179.5), (12, 5, -12, -175), (90, 0, 90, 77), (1, 1, None, 1)]
    pairs_df = create_dataframe(spark, "a double, b double, c double, d double", rows)
    result_rows = pairs_df.select(distance_m(("a", "b"), ("c", "d"))).collect()
    assert [distance for (distance,) in result_rows] == [111_195, 20_015_087, 0, None]


def brute_force_knn(points, k, max_distance_m):
    return Counter(
        (points[i][0], rank, points[j][0], distances[j])
        for i, distances in enumerate(pairwise_distances_metres(points))
        for rank, j in enumerate(np.argsort(distances, kind="stable")[:k], start=1)
        if distances[j] <= max_distance_m
    )


@pytest.mark.parametrize(("count", "limit"), [(3, 5000), (1, 40), (5, 9_000_000)])
def test_nearest_neighbours(spark, count, limit):
    points = make_skewed_points()
    result_df = nearest_neighbours(
        create_dataframe(spark, POINTS_SCHEMA, points), count, limit
    )
    assert collect_multiset(result_df) == brute_force_knn(points, count, limit)


def make_jittered_points(size, order_fn=list):
    """Generate distinct points within about a metre of each other."""
    offsets = np.random.default_rng(size).random((size, 2)) * DEGREES_PER_METRE
    return [
        (f"p{n:05}", *position)
        for n, position in enumerate(order_fn((offsets + [40, -70]).tolist()))
    ]


def test_nearest_neighbours_in_dense_cluster_with_ids_sorted_by_position(spark):
    points = make_jittered_points(1500, sorted)
    result_df = nearest_neighbours(
        create_dataframe(spark, POINTS_SCHEMA, points), 3, 5000
    )
    assert collect_multiset(result_df) == brute_force_knn(points, 3, 5000)


def test_candidate_pairs_scale_near_linearly_in_dense_cluster(spark):
    cluster_dfs = (
        create_dataframe(spark, POINTS_SCHEMA, make_jittered_points(size))
        for size in (2000, 4000)
    )
    n_pairs_small, n_pairs_large = (
        find_candidate_pairs(df, 3, 5000).count() for df in cluster_dfs
    )
    assert n_pairs_large < 2.6 * n_pairs_small < 200_000


@pytest.mark.parametrize("few_points", [1000, 4])
def test_density_clusters(spark, few_points):
    points = make_skewed_points()
    is_neighbour = pairwise_distances_metres(points) <= 500
    is_core = is_neighbour.sum(axis=1) >= 3
    labels = np.where(is_core, np.arange(len(points)), len(points))
    for _ in range(100):
        labels = np.minimum(
            labels, np.where(is_neighbour & is_core, labels, len(points)).min(axis=1)
        )

    ids = [*(point[0] for point in points), None]
    expected = Counter(
        (
            ids[index],
            "core" if is_core[index] else "border" if ids[label] else "alone",
            ids[label],
        )
        for index, label in enumerate(labels)
    )
    assert (
        collect_multiset(
            density_clusters(
                create_dataframe(spark, POINTS_SCHEMA, points), 500, 3, few_points
            )
        )
        == expected
    )
    line_labels = {
        labels[index]
        for index, point in enumerate(points)
        if 30 <= point[2] < 31 > point[1]
    }
    assert len(line_labels) == 3


def assert_converged(assignments_df, n_hubs):
    """Assert nearest-hub assignments and near-optimal hubs; return the cost relative to a single hub."""
    pdf = assignments_df.toPandas()
    hubs = (
        pdf[["hub", "hub_latitude", "hub_longitude"]]
        .drop_duplicates()
        .sort_values("hub")
    )
    assert list(hubs.hub) == list(range(n_hubs))
    vectors = to_unit_vectors(pdf.latitude, pdf.longitude)
    distances = np.linalg.norm(
        vectors[:, None] - to_unit_vectors(hubs.hub_latitude, hubs.hub_longitude),
        axis=2,
    )
    assigned_distances = distances[np.arange(len(pdf)), pdf.hub]
    assert ((assigned_distances - distances.min(axis=1)) * EARTH_RADIUS_M < 0.01).all()
    optimal_cost = sum(single_hub_cost(vectors[pdf.hub == hub]) for hub in hubs.hub)
    assert optimal_cost >= 0.99 * (assigned_distances**2).sum() - 1e-20
    return (assigned_distances**2).sum() / single_hub_cost(vectors)


def single_hub_cost(vectors):
    return (
        (vectors - vectors.sum(axis=0) / np.linalg.norm(vectors.sum(axis=0))) ** 2
    ).sum()


def test_geo_hubs_produces_compact_clusters(spark, small_dir):
    points_df = listing_points(read_input(spark, small_dir, "raw_listings"))
    assert (
        assert_converged(geo_hubs(spark, small_dir).join(points_df, "id", "full"), 20)
        < 0.01
    )


@pytest.mark.parametrize(
    ("positions", "n_hubs"),
    [
        pytest.param(
            [(1, 1)] * 9 + [(1, 1.00001), (-1, -179)], 3, id="fewer positions than hubs"
        ),
        pytest.param(
            [(50 + n % 17 / 1e4, n / 1e5) for n in range(200)], 20, id="all in one town"
        ),
    ],
)
def test_assign_hubs_converges_on_degenerate_inputs(spark, positions, n_hubs):
    points_df = create_dataframe(
        spark,
        POINTS_SCHEMA,
        [(str(n), *position) for n, position in enumerate(positions)],
    )
    assert_converged(assign_hubs(points_df, 20), n_hubs)
