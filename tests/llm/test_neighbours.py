import math

import numpy as np
import pytest

from lauter.llm.neighbours import nearest_neighbours
from lauter.llm.pstable import perturbation_sets, tune_hashing
from tests.llm import by_hand
from tests.support import collect_multiset, create_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, rank string, shard string"


def test_recall_and_exact_scores_with_varying_norms_and_skew(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    matrix[::3] = matrix[0]
    matrix[1::6] = matrix[1] + rng.normal(scale=1e-3, size=(500, 16))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_dataframe(spark, SCHEMA, vectors.items())
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 10, block_bytes=40_000
    )

    results = {query_id: [] for query_id in range(0, 3000, 5)}
    for query_id, _, vec_id, score in sorted(neighbours_df.collect()):
        assert score == pytest.approx(matrix[query_id] @ matrix[vec_id], rel=1e-12)
        results[query_id].append((-score, vec_id))
    assert all(
        len(top_k) == 10 and top_k == sorted(top_k) for top_k in results.values()
    )
    expected = by_hand.brute_force_neighbours(vectors, results, 10)
    hits = sum(
        len({i for i, _ in expected[q]} & {i for _, i in top_k})
        for q, top_k in results.items()
    )
    assert hits >= 0.9 * 10 * len(results)


def test_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 5.0]),
        (3, [-2.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_dataframe(
        spark, SCHEMA, [*rows, *enumerate(invalid_vectors, start=10)]
    )
    assert collect_multiset(
        nearest_neighbours(vectors_df, vectors_df, 20)
    ) == dict.fromkeys(
        [
            (1, 1, 2, -2),
            (1, 2, 3, -2),
            (2, 1, 3, 4),
            (2, 2, 1, -2),
            (3, 1, 2, 4),
            (3, 2, 1, -2),
        ],
        1,
    )


def test_empty_table(spark):
    empty_df = create_dataframe(spark, SCHEMA, [])
    assert nearest_neighbours(empty_df, empty_df, 20).collect() == []


def test_probes_are_unique_and_start_at_nearest_boundaries():
    probes = perturbation_sets(3, 100)
    assert [np.flatnonzero(probe).tolist() for probe in probes[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert len(np.unique(probes, axis=0)) == len(probes) == 3**3


def test_queries_scan_small_fraction_of_clustered_points():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(400, 32)), 25, axis=0)
    points += rng.normal(scale=0.15, size=points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    lsh = tune_hashing(
        points[::25], points[1::25], points[2::7], len(points), n_tables=4, recall=0.95
    )
    buckets = lsh.buckets(points)
    candidate_fractions = [
        np.isin(buckets, probes).any(axis=1).mean()
        for probes in lsh.probes(points[3::500])
    ]
    assert np.mean(candidate_fractions) < 0.1
