import random
from collections import Counter

import numpy as np
import pytest

from lauter.llm import corpus
from lauter.llm.rtree import RTree, count_vectors
from lauter.llm.shingles import ShingleSimilarity
from lauter.llm.similarity import find_duplicate_groups, find_similar_pairs
from lauter.session import settings
from tests.llm import by_hand
from tests.llm.texts import documents, apply_random_edits, words
from tests.support import collect_multiset


def make_near_duplicate_texts():
    """Build variants of one text, chained edits, truncated copies and texts sharing a header."""
    base, current = words(0, 120), words(1, 150)
    texts = [apply_random_edits(base, seed % 5, seed) for seed in range(70)]
    texts += [current := apply_random_edits(current, 2, seed) for seed in range(25)]
    texts += [words(2, 200)[:length] for length in range(1, 200, 6)]
    texts += [words(3, 20) + words(seed, seed % 9) for seed in range(10, 50)]
    random.Random(0).shuffle(texts)
    return {doc_id: " ".join(text) for doc_id, text in enumerate(texts, start=-5)}


@pytest.mark.parametrize(
    ("length", "percent", "tile_sets"), [(3, 90, 8), (5, 80, 1024)]
)
def test_groups_match_brute_force(spark, length, percent, tile_sets):
    texts = make_near_duplicate_texts()
    groups_df = find_duplicate_groups(
        documents(spark, texts), ShingleSimilarity(length, percent), tile_sets
    )
    assert collect_multiset(groups_df) == Counter(
        by_hand.near_duplicate_groups(texts, length, percent)
    )


def test_groups_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_VALUES", 0)
    texts = make_near_duplicate_texts()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_multiset(
            find_duplicate_groups(
                documents(spark, texts), ShingleSimilarity(3, 90), tile_sets=8
            )
        )
    assert actual == Counter(by_hand.near_duplicate_groups(texts, 3, 90))


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    texts = make_near_duplicate_texts()
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), ShingleSimilarity(2, 70), tile_sets=16
    )
    canonical_texts = {
        row.original: texts[row.original] for row in members_df.collect()
    }
    expected = by_hand.links(canonical_texts, 2, 70)
    assert collect_multiset(pairs_df) == Counter(
        (*pair, similarity) for pair, similarity in expected.items()
    )
    assert max(expected.values()) < 1


def test_edge_case_rows_and_inclusive_threshold(spark):
    short_doc = [f"w{i}" for i in range(12)]
    long_doc = words(5, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO"),
        (5, "one\tTWO"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (None, "one two"),
        (11, " ".join(long_doc)),
        (12, " ".join(long_doc[9:])),
    ]
    rows += [
        (8, " ".join(short_doc)),
        (9, " ".join(short_doc[:11])),
        (10, " ".join(short_doc[:10])),
    ]
    groups_df = find_duplicate_groups(documents(spark, rows), ShingleSimilarity(3, 90))
    assert collect_multiset(groups_df, "doc_id", "component_id") == Counter(
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (5, 4), (6, 6), (7, 7), (None, None)]
        + [(8, 8), (9, 8), (10, 10), (11, 11), (12, 11)]
    )


def test_empty_table(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_at_threshold_meet_minimum_signature_overlap(percent):
    rng = np.random.default_rng(0)
    similarity = ShingleSimilarity(percent=percent)
    for union_size in range(1, 700):
        tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_differences = union_size * (100 - percent) // 100
        offset = rng.choice([0, n_differences // 2])
        a = np.sort(tokens[offset:])
        b = np.sort(tokens[: union_size - n_differences + offset])
        shared_by_level = Counter(
            (np.intersect1d(*map(similarity.signatures, (a, b))) & 31).tolist()
        )
        assert any(n > 2**level // 8 for level, n in shared_by_level.items())


def test_rtree_search_returns_exactly_the_points_meeting_threshold():
    rng = np.random.default_rng(0)
    tokens = rng.integers(2**64, size=60, dtype=np.uint64)
    points = count_vectors([tokens[rng.random(60) < rng.random()] for _ in range(700)])
    tree = RTree(points)
    candidate_mask = np.arange(700) % 5 > 0
    for point in points[:50]:
        overlap = np.minimum(points, point).sum(axis=1)
        meets_threshold = 100 * overlap >= 80 * np.maximum(points, point).sum(axis=1)
        assert set(tree.search(point, 80, candidate_mask)) == set(
            np.flatnonzero(meets_threshold & candidate_mask)
        )
