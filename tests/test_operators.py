"""Compare the generic operators with plain Python, covering both regular and hot-key paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from lauter.operators import jaccard
from lauter.operators.components import connected_components
from lauter.operators.edit_distance import edit_distance_join
from lauter.operators.frequent import find_frequent_values
from lauter.operators.jaccard import find_similar_texts
from lauter.operators.joins import null_safe_join
from lauter.operators.pairs import expand_to_id_pairs
from lauter.operators.quantiles import exact_quantiles
from lauter.operators.ranking import top_n_per_group
from lauter.operators.running import OrderedGroups, RunningAggregate
from lauter.session import settings
from lauter.sources.folders import Folder
from tests.support import (
    collect_multiset,
    get_executed_plan,
    create_dataframe,
    sum_plan_metric,
    spy_on_materialize,
)

# Lower the AQE thresholds so that a small dataset triggers skew join handling.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
}


def test_null_safe_join_matches_nulls_but_not_empty_strings(spark):
    df = create_dataframe(spark, "key string", [(None,), ("",), ("a",)])
    lookup_df = create_dataframe(spark, "key string, n int", [(None, 1), ("a", 2)])
    assert set(collect_multiset(null_safe_join(df, lookup_df, ["key"], "left"))) == {
        (None, 1),
        ("", None),
        ("a", 2),
    }


@pytest.mark.parametrize("hot_key", [0, None])
def test_join_to_group_totals_splits_skewed_partition(spark, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=16).withColumn("key", key)
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.max(F.col("id") * F.col("count")))
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(aggregated_df)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert set(collect_multiset(top_df, "id", "rank")) == {
        (99, 1),
        (97, 2),
        (98, 1),
        (96, 2),
    }
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize(("hot_rows", "n_hot"), [(1000, 0), (40, 2), (0, 4)])
def test_running_aggregates(spark, hot_rows, n_hot):
    rng = random.Random(0)
    groups = {
        key: {
            position: rng.choice([None, rng.randrange(50)])
            for position in rng.sample(range(200), n)
        }
        for key, n in [("hot", 90), (None, 60), ("cold", 7), ("single", 1)]
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in values.items()
    ]
    df = create_dataframe(spark, "key string, place int, value int", rows)

    ordered_groups = OrderedGroups(
        df, ["key"], "place", F.floor(F.col("place") / 7), hot_rows
    )
    result_df = ordered_groups.scan(
        df,
        total=RunningAggregate(F.sum, "value"),
        highest=RunningAggregate(F.max, "value"),
        lowest=RunningAggregate(F.min, "value", "after"),
    )

    def compute_expected_row(key, position, value):
        preceding = [
            v for p, v in groups[key].items() if p < position and v is not None
        ]
        following = [
            v for p, v in groups[key].items() if p > position and v is not None
        ]
        total = sum(preceding) if preceding else None
        return (
            key,
            position,
            value,
            total,
            max(preceding, default=None),
            min(following, default=None),
        )

    assert len(ordered_groups.hot_groups) == n_hot
    assert collect_multiset(result_df) == Counter(
        compute_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize("hot_rows", [1000, 5])
def test_exact_quantiles(spark, hot_rows):
    rng = random.Random(0)
    groups = {
        n: sorted(rng.randrange(-40, 40) / 4 for _ in range(n))
        for n in (1, 2, 3, 20, 501)
    }
    df = create_dataframe(
        spark, "key int, value double", [(n, v) for n in groups for v in groups[n]]
    )
    histogram_df = df.groupBy("key", "value").count()
    percentiles = {"low": 5, "median": 50, "top": 100}
    result_df = exact_quantiles(
        histogram_df, ["key"], "value", "count", percentiles, 2.0, hot_rows
    )
    expected = [
        (n, *(groups[n][-(-n * p // 100) - 1] for p in percentiles.values()))
        for n in groups
    ]
    assert collect_multiset(result_df) == Counter(expected)


@pytest.fixture
def scratch(spark, tmp_path, monkeypatch):
    """Provide a checkpoint directory isolated from other Spark applications."""
    monkeypatch.setattr("lauter.sources.scratch.shared_root", lambda _: str(tmp_path))
    return Folder(spark, str(tmp_path))


def test_connected_components(spark, scratch):
    rng = random.Random(0)
    nodes = [f"n{number}" for number in rng.sample(range(10_000), 700)]
    chain_nodes = nodes[:300]
    star_nodes = nodes[300:500]
    random_nodes = nodes[500:]
    edges = [*pairwise(chain_nodes), *((star_nodes[0], leaf) for leaf in star_nodes)]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(110)] + [
        ("alone", "alone")
    ]

    component_by_node = {node: {node} for node in [*nodes, "alone"]}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
        if len(members) > 1
    )
    edges_df = create_dataframe(spark, "one string, other string", edges + edges[:5])
    assert collect_multiset(connected_components(edges_df)) == expected
    assert len(scratch.names()) == 1


def test_connected_components_skips_checkpoint_with_only_self_loops(spark, scratch):
    result_df = connected_components(
        create_dataframe(spark, "one string, other string", [("a", "a")])
    )
    assert result_df.dtypes == [
        ("node", "string"),
        ("component", "string"),
        ("size", "bigint"),
    ]
    assert (result_df.collect(), scratch.names()) == ([], [])


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def mistyped(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "crowd_factor"), [(2, 1e6), (2, 0.25), (2, 0), (1, 0.25), (3, 0.1)]
)
def test_edit_distance_join_finds_all_pairs(spark, max_edits, crowd_factor):
    rng, alphabet = random.Random(0), "ab하𝒜"
    base_texts = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(12), 25, 40]
    ]
    rows = {
        (rng.choice("xy"), mistyped(rng, base, 3, alphabet)) for base in base_texts * 25
    }
    expected = {
        (block, frozenset((left, right)), edits)
        for (block, left), (other_block, right) in combinations(rows, 2)
        if block == other_block
        and abs(len(left) - len(right)) <= max_edits
        and (edits := edit_distance(left, right)) <= max_edits
    }
    result_df = edit_distance_join(
        create_dataframe(spark, "block string, text string", rows),
        max_edits,
        crowd_factor,
    )
    assert {
        (block, frozenset(pair), edits) for block, *pair, edits in result_df.collect()
    } == expected


@pytest.mark.parametrize("crowded_bucket", [1000, 3])
def test_find_similar_texts_has_exact_scores_and_high_recall(spark, crowded_bucket):
    rng = random.Random(0)
    alphabet = "abcdefgh하𝒜"
    base_texts = [
        "".join(rng.choices(alphabet, k=n)) + "commonending"
        for n in [*range(10, 50), 3000]
    ]
    texts = {mistyped(rng, base, 2, alphabet) for base in base_texts * 8} | {
        "aaa",
        "aaaaaa",
    }
    trigrams = {text: {text[i : i + 3] for i in range(len(text) - 2)} for text in texts}
    expected = {
        (frozenset((left, right)), similarity)
        for left, right in combinations(texts, 2)
        if (
            similarity := len(trigrams[left] & trigrams[right])
            / len(trigrams[left] | trigrams[right])
        )
        >= 0.8
    }
    df = create_dataframe(spark, "text string", zip(texts))
    pairs = find_similar_texts(df, 0.8, crowded_bucket=crowded_bucket).collect()
    actual = {(frozenset(pair), similarity) for *pair, similarity in pairs}
    assert (frozenset(("aaa", "aaaaaa")), 1.0) in actual
    assert actual <= expected
    assert len(pairs) == len(actual) >= 0.99 * len(expected) > 200


def test_band_keys_are_shuffled_once_with_broadcast_disabled(spark, monkeypatch):
    rng, n_bands = random.Random(0), 29
    texts = [rng.randbytes(20).hex() for _ in range(2000)]
    df = create_dataframe(spark, "text string", zip([*texts, texts[0] + "x"]))
    materialized_dfs = spy_on_materialize(monkeypatch, jaccard)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert find_similar_texts(df, 0.8).count() == 1
        n_shuffled = sum(
            sum_plan_metric(step_df, "shuffleRecordsWritten")
            for step_df in materialized_dfs
        )
    assert n_bands <= n_shuffled / len(texts) < 1.5 * n_bands


@pytest.mark.parametrize("ids_per_salt", [100, 3])
def test_id_pairs_are_emitted_once_with_or_without_salting(spark, ids_per_salt):
    texts = dict(enumerate(["popular"] * 20 + ["close"] * 5 + ["far"]))
    texts_df = create_dataframe(spark, "id int, text string", texts.items())
    matches_df = create_dataframe(
        spark, "text_a string, text_b string, edits int", [("popular", "close", 1)]
    )
    expected = [
        (a, b, int(texts[a] != texts[b])) for a, b in combinations(range(25), 2)
    ]
    assert collect_multiset(
        expand_to_id_pairs(matches_df, texts_df, {"edits": 0}, ids_per_salt)
    ) == Counter(expected)


def test_frequent_value_estimates_are_within_error_bound(spark):
    rng = random.Random(0)
    values = [
        rng.choice([None, str(int(rng.paretovariate(0.4)))]) for _ in range(40_000)
    ]
    df = create_dataframe(
        spark, "a string, b string", [(value, None) for value in values]
    ).repartition(3)
    estimates = defaultdict(
        int,
        list(
            collect_multiset(
                find_frequent_values(df, "ab", 0.02, 0.01), "value", "estimated_rows"
            )
        ),
    )
    counts = Counter(filter(None, values))
    assert {
        value for value, count in counts.items() if count >= 800
    } <= estimates.keys()
    assert all(
        0 <= counts[value] - estimate <= 400 <= estimate
        for value, estimate in estimates.items()
    )
