from collections import Counter

import numpy as np
import pytest

from lauter.llm import corpus
from lauter.llm.contamination import (
    find_benchmark_matches,
    flag_contaminated,
    local_alignment,
)
from lauter.session import settings
from tests.llm.by_hand import alignment_score
from tests.llm.texts import documents, apply_random_edits, words
from tests.support import collect_multiset, create_dataframe

ITEM_SCHEMA = "item_id bigint, text string, doc_id int"
ITEM, OTHER_ITEM = words(1, 40), words(2, 30)


def benchmark(spark):
    rows = [(7, " ".join(ITEM)), (7, " ".join(ITEM)), (8, " ".join(OTHER_ITEM))]
    return create_dataframe(
        spark,
        ITEM_SCHEMA,
        [*rows, (9, rows[2][1]), (None, "ka lo mi"), (10, None), (11, "ka")],
    )


def test_local_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, passage = (rng.integers(4, size=rng.integers(20)) for _ in range(2))
        score, start, end = local_alignment(item, passage)
        assert score == alignment_score(item, passage)
        assert score == alignment_score(item, passage[start:end])


def test_finds_verbatim_and_edited_copies_with_offsets(spark):
    passages = {
        1: ITEM,
        2: [f"{word.upper()}," for word in ITEM],
        3: [word if i % 5 != 2 else "changed" for i, word in enumerate(ITEM)],
        4: [*ITEM[:10], "added", "words", *ITEM[10:30], *ITEM[33:]],
        5: ITEM[:8],
        6: ITEM[::-1],
        7: apply_random_edits(ITEM, 30, seed=0),
        9: ITEM[20:33],
    }
    texts = {
        i: " ".join(words(10 + i, 50) + p + words(20 + i, 50))
        for i, p in passages.items()
    }
    texts[8] = " ".join(words(30, 80_000) + ITEM)
    assert set(
        collect_multiset(
            find_benchmark_matches(documents(spark, texts), benchmark(spark))
        )
    ) == {
        (1, 7, 1.0, 50, 90),
        (2, 7, 1.0, 50, 90),
        (3, 7, (2 * 32 - 8) / 80, 50, 90),
        (4, 7, (2 * 37 - 5) / 80, 50, 89),
        (8, 7, 1.0, 80_000, 80_040),
        (9, 7, 13 / 40, 50, 63),
    }


def test_edge_case_rows_and_item_matching_many_documents(spark):
    leaked_text = " ".join(OTHER_ITEM)
    rows = [(1, None), (2, ""), (3, "ka lo mi"), (None, leaked_text)]
    rows += [(i, leaked_text) for i in [4, *range(4, 300)]]
    expected = [(i, False, 0, None, 0.0) for i, _ in rows[:4]]
    expected += [(i, True, 2, 8, 1.0) for i, _ in rows[4:]]
    assert collect_multiset(
        flag_contaminated(documents(spark, rows), benchmark(spark))
    ) == Counter(expected)


@pytest.mark.parametrize("broadcast_values", [0, corpus.BROADCAST_VALUES])
def test_finds_both_item_variants_with_and_without_broadcast(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(corpus, "BROADCAST_VALUES", broadcast_values)
    items_df = create_dataframe(
        spark, ITEM_SCHEMA, [(7, " ".join(ITEM)), (7, " ".join(OTHER_ITEM))]
    )
    texts = {1: words(3, 5) + ITEM, 2: OTHER_ITEM + words(4, 9), 3: words(5, 50)}
    docs_df = documents(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_multiset(find_benchmark_matches(docs_df, items_df))
    assert actual == {(1, 7, 1.0, 5, 45): 1, (2, 7, 1.0, 0, 30): 1}


@pytest.mark.parametrize(
    ("n_items", "broadcast_values"), [(9, corpus.BROADCAST_VALUES), (150, 0)]
)
def test_finds_passage_shared_by_many_items(
    spark, monkeypatch, n_items, broadcast_values
):
    monkeypatch.setattr(corpus, "BROADCAST_VALUES", broadcast_values)
    passage = words(6, 50)
    rows = [
        (i, " ".join(passage + [f"q{i}w{j}" for j in range(10)]))
        for i in range(n_items)
    ]
    docs_df = documents(
        spark, {1: " ".join(words(7, 5) + passage), 2: " ".join(words(8, 50))}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual = collect_multiset(
            find_benchmark_matches(docs_df, create_dataframe(spark, ITEM_SCHEMA, rows))
        )
    assert actual == {(1, i, 50 / 60, 5, 55): 1 for i in range(n_items)}


@pytest.mark.parametrize("ending", ["", " question{}"])
def test_finds_every_excerpt_of_heavily_duplicated_item(spark, ending):
    item = [f"word{i}" for i in range(65)]
    items_df = create_dataframe(
        spark, ITEM_SCHEMA, [(i, " ".join(item) + ending.format(i)) for i in range(12)]
    )
    texts = {start: " ".join(item[start : start + 13]) for start in range(53)}
    docs_df = documents(spark, texts | {99: " ".join(words(9, 5000))})
    expected = [(start, 12, 0) for start in texts] + [(99, 0, None)]
    assert collect_multiset(
        flag_contaminated(docs_df, items_df), "doc_id", "n_items", "item_id"
    ) == Counter(expected)


def test_empty_tables(spark):
    assert flag_contaminated(documents(spark, []), benchmark(spark)).collect() == []
    flagged_df = flag_contaminated(
        documents(spark, {1: "ka lo mi"}), create_dataframe(spark, ITEM_SCHEMA, [])
    )
    assert collect_multiset(flagged_df, "contaminated") == {(False,): 1}
