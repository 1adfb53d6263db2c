import random
from collections import Counter

import pytest

from lauter.llm import corpus
from lauter.llm.lines import remove_repeated_lines
from tests.llm.by_hand import deduplicate_lines
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, documents
from tests.support import collect_multiset


@pytest.mark.parametrize("broadcast_values", [10**6, 0])
def test_matches_sequential_reference(spark, monkeypatch, broadcast_values):
    monkeypatch.setattr(corpus, "BROADCAST_VALUES", broadcast_values)
    rng = random.Random(0)
    lines = [*"abcdefg", " a\r", "", "  ", "ab"]
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(25))) for i in range(80)}
    texts[99] = "\n".join(str(number % 7001) for number in range(30_000))
    actual = collect_multiset(
        remove_repeated_lines(documents(spark, texts)), "doc_id", "text"
    )
    assert actual == Counter(deduplicate_lines(texts).items())


def test_edge_case_rows(spark):
    first_text = "a\nb\nc"
    later_text = "x\na\n\nb\nc\ny"
    rows = [
        (None, first_text),
        (1, first_text),
        (2, later_text),
        (2, later_text),
        (2, "z"),
        (3, None),
        (4, ""),
    ]
    deduplicated_df = remove_repeated_lines(
        documents(spark, [*rows, (5, "q\nq\nq\nq")])
    )
    assert collect_multiset(
        deduplicated_df, "doc_id", "text", "n_lines", "n_removed"
    ) == {
        (None, first_text, 3, 0): 1,
        (1, "", 3, 3): 1,
        (2, "x\ny", 6, 4): 2,
        (2, "z", 1, 0): 1,
        (3, None, 0, 0): 1,
        (4, "", 1, 0): 1,
        (5, "q", 4, 3): 1,
    }
    assert set(collect_multiset(deduplicated_df, *CONFLICTING_COLUMN_NAMES)) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
