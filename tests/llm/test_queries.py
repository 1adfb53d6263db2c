"""End-to-end query tests against brute-force references or held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from lauter.llm import queries
from tests.llm import by_hand
from tests.support import collect_multiset, read_input_rows


def column(data_dir, table, key_col, value_col):
    return {row[key_col]: row[value_col] for row in read_input_rows(data_dir, table)}


@pytest.fixture(scope="module")
def texts(small_dir):
    return column(small_dir, "documents", "doc_id", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_embedding_neighbours(spark, small_dir):
    vectors = column(small_dir, "embeddings", "vec_id", "embedding")
    expected = by_hand.brute_force_neighbours(
        vectors, [i for i in vectors if i % 20 == 0], 20
    )
    actual = collect_multiset(
        queries.embedding_neighbours(spark, small_dir), "query_id", "vec_id"
    )
    assert len(actual) == 20 * len(expected)
    assert sum((q, i) in actual for q in expected for i, _ in expected[q]) >= 0.9 * len(
        actual
    )


def test_token_digests(spark, small_dir, texts):
    reference = Tokenizer.from_file(queries.get_word_vocabulary_path())
    encoded = (
        reference.encode(text, add_special_tokens=False).ids for text in texts.values()
    )
    assert collect_multiset(queries.token_digests(spark, small_dir)) == Counter(
        (
            i,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(reference.decode(ids, False)),
        )
        for i, ids in zip(texts, encoded)
    )


def test_near_duplicate_groups(spark, small_dir, texts):
    assert collect_multiset(queries.near_copy_groups(spark, small_dir)) == Counter(
        by_hand.near_duplicate_groups(texts, 3, 90)
    )


def test_deduplicated_lines(spark, small_dir, texts):
    actual = collect_multiset(
        queries.deduplicated_lines(spark, small_dir), "doc_id", "text"
    )
    assert actual == Counter(by_hand.deduplicate_lines(texts).items())


def test_personal_data(spark, small_dir, texts):
    rows = queries.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = by_hand.find_high_confidence_pii_spans(texts[row.doc_id])
        serialized_spans = ["%s:%d:%d" % span for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_benchmark_leaks(spark, small_dir, texts):
    items = column(small_dir, "benchmark", "item_id", "text").values()
    exact_match_ids = {
        i for i, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, small_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert exact_match_ids <= flagged_ids
    assert len(flagged_ids) <= 1.2 * len(exact_match_ids)


@pytest.mark.parametrize(
    ("query", "table", "label", "answer", "fold", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", (2, 4), 0.98),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (1, 3), 0.95),
        (queries.quality_scores, "labels", "quality", "predicted", (0, 5), 0.95),
    ],
)
def test_held_out_accuracy(
    spark, small_dir, texts, query, table, label, answer, fold, accuracy
):
    true_labels = column(small_dir, table, "doc_id", label)
    rows = query(spark, small_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(texts.keys())
    for row in rows:
        assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % fold[1] == fold[0])
        assert 0 <= row.score <= 1
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert sum(
        row[answer] == true_labels[row.doc_id] for row in eval_rows
    ) >= accuracy * len(eval_rows)
