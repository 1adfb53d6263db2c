"""PII detection tests. All addresses, numbers and credentials are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lauter.llm.pii import boosting
from lauter.llm.pii.detector import fit_detector, redact
from lauter.llm.pii.examples import generate_synthetic_examples
from tests.llm.by_hand import find_high_confidence_pii_spans
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, documents
from tests.support import collect_multiset, get_executed_plan, create_dataframe

REDACTION_CASES = {
    "🍺 a.b@example.com, 10.0.0.1\x00 256.1.1.1": "🍺 [EMAIL], [IP]\x00 256.1.1.1",
    "4111 1111 1111 1111 or +1 (202) 555-0100.": "[CARD] or [PHONE].",
    "x@10.0.0.1": "[EMAIL]",
    "Please phone 2025550100 tonight": "Please phone [TELEPHONE] tonight",
    "Your order 2025550100 is ready": "Your order 2025550100 is ready",
    "jo [at] example [dot] org": "[MAILBOX]",
    "She was born 1990-04-12; it opened on the rainy morning of 1991-05-13": (
        "She was born [BIRTHDATE]; it opened on the rainy morning of 1991-05-13"
    ),
    f"auth token: {'0a1b' * 10}": "auth token: [SECRET]",
    f"fixed in commit {'0a1b' * 10}": f"fixed in commit {'0a1b' * 10}",
    "Version 2.0 came at 10:30:15.": "Version 2.0 came at 10:30:15.",
    "": "",
    None: None,
}


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_redacts_spans_based_on_context(spark, detector):
    rows = [(None, text) for text in REDACTION_CASES] * 2
    detected_df = detector.find(documents(spark, rows).withColumn("spans", F.lit(1)))
    redacted_col = redact(F.col("text"), F.col("spans"))
    expected = {
        (*pair, *CONFLICTING_COLUMN_NAMES): 2 for pair in REDACTION_CASES.items()
    }
    assert (
        collect_multiset(detected_df, "text", redacted_col, *CONFLICTING_COLUMN_NAMES)
        == expected
    )


def test_high_confidence_spans_are_leftmost_valid_matches(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"0123456789.. -+(@a_é🍺\n",
        "4111111111111111",
        "1.2.",
        "0255.",
        "b@c.d",
        "+49 30 ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += ["1" * 50_000, "a@" + "b." * 50_000 + "c", "1.2.3.4 " * 3000]
    for row in detector.find(documents(spark, enumerate(texts))).collect():
        assert [
            span[:3] for span in row.spans if span.certain
        ] == find_high_confidence_pii_spans(row.text)


def test_scans_long_tokens_in_linear_time(spark, detector):
    text = "a" * 10**6 + " [at] @ 1 " + "1" * 10**6
    assert (
        detector.find(documents(spark, {1: text})).select(F.size("spans")).first()[0]
        == 0
    )


def test_held_out_precision_and_recall(spark, detector):
    examples_df = generate_synthetic_examples(
        spark, per_template=2, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = detector.find(examples_df).collect()
    true_spans = {
        (row.text, span.start, span.end) for row in rows for span in row.truth
    }
    predicted_spans = {
        (row.text, span.start, span.end) for row in rows for span in row.spans
    }
    assert len(true_spans & predicted_spans) > 0.93 * max(
        len(true_spans), len(predicted_spans)
    )


def test_detection_plan_has_no_shuffle_or_python_udf(spark, detector, tiny_dir):
    plan = get_executed_plan(
        detector.find(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_untrained_detector_finds_only_high_confidence_spans(spark):
    untrained = fit_detector(generate_synthetic_examples(spark).limit(0))
    docs_df = documents(spark, {1: "call 202-555-0100 or a@b.c"})
    assert untrained.find(docs_df).select("spans.kind").first()[0] == ["email"]
    assert untrained.find(docs_df.limit(0)).collect() == []


def test_sql_tree_predictions_match_numpy(spark):
    features = np.random.default_rng(0).integers(5, size=(300, 3))
    labels = ((features[:, 0] > 1) != (features[:, 2] > 2)).astype(int)
    trees = boosting.fit_trees(features, labels, np.ones(300))
    features_df = create_dataframe(spark, "x array<int>", zip(features.tolist()))
    log_odds = (
        features_df.selectExpr(boosting.trees_to_sql(trees, "x"))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.allclose(log_odds, boosting.predict(trees, features))
    assert ((log_odds > 0) == labels).all()
