import pytest

from lauter.llm.quality import fit_quality_model
from tests.llm.texts import documents, generate_text, words
from tests.support import collect_multiset, create_dataframe


def text(seed):
    """Generate synthetic text that is deliberately low quality for 30% of seeds."""
    n_words = 40 + seed % 70
    low_quality_texts = {
        0: " | ".join(words(seed, n_words)),
        1: generate_text(seed, n_words).upper().replace(" ", "!! "),
        2: " ".join(words(seed, 2) * n_words),
    }
    return low_quality_texts.get(seed % 10, generate_text(seed, n_words))


def test_detects_low_quality_and_estimates_prior_without_negative_labels(spark):
    edge_cases = [(None, text(3)), (4, text(4)), (2000, None), (2001, " ")]
    docs_df = documents(
        spark, [*((seed, text(seed)) for seed in range(1000)), *edge_cases]
    )
    positive_ids = [seed for seed in range(0, 1000, 3) if seed % 10 > 2] + [
        3,
        None,
        2000,
        5000,
    ]
    model = fit_quality_model(
        docs_df, create_dataframe(spark, "doc_id bigint", zip(positive_ids))
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)

    held_out_df = documents(spark, {seed: text(seed) for seed in range(1000, 1300)})
    predictions = held_out_df.select("doc_id", model.score("text") >= 0.3).collect()
    assert (
        sum(is_high_quality == (seed % 10 > 2) for seed, is_high_quality in predictions)
        >= 297
    )

    long_text = generate_text(0, 100) + " SPAM!!" * 200_000
    scored_df = documents(spark, {1: None, 2: "", 3: " \n", 4: long_text}).select(
        model.score("text")
    )
    assert [score for (score,) in scored_df.collect()] == [
        0,
        0,
        0,
        pytest.approx(0, abs=0.1),
    ]


@pytest.mark.parametrize("rows", [{}, {1: "kalo"}])
def test_score_is_neutral_without_positive_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, create_dataframe(spark, "doc_id bigint", []))
    assert collect_multiset(docs_df, model.score("text")) == dict.fromkeys(
        [(0.5,)] * len(rows), 1
    )


def test_single_positive_document_scores_high(spark):
    docs_df = documents(spark, {1: "kalo"})
    assert (
        docs_df.select(fit_quality_model(docs_df, docs_df).score("text")).first()[0]
        > 0.9
    )
