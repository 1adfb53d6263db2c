from itertools import product

import numpy as np
import pytest

from lauter.llm.crf import Chains
from lauter.llm.language import fit_language_model
from tests.llm.texts import SYLLABLES, documents, generate_text, words
from tests.support import create_dataframe

SCHEMA = "doc_id bigint, text string, lang string, label int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 40, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    edge_cases = [
        rows[0],
        (None, "ka", "zz"),
        (90, None, "zz"),
        (91, "12", "zz"),
        (92, "ka", None),
    ]
    return fit_language_model(create_dataframe(spark, SCHEMA, rows + edge_cases))


def predict_languages(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.identify("text"))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 300))
    transitions = rng.normal(size=(3, 3))
    chains = Chains.solve(emissions, transitions, np.arange(300) % 5 == 0)
    marginals = np.zeros((3, 300))
    transition_counts = np.zeros((3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    for positions in np.arange(300).reshape(-1, 5):
        state_pairs = paths[:, :-1], paths[:, 1:]
        weights = np.exp(
            emissions[paths, positions].sum(axis=1)
            + transitions[state_pairs].sum(axis=1)
        )
        np.add.at(marginals, (paths, positions), weights[:, None] / weights.sum())
        np.add.at(transition_counts, state_pairs, weights[:, None] / weights.sum())
    assert np.allclose(chains.marginals(), marginals)
    assert np.allclose(chains.expected_transitions(), transition_counts)


def test_evidence_propagates_across_chain_with_strong_self_transitions():
    emissions = np.zeros((2, 2000))
    emissions[0, 1000] = np.log(3)
    chains = Chains.solve(emissions, 40 * np.eye(2), np.arange(2000) == 0)
    assert np.allclose(chains.marginals()[0], 0.75)


def test_identifies_language_of_held_out_texts(spark, model):
    languages = list(SYLLABLES) * 30
    texts = [
        generate_text(seed, 3, lang).upper()
        for seed, lang in enumerate(languages, start=1000)
    ]
    assert model.languages == tuple(SYLLABLES)
    assert [
        prediction.lang for prediction in predict_languages(spark, model, texts)
    ] == languages


def test_detects_language_switches_without_truncating_long_text(spark, model):
    text = " ".join(words(1, 20_000, "aa") + words(2, 6, "cc") + words(3, 60_000, "bb"))
    (prediction,) = predict_languages(spark, model, [text])
    assert prediction.spans == [
        ("aa", 0, 20_000),
        ("cc", 20_000, 20_006),
        ("bb", 20_006, 80_006),
    ]
    assert (prediction.lang, prediction.score) == ("bb", pytest.approx(0.75, abs=0.01))


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", "12 !", "\u0301"])
        == [("und", 0, [])] * 4
    )


@pytest.mark.parametrize("learned", [["aa"], ["aa", "bb"], ["bb", "cc"]])
def test_accepts_only_languages_seen_in_training(spark, learned):
    rows = [
        (i, generate_text(i, 40, lang), lang) for i, lang in enumerate(learned * 20)
    ]
    model = fit_language_model(create_dataframe(spark, SCHEMA, rows))
    supported = [generate_text(100, n, lang) for lang in learned for n in (3, 60)]
    unsupported = [
        generate_text(101, 60, lang) for lang in SYLLABLES if lang not in learned
    ]
    supported += [f"{supported[1]} {supported[-1]}", f"{supported[1]} {unsupported[0]}"]
    # Synthetic gibberish.
    unsupported += ["xqjd wyyfg bdqx jjkq gfxd", f"{supported[0]} {unsupported[0]}"]
    accepted_df = documents(spark, enumerate(supported + unsupported)).filter(
        model.accepts("text")
    )
    assert sorted(row.text for row in accepted_df.collect()) == sorted(supported)


def test_accepts_large_alphabet_language_with_one_training_example(spark):
    code_points = np.random.default_rng(0).integers(
        0x4E00, 0x4E00 + 1000, size=(2, 500)
    )
    train_text, held_out_text = ("".join(map(chr, row)) for row in code_points)
    model = fit_language_model(create_dataframe(spark, SCHEMA, [(1, train_text, "dd")]))
    accepted_df = documents(
        spark, {1: train_text, 2: held_out_text, 3: generate_text(1)}
    ).filter(model.accepts("text"))
    assert sorted(row.doc_id for row in accepted_df.collect()) == [1, 2]


def test_empty_training_set(spark):
    model = fit_language_model(create_dataframe(spark, SCHEMA, []))
    assert predict_languages(spark, model, ["kalo"]) == [("und", 0, [])]
    assert (
        documents(spark, {1: "kalo", 2: "12"}).filter(model.accepts("text")).count()
        == 1
    )
