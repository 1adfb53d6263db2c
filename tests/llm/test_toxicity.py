"""Toxicity model tests. All insults and threats are synthetic."""

import random

from lauter.llm.toxicity import ToxicityModel, fit_toxicity_model
from lauter.llm.transducers import TokenKind, MatchFlag, clause_grammar
from tests.llm.texts import documents, generate_text, words
from tests.support import create_dataframe

LABELS_SCHEMA = "doc_id bigint, label int"

TOXIC_TEXTS = [
    "You are an IDIOT.",
    "I will kill you",
    "It is not my fault, you moron!",
    "He said hello. You are a loser.",
    "You are not ugly but you are stupid",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't stupid.",
    "I would never hurt you.",
    "Kill the process and restart it.",
    "The witness said the cyclist was an idiot.",
    'The word "moron" is old.',
    "",
    None,
]


def scores(spark, model, texts):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.assess("text").score)
        .collect()
    )
    return [score for _, score in sorted(rows)]


def test_grammar_flags_each_clause_independently():
    kinds = [
        TokenKind.NEGATOR,
        TokenKind.THREAT,
        TokenKind.TARGET,
        TokenKind.PAUSE,
        TokenKind.INSULT,
        TokenKind.END,
    ]
    kinds += [
        TokenKind.REPORTER,
        TokenKind.INSULT,
        TokenKind.END,
        TokenKind.TARGET,
        TokenKind.END,
        TokenKind.INSULT,
        TokenKind.END,
    ]
    assert clause_grammar().matches(kinds) == [
        (5, MatchFlag.AIMED),
        (5, MatchFlag.THREAT | MatchFlag.AIMED | MatchFlag.NEGATED),
        (8, MatchFlag.REPORTED),
        (12, 0),
    ]


def test_scores_depend_on_clause_context(spark):
    actual = scores(spark, ToxicityModel(), TOXIC_TEXTS + NON_TOXIC_TEXTS)
    assert min(actual[: len(TOXIC_TEXTS)]) > 0.7
    assert max(actual[len(TOXIC_TEXTS) :]) < 0.3


def test_learns_insults_in_unknown_language(spark):
    def make_text(seed, n_words=80):
        tokens = words(seed, n_words)
        rng = random.Random(seed)
        for suffix in words(-seed, 3) if seed % 5 == 0 else ():
            tokens.insert(rng.randrange(len(tokens)), f"grubz{suffix}")
        return " ".join(tokens)

    rows = [
        *((seed, make_text(seed)) for seed in range(150)),
        (0, make_text(0)),
        (None, "x"),
        (150, None),
    ]
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(151)),
        (None, 1),
        (3, None),
        (999, 1),
    ]
    docs_df = documents(spark, [*rows, (151, "")])
    model = fit_toxicity_model(
        docs_df, create_dataframe(spark, LABELS_SCHEMA, [*labels, (151, 0)])
    )
    held_out_seeds = range(200, 260)
    long_text = generate_text(1, 30_000) + " Grubzka grubzlo. " * 20
    *held_out_scores, long_text_score = scores(
        spark, model, [*map(make_text, held_out_seeds), long_text]
    )
    assert [score >= 0.7 for score in held_out_scores] == [
        seed % 5 == 0 for seed in held_out_seeds
    ]
    assert long_text_score >= 0.7


def test_uses_default_lexicon_when_a_class_is_missing(spark):
    for rows in ([], [(1, "kalo")]):
        model = fit_toxicity_model(
            documents(spark, rows), create_dataframe(spark, LABELS_SCHEMA, [(1, 0)])
        )
        assert model.lexicon == ToxicityModel().lexicon
    assert scores(spark, model, []) == []


def test_scores_stay_below_threshold_without_predictive_words(spark):
    docs_df = documents(spark, {1: "ka", 2: "lo"})
    model = fit_toxicity_model(
        docs_df, create_dataframe(spark, LABELS_SCHEMA, [(1, 0), (2, 1)])
    )
    assert all(0 < score < 0.7 for score in scores(spark, model, ["ka", "lo"]))
