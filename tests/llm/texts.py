"""Helpers for building small synthetic test corpora."""

import random

from tests.support import create_dataframe

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po va hu".split(),
    "bb": "schr ung eck pf tz öl ich ber wir zen".split(),
    "cc": "жа ли мо ку ны те ро ви да ше".split(),
}

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "version",
    "count",
    "score",
    "label",
    "rank",
    "start",
    "n",
    "row",
    "original",
    "id",
]


def words(seed, n_words, language="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words=60, language="aa"):
    tokens = words(seed, n_words, language)
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(tokens, n_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def documents(spark, rows):
    """Build a DataFrame from a dict or (doc_id, text) pairs, adding the conflicting columns."""
    rows = rows.items() if isinstance(rows, dict) else rows
    schema = ", ".join(
        [
            "doc_id bigint, text string",
            *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    return create_dataframe(
        spark, schema, [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows]
    )
