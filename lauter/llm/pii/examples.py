"""Synthetic training data for the PII detector, for users without their own annotated text.

All values are generated in Spark by filling the formats below with random characters.
"""

import json
import string
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The character set for each placeholder in a format.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Per kind: distinctive formats, ambiguous formats that need a context keyword, and sentence
# templates that contain such a keyword.
_PII_TEMPLATES = {
    "mailbox": (
        [
            "~~~~~ [at] ~~~~~~ [dot] ~~~",
            "~~~.~~~~~~(at)~~~~~.~~",
            "~~~~##[AT]~~~~~~~~ DOT ~~~",
        ],
        [],
        ["Contact {} today", "e-mail: {}", "write to {}."],
    ),
    "telephone": (
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "(0##) #######",
        ],
        [
            "##########",
            "###-####",
            "### ### ###",
            "0### #######",
            "0##/#######",
            "0#### ######",
        ],
        ["Call {} now", "Tel: {}", "my phone number is {}.", "mobile {},", "Fax {}"],
    ),
    "ssn": (
        ["###-##-####"],
        ["#########", "### ## ####"],
        ["SSN: {}", "social security number {} was", "her SSN is {}."],
    ),
    "account": (
        [
            "^^## #### #### #### #### ##",
            "^^####################",
            "^^## ^^^^ #### #### #### ##",
        ],
        [
            "########",
            "############",
            "#### #### #### ####",
            "################",
            "####-####-####",
        ],
        ["IBAN {}", "bank account: {}.", "paid by card {} on", "acct no. {},"],
    ),
    "device": (
        [
            "2%%%:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
            "#%:%%:%%:%%:%%:%%",
            "2%%%:d%%::%%%%:%%%:%%%%",
        ],
        [],
        ["login from {} at", "MAC address: {}", "client {} left"],
    ),
    "birthdate": (
        [],
        ["19##-0#-1#", "20##-1#-2#", "1#/0#/19##", "#.#.19##", "2#.1#.20##"],
        ["born on {} in", "Date of birth: {}", "DOB {},"],
    ),
    "secret": (
        ["~~_~~~~_^" + "*" * 22 + "#", "~~~_^" + "*" * 34 + "#"],
        [
            "%" * 31 + "#",
            "%" * 39 + "#",
            "%" * 63 + "#",
            "*" * 19 + "#",
            "^^^#^^#^^^^#^^#^^^^#",
        ],
        [
            'token = "{}"',
            "api_key: {}",
            "password={}",
            "Bearer {}",
            "the secret is '{}'.",
        ],
    ),
}

# Hard negatives: formats that resemble some of the above but are never PII.
_NON_PII_FORMATS = [
    "1#:##:##",
    "19##-20##",
    "##.###.###",
    "97#-#-###-#####-#",
    "~~~~~-~~~-~~~~~~-20##",
    "~~~/~~~~~/v#/~~~~~~~",
    "%%%%%%%#-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
]
_NEUTRAL_CONTEXTS = [
    "{}",
    "see {} for more",
    "it was {}.",
    "~~~~~ ~~ {} ~~~~",
    '~~~~ = "{}"',
    "~~~~~~: {}",
]
_NON_PII_CONTEXTS = [
    "Order {} shipped",
    "invoice no. {}.",
    "serial: {}",
    "commit {} fixes",
    "ticket {},",
]
_AMOUNT_CONTEXTS = ["costs ${} now", "about {} people", "{} bytes", "{} EUR"]


def _build_templates() -> list[dict]:
    rows = [
        (None, *pair)
        for pair in product(_NON_PII_FORMATS, _NEUTRAL_CONTEXTS + _NON_PII_CONTEXTS)
    ]
    for kind, (distinctive, ambiguous, pii_contexts) in _PII_TEMPLATES.items():
        numeric = [fmt for fmt in distinctive if kind in ("telephone", "ssn")]
        rows += [(kind, *pair) for pair in product(distinctive, _NEUTRAL_CONTEXTS)]
        rows += [
            (kind, *pair) for pair in product(distinctive + ambiguous, pii_contexts)
        ]
        rows += [
            (None, *pair)
            for pair in product(ambiguous, _NEUTRAL_CONTEXTS + _AMOUNT_CONTEXTS)
        ]
        rows += [
            (None, *pair) for pair in product(ambiguous + numeric, _NON_PII_CONTEXTS)
        ]
    return [
        {
            "kind": kind,
            "shape": ctx.format(fmt),
            "start": ctx.index("{}"),
            "length": len(fmt),
        }
        for kind, fmt, ctx in rows
    ]


def generate_synthetic_examples(
    spark: SparkSession, per_template: int = 12, seed: int = 0
) -> DataFrame:
    """Generate (text, spans) rows, where ``spans`` labels each PII value as (kind, start, end)."""

    def fill_placeholder(character: Column, position: Column) -> Column:
        charsets = F.create_map(
            *(F.lit(text) for pair in _PLACEHOLDERS.items() for text in pair)
        )
        charset = F.coalesce(F.try_element_at(charsets, character), character)
        index = F.pmod(
            F.xxhash64(F.lit(seed), "id", "shape", "kind", position), F.length(charset)
        )
        return F.substring(charset, index.cast("int") + 1, 1)

    schema = "array<struct<kind: string, shape: string, start: int, length: int>>"
    templates = F.from_json(F.lit(json.dumps(_build_templates())), schema)
    span = F.struct("kind", "start", (F.col("start") + F.col("length")).alias("end"))
    return (
        spark.range(per_template)
        .select("id", F.inline(templates))
        .select(
            F.array_join(F.transform(F.split("shape", ""), fill_placeholder), "").alias(
                "text"
            ),
            F.filter(F.array(span), lambda s: s.kind.isNotNull()).alias("spans"),
        )
    )
