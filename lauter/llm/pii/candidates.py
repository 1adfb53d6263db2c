"""Candidate span generation and feature extraction for PII detection.

All patterns are possessive or anchored at the start of a run, to avoid quadratic backtracking and
stack overflows on very long texts.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lauter.llm.corpus import let

CONTEXT_CHARS = 32


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), to_luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    ``clue`` names a prefilter that every match satisfies; texts that fail it are skipped. ``proof``
    is an optional validator whose result is final. Without one, the model scores the candidate,
    using the context keywords in ``cues`` as a feature when they precede the span.
    """

    kind: str
    pattern: str
    clue: str = "digit"
    proof: Callable[[Column], Column] | None = None
    cues: str = ""


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DOT_PATTERN = r"(?:\.| ?[\[(](?i:dot)[\])] ?| DOT )"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="at_sign",
        proof=F.isnotnull,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", proof=_is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", proof=_is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", proof=_is_phone),
    # An email address obfuscated to hide it from crawlers.
    CandidateGenerator(
        "mailbox",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?:{_DOT_PATTERN}[A-Za-z0-9-]++)++",
        clue="spelled_at",
        cues="mail|contact|write|reach",
    ),
    # A phone number without a country code.
    CandidateGenerator(
        "telephone",
        r"(?<![\w+])(?:\([0-9]{2,5}\)|[0-9]{2})(?:[ ./-]?[0-9]){5,12}+(?![0-9])",
        cues="tel|phone|call|mobile|cell|fax|whatsapp|dial|text",
    ),
    CandidateGenerator(
        "ssn",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        cues="ssn|social security|taxpayer|tax id",
    ),
    # An IBAN, or a card or account number without a valid check digit.
    CandidateGenerator(
        "account",
        r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?"
        r"|[0-9](?:[ -]?[0-9]){7,18}+)\b",
        cues="iban|account|acct|bank|card|visa|konto|transfer",
    ),
    # An IPv6 or MAC address.
    CandidateGenerator(
        "device",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}+(?!\w)",
        cues="ip|mac|address|host|client|from",
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![\w./-])(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})(?!\w)",
        cues="born|birth|dob|geboren",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}",
        cues="token|secret|passw|pwd|key|bearer|auth|credential",
    ),
)

KINDS = [generator.kind for generator in GENERATORS]

# Context keywords indicating that the following number or code is not PII.
_NON_PII_PATTERN = (
    "order|invoice|isbn|serial|version|build|commit|sha|md5|checksum|sku|ticket|total"
)

_PREFILTERS = {
    "digit": lambda text: text.rlike("[0-9]"),
    "at_sign": lambda text: text.contains("@"),
    "spelled_at": lambda text: F.exists(
        F.lit(["[at]", "(at)", "[AT]", "(AT)"]),
        lambda spelling: text.contains(spelling),
    ),
}

# No pattern matches these control characters, so one can safely delimit matches.
_FENCE, _STAND_IN = "\x00", "\x01"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling; appending one by one is quadratic."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        powers = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(powers, array, scan_step)

    return let(values, scan)


def find_candidates(text: Column) -> Column:
    """Return all candidates as an array of (generator, start, end, value, before, after).

    Offsets are zero-based code points and ``end`` is exclusive. Null text has no candidates.
    """

    def delimit_matches(flags: Column) -> Column:
        sanitized = F.replace(text, F.lit(_FENCE), F.lit(_STAND_IN))
        return F.array(
            *(
                F.when(
                    flags[prefilter],
                    F.regexp_replace(sanitized, pattern, f"{_FENCE}$0{_FENCE}"),
                )
                for _, pattern, prefilter, *_ in GENERATORS
            )
        )

    def extract_matches(delimited: Column, generator: Column) -> Column:
        segments = F.split(delimited, _FENCE)
        return F.when(
            delimited.contains(_FENCE),
            let(segments, lambda parts: _locate_matches(parts, generator)),
        )

    flags = F.struct(
        *(predicate(text).alias(name) for name, predicate in _PREFILTERS.items())
    )
    return F.flatten(
        F.array_compact(F.transform(let(flags, delimit_matches), extract_matches))
    )


def _locate_matches(segments: Column, generator: Column) -> Column:
    """Build candidates from ``segments``, which alternate between unmatched text and matches."""

    def build_candidates(ends: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(segments) - 2, F.lit(2)),
            lambda i: F.struct(
                generator.alias("generator"),
                ends[i - 1].alias("start"),
                ends[i].alias("end"),
                segments[i].alias("value"),
                F.right(segments[i - 1], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(segments[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(
        prefix_scan(F.transform(segments, lambda s: F.length(s)), operator.add),
        build_candidates,
    )


def passes_validation(candidate: Column) -> Column:
    """Return the result of the generator's validator, or null if the model has to decide."""
    results = (
        F.when(
            candidate.generator == i,
            F.coalesce(validator(candidate.value), F.lit(False)),
        )
        for i, (_, _, _, validator, _) in enumerate(GENERATORS)
        if validator
    )
    return F.coalesce(*results)


def features(candidate: Column) -> Column:
    """Return an integer feature vector describing a candidate's format and context."""
    value = candidate.value
    before = F.lower(candidate.before)
    after = candidate.after
    keyword_pattern = F.lit([rf"(?<![a-z])(?:{g.cues})" for g in GENERATORS])[
        candidate.generator
    ]

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{char_class}]", ""))

    feature_cols = [
        *(candidate.generator == i for i, g in enumerate(GENERATORS) if not g.proof),
        F.length(value),
        *map(
            count_chars,
            ["0-9", "a-z", "A-Z", "g-z", " ", r"\-", ".", ":", "/", "(", "_"],
        ),
        value.rlike(r"\A0"),
        value.rlike(r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"),
        value.rlike(r"\A\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}\z"),
        value.rlike(r"\A[a-z]{2,4}[_-]\w*[A-Z]"),
        F.regexp_like(before, keyword_pattern),
        before.rlike(rf"(?<![a-z])(?:{_NON_PII_PATTERN})(?![a-z])"),
        before.rlike(r"[=:]\s*[\"']?\z"),
        before.rlike(r"[$€£#]\s?\z"),
        after.rlike(r"\A(?:[.,][0-9]|\s?(?:%|€|(?:kg|km|bytes|people|USD|EUR)\b))"),
    ]
    return F.array(*(feature.cast("int") for feature in feature_cols))
