"""Detect PII by classifying overlapping candidate spans with gradient-boosted trees.

Generators produce candidates with high recall. Emails, IP addresses, cards and international phone
numbers that pass validation are marked ``certain``. The model assigns the remaining candidates a
calibrated probability from format and context features, and a per-kind threshold is applied. The
trees run as a SQL expression, so detection is a single pass over the texts with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.corpus import let
from lauter.llm.pii import boosting
from lauter.llm.pii.candidates import (
    KINDS,
    find_candidates,
    features,
    passes_validation,
    prefix_scan,
)
from lauter.operators.joins import repartition_evenly

# Maximum number of labelled rows used for training; a quarter are held out for calibration.
TRAINING_ROWS = 20_000
TARGET_PRECISION = 0.95


@dataclass(frozen=True)
class Detector:
    """A trained PII detector.

    ``slope`` and ``offset`` calibrate the log odds; ``thresholds`` has one entry per generator.
    """

    trees: tuple[boosting.Tree, ...]
    slope: float
    offset: float
    thresholds: tuple[float, ...]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column of (kind, start, end, certain, probability) for PII in ``text``.

        Offsets are zero-based code points and ``end`` is exclusive. Spans are sorted by start, then
        by generator. Spans marked ``certain`` are always kept, even if they overlap. Other spans
        are dropped if nested in another; for identical ranges, the more probable one is kept.

        Null or empty text has no spans. Rows are processed independently using only ``text``.
        Other columns pass through unchanged, but an existing ``spans`` column is overwritten.
        """
        log_odds_sql = boosting.trees_to_sql(self.trees, "c.features")
        prob_sql = (
            f"1 / (1 + exp(-({self.slope!r}D * {log_odds_sql} + {self.offset!r}D)))"
        )
        fields = f"c.start, c.generator, c.end, c.certain, IF(c.certain, 1D, {prob_sql}) probability"
        candidates = F.array_compact(
            F.transform(find_candidates(F.col("text")), _featurize_candidate)
        )
        accepted = F.filter(
            "spans",
            lambda span: span.probability
            >= F.lit(list(self.thresholds))[span.generator],
        )
        return (
            docs.withColumn("spans", candidates)
            .withColumn("spans", F.expr(f"transform(spans, c -> struct({fields}))"))
            .withColumn(
                "spans",
                F.transform(F.sort_array(_drop_nested_spans(accepted)), _label_span),
            )
        )


def fit_detector(
    examples: DataFrame,
    precision: float = TARGET_PRECISION,
    max_rows: int = TRAINING_ROWS,
) -> Detector:
    """Train on up to ``max_rows`` rows of ``text`` labelled with ``spans`` of (kind, start, end).

    Each kind gets the lowest threshold at which held-out candidates reach ``precision``. Identical
    feature vectors are aggregated in Spark, and the model is fitted using their counts as weights.
    Kinds with no positive examples are never detected, except for spans marked ``certain``.
    """
    sample = (
        examples.select("text", "spans").orderBy(F.xxhash64("text")).limit(max_rows)
    )
    candidate = F.col("candidate")
    candidates_df = repartition_evenly(sample).withColumn(
        "candidate", F.explode(find_candidates(F.col("text")))
    )
    is_positive = F.exists(
        "spans",
        lambda span: (span.kind == F.lit(KINDS)[candidate.generator])
        & (span.start == candidate.start)
        & (span.end == candidate.end),
    )
    features_df = candidates_df.filter(passes_validation(candidate).isNull()).select(
        features(candidate).alias("features"),
        candidate.generator.alias("generator"),
        F.coalesce(is_positive, F.lit(False)).cast("int").alias("label"),
        (F.crc32("text") % 4 == 0).alias("held_out"),
    )
    rows = sorted(features_df.groupBy(features_df.columns).count().collect())
    if not rows:
        return Detector((0.0,), 1.0, 0.0, (1.0,) * len(KINDS))
    vectors, generators, labels, held_out, counts = map(np.array, zip(*rows))

    trees = boosting.fit_trees(vectors[~held_out], labels[~held_out], counts[~held_out])
    log_odds = boosting.predict(trees, vectors)
    slope, offset = boosting.calibrate(log_odds, labels, counts * held_out)
    probs = boosting.sigmoid(slope * log_odds + offset)
    thresholds = [1.0] * len(KINDS)
    for generator in np.unique(generators[labels == 1]):
        weights = counts * held_out * (generators == generator)
        thresholds[generator] = boosting.select_threshold(
            probs, labels, weights, precision
        )
    return Detector(trees, slope, offset, tuple(thresholds))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span from ``Detector.find`` in ``text`` with its kind, e.g. [EMAIL].

    Overlapping spans are merged and take the first span's label. Null text stays null.
    """

    def build_redacted_text(state: Column) -> Column:
        characters = state.characters
        max_ends = state.covered

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_span(span: Column, i: Column) -> Column:
            label = F.format_string("[%s]", F.upper(span.kind))
            segment = F.concat(slice_text(max_ends[i], span.start), label)
            return F.when(span.start >= max_ends[i], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    max_ends = prefix_scan(F.array_prepend(spans.end, 0), F.greatest).alias("covered")
    state = F.struct(F.split(text, "").alias("characters"), max_ends)
    return F.when(F.size(spans) > 0, let(state, build_redacted_text)).otherwise(text)


def _featurize_candidate(candidate: Column) -> Column:
    """Build the model input for a candidate, or return null if it fails validation."""

    def build_struct(is_valid: Column) -> Column:
        fields = F.struct(
            *(candidate[name].alias(name) for name in ("start", "generator", "end")),
            is_valid.isNotNull().alias("certain"),
            F.when(is_valid.isNull(), features(candidate)).alias("features"),
        )
        return F.when(F.coalesce(is_valid, F.lit(True)), fields)

    return let(passes_validation(candidate), build_struct)


def _drop_nested_spans(spans: Column) -> Column:
    def add_sort_keys(span: Column) -> Column:
        sort_keys = {
            "start": span.start,
            "shortness": -span.end,
            "doubt": -span.probability,
        }
        return F.struct(
            *(key.alias(name) for name, key in sort_keys.items()), span.alias("span")
        )

    def drop_nested(ordered: Column) -> Column:
        return let(
            prefix_scan(F.array_prepend(ordered.end, 0), F.greatest),
            lambda max_ends: F.filter(
                ordered, lambda span, i: span.certain | (span.end > max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, add_sort_keys)).span, drop_nested)


def _label_span(span: Column) -> Column:
    fields = (
        span[name].alias(name) for name in ("start", "end", "certain", "probability")
    )
    return F.struct(F.lit(KINDS)[span.generator].alias("kind"), *fields)
