"""Train a text quality classifier from trusted positives and an unlabelled corpus (PU learning).

The model minimises the non-negative risk of Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator" (2017), with the logistic loss:

    prior * R(positives, +1) + max(0, R(corpus, -1) - prior * R(positives, -1))

The class prior, the fraction of high-quality text in the corpus, is the best-bin estimate of Garg
et al., "Mixture proportion estimation and PU learning" (2021). Training uses no sampling: features
are extracted once, and each Newton step aggregates over all feature rows.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lauter.llm.text_profile import FEATURE_NAMES, compute_text_features
from lauter.llm.words import map_texts, map_text_column
from lauter.sources.scratch import materialized

MAX_STEPS = 25

_L2_PENALTY = 1e-3
_TOLERANCE = 2e-5
_FIRST_PRIOR, _PRIOR_RANGE = 0.5, (0.01, 0.99)

# Log-odds histogram bins for prior estimation, and the failure probability of its confidence bound.
_BINS = np.linspace(-12, 12, 961)
_CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on how far each feature lies above or below the positives' range."""

    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            raw_features, has_words = compute_text_features(texts)
            probabilities = np.exp(
                -np.logaddexp(0, -self.features(raw_features) @ self.weights)
            )
            return pa.array((probabilities * has_words).round(9))

        return map_text_column(score_batch, text, "double")

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        z_scores = (raw_features - self.centres) / self.spreads
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0)
        return np.column_stack([np.log1p(excess), np.ones(len(raw_features))])


def fit_quality_model(
    docs: DataFrame, positives: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a PU classifier on ``docs``, labelling those whose ``doc_id`` is in ``positives``.

    All documents form the unlabelled corpus, and ``prior`` is estimated unless given. Texts without
    words are excluded, a null id is never positive, and duplicate rows count once per occurrence.
    If there are no positives, every text with at least one word scores 0.5.
    """
    n = len(FEATURE_NAMES)
    model = QualityModel(
        np.zeros(n), np.ones(n), np.zeros(2 * n + 1), prior or _FIRST_PRIOR
    )
    labels = positives.select("doc_id").distinct().withColumn("positive", F.lit(True))
    with materialized(
        _extract_features(docs).join(labels, "doc_id", "left").fillna(False)
    ) as rows:
        moments = [
            moment(name) for moment in (F.avg, F.stddev_pop) for name in FEATURE_NAMES
        ]
        n_positives, *stats = (
            rows.filter("positive").agg(F.count("*"), *moments).first()
        )
        if not n_positives:
            return model
        means, stddevs = np.array(stats).round(9).reshape(2, n)
        model = replace(model, centres=means, spreads=stddevs + 0.005)
        if prior is None:
            model = replace(model, prior=_estimate_prior(rows, model))
        model = _Corpus.of(rows).minimise(model)
    return replace(model, weights=model.weights.round(6))


def _estimate_prior(rows: DataFrame, initial_model: QualityModel) -> float:
    """Estimate the class prior by best-bin estimation with two-fold cross-fitting.

    Nearly all text above a high score is positive, so the ratio of the corpus's tail mass to the
    positives' approximates the prior. Scores are out-of-fold because a model would favour its own
    training positives and underestimate the prior.
    """
    folds = [
        _Corpus.of(rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == i))
        for i in (0, 1)
    ]
    if not all(fold.n_positives for fold in folds):
        return _PRIOR_RANGE[1]
    counts = sum(
        test.histograms(train.minimise(initial_model))
        for test, train in (folds, folds[::-1])
    )
    sizes = counts.sum(axis=1)
    corpus_tail, positive_tail = np.cumsum(counts[:, ::-1], axis=1) / sizes[:, None]
    corpus_tail = corpus_tail[positive_tail > 0]
    positive_tail = positive_tail[positive_tail > 0]
    margin = np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * sizes)).sum()
    best_bin = np.argmin((corpus_tail + margin) / positive_tail)
    return float(
        np.clip(corpus_tail[best_bin] / positive_tail[best_bin], *_PRIOR_RANGE)
    )


def _extract_features(docs: DataFrame) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw_features, has_words = compute_text_features(batch["text"])
        columns = dict(zip(FEATURE_NAMES, raw_features.T.astype(np.float32)))
        return pa.record_batch({"doc_id": batch["doc_id"], **columns}).filter(has_words)

    schema = ", ".join(["doc_id bigint", *(f"{name} float" for name in FEATURE_NAMES)])
    return map_texts(
        docs.select(F.col("doc_id").cast("bigint"), "text"), extract_batch, schema
    )


class _Risk(NamedTuple):
    """One of the two risk terms, with its gradient and Hessian with respect to the weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray, n: int) -> "_Risk":
        return cls(packed[0], packed[1 : n + 1], packed[n + 1 :].reshape(n, n))


def _total_logistic_loss(
    features: np.ndarray, weights: np.ndarray, label: int
) -> np.ndarray:
    """Return the total logistic loss against ``label`` (1 or -1), packed for ``_Risk.unpack``."""
    loss = np.logaddexp(0, -label * features @ weights)
    error_prob = -np.expm1(-loss)
    hessian = (features.T * error_prob * (1 - error_prob)) @ features
    return np.concatenate(
        [[loss.sum()], -label * error_prob @ features, hessian.ravel()]
    )


@dataclass(frozen=True)
class _Corpus:
    rows: DataFrame
    n_rows: int
    n_positives: int

    @classmethod
    def of(cls, rows: DataFrame) -> "_Corpus":
        return cls(rows, *rows.agg(F.count("*"), F.count_if("positive")).first())

    def minimise(self, model: QualityModel) -> QualityModel:
        """Minimise the convex risk with Newton's method, halving any step that overshoots."""
        best_model, best_risk, step = model, np.inf, 0
        for _ in range(MAX_STEPS):
            trial = replace(best_model, weights=best_model.weights + step)
            pos_risk, neg_risk = self._risks(trial)
            risk = (
                pos_risk.value
                + max(neg_risk.value, 0)
                + _L2_PENALTY / 2 * trial.weights @ trial.weights
            )
            if risk >= best_risk:
                step = step / 2
                continue
            best_model, best_risk = trial, risk
            step, expected_decrease = _newton_step(
                pos_risk, neg_risk, best_model.weights
            )
            if expected_decrease < _TOLERANCE:
                break
        return best_model

    def histograms(self, model: QualityModel) -> np.ndarray:
        """Return log-odds histograms for all rows and for the positives."""

        def count_bins(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
            bins = np.digitize(features @ model.weights, _BINS)
            n_bins = len(_BINS) + 1
            return np.bincount(
                np.append(bins, n_bins + bins[is_positive]), minlength=2 * n_bins
            )

        return self._sum(model, count_bins).reshape(2, -1)

    def _risks(self, model: QualityModel) -> tuple[_Risk, _Risk]:
        """Estimate the positive-class and negative-class risk terms."""
        row_weight = 1 / self.n_rows
        pos_weight = model.prior / self.n_positives

        def compute_losses(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
            loss_as_pos, loss_as_neg = (
                _total_logistic_loss(features[is_positive], model.weights, y)
                for y in (1, -1)
            )
            neg_loss = (
                row_weight * _total_logistic_loss(features, model.weights, -1)
                - pos_weight * loss_as_neg
            )
            return np.concatenate([pos_weight * loss_as_pos, neg_loss])

        pos_risk, neg_risk = self._sum(model, compute_losses).reshape(2, -1)
        return _Risk.unpack(pos_risk, len(model.weights)), _Risk.unpack(
            neg_risk, len(model.weights)
        )

    def _sum(
        self, model: QualityModel, statistic: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Sum the fixed-length vectors that ``statistic`` computes for each feature batch."""

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1)
            for batch in batches:
                features = model.features(
                    np.column_stack([batch[name] for name in FEATURE_NAMES])
                )
                total = total + statistic(features, np.asarray(batch["positive"]))
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

        partial_sums = self.rows.mapInArrow(sum_partition, "place bigint, value double")
        return (
            partial_sums.groupBy("place")
            .sum("value")
            .toArrow()
            .sort_by("place")[1]
            .to_numpy()
        )


def _newton_step(
    pos_risk: _Risk, neg_risk: _Risk, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises a quadratic model of the risk, and the expected decrease.

    The negative-class gradient has full weight while that risk term stays positive. Otherwise it is
    scaled down to leave the term at zero.
    """
    hessian = pos_risk.hessian + neg_risk.hessian + _L2_PENALTY * np.eye(len(weights))
    gradient = pos_risk.gradient + _L2_PENALTY * weights
    base_step, neg_step = np.linalg.solve(
        hessian, -np.column_stack([gradient, neg_risk.gradient])
    ).T
    scale = np.clip(
        (neg_risk.value + neg_risk.gradient @ base_step)
        / max(-neg_risk.gradient @ neg_step, 1e-12),
        0,
        1,
    )
    step = base_step + scale * neg_step
    neg_risk_delta = max(neg_risk.value + neg_risk.gradient @ step, 0) - max(
        neg_risk.value, 0
    )
    return step, -(gradient @ step + neg_risk_delta + step @ hessian @ step / 2)
