"""Gradient-boosted trees for small, count-weighted training sets, compiled to a SQL expression."""

from dataclasses import dataclass

import numpy as np

N_TREES = 40
MAX_DEPTH = 4
LEARNING_RATE = 0.4

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


Tree = Split | float


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_trees(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[Tree, ...]:
    """Fit trees that sum to the log odds of label 1, each a Newton step on the logistic loss."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(N_TREES):
        probs = sigmoid(log_odds)
        residuals = weights * (labels - probs)
        hessian = weights * probs * (1 - probs)
        trees.append(_grow_tree(features, residuals, hessian, MAX_DEPTH))
        log_odds += predict(trees[-1:], features)
    return tuple(trees)


def predict(trees: tuple[Tree, ...] | list[Tree], features: np.ndarray) -> np.ndarray:
    def score(tree: Tree) -> np.ndarray:
        if not isinstance(tree, Split):
            return np.full(len(features), tree)
        return np.where(
            features[:, tree.feature] <= tree.limit, score(tree.low), score(tree.high)
        )

    return sum(map(score, trees))


def trees_to_sql(trees: tuple[Tree, ...], features_col: str) -> str:
    """Return a SQL expression equivalent to ``predict`` over the array column ``features_col``."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        condition = f"{features_col}[{tree.feature}] <= {tree.limit}"
        return f"IF({condition}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def calibrate(
    log_odds: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling on held-out log odds and return the calibration slope and offset."""
    inputs = np.column_stack([log_odds, np.ones(len(labels))])
    prior = np.array([1.0, 0.0])
    coef = prior.copy()
    for _ in range(50):
        probs = sigmoid(inputs @ coef)
        gradient = inputs.T @ (weights * (probs - labels)) + _L2_PENALTY * (
            coef - prior
        )
        hessian = (
            inputs.T * weights * probs * (1 - probs)
        ) @ inputs + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef -= step / max(4 * np.abs(step).max(), 1)
    return float(coef[0]), float(coef[1])


def select_threshold(
    probs: np.ndarray, labels: np.ndarray, weights: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``precision``, or 1.0 if none does."""
    for threshold in np.arange(50, 100) / 100:
        selected_weights = weights * (probs >= threshold)
        if selected_weights @ labels >= precision * selected_weights.sum():
            return float(threshold)
    return 1.0


def _grow_tree(
    features: np.ndarray, residuals: np.ndarray, hessian: np.ndarray, depth: int
) -> Tree:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _L2_PENALTY)

    best_score = score_leaf(residuals.sum(), hessian.sum()) + _MIN_GAIN
    split = None
    for feature, column in enumerate(features.T if depth and len(features) else ()):
        thresholds, bins = np.unique(column, return_inverse=True)
        left_sums = (
            np.bincount(bins, residuals).cumsum(),
            np.bincount(bins, hessian).cumsum(),
        )
        scores = score_leaf(*left_sums) + score_leaf(
            *(sums[-1] - sums for sums in left_sums)
        )
        if scores.max() > best_score:
            best_score = scores.max()
            split = (feature, int(thresholds[scores.argmax()]))
    if split is None:
        return float(LEARNING_RATE * residuals.sum() / (hessian.sum() + _L2_PENALTY))
    is_left = features[:, split[0]] <= split[1]
    children = (
        _grow_tree(features[s], residuals[s], hessian[s], depth - 1)
        for s in (is_left, ~is_left)
    )
    return Split(*split, *children)
