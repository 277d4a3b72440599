"""Fit boosted trees and logistic regression on a bounded training set. Spark applies the models as expressions."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEAF_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_MIN_SPLIT_GAIN = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def probability(margin: Column) -> Column:
    """Apply :func:`sigmoid` as a column expression."""
    return 0.5 + 0.5 * F.tanh(margin / 2)


def prior_log_odds(positives: float, negatives: float) -> float:
    """Return the log-odds of label 1, with add-one smoothing to keep the result finite."""
    return float(np.log((positives + 1) / (negatives + 1)))


def sql_double(value: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in ``features`` that satisfy the condition."""
        return (features[:, self.feature] > self.threshold) == self.above

    def sql(self, feature_names: Sequence[str]) -> str:
        """Render the condition as a SQL predicate over the given feature columns."""
        return f"{feature_names[self.feature]} {'>' if self.above else '<='} {sql_double(self.threshold)}"


@dataclass(frozen=True)
class Tree:
    """A decision tree node: a leaf with a ``value``, or a ``split`` that routes rows to ``met`` or ``unmet``."""

    value: float = 0.0
    split: Condition | None = None
    met: Tree | None = None
    unmet: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        """Return the leaf value for each row."""
        if self.split is None:
            return self.value
        return np.where(
            self.split.holds(features),
            self.met.predict(features),
            self.unmet.predict(features),
        )

    def sql(self, feature_names: Sequence[str]) -> str:
        """Render :meth:`predict` as a SQL expression over the given feature columns."""
        if self.split is None:
            return sql_double(self.value)
        return f"IF({self.split.sql(feature_names)}, {self.met.sql(feature_names)}, {self.unmet.sql(feature_names)})"

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the conditions along the path to each non-root node."""
        if self.split is not None:
            negated = Condition(
                self.split.feature, not self.split.above, self.split.threshold
            )
            for condition, branch in ((self.split, self.met), (negated, self.unmet)):
                yield (condition,)
                yield from ((condition, *subpath) for subpath in branch.paths())


@dataclass(frozen=True)
class _TreeBuilder:
    """Grows one tree using Newton steps. ``orders`` holds the row indices sorted by each feature the tree may use."""

    features: np.ndarray
    orders: dict[int, np.ndarray]
    residuals: np.ndarray
    curvatures: np.ndarray

    def grow(self, node_mask: np.ndarray, depth: int, rate: float) -> Tree:
        splits = [
            split
            for feature in self.orders
            if depth and (split := self._best_split(node_mask, feature))
        ]
        gain, condition = max(splits, default=(0.0, None))
        if gain < _MIN_SPLIT_GAIN:
            return Tree(
                rate
                * self.residuals[node_mask].sum()
                / (self.curvatures[node_mask].sum() + _LEAF_L2_PENALTY)
            )
        split_mask = condition.holds(self.features)
        return Tree(
            0.0,
            condition,
            *(
                self.grow(node_mask & side, depth - 1, rate)
                for side in (split_mask, ~split_mask)
            ),
        )

    def _best_split(
        self, node_mask: np.ndarray, feature: int
    ) -> tuple[float, Condition] | None:
        rows = self.orders[feature][node_mask[self.orders[feature]]]
        values = self.features[rows, feature]
        candidates = np.flatnonzero(values[1:] > values[:-1])
        candidates = candidates[
            (candidates + 1 >= _MIN_LEAF_ROWS)
            & (len(rows) - candidates > _MIN_LEAF_ROWS)
        ]
        if not len(candidates):
            return None
        residual_sums = np.cumsum(self.residuals[rows])
        hessian_sums = np.cumsum(self.curvatures[rows])
        gains = residual_sums[candidates] ** 2 / (
            hessian_sums[candidates] + _LEAF_L2_PENALTY
        ) - residual_sums[-1] ** 2 / (hessian_sums[-1] + _LEAF_L2_PENALTY)
        gains += (residual_sums[-1] - residual_sums[candidates]) ** 2 / (
            hessian_sums[-1] - hessian_sums[candidates] + _LEAF_L2_PENALTY
        )
        best_index = candidates[gains.argmax()]
        return float(gains.max()), Condition(
            feature, True, float(values[best_index] + values[best_index + 1]) / 2
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    trees: int,
    depth: int,
    rate: float,
    feature_share: float,
    seed: int,
) -> list[Tree]:
    """Fit gradient-boosted trees whose predictions sum to the log-odds of label 1. The first tree is just the prior.

    Each tree samples a random ``feature_share`` of the features, so the ensemble does not rely on only a few.
    """
    rng = np.random.default_rng(seed)
    features = np.asfortranarray(features)
    sort_indices = np.argsort(features.T, axis=1, kind="stable")
    ensemble = [Tree(prior_log_odds(labels.sum(), len(labels) - labels.sum()))]
    margins = np.zeros(len(labels))
    for _ in range(trees):
        margins += ensemble[-1].predict(features)
        probs = sigmoid(margins)
        sampled_features = rng.permutation(len(sort_indices))[
            : max(1, round(feature_share * len(sort_indices)))
        ].tolist()
        builder = _TreeBuilder(
            features,
            {feature: sort_indices[feature] for feature in sampled_features},
            labels - probs,
            probs * (1 - probs),
        )
        ensemble.append(builder.grow(np.ones(len(labels), bool), depth, rate))
    return ensemble


def fit_lasso(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    penalty: float,
    max_iter: int = 25,
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with an L1 ``penalty`` on the summed log loss, and return its intercept and weights.

    Row ``i`` of ``features`` represents ``totals[i]`` examples, ``positives[i]`` of which have label 1.
    Each Newton step solves a weighted lasso by coordinate descent, which sets most weights to 0.
    """
    design = np.column_stack([np.ones(len(features)), features])
    penalties = np.append(0.0, np.full(features.shape[1], penalty))
    weights = np.zeros(design.shape[1])
    weights[0] = prior_log_odds(positives.sum(), (totals - positives).sum())

    def loss(candidate: np.ndarray) -> float:
        margins = design @ candidate
        return (
            totals @ np.logaddexp(0, margins)
            - positives @ margins
            + penalties @ np.abs(candidate)
        )

    for _ in range(max_iter if 0 < positives.sum() < totals.sum() else 0):
        probs = sigmoid(design @ weights)
        hessian = design.T @ (
            design * (totals * np.maximum(probs * (1 - probs), 1e-6))[:, None]
        )
        target = _coordinate_descent(
            weights, design.T @ (positives - totals * probs), hessian, penalties
        )
        best_weights = min(
            (
                weights + step_size * (target - weights)
                for step_size in (1, 0.5, 0.2, 0.05)
            ),
            key=loss,
        )
        if loss(weights) - loss(best_weights) < 1e-4:
            break
        weights = best_weights
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    initial_weights: np.ndarray,
    neg_gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the L1-penalised quadratic approximation of the loss around ``initial_weights``, one weight at a time."""
    weights = initial_weights.copy()
    for _ in range(50):
        for index in np.flatnonzero(
            (weights != 0) | (np.abs(neg_gradient) > penalties)
        ):
            rho = neg_gradient[index] + hessian[index, index] * weights[index]
            new_weight = (
                np.sign(rho)
                * max(abs(rho) - penalties[index], 0.0)
                / hessian[index, index]
            )
            neg_gradient = neg_gradient - hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
    return weights


def calibrate(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling, and return the intercept and slope that map a raw score to the log-odds of label 1."""
    intercept, (slope,) = fit_lasso(scores[:, None], positives, totals, penalty=0.5)
    return intercept, float(slope)
