"""Gradient-boosted trees for binary classification, with inference as a plain SQL expression.

Each tree takes a Newton step on the logistic loss (Friedman, "Greedy Function Approximation",
2001). Training expects a bounded table of examples weighted by their counts.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from wardlight.llm.descent import minimise_adam, sigmoid

_RIDGE, _LEAST_GAIN = 1.0, 0.5


@dataclass(frozen=True)
class Split:
    """A tree node that routes to `low` if the feature is <= `limit`. Leaves are plain floats."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin, with a linear calibration to log odds."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        counts: np.ndarray,
        iterations: int = 30,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit the ensemble to a feature matrix, using occurrence `counts` as sample weights."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(iterations):
            probs = sigmoid(margins)
            grads = counts * (probs - labels)
            hessians = counts * probs * (1 - probs)
            trees.append(
                _grow_tree(features, grads, hessians, max_depth, learning_rate)
            )
            margins += _predict(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(
        self, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Return a copy calibrated with Platt scaling. The examples must be held-out data."""
        margins = self._margins(features)
        n_pos = counts[labels].sum()
        n_neg = counts[~labels].sum()
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))

        def gradient(params: np.ndarray) -> np.ndarray:
            errors = counts * (sigmoid(params[0] * margins + params[1]) - targets)
            return np.array([errors @ margins, errors.sum()])

        params = minimise_adam(gradient, np.array([1.0, 0.0]), steps=200, rate=0.05)
        return type(self)(self.trees, *params.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each example."""
        return sigmoid(self.slope * self._margins(features) + self.intercept)

    def sql(self, features_expr: str) -> str:
        """Return a SQL expression for the positive-class probability of a feature array."""
        margin = " + ".join(_tree_to_sql(tree, features_expr) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict(tree, features) for tree in self.trees), np.zeros(len(features))
        )


def _grow_tree(
    features: np.ndarray,
    grads: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    grad_sum, hess_sum = grads.sum(), hessians.sum()
    best_gain = grad_sum**2 / (hess_sum + _RIDGE) + _LEAST_GAIN
    split = None
    for feature, column in enumerate(features.T if depth else ()):
        values, bins = np.unique(column, return_inverse=True)
        low_grad, low_hess = (
            np.bincount(bins, stat).cumsum()[:-1] for stat in (grads, hessians)
        )
        gains = low_grad**2 / (low_hess + _RIDGE)
        gains += (grad_sum - low_grad) ** 2 / (hess_sum - low_hess + _RIDGE)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            split = (feature, float(values[gains.argmax() :][:2].mean()))
    if split is None:
        return float(-learning_rate * grad_sum / (hess_sum + _RIDGE))
    is_low = features[:, split[0]] <= split[1]
    masks = (is_low, ~is_low)
    return Split(
        *split,
        *(
            _grow_tree(features[m], grads[m], hessians[m], depth - 1, learning_rate)
            for m in masks
        ),
    )


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.limit
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _tree_to_sql(tree: Split | float, features_expr: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = _tree_to_sql(tree.low, features_expr)
    high = _tree_to_sql(tree.high, features_expr)
    return f"if({features_expr}[{tree.feature}] <= {tree.limit!r}D, {low}, {high})"
