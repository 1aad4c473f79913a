"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator.

There are no labelled negatives. The unlabelled data contains a known fraction of positives (the
class prior), so the negative risk is the unlabelled loss minus the prior times the loss on the
positives. The true value is never below zero. A negative estimate means the model is overfitting
the positives, so training switches to gradient ascent on that term (Kiryo et al.,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from wardlight.llm.descent import minimise_adam, sigmoid

# Maps margins to the per-example loss for a negative label and the derivative of that loss.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Examples:
    """A sparse feature matrix in COO format, with a normalised sample weight (`share`) per row."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    share: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's margin. The last weight is the bias."""
        sums = np.bincount(
            self.row, weights[self.feature] * self.value, len(self.share)
        )
        return sums + weights[-1]

    def gradient(self, margin_grads: np.ndarray, num_features: int) -> np.ndarray:
        """Compute the gradient of the mean loss from the loss derivative at each row's margin."""
        margin_grads = margin_grads * self.share
        feature_grads = np.bincount(
            self.feature, margin_grads[self.row] * self.value, num_features
        )
        return np.append(feature_grads, margin_grads.sum())


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss and its derivative.

    It is convex and does not saturate on misclassified examples, which suits a warm start.
    """
    return np.logaddexp(0, margins), sigmoid(margins)


def sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sigmoid loss and its derivative.

    It is bounded, which makes it robust to outliers and a slightly misspecified prior.
    """
    losses = sigmoid(margins)
    return losses, losses * (1 - losses)


def compute_risk_and_gradient(
    weights: np.ndarray,
    positive: Examples,
    unlabelled: Examples,
    prior: float,
    loss: Loss,
) -> tuple[float, np.ndarray]:
    """Return the non-negative risk and the gradient for the next descent step."""
    num_features = len(weights) - 1
    margins = positive.margins(weights)
    pos_loss, pos_grad = loss(-margins)
    pos_as_neg_loss, pos_as_neg_grad = loss(margins)
    unlabelled_loss, unlabelled_grad = loss(unlabelled.margins(weights))

    positive_risk = prior * positive.share @ pos_loss
    negative_risk = (
        unlabelled.share @ unlabelled_loss - prior * positive.share @ pos_as_neg_loss
    )
    negative_risk_grad = unlabelled.gradient(unlabelled_grad, num_features)
    negative_risk_grad -= prior * positive.gradient(pos_as_neg_grad, num_features)
    if negative_risk < 0:
        return positive_risk, -negative_risk_grad
    return (
        positive_risk + negative_risk,
        negative_risk_grad - prior * positive.gradient(pos_grad, num_features),
    )


def fit(
    positive: Examples,
    unlabelled: Examples,
    num_features: int,
    prior: float,
    l1_strength: float = 0.05,
    steps: int = 150,
) -> np.ndarray:
    """Fit the classifier and return the feature weights followed by the bias.

    Feature weights are non-negative so that adding text cannot offset toxic content. The L1 penalty
    per unit of weight equals the loss of `l1_strength` positive examples.
    """
    penalty = np.append(
        np.full(num_features, l1_strength * prior * positive.share.min()), 0
    )
    lower_bounds = np.append(np.zeros(num_features), -np.inf)

    def compute_gradient(weights: np.ndarray, loss: Loss) -> np.ndarray:
        return (
            compute_risk_and_gradient(weights, positive, unlabelled, prior, loss)[1]
            + penalty
        )

    weights = np.append(np.zeros(num_features), np.log(prior / (1 - prior)))
    for loss in (logistic_loss, sigmoid_loss):
        weights = minimise_adam(
            partial(compute_gradient, loss=loss), weights, steps, 0.3, lower_bounds
        )
    return weights
