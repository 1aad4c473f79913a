"""Gradient-based optimisers for training this package's linear models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MOMENTUM, _SMOOTHING, _EPSILON = 0.9, 0.99, 1e-10


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero.

    Weights are clipped to `lower_bound` after each step.
    """
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * grad
        second_moment = _SMOOTHING * second_moment + (1 - _SMOOTHING) * grad**2
        scale = np.sqrt(second_moment / (1 - _SMOOTHING**step)) + _EPSILON
        update = (
            rate
            * (1 - (step - 1) / steps)
            * first_moment
            / (1 - _MOMENTUM**step)
            / scale
        )
        weights = np.maximum(weights - update, lower_bound)
    return weights


def minimise_lbfgs(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a smooth, strictly convex function with limited-memory BFGS (Nocedal, 1980)."""
    weights = initial_weights
    grad = gradient_fn(initial_weights)
    history = deque(maxlen=20)
    for _ in range(steps):
        if np.abs(grad).max() < 1e-6:
            break
        update = -_apply_inverse_hessian(grad, history)
        # Backtracking line search: a step has badly overshot if the objective rises at its end
        # about as steeply as it fell at its start.
        while (
            new_grad := gradient_fn(weights + update)
        ) @ update > -0.8 * grad @ update:
            update /= 2
        history.append((update, new_grad - grad))
        weights, grad = weights + update, new_grad
    return weights


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / np.linalg.norm(grad)
    result, alphas = grad.copy(), []
    for update, grad_diff in reversed(history):
        alphas.append(update @ result / (update @ grad_diff))
        result -= alphas[-1] * grad_diff
    update, grad_diff = history[-1]
    result *= update @ grad_diff / (grad_diff @ grad_diff)
    for (update, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (update @ grad_diff)) * update
    return result


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
