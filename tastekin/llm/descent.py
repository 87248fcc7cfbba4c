"""Gradient descent for the small classifiers that are fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    steps: int = 400,
    rate: float = 0.1,
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay, clipping weights at ``lower_bound``."""
    weights = start
    moment1 = np.zeros_like(start)
    moment2 = np.zeros_like(start)
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(weights - rate * (1 - step / steps) * update, lower_bound)
    return weights
