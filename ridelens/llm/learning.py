"""Activation functions and the optimizer shared by the small trained models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def minimize(
    initial_weights: Weights,
    grad_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
    decay: float,
) -> Weights:
    """Optimize weights with AdamW (Loshchilov and Hutter, 2019), decaying the learning rate linearly to zero."""
    weights = dict(initial_weights)
    exp_avg = dict.fromkeys(initial_weights, 0.0)
    exp_avg_sq = dict.fromkeys(initial_weights, 0.0)
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps)
        for name, gradient in grad_fn(weights).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
            exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * gradient**2
            direction = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] = weights[name] - step_size * (
                direction + decay * weights[name]
            )
    return weights
