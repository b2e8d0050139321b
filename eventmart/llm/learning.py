"""Shared utilities for the small neural networks in this package."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Convert logits to probabilities along ``axis``."""
    probs = logits - logits.max(axis=axis, keepdims=True)
    np.exp(probs, out=probs)
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs


def init_weight_matrix(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Return normally distributed initial weights, scaled for the fan-in along the last axis."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def optimize_with_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update ``weights`` in place with Adam, clipping the global gradient norm to 1 and decaying ``rate`` linearly."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        gradients = gradient_fn()
        clip_divisor = max(
            1.0,
            sum(float(np.square(value).sum()) for value in gradients.values()) ** 0.5,
        )
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient / clip_divisor - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(gradient / clip_divisor) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
