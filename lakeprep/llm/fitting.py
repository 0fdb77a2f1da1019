"""Shared utilities for trained operators: bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64


def sample_by_key_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """Sample the rows for at most ``n`` values of ``key``, choosing those with the lowest hashes.

    The sample is independent of partitioning. Hashes are uniformly distributed, so the row count
    gives a threshold that about ``2 * n`` of them fall below, and only those are sorted.
    """
    key_hash = xxhash64(key)
    fraction = (2 * n + 50) / max(df.count(), 1)
    candidates = df.filter(key_hash <= (fraction - 0.5) * 2.0**64).select(
        key_hash.alias("ticket")
    )
    lowest_hashes = candidates.orderBy("ticket").limit(n)
    return df.filter(key_hash <= lit(lowest_hashes.agg(F.max("ticket")).first()[0]))


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalties: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize a convex ``loss`` with L-BFGS, starting from zero weights.

    ``loss`` returns its value and gradient. ``penalties`` holds the L2 regularization strength for
    each weight.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(weights)
        return (
            value + (penalties * weights**2).sum() / 2,
            gradient + penalties * weights,
        )

    weights, history = np.zeros(len(penalties)), deque(maxlen=10)
    value, gradient = objective(weights)
    for _ in range(max_steps):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -_newton_direction(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(weights + step)
            if new_value <= value + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            break
        gradient_delta = new_gradient - gradient
        if (curvature := _dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        weights, value, gradient = weights + step, new_value, new_gradient
    return weights


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose rounding depends on the thread count."""
    return float(np.einsum("i,i", a, b))
