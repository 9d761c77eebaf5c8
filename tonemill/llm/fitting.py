"""Numerical helpers for fitting a few parameters to a bounded sample or histogram."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    max_steps: int = 200,
    tolerance: float = 1e-8,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search.

    Converges when the relative decrease in loss is at most ``tolerance``.
    """
    params = initial_params
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return params
        if step @ (trial[1] - gradient) > 1e-12:
            history.append((step, trial[1] - gradient))
        converged = loss - trial[0] <= tolerance * abs(loss)
        params, (loss, gradient) = params + step, trial
        if converged:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - (grad_diff @ direction) / (step @ grad_diff))
    return direction
