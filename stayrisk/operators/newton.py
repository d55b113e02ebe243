"""Newton's method for smooth convex losses, where each evaluation may require a full pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from stayrisk.operators.arrays import split_into_slices

_MIN_STEP_SIZE = 1e-9
# Small enough for a batch of weighted rows to stay in the CPU cache until the matrix multiplication.
_ROW_BATCH_SIZE = 640


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def cross_entropy(log_odds: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the per-row logistic loss and its first and second derivatives."""
    probability = sigmoid(log_odds)
    return (
        np.logaddexp(0, log_odds) - target * log_odds,
        probability - target,
        probability * (1 - probability),
    )


def loss_gradient_hessian(
    features: np.ndarray,
    weights: np.ndarray,
    loss: np.ndarray,
    first_derivative: np.ndarray,
    second_derivative: np.ndarray,
) -> list[np.ndarray]:
    """Compute the weighted loss, gradient and Hessian of a linear model whose last coefficient is the intercept."""
    weighted_derivative = weights * first_derivative
    row_scales = np.sqrt(weights * second_derivative)
    hessian = np.zeros((features.shape[1] + 1,) * 2)
    for batch_slice in split_into_slices(len(features), _ROW_BATCH_SIZE):
        columns = features[batch_slice].T
        scale = row_scales[batch_slice]
        if not scale.all():
            columns = columns.compress(scale > 0, axis=1)
            scale = scale[scale > 0]
        design = np.empty((len(hessian), len(scale)))
        np.multiply(columns, scale, out=design[:-1])
        design[-1] = scale
        hessian += design @ design.T
    return [
        weights @ loss,
        np.append(weighted_derivative @ features, weighted_derivative.sum()),
        hessian,
    ]


def minimize(
    objective: Callable[[np.ndarray], Sequence[np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int,
    tolerance: float,
) -> np.ndarray:
    """Return the parameters that minimize ``objective``, which returns the loss, gradient and Hessian.

    A backtracking line search halves the step until the loss decreases. Iteration stops after a step
    whose predicted decrease is at most ``tolerance`` times the loss.
    """
    params, (loss, gradient, hessian) = initial_params, objective(initial_params)
    for _ in range(max_steps):
        scale = np.sqrt(np.diag(hessian)) + 1e-150
        step = (
            np.linalg.lstsq(
                hessian / np.outer(scale, scale), -gradient / scale, rcond=None
            )[0]
            / scale
        )
        if -gradient @ step / 2 <= tolerance * loss:
            return params + step
        step_size = 1.0
        while not (trial := objective(params + step_size * step))[0] < loss:
            step_size /= 2
            if step_size < _MIN_STEP_SIZE:
                return params
        params, (loss, gradient, hessian) = params + step_size * step, trial
    return params
