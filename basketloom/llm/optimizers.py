"""Optimizers for fitting small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from basketloom.llm.arrays import sigmoid


def fit_logistic(
    inputs: np.ndarray,
    targets: np.ndarray,
    quadratic_term: np.ndarray,
    linear_term: np.ndarray,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression weights ``w`` with the damped Newton method.

    The objective is the log loss plus ``w' quadratic_term w / 2 - linear_term' w``.
    """

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits).sum()
            - targets @ logits
            + weights @ (quadratic_term @ weights / 2 - linear_term)
        )

    weights = np.zeros(len(linear_term)) if start is None else start
    for _ in range(100):
        probabilities = sigmoid(inputs @ weights)
        gradient = (
            inputs.T @ (probabilities - targets)
            + quadratic_term @ weights
            - linear_term
        )
        scaled_inputs = inputs * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = _conjugate_gradient(
            scaled_inputs.T @ scaled_inputs + quadratic_term, gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a smooth convex function using L-BFGS with backtracking line search.

    ``objective`` must return the function's value and gradient.
    """
    point, (value, gradient), history = start, objective(start), deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        while (expected_decrease := gradient @ direction) > 1e-5 * max(value, 1):
            new_value, new_gradient = objective(point - direction)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            direction /= 4
        else:
            return point
        history.append((-direction, new_gradient - gradient))
        point = point - direction
        value = new_value
        gradient = new_gradient
    return point


def _conjugate_gradient(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matrix @ x = rhs`` with the conjugate gradient method.

    This avoids LAPACK's multithreaded solvers, which stall badly while Spark keeps all cores busy.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(4 * len(rhs)):
        if (residual_norm_sq := residual @ residual) <= 1e-12 * (rhs @ rhs):
            break
        matvec = matrix @ direction
        step_size = residual_norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
