"""Numerical routines shared by the small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion (Nocedal, "Updating quasi-Newton matrices with limited storage", 1980)."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimise(
    objective: Objective, x0: np.ndarray, steps: int = 100, tolerance: float = 1e-6
) -> np.ndarray:
    """Run L-BFGS and return the final iterate. ``objective`` must be smooth and return its value and gradient."""
    x, history = x0, deque(maxlen=10)
    value, gradient = objective(x)
    for _ in range(steps):
        if np.abs(gradient).max() < tolerance:
            break
        step = _lbfgs_direction(gradient, history)
        new_value, new_gradient = objective(x + step)
        while not new_value <= value + 1e-4 * (gradient @ step):
            step = step / 2
            new_value, new_gradient = objective(x + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        improvement = value - new_value
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return x
