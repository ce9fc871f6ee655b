"""Limited-memory BFGS (L-BFGS) optimiser for the small convex models in this package."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective, initial_point: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise a smooth convex `objective` that returns its value and gradient at a point."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=10)
    for _ in range(iterations):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= 1e-9 * max(1.0, abs(value)):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 4
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
