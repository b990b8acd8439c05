"""Optimizers for small models trained on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np


def lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    steps: int,
) -> np.ndarray:
    """Minimize a convex function with L-BFGS, starting from zero. `objective` returns the loss and its gradient."""
    params = np.zeros(n_params)
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            direction *= (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta

        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction + 1e-9 * abs(loss):
            direction /= 2
        if loss - trial[0] <= 1e-7 * abs(loss):
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params


def adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update `weights` in place with Adam (Kingma and Ba, 2015).

    `gradient_fn` returns stochastic gradients. The learning `rate` decays linearly to zero.
    """
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradient_fn(), strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
