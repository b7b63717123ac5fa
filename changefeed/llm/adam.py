"""Adam optimizer for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def optimize(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - _MEAN_DECAY**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, compute_gradients(), first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
