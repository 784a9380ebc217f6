"""The gamma function's logarithm and its derivative for whole arrays of positive numbers."""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(6.0)  # from x + 6 on, the first terms of the asymptotic series are exact to about 1e-11
_HALF_LOG_TAU = 0.9189385332046727


def log_gamma_and_slope(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln Γ(x) and its derivative, the digamma function, which share most of their work."""
    below = x[..., None] + _SHIFTS
    y = x + 6.0
    r = 1.0 / (y * y)
    log_y = np.log(y)
    value = ((y - 0.5) * log_y - y + _HALF_LOG_TAU - np.log(below).sum(axis=-1)
             + (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r * (1 / 1680 - r / 1188)))) / y)
    slope = log_y - 0.5 / y - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132)))) - (1.0 / below).sum(axis=-1)
    return value, slope
