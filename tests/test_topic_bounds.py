"""Topic models that are fitted side by side: their inference and their bounds."""

import math

import numpy as np
import pytest

from sitelens.functions.gamma import log_gamma_and_slope
from sitelens.operators import topic_bounds


def test_log_gamma_and_its_slope():
    x = np.array([0.04, 0.5, 1.0, 2.5, 40.0, 1e6])
    value, slope = log_gamma_and_slope(x)
    assert value == pytest.approx([math.lgamma(v) for v in x], rel=1e-9, abs=1e-9)
    assert slope[2] == pytest.approx(-0.5772156649015329, abs=1e-9)
    assert log_gamma_and_slope(x + 1)[1] - slope == pytest.approx(1 / x, rel=1e-9, abs=1e-9)


def test_shares_under_random_topics_settle_in_few_updates(monkeypatch):
    rng = np.random.default_rng(5)
    near = rng.gamma(100.0, 0.01, (12, 300, 4)) / 300
    counts = rng.integers(1, 9, (12, 300)).astype(float)
    plain_update, calls = topic_bounds._update, []
    monkeypatch.setattr(topic_bounds, "_update", lambda *args: calls.append(1) or plain_update(*args))
    settled = topic_bounds.infer(near, counts, 0.25)
    bound, after = plain_update(near, counts, 0.25, settled)[:2]
    assert np.abs(after - settled).mean(axis=1).max() <= topic_bounds.TOLERANCE

    gamma, plain = np.repeat(0.25 + counts.sum(axis=1, keepdims=True) / 4, 4, axis=1), 0
    while True:
        last, gamma = gamma, plain_update(near, counts, 0.25, gamma)[1]
        plain += 1
        if np.abs(gamma - last).mean(axis=1).max() <= topic_bounds.TOLERANCE:
            break
    assert len(calls) * 4 < plain
    assert (bound >= plain_update(near, counts, 0.25, gamma)[0] - 1e-3).all()
