"""Convert classifier scores to calibrated probabilities."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np

_TEMPERATURES = np.geomspace(1 / 16, 16, 41)


def sigmoid(score: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -score))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_calibration(
    logits: np.ndarray, labels: np.ndarray, shifts: Sequence[float] = (0,)
) -> tuple[float, float]:
    """Grid-search the temperature and class 0 logit shift (from ``shifts``) that minimise held-out log loss.

    Targets are smoothed as in Platt scaling to avoid overconfidence when every example is classified correctly.
    Returns the identity calibration if there are no examples.
    """
    if not len(labels):
        return 1.0, 0.0
    num_examples, num_classes = logits.shape
    smoothing = 1 / (num_examples + 2)
    targets = (1 - smoothing) * np.eye(num_classes)[labels] + smoothing / num_classes

    def loss(params: tuple[float, float]) -> float:
        temperature, shift = params
        scaled = (logits + shift * np.eye(num_classes)[0]) / temperature
        return -(targets * np.log(softmax(scaled) + np.finfo(float).tiny)).sum()

    temperature, shift = min(product(_TEMPERATURES, shifts), key=loss)
    return float(temperature), float(shift)
