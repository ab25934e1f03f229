"""Probability calibration for raw classifier scores."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 200


class Calibration(NamedTuple):
    """A logistic curve that maps raw scores to probabilities."""

    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def calibrate(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling to the scores of held-out examples.

    Targets are smoothed towards 0.5 so that the coefficients stay finite on separable scores.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    mean_score = scores.mean() if len(scores) else 0.0
    design = np.column_stack([scores - mean_score, np.ones(len(scores))])

    def loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, design @ coefs) - targets * (design @ coefs)).sum()

    coefs = np.zeros(2)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ coefs)
        step = np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design + 1e-9 * np.eye(2),
            (targets - probs) @ design,
        )
        while loss(coefs + step) > loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-7:
            return Calibration(float(coefs[0]), float(coefs[1] - coefs[0] * mean_score))
    raise ArithmeticError("The calibration did not converge")
