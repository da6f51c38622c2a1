"""Platt scaling of raw classifier scores into probabilities (Platt, "Probabilistic Outputs for SVMs", 1999)."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 100
_RIDGE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Map log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_sigmoid(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray | None = None
) -> tuple[float, float]:
    """Fit the slope and intercept of ``sigmoid(slope * score + intercept)`` to ``is_positive`` by Newton's method.

    Targets are smoothed away from 0 and 1 so that the slope stays finite for separable classes.
    """
    weights = np.ones(len(scores)) if weights is None else weights
    n_positive = weights[is_positive].sum()
    n_negative = weights[~is_positive].sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])

    def loss(params: np.ndarray) -> float:
        logits = design_matrix @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _RIDGE * params @ params / 2
        )

    params = np.zeros(2)
    for _ in range(_MAX_STEPS):
        probs = sigmoid(design_matrix @ params)
        gradient = design_matrix.T @ (weights * (probs - targets)) + _RIDGE * params
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + _RIDGE * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
