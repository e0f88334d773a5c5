"""Logistic regression on a bounded sample."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_NEWTON_STEPS = 50


def sigmoid_numpy(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def sigmoid(log_odds: Column) -> Column:
    """Column equivalent of ``sigmoid_numpy``."""
    return (1 + F.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float
) -> tuple[list[float], float]:
    """Fit the weights and intercept. The L2 penalty keeps them finite even on separable data."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = ridge * np.eye(design.shape[1])
    weights = np.zeros(design.shape[1])

    def loss(coefs: np.ndarray) -> float:
        margins = (2 * labels - 1) * (design @ coefs)
        return np.logaddexp(0, -margins).sum() + coefs @ penalty @ coefs / 2

    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid_numpy(design @ weights)
        hessian = (design.T * predicted * (1 - predicted)) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - penalty @ weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights[:-1].tolist(), float(weights[-1])
