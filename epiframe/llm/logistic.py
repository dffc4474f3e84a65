"""Regularised logistic regression for fitting classifiers on bounded-size samples."""

import numpy as np

_MAX_NEWTON_STEPS = 30
_COORDINATE_DESCENT_SWEEPS = 20
_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, lasso: float = 0.0, ridge: float = 0.01
) -> tuple[float, np.ndarray]:
    """Fit an elastic-net logistic regression and return its intercept and weights.

    The objective is the summed log loss plus ``lasso * |w| + ridge * w**2 / 2`` per weight. Each Newton step minimises
    a quadratic approximation by coordinate descent, and the step is halved until the loss decreases. The intercept
    has a small ridge penalty so that it stays finite when the training set is empty or contains only one class.
    """
    design = np.column_stack(
        [np.ones(len(labels), np.float32), features.astype(np.float32)]
    )
    l1 = np.full(design.shape[1], float(lasso))
    l2 = np.full(design.shape[1], float(ridge))
    l1[0], l2[0] = 0, 0.01

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = (design @ weights.astype(np.float32)).astype(float)
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + l1 @ abs(weights)
            + l2 @ weights**2 / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(design @ weights.astype(np.float32))
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        gradient = (probabilities - labels).astype(np.float32) @ design + l2 * weights
        step = (
            _descend(
                weights, gradient, weighted_design.T @ weighted_design + np.diag(l2), l1
            )
            - weights
        )
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights + step)) > previous_loss and abs(
            step
        ).max() > _TOLERANCE:
            step /= 2
        weights += step
        if previous_loss - new_loss < 1e-4 * previous_loss + _TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def _descend(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        for feature in np.flatnonzero((weights != 0) | (abs(gradient) > l1)):
            rho = hessian[feature, feature] * weights[feature] - gradient[feature]
            new_weight = (
                np.copysign(max(abs(rho) - l1[feature], 0), rho)
                / hessian[feature, feature]
            )
            gradient += hessian[feature] * (new_weight - weights[feature])
            weights[feature] = new_weight
    return weights
