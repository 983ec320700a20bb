"""Logistic regression, fitted with Newton's method on a collected sample."""

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_weights(
    features: np.ndarray, labels: np.ndarray, penalty: float | np.ndarray
) -> np.ndarray:
    """Return the weights that minimise the summed logistic loss plus the L2 term `sum(penalty * weights**2) / 2`."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.sum(penalty * weights**2) / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + penalty * weights
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
