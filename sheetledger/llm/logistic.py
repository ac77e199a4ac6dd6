"""Logistic regression for calibrating a small set of raw scores into probabilities."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit logistic regression weights for ``features`` and 0/1 ``labels`` using Newton's method with step halving.

    ``l2_penalty`` regularizes the weights towards ``prior``, so an input with no rows returns ``prior``.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ) + l2_penalty / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, dtype=float)
    while True:
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - loss(weights) < 1e-9:
            return weights
