"""Logistic regression on a bounded training sample."""

import numpy as np

_TOLERANCE = 1e-10


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def logit(probs: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log-odds, the inverse of ``sigmoid``."""
    return np.log(probs) - np.log1p(-probs)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the weights that minimize the mean logistic loss on ``targets`` in [0, 1] plus ``l2_penalty / 2 * |w|^2``.

    The loss is strictly convex, so Newton's method with step halving converges to its unique minimum.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.mean(np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while len(features):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) / len(features) + l2_penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features / len(features)
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        current_loss = loss(weights)
        while gradient @ step > _TOLERANCE and loss(weights - step) >= current_loss:
            step /= 2
        if not gradient @ step > _TOLERANCE:
            break
        weights -= step
    return weights
