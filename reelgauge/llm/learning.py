"""Numerical utilities shared by the lightweight models."""

from collections.abc import Sequence

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis=axis, keepdims=True)


class Adam:
    """Adam optimizer that updates the given weight arrays in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self._weights = weights
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]
        self._n_steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._n_steps += 1
        rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for param, first_moment, second_moment, gradient in zip(
            self._weights, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_logistic_curve(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted univariate logistic regression using Newton's method.

    Returns the slope and intercept of the log odds of label 1. A small L2 penalty keeps them
    finite when the classes are perfectly separable.
    """
    if not len(values):
        return 0.0, 0.0
    mean, std = values.mean(), max(values.std(), 1e-9)
    features = np.stack([(values - mean) / std, np.ones(len(values))])
    l2_penalty, coefs = 0.01, np.zeros(2)
    for _ in range(100):
        probs = sigmoid(coefs @ features)
        gradient = features @ (weights * (probs - labels)) + l2_penalty * coefs
        hessian = (
            features * weights * probs * (1 - probs)
        ) @ features.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1)
    return float(coefs[0] / std), float(coefs[1] - coefs[0] * mean / std)
