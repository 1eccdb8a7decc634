"""NumPy utilities for fitting small linear models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BIAS_L2_PENALTY = 0.01
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def flat(cls, n_features: int) -> LogisticModel:
        """Return an all-zero model, which predicts a probability of 0.5 for every row."""
        return cls(np.zeros(n_features), 0.0)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        l2_penalty: float,
        sample_weights: np.ndarray | float = 1.0,
    ) -> LogisticModel:
        """Fit targets between 0 and 1 using Newton's method, with L2 regularization to keep the weights finite."""
        design = np.column_stack([features, np.ones(len(features))])
        penalty = np.append(np.full(features.shape[1], l2_penalty), _BIAS_L2_PENALTY)

        def compute_loss(params: np.ndarray) -> float:
            logits = design @ params
            return (
                np.sum(sample_weights * (np.logaddexp(0, logits) - targets * logits))
                + penalty @ params**2 / 2
            )

        params = np.zeros(design.shape[1])
        for _ in range(_MAX_ITERATIONS):
            predicted = sigmoid(design @ params)
            gradient = (
                design.T @ (sample_weights * (predicted - targets)) + penalty * params
            )
            weighted_design = (
                design * np.sqrt(sample_weights * predicted * (1 - predicted))[:, None]
            )
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(penalty), gradient
            )
            if gradient @ step < _CONVERGENCE_TOLERANCE:
                break
            while compute_loss(params - step) > compute_loss(params):
                step /= 2
            params -= step
        return cls(params[:-1], float(params[-1]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        return features @ self.weights + self.bias


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a single parameter array in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.95

    def __init__(self, values: np.ndarray):
        self._values, self._n_steps = values, 0
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._n_steps += 1
        self._mean += (1 - self._MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - self._SQUARE_DECAY) * (gradient**2 - self._square)
        first_moment = self._mean / (1 - self._MEAN_DECAY**self._n_steps)
        second_moment = self._square / (1 - self._SQUARE_DECAY**self._n_steps)
        self._values -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)
