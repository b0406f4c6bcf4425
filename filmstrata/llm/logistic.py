"""Logistic regression for samples of bounded size."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 30
_ROWS_PER_BATCH = 1024


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Logistic:
    """A linear model of the log-odds that a row has label 1."""

    weights: np.ndarray
    intercept: float = 0.0

    @classmethod
    def of(cls, coefficients: Sequence[float]) -> "Logistic":
        """Build a model from a sequence of weights followed by the intercept."""
        return cls(np.array(coefficients[:-1]), float(coefficients[-1]))

    def coefficients(self) -> np.ndarray:
        return np.append(self.weights, self.intercept)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", features, self.weights) + self.intercept

    def refitted(
        self, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Fit a new L2-regularized model using damped Newton steps, warm-started from this one."""
        l2_penalties = np.append(np.full(len(self.weights), penalty), 1e-3)

        def compute_loss(coefs: np.ndarray) -> float:
            logits = Logistic.of(coefs).log_odds(features)
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + l2_penalties @ coefs**2 / 2
            )

        coefs = self.coefficients()
        for _ in range(_MAX_STEPS):
            gradient, hessian = _gradient_and_hessian(coefs, features, targets)
            gradient += l2_penalties * coefs
            step = np.linalg.solve(hessian + np.diag(l2_penalties), gradient)
            if gradient @ step < 1e-3:
                break
            current_loss = compute_loss(coefs)
            while compute_loss(coefs - step) > current_loss:
                step /= 2
            coefs -= step
        return Logistic.of(coefs)


def _gradient_and_hessian(
    coefs: np.ndarray, features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    gradient = np.zeros(len(coefs))
    hessian = np.zeros((len(coefs), len(coefs)))
    for start in range(0, len(targets), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        design_matrix = np.column_stack([features[batch], np.ones(len(targets[batch]))])
        probabilities = sigmoid(design_matrix @ coefs)
        gradient += (probabilities - targets[batch]) @ design_matrix
        design_matrix *= np.sqrt(probabilities * (1 - probabilities))[:, None]
        hessian += design_matrix.T @ design_matrix
    return gradient, hessian
