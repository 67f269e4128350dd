"""Online logistic regression with FTRL-Proximal updates (McMahan et al., KDD 2013)."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A CSR matrix. The ``features`` and ``values`` of row ``i`` start at ``bounds[i]``. Rows must not be empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.features] * self.values, self.bounds[:-1])


@dataclass(frozen=True)
class Ftrl:
    """The FTRL update rule, with a per-feature learning rate of ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties.

    As in the paper, each feature has two accumulators: ``z``, the sum of its gradients adjusted for its past weights,
    and ``n``, the sum of its squared gradients. Its weight is 0 unless ``abs(z)`` exceeds ``l1``.
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place, one example at a time. Its two rows are ``z`` and ``n``."""
        for start, end, label in zip(
            rows.bounds[:-1], rows.bounds[1:], labels, strict=True
        ):
            features = rows.features[start:end]
            values = rows.values[start:end]
            z, n = state[:, features]
            weights = self.weights(z, n)
            gradient = (sigmoid(weights @ values) - label) * values
            sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
            state[:, features] = z + gradient - sigma * weights, n + gradient**2


def sigmoid(margin):
    """Convert a margin to a probability, using tanh to avoid overflow."""
    return (1 + np.tanh(margin / 2)) / 2
