"""Follow-the-regularised-leader updates for linear models over hashed sparse features."""

from __future__ import annotations

import numpy as np


class ProximalWeights:
    """Weights of ``outputs`` linear functions, learned one example at a time with L1 and L2 penalties.

    The L1 penalty keeps the weight of a feature at exactly zero until its
    gradients agree on a direction.
    """

    def __init__(self, outputs: int, features: int, rate: float = 0.5, l1: float = 0.05, l2: float = 1e-3):
        self._sum = np.zeros((outputs, features))
        self._squares = np.zeros((outputs, features))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def at(self, features: np.ndarray | slice) -> np.ndarray:
        z, n = self._sum[:, features], self._squares[:, features]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, features: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """``weights`` are those from ``at(features)`` that gave the gradient."""
        n = self._squares[:, features]
        more = n + gradient**2
        self._sum[:, features] += gradient - (np.sqrt(more) - np.sqrt(n)) / self.rate * weights
        self._squares[:, features] = more
