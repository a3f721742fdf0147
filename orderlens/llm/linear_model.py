"""Logistic regression on hashed yes-or-no features, and the fusion of two such models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

DIMENSIONS = 1 << 18


@dataclass
class Rows:
    """Feature numbers of many documents, one after another; feature 0 is in each of them."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, packed: Sequence[bytes]) -> Rows:
        return cls(np.frombuffer(b"".join(packed), np.int32), np.array([len(p) // 4 for p in packed], np.int64))

    def take(self, rows: np.ndarray) -> Rows:
        ends = np.cumsum(self.sizes)
        return Rows(np.concatenate([self.features[ends[i] - self.sizes[i]:ends[i]] for i in rows])
                    if len(rows) else self.features[:0], self.sizes[rows])

    def and_also(self, more: Rows) -> Rows:
        return Rows(np.concatenate([self.features, more.features]), np.concatenate([self.sizes, more.sizes]))

    def common(self, least: int) -> Rows:
        """The rows with only those features that at least ``least`` of them have."""
        keep = np.bincount(self.features, minlength=DIMENSIONS) >= least
        keep[0] = True
        kept = keep[self.features]
        if not len(self.sizes):
            return self
        sizes = np.add.reduceat(kept.astype(np.int64), np.cumsum(self.sizes) - self.sizes)
        return Rows(self.features[kept], sizes)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.sizes):
            return np.empty(0)
        return np.add.reduceat(weights[self.features], np.cumsum(self.sizes) - self.sizes)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(rows: Rows, labels: np.ndarray, start: np.ndarray | None = None, steps: int = 80,
        rate: float = 0.3, decay: float = 1e-4) -> np.ndarray:
    """Weights that make the labels likely, by full gradients with adaptive steps."""
    weights = np.zeros(DIMENSIONS) if start is None else start.copy()
    first, second = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for step in range(1, steps + 1):
        error = (sigmoid(rows.margins(weights)) - labels) / len(labels)
        slope = np.bincount(rows.features, np.repeat(error, rows.sizes), DIMENSIONS) + decay * weights
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fuse(margins: np.ndarray, labels: np.ndarray, steps: int = 25) -> np.ndarray:
    """A constant and one factor per column that turn margins into calibrated log odds."""
    x = np.column_stack([np.ones(len(labels)), margins])
    factors = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ factors)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        factors -= np.linalg.solve(curvature, x.T @ (p - labels) + 1e-2 * factors)
    return factors
