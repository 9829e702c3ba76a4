"""Logistic regression for one league's training pairs, fitted inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LogisticModel:
    """Weights (offset last) over standardised inputs; inputs without spread are left out."""

    used: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-((inputs[:, self.used] - self.centre) / self.spread @ self.weights[:-1] + self.weights[-1])))


def fit(inputs: np.ndarray, labels: np.ndarray, inverse_strength: float) -> LogisticModel:
    """L2 logistic regression by Newton's method; ``labels`` must hold both classes."""
    centre, spread = inputs.mean(axis=0), inputs.std(axis=0, ddof=1)
    used = spread > 0
    centre, spread = centre[used], spread[used]
    rows = np.column_stack([(inputs[:, used] - centre) / spread, np.ones(len(inputs))])
    pull = np.full(rows.shape[1], 1 / inverse_strength)
    pull[-1] = 0
    share = labels.mean()
    weights = np.zeros(rows.shape[1])
    weights[-1] = np.log(share / (1 - share))

    def loss(w):
        margin = rows @ w
        return (np.logaddexp(0, margin) - labels * margin).sum() + (pull * w * w).sum() / 2

    for _ in range(100):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (chance - labels) + pull * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(pull)
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-6 and loss(weights - size * step) > loss(weights):
            size /= 2
        weights -= size * step
        if np.abs(size * step).max() < 1e-10:
            break
    return LogisticModel(used, centre, spread, weights)
