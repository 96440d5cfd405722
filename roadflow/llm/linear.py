"""Small numpy trainers for linear classifiers over hashed, sparse features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x):
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, np.float64)))


@dataclass
class SparseRows:
    """Rows of (feature, value) pairs; row i spans starts[i]:starts[i + 1]."""

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @classmethod
    def of(cls, features: list[np.ndarray], values: list[np.ndarray]) -> "SparseRows":
        sizes = [len(f) for f in features]
        joined = [np.concatenate([np.asarray(x) for x in part]) if part else np.empty(0)
                  for part in (features, values)]
        return cls(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int64),
                   joined[0].astype(np.int64), joined[1].astype(np.float64))

    def take(self, rows: np.ndarray) -> "SparseRows":
        parts = [slice(self.starts[r], self.starts[r + 1]) for r in rows]
        return SparseRows.of([self.features[p] for p in parts], [self.values[p] for p in parts])

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        summed = np.concatenate([[0.0], np.cumsum(weights[self.features] * self.values)])
        return summed[self.starts[1:]] - summed[self.starts[:-1]] + bias

    def gradient(self, errors: np.ndarray, size: int) -> np.ndarray:
        spread = np.repeat(errors, np.diff(self.starts))
        return np.bincount(self.features, weights=spread * self.values, minlength=size)


class Adam:
    """Adam steps on a weight vector whose last entry is the bias, with weight decay."""

    def __init__(self, size: int, rate: float, decay: float):
        self.weights = np.zeros(size + 1)
        self._m, self._v, self._t = np.zeros(size + 1), np.zeros(size + 1), 0
        self._rate, self._decay = rate, decay

    def step(self, gradient: np.ndarray, bias_gradient: float) -> None:
        g = np.append(gradient + self._decay * self.weights[:-1], bias_gradient)
        self._t += 1
        self._m = 0.9 * self._m + 0.1 * g
        self._v = 0.999 * self._v + 0.001 * g * g
        m, v = self._m / (1 - 0.9 ** self._t), self._v / (1 - 0.999 ** self._t)
        self.weights -= self._rate * m / (np.sqrt(v) + 1e-8)


def fit_logistic(rows: SparseRows, labels: np.ndarray, size: int, epochs: int = 12,
                 batch: int = 128, rate: float = 0.05, decay: float = 1e-6,
                 ) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression; both classes count the same."""
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    model, rng = Adam(size, rate, decay), np.random.default_rng(7)
    for _ in range(max(epochs, -(-1500 * batch // (20 * max(len(rows), 1))))):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            sub = rows.take(part)
            error = sigmoid(sub.logits(model.weights[:-1], model.weights[-1])) - labels[part]
            error *= balance[part] / len(part)
            model.step(sub.gradient(error, size), error.sum())
    return model.weights[:-1], float(model.weights[-1])


def fit_calibration(logits: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities (Platt scaling).

    Targets are smoothed, so a perfectly separated sample keeps a finite slope.
    """
    positive, negative = (labels == 1).sum(), (labels == 0).sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    scale = max(float(np.abs(logits).max(initial=0)), 1e-9)
    x = np.stack([logits / scale, np.ones(len(logits))], 1)
    w = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * w)
    return float(w[0] / scale), float(w[1])


def fit_non_negative_pu(positive: SparseRows, unlabelled: SparseRows, prior: float, size: int,
                        steps: int = 300, batch: int = 4096, rate: float = 0.1,
                        decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """A logistic classifier from positive and unlabelled rows (non-negative risk).

    The risk of the negative class is estimated as that of the unlabelled rows
    less ``prior`` times that of the positive rows.  Where a batch makes this
    estimate negative, which no true risk is, the step undoes the overfit
    instead of following it.
    """
    model, rng = Adam(size, rate, decay), np.random.default_rng(11)
    for _ in range(steps):
        p = positive.take(rng.integers(0, len(positive), min(batch, len(positive))))
        u = unlabelled.take(rng.integers(0, len(unlabelled), min(batch, len(unlabelled))))
        fp = p.logits(model.weights[:-1], model.weights[-1])
        fu = u.logits(model.weights[:-1], model.weights[-1])
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        to_p, to_u = -prior * sigmoid(fp) / len(p), sigmoid(fu) / len(u)
        if negative < 0:
            to_p, to_u = -to_p, -to_u
        else:
            to_p = to_p - prior * sigmoid(-fp) / len(p)
        model.step(p.gradient(to_p, size) + u.gradient(to_u, size), to_p.sum() + to_u.sum())
    return model.weights[:-1], float(model.weights[-1])
