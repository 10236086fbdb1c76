"""Sparse linear classifiers trained by follow-the-regularised-leader."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, dims: int, rate: float = 0.5,
        l1: float = 0.02, l2: float = 0.01, passes: int = 3) -> np.ndarray:
    """Weights ``(dims, classes)`` of a multinomial logistic regression.

    ``rows`` holds the indices and values of each example's features and ``targets``
    its class probabilities.  The L1 penalty keeps weights of uninformative features at
    zero, the L2 penalty keeps the others small.
    """
    leader = np.zeros((dims, targets.shape[1]))
    squares = np.zeros_like(leader)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            z, n = leader[at], squares[at]
            w = weights(z, n)
            gradient = values[:, None] * (softmax(values @ w) - targets[i])
            grown = n + gradient ** 2
            leader[at] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            squares[at] = grown
    return weights(leader, squares)
