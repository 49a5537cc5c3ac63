"""Gradient-boosted trees for a yes-or-no label, over small tables of features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Tree:
    """A complete binary tree: node i asks whether feature[i] <= limit[i], and goes to 2i+1 or else 2i+2."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        for _ in range(int(np.log2(len(self.feature) + 1))):
            at = 2 * at + 2 - (x[rows, self.feature[at]] <= self.limit[at])
        return self.value[at - len(self.feature)]


@dataclass
class BoostedTrees:
    """A sum of trees that gives log-odds."""

    start: float
    trees: list[Tree]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.start + sum((t.predict(x) for t in self.trees), np.zeros(len(x)))


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, cuts: list[np.ndarray]) -> Tree:
    size = (1 << depth) - 1
    feature, limit = np.zeros(size, np.int64), np.full(size, np.inf)
    at = np.zeros(len(x), np.int64)
    score = lambda g, h: g * g / (h + 1.0)
    for node in range(size):
        own = np.flatnonzero(at == node)
        g, h = gradient[own].sum(), weight[own].sum()
        best = score(g, h) + 1e-6
        for f, values in enumerate(cuts):
            # Sums of the rows at or under each cut.
            place = np.searchsorted(values, x[own, f])
            left_g = np.cumsum(np.bincount(place, gradient[own], len(values) + 1))[:-1]
            left_h = np.cumsum(np.bincount(place, weight[own], len(values) + 1))[:-1]
            gain = score(left_g, left_h) + score(g - left_g, h - left_h)
            if len(gain) and gain.max() > best:
                best, feature[node], limit[node] = gain.max(), f, values[gain.argmax()]
        at[own] = 2 * node + 2 - (x[own, feature[node]] <= limit[node])
    g = np.bincount(at - size, gradient, size + 1)
    return Tree(feature, limit, 0.3 * g / (np.bincount(at - size, weight, size + 1) + 1.0))


def fit(x: np.ndarray, label: np.ndarray, trees: int = 30, depth: int = 3) -> BoostedTrees:
    """Trees fitted to the labels (0 or 1), each to what the ones before leave over."""
    share = (label.sum() + 1) / (len(label) + 2)
    model = BoostedTrees(float(np.log(share / (1 - share))), [])
    cuts = [np.unique(np.quantile(column, np.linspace(0, 0.97, 32))) for column in x.T] if len(x) else []
    odds = np.full(len(x), model.start)
    for _ in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-odds))
        tree = _grow(x, label - p, p * (1 - p), depth, cuts)
        model.trees.append(tree)
        odds += tree.predict(x)
    return model
