"""Histogram gradient-boosted trees for two classes, flattened into arrays.

Features are cut into bins once; each level of a tree is chosen from sums over
bins. All trees are complete binary trees of one depth, so a batch of rows
walks down all of them with a few array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature[t, n]`` and ``limit[t, n]`` of each inner node (greater goes right), ``value[t, leaf]`` of each leaf."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float  # log odds before any tree

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        trees, inner = self.feature.shape
        total = np.full(len(x), self.start)
        row = np.arange(len(x))
        for t in range(trees):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[row, self.feature[t, node]] > self.limit[t, node])
            total += self.value[t, node - inner] if len(x) else 0
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.2, penalty: float = 1.0) -> Trees:
    """Fits to rows ``x`` (finite numbers) with classes ``y`` (0 or 1)."""
    rows, features = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(features)]
    codes = np.stack([np.searchsorted(cuts[f], x[:, f]) for f in range(features)], axis=1)  # code > c is x > cuts[c]
    inner = 2**depth - 1
    feature, limit, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(rows, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = ((node - first)[:, None] * features + np.arange(features)) * bins + codes
            sums = [np.bincount(place.ravel(), weights=np.repeat(w, features), minlength=width * features * bins).reshape(width, features, bins).cumsum(axis=2) for w in (slope, weight)]
            g, h = sums
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(width, -1).max(axis=1) > 1e-9):
                f, c = divmod(int(best[k]), bins)
                feature[t, first + k], limit[t, first + k] = f, cuts[f][c]
            node = 2 * node + 1 + (x[np.arange(rows), feature[t, node]] > limit[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, weights=slope, minlength=inner + 1) / (np.bincount(leaf, weights=weight, minlength=inner + 1) + penalty)
        total += value[t, leaf]
    return Trees(feature, limit, value, start)
