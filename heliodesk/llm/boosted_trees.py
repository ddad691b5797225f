"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Training bins every feature by its quantiles and grows trees level by level from histograms of
gradients. All nodes of all trees lie in the same arrays, in heap order within a tree, so scoring a
batch is ``depth`` array look-ups per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` of every inner node, ``value`` of every leaf, by tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), int)
            while inner and len(node) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, smooth: float = 1.0) -> Trees:
    """Fit to rows ``x`` with labels ``y`` (0 or 1).

    With no rows, or rows of one class, every row gets the same score: the share of ones, smoothed
    by one row of each class.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], 1)
    total, out = np.full(len(y), base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), int)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gains = np.zeros((x.shape[1], width, bins))
            for f in range(x.shape[1]):
                at = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(at, w, width * bins).reshape(width, bins).cumsum(1) for w in (gradient, weight))
                whole_g, whole_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smooth) + (whole_g - g) ** 2 / (whole_h - h + smooth) - whole_g**2 / (whole_h + smooth)
                gain[:, len(edges[f]) :] = 0  # the last bin has nothing to its right
                gains[f] = gain
            for k in range(width):
                f, b = np.unravel_index(gains[:, k].argmax(), gains[:, k].shape)
                if gains[f, k, b] > 1e-6:
                    feature[first + k], threshold[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, weight))
        value = rate * g / (h + smooth)
        total += value[leaf]
        out.append((feature, threshold, value))
    return Trees(*(np.stack(part) for part in zip(*out)), base)
