"""Histogram gradient-boosted trees for a yes-or-no label, in NumPy arrays.

Trees have a fixed depth and are stored level by level in flat arrays, so that
a batch of rows goes down a tree with one array operation for each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """``feature`` and ``threshold``: trees x inner nodes; ``value``: trees x leaves; a row goes right above a threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        levels = int(np.log2(self.value.shape[1]))
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(levels):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        least: float = 5.0, smooth: float = 1.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss; ``least``: rows a leaf needs; ``smooth``: L2 weight of leaf values.

    Without rows, or with one label only, the score is that label's smoothed share.
    """
    n, width = rows.shape
    start = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    inner, leaves = 2**depth - 1, 2**depth
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if n == 0 or labels.min() == labels.max():
        return Trees(feature[:0], threshold[:0], value[:0], start)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    total = np.full(n, start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            wide = 2**level
            base = (wide - 1)
            best_gain, best = np.full(wide, 1e-9), np.full((wide, 2), -1)
            for f in range(width):
                at = (node - base) * BINS + binned[:, f]
                g, h, c = (np.bincount(at, w, wide * BINS).reshape(wide, BINS).cumsum(axis=1) for w in (slope, bend, None))
                gain = (g**2 / (h + smooth) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + smooth)
                        - g[:, -1:] ** 2 / (h[:, -1:] + smooth))
                gain[(c < least) | (c[:, -1:] - c < least)] = 0
                gain = gain[:, : len(cuts[f])]
                if gain.shape[1]:
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(wide), top] > best_gain
                    best_gain[better] = gain[np.arange(wide), top][better]
                    best[better] = np.stack([np.full(wide, f), top], axis=1)[better]
            for k in np.flatnonzero(best[:, 0] >= 0):
                feature[t, base + k], threshold[t, base + k] = best[k, 0], cuts[best[k, 0]][best[k, 1]]
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + smooth)
        total += value[t, leaf]
    return Trees(feature, threshold, value, start)
