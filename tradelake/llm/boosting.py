"""Gradient-boosted trees for two classes, small enough to train on one machine in seconds."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic loss; each tree is a full binary tree of ``depth`` levels over binned features."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.3
    bins: int = 32
    smooth: float = 1.0
    edges: list[np.ndarray] = field(default_factory=list)
    splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def binned(self, x: np.ndarray) -> np.ndarray:
        codes = np.empty(x.shape, np.uint8 if self.bins < 256 else np.int32)
        for j, e in enumerate(self.edges):
            codes[:, j] = np.searchsorted(e, x[:, j], side="right")
        return codes

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        steps = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, steps, method="lower")) for column in x.T]
        codes, score = self.binned(x), np.zeros(len(y))
        width = self.bins + 1
        flat = codes + np.arange(x.shape[1]) * width
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            features, cuts = np.zeros(2**self.depth, np.int64), np.full(2**self.depth, width)
            for level in range(self.depth):
                for leaf in range(2**level):
                    rows = np.flatnonzero(node == leaf)
                    if not len(rows):
                        continue
                    at = flat[rows].ravel()
                    sums = [np.bincount(at, np.repeat(v[rows], x.shape[1]), x.shape[1] * width).reshape(-1, width) for v in (gradient, weight)]
                    g, h = (np.cumsum(s, axis=1) for s in sums)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + self.smooth) + (all_g - g) ** 2 / (all_h - h + self.smooth)
                    features[2**level - 1 + leaf], cuts[2**level - 1 + leaf] = np.unravel_index(np.argmax(gain), gain.shape)
                at = 2**level - 1 + node
                node = node * 2 + (codes[np.arange(len(y)), features[at]] > cuts[at])
            leaves = 2**self.depth
            values = self.rate * np.bincount(node, gradient, leaves) / (np.bincount(node, weight, leaves) + self.smooth)
            self.splits.append((features, cuts, values))
            score += values[node]
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the positive class."""
        codes, total, rows = self.binned(x), np.zeros(len(x)), np.arange(len(x))
        for features, cuts, values in self.splits:
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = node * 2 + (codes[rows, features[at]] > cuts[at])
            total += values[node]
        return total
