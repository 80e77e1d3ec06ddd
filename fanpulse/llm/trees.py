"""Histogram gradient-boosted trees for yes/no labels, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: node k has children 2k+1 and 2k+2."""
    feature: np.ndarray      # trees x inner nodes
    threshold: np.ndarray    # trees x inner nodes; larger values go right
    leaf: np.ndarray         # trees x leaves
    base: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        at, depth = np.arange(len(rows)), int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        return 1 / (1 + np.exp(-np.clip(self.margin(rows), -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2,
              bins: int = 64, ridge: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss, splitting on histograms of binned features.

    Every label counts alike; with one label only, or no rows, the trees are flat.
    """
    labels = np.asarray(labels, float)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    inner = (1 << depth) - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)], axis=1)
    margin, width = np.full(len(rows), model.base), bins + 1
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            best = np.full(count, 1e-9)
            chosen = np.full(count, -1)
            cut_at = np.zeros(count, np.int64)
            for j in range(rows.shape[1]):
                if not len(cuts[j]):
                    continue
                cell = (node - first) * width + binned[:, j]
                g = np.bincount(cell, slope, count * width).reshape(count, width).cumsum(axis=1)
                h = np.bincount(cell, weight, count * width).reshape(count, width).cumsum(axis=1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge)
                        - total_g ** 2 / (total_h + ridge))[:, :len(cuts[j])]
                top = gain.argmax(axis=1)
                better = gain[np.arange(count), top] > best
                best[better] = gain[np.arange(count), top][better]
                chosen[better], cut_at[better] = j, top[better]
            for k in np.flatnonzero(chosen >= 0):
                model.feature[tree, first + k] = chosen[k]
                model.threshold[tree, first + k] = cuts[chosen[k]][cut_at[k]]
            right = rows[np.arange(len(rows)), model.feature[tree, node]] > model.threshold[tree, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        model.leaf[tree] = rate * g / (h + ridge)
        margin += model.leaf[tree][leaf]
    return model
