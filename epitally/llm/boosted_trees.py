"""Gradient-boosted trees for yes-or-no labels, kept as numpy arrays.

Every tree is complete: node n has the children 2n + 1 and 2n + 2, so a whole batch
goes down all trees in as many steps as they are deep. A feature may be declared
monotonic: a higher value then never raises (or never lowers) a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(feature) and node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotonic: np.ndarray,
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    smooth: float = 5.0,
) -> BoostedTrees:
    """Fits by second-order boosting on histograms; ``monotonic`` holds 1, -1 or 0 for each feature.

    Without rows of both classes the score is the share of label 1 (one half without rows).
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner = 2**depth - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        model.feature, model.threshold, model.leaf = model.feature[:0], model.threshold[:0], model.leaf[:0]
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])) for f in range(x.shape[1])]
    cell = np.stack([np.searchsorted(e, x[:, f], "left") + f * bins for f, e in enumerate(edges)], axis=1)
    total = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node, value = np.zeros(len(y), np.int64), np.zeros(2 * inner + 1)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = _split(cell[rows], slope[rows], curve[rows], monotonic, edges, bins, smooth, low[n], high[n]) if len(rows) else None
            left, right = 2 * n + 1, 2 * n + 2
            low[left], high[left], low[right], high[right] = low[n], high[n], low[n], high[n]
            if best is None:
                value[left] = value[right] = value[n]
                node[rows] = left
                continue
            f, edge, value[left], value[right] = best
            model.feature[t, n], model.threshold[t, n] = f, edges[f][edge]
            middle = (value[left] + value[right]) / 2
            if monotonic[f]:
                lower, upper = (left, right) if monotonic[f] > 0 else (right, left)
                high[lower], low[upper] = min(high[lower], middle), max(low[upper], middle)
            node[rows] = left + (cell[rows, f] - f * bins > edge)
        model.leaf[t] = rate * value[inner:]
        total += model.leaf[t][node - inner]
    return model


def _split(cell, slope, curve, monotonic, edges, bins, smooth, low, high) -> tuple[int, int, float, float] | None:
    """Best feature, edge and the two values, or None if no split gains anything."""
    size, features = cell.shape[1] * bins, cell.shape[1]
    sums = [np.bincount(cell.ravel(), np.repeat(w, features), size).reshape(features, bins).cumsum(axis=1) for w in (slope, curve)]
    g, h = (s[:, :-1] for s in sums)
    all_g, all_h = slope.sum(), curve.sum()
    left, right = (np.clip(a / (b + smooth), low, high) for a, b in ((g, h), (all_g - g, all_h - h)))
    gain = lambda v, a, b: v * a - 0.5 * v * v * (b + smooth)
    none = np.clip(all_g / (all_h + smooth), low, high)
    gains = gain(left, g, h) + gain(right, all_g - g, all_h - h) - gain(none, all_g, all_h)
    gains[(right - left) * monotonic[:, None] < 0] = -np.inf
    gains[np.arange(bins - 1)[None, :] >= np.array([len(e) for e in edges])[:, None]] = -np.inf
    f, edge = np.unravel_index(np.argmax(gains), gains.shape)
    return (int(f), int(edge), float(left[f, edge]), float(right[f, edge])) if gains[f, edge] > 1e-6 else None
