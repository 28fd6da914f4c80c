"""Gradient-boosted trees on histograms, flattened into arrays.

Training is for a bounded table of features on one machine; scoring walks all
rows through all trees with numpy and fits into any partition-wise function.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Nodes of all trees in one array each. A leaf points to itself."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              least: int = 20, shrink: float = 1.0) -> Trees:
    """Logistic loss; splits by gain over per-feature histograms of gradients.
    Features are cut at quantiles; a leaf keeps at least `least` rows. Without
    rows, or with one label only, the score is the labels' (smoothed) mean."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(mean / (1 - mean)))
    feature, threshold, left, right, value, roots = [], [], [], [], [], []

    def add(v: float) -> int:
        feature.append(0), threshold.append(np.inf), value.append(v)
        left.append(len(value) - 1), right.append(len(value) - 1)
        return len(value) - 1

    if 0 < y.sum() < len(y):
        cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(x.shape[1])]
        code = np.stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)], axis=1)
        flat = code + np.arange(x.shape[1]) * bins
        total = np.full(len(y), base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-total))
            grad, hess = y - p, np.maximum(p * (1 - p), 1e-9)
            roots.append(add(0.0))
            open_ = [(roots[-1], np.arange(len(y)), 0)]
            while open_:
                node, rows, level = open_.pop()
                g, h = grad[rows].sum(), hess[rows].sum()
                value[node] = rate * g / (h + shrink)
                split = _best_split(flat[rows], grad[rows], hess[rows], bins, x.shape[1], least, shrink) \
                    if level < depth else None
                if split is None:
                    total[rows] += value[node]
                    continue
                j, b = split
                feature[node], threshold[node] = j, cuts[j][b]
                goes_left = code[rows, j] <= b
                left[node], right[node] = add(0.0), add(0.0)
                open_ += [(left[node], rows[goes_left], level + 1), (right[node], rows[~goes_left], level + 1)]
    return Trees(base, *(np.array(a, t) for a, t in (
        (roots, np.int64), (feature, np.int64), (threshold, np.float64), (left, np.int64), (right, np.int64),
        (value, np.float64))), depth)


def _best_split(flat: np.ndarray, grad: np.ndarray, hess: np.ndarray, bins: int, width: int, least: int,
                shrink: float) -> tuple[int, int] | None:
    """(feature, bin) with the highest gain, rows up to that bin going left."""
    cells = flat.ravel()
    sums = [np.bincount(cells, weights=None if w is None else np.repeat(w, width), minlength=bins * width)
            .reshape(width, bins).cumsum(axis=1) for w in (grad, hess, None)]
    (g, h, n), (g_all, h_all) = sums, (grad.sum(), hess.sum())
    gain = g ** 2 / (h + shrink) + (g_all - g) ** 2 / (h_all - h + shrink) - g_all ** 2 / (h_all + shrink)
    gain[(n < least) | (len(flat) - n < least)] = 0
    j, b = np.unravel_index(np.argmax(gain), gain.shape)
    return (int(j), int(b)) if gain[j, b] > 1e-6 else None
