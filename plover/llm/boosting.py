"""Gradient-boosted trees of depth two over a few integer features, as column expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tree:
    """``feature <= cut`` leads to the first subtree or leaf value, anything else to the second."""

    feature: str
    cut: int
    low: Tree | float
    high: Tree | float

    def column(self, features: Column) -> Column:
        side = lambda t: t.column(features) if isinstance(t, Tree) else F.lit(t)
        return F.when(features[self.feature] <= self.cut, side(self.low)).otherwise(side(self.high))


@dataclass(frozen=True)
class BoostedTrees:
    start: float
    trees: tuple[Tree, ...]

    def margin(self, features: Column) -> Column:
        """Log odds for a struct of features."""
        total = F.lit(self.start)
        for tree in self.trees:
            total = total + tree.column(features)
        return total


def fit(rows: list[dict[str, int]], labels: list[int], rounds: int = 20, rate: float = 0.4, ridge: float = 1.0) -> tuple[BoostedTrees, np.ndarray]:
    """Boost on the log loss; returns the trees and the log odds of the given rows."""
    names = sorted(rows[0])
    x, y = np.array([[r[n] for n in names] for r in rows]), np.array(labels, float)
    start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    margin, trees = np.full(len(y), start), []

    def grow(inside: np.ndarray, depth: int) -> tuple[Tree | float, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        g, h = np.where(inside, y - p, 0), np.where(inside, p * (1 - p), 0)
        leaf = rate * g.sum() / (h.sum() + ridge)
        gain = lambda m: g[m].sum() ** 2 / (h[m].sum() + ridge)
        splits = [(gain(x[:, f] <= c) + gain(x[:, f] > c), f, int(c)) for f in range(len(names)) for c in np.unique(x[inside, f])[:-1]]
        if not depth or not splits or max(splits)[0] <= gain(inside) + 1e-9:
            return float(leaf), np.where(inside, leaf, 0)
        _, f, cut = max(splits)
        (low, a), (high, b) = (grow(inside & side, depth - 1) for side in (x[:, f] <= cut, x[:, f] > cut))
        return Tree(names[f], cut, low, high), a + b

    for _ in range(rounds):
        tree, change = grow(np.ones(len(y), bool), 2)
        margin = margin + change
        if isinstance(tree, Tree):
            trees.append(tree)
    return BoostedTrees(start, tuple(trees)), margin
