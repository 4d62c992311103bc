"""Small gradient-boosted trees whose predictions are SQL expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class BoostedTrees:
    """Two-level trees fitted to the gradient of the log loss, one after another."""

    def __init__(self, rows: np.ndarray, label: np.ndarray, trees: int = 30, rate: float = 0.4):
        share = min(max(label.mean(), 1e-3), 1 - 1e-3)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        score = np.full(len(rows), self.base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-score))
            tree = self._grow(rows, label - chance, chance * (1 - chance), rate, 2)
            score += self._values(tree, rows)
            self.trees.append(tree)

    def _grow(self, rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, rate: float, depth: int):
        """A leaf's value, or (column, threshold, value or tree up to it, value or tree above it)."""
        def gain(part: np.ndarray) -> float:
            return slope[part].sum() ** 2 / (curve[part].sum() + 1)

        best, found = gain(np.ones(len(rows), bool)) + 1e-9, None
        for column in range(rows.shape[1] if depth else 0):
            for at in np.unique(rows[:, column])[:-1]:
                low = rows[:, column] <= at
                if (total := gain(low) + gain(~low)) > best:
                    best, found = total, (column, float(at), low)
        if found is None:
            return float(rate * slope.sum() / (curve.sum() + 1))
        column, at, low = found
        return column, at, *(self._grow(rows[m], slope[m], curve[m], rate, depth - 1) for m in (low, ~low))

    def _values(self, tree, rows: np.ndarray) -> np.ndarray:
        if isinstance(tree, float):
            return np.full(len(rows), tree)
        column, at, low, high = tree
        return np.where(rows[:, column] <= at, self._values(low, rows), self._values(high, rows))

    def score(self, rows: np.ndarray) -> np.ndarray:
        return self.base + sum(self._values(tree, rows) for tree in self.trees)

    def score_column(self, features: list[Column]) -> Column:
        """The same score over columns."""

        def value(tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            column, at, low, high = tree
            return F.when(features[column] <= at, value(low)).otherwise(value(high))

        total = F.lit(self.base)
        for tree in self.trees:
            total = total + value(tree)
        return total
