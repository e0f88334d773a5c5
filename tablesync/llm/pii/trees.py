"""Gradient-boosted trees: fitted on a bounded sample, and applied as a built-in expression."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesync.functions.literals import array_literal
from tablesync.llm.logistic import sigmoid_numpy

_LEARNING_RATE = 0.3
_L2_LEAF_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.5
_NO_SPLIT_THRESHOLD = (1 << 31) - 1


@dataclass(frozen=True)
class Tree:
    """A full binary tree. Node ``n`` leads to ``2n + 2`` if its feature exceeds its cut, else to
    ``2n + 1``; the leaves are numbered after all nodes."""

    features: list[int]
    cuts: list[int]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth over counts and flags, whose leaves add up to log odds."""

    trees: tuple[Tree, ...]
    depth: int

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, count: int = 60, depth: int = 4
    ) -> "BoostedTrees":
        """Newton boosting of the logistic loss."""
        trees, log_odds = [], np.zeros(len(rows))
        for _ in range(count):
            predicted = sigmoid_numpy(log_odds)
            slopes = np.stack([labels - predicted, predicted * (1 - predicted)])
            chosen, node = [], np.zeros(len(rows), int)
            for current in range(2**depth - 1):
                here = np.flatnonzero(node == current)
                feature, cut = _find_best_split(rows[here], slopes[:, here])
                node[here] = 2 * current + 1 + (rows[here, feature] > cut)
                chosen.append((feature, cut))
            leaf = node - len(chosen)
            gradient, curvature = (
                np.bincount(leaf, slope, 2**depth) for slope in slopes
            )
            leaves = np.round(
                _LEARNING_RATE * gradient / (curvature + _L2_LEAF_PENALTY), 6
            )
            log_odds += leaves[leaf]
            trees.append(Tree(*np.transpose(chosen).tolist(), leaves.tolist()))
        return cls(tuple(trees), depth)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of each row of features."""
        total = np.zeros(len(rows))
        for tree in self.trees:
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                values = rows[np.arange(len(rows)), np.take(tree.features, node)]
                node = 2 * node + 1 + (values > np.take(tree.cuts, node))
            total += np.take(tree.leaves, node - len(tree.cuts))
        return total

    def log_odds(self, features: Column) -> Column:
        """``predict`` for a column of feature arrays."""

        def add(total: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                right = F.get(features, F.get(tree["features"], node)) > F.get(
                    tree["cuts"], node
                )
                return 2 * node + 1 + right.cast("int")

            leaf = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
            return total + F.get(tree["leaves"], leaf - (2**self.depth - 1))

        layout = StructType.fromDDL(
            "features array<int>, cuts array<int>, leaves array<double>"
        )
        return F.aggregate(
            array_literal(map(asdict, self.trees), layout), F.lit(0.0), add
        )


def _find_best_split(rows: np.ndarray, slopes: np.ndarray) -> tuple[int, int]:
    """The feature and cut that lower the loss most, or a cut that no row exceeds."""

    def gain(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        return gradient**2 / (curvature + _L2_LEAF_PENALTY)

    whole = slopes.sum(axis=1, keepdims=True)
    best = (0, _NO_SPLIT_THRESHOLD)
    to_beat = gain(*whole).item() + _MIN_SPLIT_GAIN
    for feature, values in enumerate(rows.T):
        below = np.cumsum([np.bincount(values, slope, 1) for slope in slopes], axis=1)
        gains = np.round(gain(*below) + gain(*(whole - below)), 6)
        if gains.max() > to_beat:
            best = (feature, gains.argmax())
            to_beat = gains.max()
    return best
