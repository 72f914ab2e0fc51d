"""A small classification tree (Breiman, Friedman, Olshen and Stone, 1984) that runs as SQL.

The tree compiles to a plain ``CASE`` expression, so it can classify array elements within a row.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """Tree node that routes rows with ``feature <= threshold`` to ``low``, the rest to ``high``."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray], labels: np.ndarray, max_depth: int
) -> Tree:
    """Fit a tree by minimising Gini impurity, breaking ties in favour of earlier features.

    A tied or empty leaf predicts ``True``.
    """
    majority_class = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority_class
    splits = {
        name: _find_best_split(col, labels)
        for name, col in features.items()
        if np.ptp(col)
    }
    if not splits:
        return majority_class
    best_feature = min(splits, key=lambda name: splits[name][0])
    threshold = splits[best_feature][1]
    low, high = (
        fit_tree(
            {name: col[mask] for name, col in features.items()},
            labels[mask],
            max_depth - 1,
        )
        for mask in (
            features[best_feature] <= threshold,
            features[best_feature] > threshold,
        )
    )
    return low if low == high else Split(best_feature, threshold, low, high)


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as a boolean column."""
    if not isinstance(tree, Split):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the impurity and midpoint threshold of the split with the lowest impurity."""
    distinct, bins = np.unique(values, return_inverse=True)
    n_low = np.cumsum(np.bincount(bins))[:-1]
    pos_low = np.cumsum(np.bincount(bins, labels))[:-1]
    n_high = len(labels) - n_low
    pos_high = labels.sum() - pos_low
    impurity = pos_low * (1 - pos_low / n_low) + pos_high * (1 - pos_high / n_high)
    best_idx = impurity.argmin()
    return round(float(impurity[best_idx]), 9), float(
        distinct[best_idx : best_idx + 2].mean()
    )
