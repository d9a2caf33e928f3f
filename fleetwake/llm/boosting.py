"""Gradient-boosted decision trees for binary classification, trained and applied with DataFrame operations only.

Trees grow level by level from histograms of the log loss's gradients, with the gain and leaf values of
Chen and Guestrin (2016). Each level takes one aggregation, and only the histogram is collected to the driver.
A trained model is a plain SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    percentile,
    posexplode,
    when,
)

from fleetwake.workspace import materialize

_L2 = 1.0
_MIN_GAIN = 1e-3


class _Split(NamedTuple):
    gain: float
    feature: int
    cut: float
    steps: tuple[float, float]


@dataclass(frozen=True)
class Tree:
    """A decision tree rooted at node 1. Rows with ``feature <= cut`` go from node n to 2n, and others to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self.sql(leaf_sql, 2 * node)}, {self.sql(leaf_sql, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, computed from the feature columns."""
        tree_exprs = (
            tree.sql(lambda node: f"{tree.values[node]!r}D") for tree in self.trees
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.prior!r}D", *tree_exprs]))))


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 10,
    depth: int = 3,
    bins: int = 32,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit a model to numeric features and a boolean label. A null feature is treated as greater than any number.

    With no training rows, the model predicts 0.5. Training stops early once no split exceeds the minimum gain.
    """
    percentages = [i / bins for i in range(1, bins)]
    quantiles = (percentile(col(name).cast("double"), percentages) for name in features)
    n_rows, n_positives, *bin_edges = train_df.agg(
        count(label), count_if(label), *quantiles
    ).first()
    model = BoostedTrees(math.log((n_positives + 1) / (n_rows - n_positives + 1)))
    binned = train_df.groupBy(
        *(
            _round_up_to_bin_edge(name, edges or [])
            for name, edges in zip(features, bin_edges)
        )
    ).agg(count(label).alias("_rows"), count_if(label).alias("_positives"))
    binned = materialize(binned.hint("rebalance"), "bins")
    for _ in range(trees):
        tree = Tree()
        for level in range(depth):
            best_splits = dict(
                _find_best_splits(
                    _build_gradient_histogram(binned, features, model, tree, level)
                )
            )
            for node, split in best_splits.items():
                tree.splits[node] = (features[split.feature], split.cut)
                tree.values.update(
                    {
                        2 * node + side: learning_rate * step
                        for side, step in enumerate(split.steps)
                    }
                )
            if not best_splits:
                break
        if not tree.splits:
            break
        model = BoostedTrees(model.prior, (*model.trees, tree))
    return model


def _round_up_to_bin_edge(feature: str, bin_edges: Sequence[float]) -> Column:
    """Return the smallest bin edge at or above the value. Both fall on the same side of every split."""
    cases = (when(col(feature) <= edge, edge) for edge in sorted(set(bin_edges)))
    return coalesce(*cases, lit(math.inf)).alias(feature)


def _build_gradient_histogram(
    binned: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    tree: Tree,
    level: int,
) -> list[Row]:
    """Sum negative gradients (``pull``) and Hessians (``mass``) by node, feature and bin for one tree level.

    Collects at most ``2 ** level * features * bins`` rows.
    """
    n_rows, prob = col("_rows"), col("_chance")
    neg_grad = col("_positives") - n_rows * prob
    hess = n_rows * prob * (1 - prob)
    histogram = (
        binned.withColumns(
            {"_chance": model.probability(), "_node": expr(tree.sql(str))}
        )
        .filter(col("_node") >= 2**level)
        .select(
            "_node",
            "_chance",
            "_rows",
            "_positives",
            posexplode(array(*features)).alias("feature", "cut"),
        )
        .groupBy(col("_node").alias("node"), "feature", "cut")
        .agg(F.sum(neg_grad).alias("pull"), F.sum(hess).alias("mass"))
    )
    return sorted(histogram.coalesce(1).collect())


def _find_best_splits(histogram: list[Row]) -> Iterator[tuple[int, _Split]]:
    """Yield each node's highest-gain split, breaking ties by first feature and then lowest threshold."""
    for node, rows in groupby(histogram, lambda row: row.node):
        splits = [
            split
            for _, bins in groupby(rows, lambda row: row.feature)
            for split in _iter_candidate_splits(list(bins))
        ]
        if (
            splits
            and (best := max(splits, key=lambda split: round(split.gain, 6))).gain
            > _MIN_GAIN
        ):
            yield node, best


def _iter_candidate_splits(bins: list[Row]) -> Iterator[_Split]:
    neg_grad = sum(row.pull for row in bins)
    hess = sum(row.mass for row in bins)
    left_neg_grad = left_hess = 0.0
    for row in bins[:-1]:
        left_neg_grad = left_neg_grad + row.pull
        left_hess = left_hess + row.mass
        left_value = left_neg_grad / (left_hess + _L2)
        right_value = (neg_grad - left_neg_grad) / (hess - left_hess + _L2)
        gain = (
            left_value * left_neg_grad
            + right_value * (neg_grad - left_neg_grad)
            - neg_grad**2 / (hess + _L2)
        )
        yield _Split(
            gain, row.feature, row.cut, (round(left_value, 9), round(right_value, 9))
        )
