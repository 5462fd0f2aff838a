"""Gradient-boosted decision trees, trained with Spark aggregations and evaluated as plain SQL."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.workspace import cached

# Gradients are summed as fixed-point integers so that the order of addition can't change a split.
_FIXED_POINT_SCALE = 1_000_000
_L2_PENALTY = 1.0 * _FIXED_POINT_SCALE
_MIN_GAIN = 0.5 * _FIXED_POINT_SCALE


@dataclass
class Tree:
    """A binary decision tree rooted at node 1.

    Node `n` routes values at or below its threshold to child `2n` and all others to `2n + 1`.
    """

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, outputs: Mapping[int, str] | None = None, node: int = 1) -> str:
        """Build a SQL expression for the output of a row's leaf, which defaults to the leaf id."""
        if node not in self.splits:
            return outputs[node] if outputs else str(node)
        feature, threshold = self.splits[node]
        left = self.sql(outputs, 2 * node)
        right = self.sql(outputs, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    """A binary classifier whose log odds are an intercept plus one leaf value from each tree."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the model's feature columns."""
        terms = [
            t.sql({n: f"{value!r}D" for n, value in t.values.items()})
            for t in self.trees
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.base!r}D", *terms]))))


def fit_boosted_trees(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    n_trees: int,
    depth: int,
    learning_rate: float,
) -> BoostedTrees:
    """Fit a classifier by Newton boosting on the logistic loss, with one aggregation per tree level.

    Gradients are summed by leaf, feature and value, and only those sums are collected to the
    driver. Features must therefore be numeric, low-cardinality and non-null. Empty input gives a
    model that always predicts 0.5.
    """
    target = F.col(label_col).cast("int")
    with cached(
        df.groupBy(*feature_cols, label_col)
        .count()
        .coalesce(_choose_num_partitions(df))
    ) as weighted_df:
        counts = dict(weighted_df.groupBy(label_col).agg(F.sum("count")).collect())
        model = BoostedTrees(
            math.log((counts.get(True, 0) + 1) / (counts.get(False, 0) + 1))
        )
        for _ in range(n_trees if len(counts) == 2 else 0):
            predicted, weight = F.col("_predicted"), F.col("count") * _FIXED_POINT_SCALE
            gradients = weighted_df.withColumn(
                "_predicted", model.probability()
            ).select(
                *feature_cols,
                ((predicted - target) * weight).cast("bigint").alias("_gradient"),
                (predicted * (1 - predicted) * weight)
                .cast("bigint")
                .alias("_curvature"),
            )
            tree = _grow_tree(gradients, feature_cols, depth, learning_rate)
            if not tree.splits:
                break
            model.trees.append(tree)
    return model


def _choose_num_partitions(df: DataFrame) -> int:
    """Return a small partition count, since task startup would dominate the many repeated scans."""
    return min(4, df.sparkSession.sparkContext.defaultParallelism)


def _grow_tree(
    gradients: DataFrame, feature_cols: Sequence[str], depth: int, learning_rate: float
) -> Tree:
    tree, leaves = Tree(), [1]
    values = F.posexplode(F.array(*feature_cols).cast("array<double>")).alias(
        "feature", "value"
    )
    for _ in range(depth):
        gradient_sums = (
            gradients.select(
                F.expr(tree.sql()).alias("leaf"), values, "_gradient", "_curvature"
            )
            .filter(F.col("leaf").isin(leaves))
            .groupBy("leaf", "feature", "value")
            .agg(F.sum("_gradient"), F.sum("_curvature"))
            .coalesce(_choose_num_partitions(gradients))
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for leaf, feature_index, *bin_stats in sorted(gradient_sums.collect()):
            histograms[leaf][feature_cols[feature_index]].append(bin_stats)
        leaves = []
        for leaf, feature_histograms in histograms.items():
            if best_split := _find_best_split(feature_histograms):
                tree.splits[leaf], child_sums = best_split
                for child, (gradient, hessian) in enumerate(child_sums, start=2 * leaf):
                    tree.values[child] = (
                        -learning_rate * gradient / (hessian + _L2_PENALTY)
                    )
                    leaves.append(child)
        if not leaves:
            break
    return tree


def _find_best_split(
    feature_histograms: Mapping[str, list[list]],
) -> tuple[tuple[str, float], list[tuple[int, int]]] | None:
    """Return the highest-gain (feature, threshold) and each child's gradient and Hessian sums.

    Return None if no split exceeds the minimum gain.
    """

    def score_leaf(gradient: int, hessian: int) -> float:
        return gradient**2 / (hessian + _L2_PENALTY)

    best_split, best_gain = None, _MIN_GAIN
    for feature, histogram in feature_histograms.items():
        _, total_gradient, total_hessian = map(sum, zip(*histogram))
        left = (0, 0)
        for (value, gradient, hessian), (next_value, _, _) in pairwise(histogram):
            left = (left[0] + gradient, left[1] + hessian)
            right = (total_gradient - left[0], total_hessian - left[1])
            gain = (
                score_leaf(*left)
                + score_leaf(*right)
                - score_leaf(total_gradient, total_hessian)
            )
            if gain > best_gain:
                best_split = ((feature, (value + next_value) / 2), [left, right])
                best_gain = gain
    return best_split
