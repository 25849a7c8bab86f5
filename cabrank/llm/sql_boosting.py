"""Gradient-boosted trees, trained and scored with built-in Spark functions.

Training minimises the log loss by Newton steps on histograms (Chen and Guestrin, 2016). One
aggregation per tree level returns the gradient sums for every node, feature and bin, so the amount of
data collected to the driver is independent of the row count. A trained model is a SQL expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, percentile

from cabrank.functions.numbers import sigmoid
from cabrank.llm.staging import workspace

# Gradients are summed as fixed-point integers so that the trees do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_L2_PENALTY = 1.0
_ROWS_PER_TASK = 100_000


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node ``n`` routes a row to ``2n`` if ``feature <= threshold``, else ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf id if no ``leaf_values`` are given."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D" if leaf_values else str(node)
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(leaf_values, 2 * node)}, {self.sql(leaf_values, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    bias: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability predicted from the feature columns."""
        return sigmoid(
            expr(
                " + ".join(
                    [f"{self.bias!r}D", *(tree.sql(tree.values) for tree in self.trees)]
                )
            )
        )


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.4,
    bins: int = 16,
) -> BoostedTrees:
    """Fit a classifier for the boolean ``label`` on numeric features. Nulls are treated as larger than any number.

    Training stops early when no split reduces the loss. Empty input gives a model that predicts 0.5.
    """
    quantile_levels = [i / bins for i in range(1, bins)]
    quantiles = [
        percentile(col(name).cast("double"), quantile_levels) for name in features
    ]
    row_count, positive_count, *bin_edges = examples.agg(
        count("*"), count_if("label"), *quantiles
    ).first()
    model = BoostedTrees(
        math.log((positive_count + 1) / (row_count - positive_count + 1))
    )
    if not 0 < positive_count < row_count:
        return model

    # Replace each value with its bin's upper edge, which takes the same branches as the raw value.
    binned_cols = [
        _bin_upper_border(name, sorted(set(edges)))
        for name, edges in zip(features, bin_edges, strict=True)
    ]
    with workspace(examples.sparkSession) as stage:
        bin_counts = examples.groupBy(*binned_cols).agg(
            count("*").alias("_rows"), count_if("label").alias("_positives")
        )
        bin_counts = stage(
            bin_counts.repartition(
                num_partitions := math.ceil(row_count / _ROWS_PER_TASK)
            )
        ).coalesce(num_partitions)
        while (
            len(model.trees) < trees
            and (
                tree := _grow_tree(bin_counts, features, model, depth, learning_rate)
            ).splits
        ):
            model = BoostedTrees(model.bias, (*model.trees, tree))
    return model


def _bin_upper_border(feature: str, edges: Sequence[float]) -> Column:
    cases = " ".join(f"WHEN `{feature}` <= {edge!r}D THEN {edge!r}D" for edge in edges)
    return expr(f"CASE {cases} ELSE double('inf') END").alias(feature)


def _grow_tree(
    bin_counts: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    depth: int,
    learning_rate: float,
) -> Tree:
    scored = bin_counts.withColumn("_p", model.probability())
    features_sql = ", ".join(f"`{name}`" for name in features)
    tree = Tree()
    for level in range(depth):
        histograms = defaultdict(lambda: defaultdict(list))
        gradients = scored.selectExpr(
            f"{tree.sql()} AS node",
            f"bigint({_FIXED_POINT_SCALE} * (_positives - _rows * _p)) AS residual",
            f"bigint({_FIXED_POINT_SCALE} * _rows * _p * (1 - _p)) AS curvature",
            f"posexplode(array({features_sql})) AS (feature, border)",
        )
        sums = (
            gradients.filter(f"node >= {1 << level}")
            .groupBy("node", "feature", "border")
            .sum("residual", "curvature")
        )
        for node, feature_idx, edge, residual, hessian in sorted(sums.collect()):
            histograms[node][features[feature_idx]].append((edge, residual, hessian))
        if not histograms:
            break
        for node, by_feature in histograms.items():
            candidates = (
                split
                for name, bins in by_feature.items()
                for split in _find_candidate_splits(name, bins)
            )
            if best_split := max(candidates, key=lambda split: split[0], default=None):
                _, tree.splits[node], left_value, right_value = best_split
                tree.values |= {
                    2 * node: learning_rate * left_value,
                    2 * node + 1: learning_rate * right_value,
                }
    return tree


def _find_candidate_splits(
    feature: str, bins: list[tuple[float, int, int]]
) -> Iterator[tuple]:
    """Yield the gain, split condition and left and right Newton steps for each split above the minimum gain."""
    residual = sum(stats[1] for stats in bins)
    hessian = sum(stats[2] for stats in bins)
    left_residual = left_hessian = 0
    for threshold, bin_residual, bin_hessian in bins[:-1]:
        left_residual += bin_residual
        left_hessian += bin_hessian
        left_value = left_residual / (left_hessian + _L2_PENALTY * _FIXED_POINT_SCALE)
        right_value = (residual - left_residual) / (
            hessian - left_hessian + _L2_PENALTY * _FIXED_POINT_SCALE
        )
        gain = (
            left_value * left_residual
            + right_value * (residual - left_residual)
            - residual**2 / (hessian + _L2_PENALTY * _FIXED_POINT_SCALE)
        )
        if gain > 1:
            yield gain, (feature, threshold), left_value, right_value
