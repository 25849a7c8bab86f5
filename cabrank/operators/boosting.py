"""Distributed gradient boosting with log loss and early stopping on held-out AUC.

MLlib's gradient-boosted trees are unsuitable here: they reject nulls, do not support early stopping on
AUC or with patience, differ in structure from the stored models, and run one job per level of every tree.

Training is a sequence of Spark aggregations, and only the aggregates are collected to the driver:

1. Make a train/test split and choose candidate borders (split thresholds) from the training value counts.
2. Bin the features by those borders and aggregate the rows per bin. With only a few features, the size
   of the result depends on the borders rather than on the row count.
3. Grow trees from histograms of the binned data, one pass per tree, until early stopping triggers.

The result is deterministic for given rows and seed, regardless of row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabrank.functions.numbers import sum_columns, total
from cabrank.operators.borders import compute_candidate_borders, group_by_borders
from cabrank.operators.ensemble import Ensemble
from cabrank.operators.metrics import find_early_stopping_point
from cabrank.operators.splitting import SEED, TEST_FRACTION, compute_split_counts
from cabrank.operators.tree_growing import TRAIN_COUNTS, TreeGrower
from cabrank.sources.files import materialize


@dataclass(frozen=True)
class BoostingOptions:
    max_trees: int = 200
    depth: int = 6
    learning_rate: float = 0.05
    patience: int = 20
    test_share: float = TEST_FRACTION
    seed: int = SEED
    borders_per_feature: int = 32
    leaf_penalty: float = 3.0

    def __post_init__(self):
        for name in (
            "max_trees",
            "depth",
            "learning_rate",
            "patience",
            "borders_per_feature",
            "leaf_penalty",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, truncated to its best iteration, and its training metrics.

    ``train_losses`` and ``test_areas`` (AUC) have one entry per tree grown before training stopped.
    ``held_out`` contains the model's features with the held-out ``positives`` and ``negatives`` counts.
    """

    model: Ensemble
    train_rows: int
    test_rows: int
    positives: int
    train_losses: list[float]
    test_areas: list[float | None]
    held_out: DataFrame


def train_classifier(
    examples: DataFrame,
    features: Sequence[str],
    label_col: str,
    options: BoostingOptions = BoostingOptions(),
) -> TrainingResult:
    """Train a binary classifier on nullable numeric ``features`` and the 0/1 labels in ``label_col``."""
    examples = examples.select(
        *(col(name).cast("float") for name in features), label_col
    )
    split = materialize(
        compute_split_counts(examples, label_col, options.test_share, options.seed)
    )
    borders = compute_candidate_borders(
        split, features, "train", options.borders_per_feature
    )
    counts = {
        "train_positives": col("train") * col(label_col),
        "train_negatives": col("train") * (1 - col(label_col)),
        "positives": col("test") * col(label_col),
        "negatives": col("test") * (1 - col(label_col)),
    }
    binned = materialize(
        group_by_borders(
            split, borders, *(total(expr).alias(name) for name, expr in counts.items())
        )
    )

    totals = binned.agg(*sum_columns(*counts)).first()
    train_rows = totals.train_positives + totals.train_negatives
    if not train_rows:
        raise ValueError("there are no rows to train on")
    prior_log_odds = math.log(
        (totals.train_positives + 0.5) / (totals.train_negatives + 0.5)
    )

    grower = TreeGrower(
        [*borders.values()],
        options.depth,
        options.learning_rate,
        options.leaf_penalty,
        options.seed,
    )
    trees, losses, auc_scores = [], [], []
    with closing(grower.grow(binned, prior_log_odds)) as boosting_rounds:
        for tree, loss, auc in boosting_rounds:
            trees.append(tree)
            losses.append(loss / train_rows)
            auc_scores.append(auc)
            best_iteration, _ = find_early_stopping_point(auc_scores, options.patience)
            if len(trees) == min(best_iteration + options.patience, options.max_trees):
                break
    return TrainingResult(
        model=Ensemble(tuple(features), tuple(trees[:best_iteration])),
        train_rows=train_rows,
        test_rows=totals.positives + totals.negatives,
        positives=totals.train_positives + totals.positives,
        train_losses=losses,
        test_areas=auc_scores,
        held_out=binned.filter("positives + negatives > 0").drop(*TRAIN_COUNTS),
    )
