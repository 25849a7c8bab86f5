"""Evaluation metrics for a binary classifier.

All metrics work on *score counts*: pre-aggregated rows with a ``score`` and its number of
``positives`` and ``negatives``. Callers aggregate as early as they can and never expand duplicate
rows or joined pairs. A score may still occur in several rows, but one task processes all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    try_divide,
)

from cabrank.functions.numbers import round_half_even, scale_and_round, sum_columns
from cabrank.operators.ensemble import Ensemble, feature_matrix
from cabrank.sources.inputs import create_local_df

CLASS_COUNT_COLUMNS = ("positives", "negatives")
CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "true_negatives",
    "false_negatives",
)

# A case is predicted positive when its probability is strictly above this.
DECISION_THRESHOLD = 0.5
PROBABILITY_DECIMALS = 4

# Scores are probabilities or log-odds. They are ranked within narrow bands, one band per task, and
# scores beyond the limit fall into the outermost bands.
_BANDS_PER_UNIT = 512
_BAND_LIMIT = 64.0


def class_counts(label_col: str) -> list[Column]:
    """Return the aggregate expressions that count the positives and negatives of a 0/1 label."""
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def _confusion_counts(threshold: float) -> dict[str, Column]:
    predicted = (col("score") > threshold).cast("int")
    positives = col("positives")
    negatives = col("negatives")
    counts = (
        positives * predicted,
        negatives * predicted,
        negatives * (1 - predicted),
        positives * (1 - predicted),
    )
    return dict(zip(CONFUSION_COLUMNS, counts))


def _accuracy() -> Column:
    return expr(
        f"try_divide(true_positives + true_negatives, {' + '.join(CONFUSION_COLUMNS)})"
    )


def confusion_matrix(
    score_counts: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the four confusion matrix counts and the ``accuracy``, which is null if there are no cases."""
    totals = score_counts.withColumns(_confusion_counts(threshold)).agg(
        *sum_columns(*CONFUSION_COLUMNS)
    )
    return totals.withColumn("accuracy", _accuracy())


def roc_auc(
    score_counts: DataFrame, by: Sequence[str] = (), also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half; null if a class is missing.

    The AUC is derived from ``_lead``: the number of concordant minus discordant positive-negative
    pairs. This is computed within narrow score bands, then across the bands, so no task sorts a
    whole group. Decimal arithmetic keeps the counts exact.
    """

    def aggregate_concordance(
        df: DataFrame, keys: Sequence[str], order_col: str
    ) -> DataFrame:
        # The window frame includes ties, which add the same amount to both products and cancel out.
        cumulative_window = Window.partitionBy(*keys).orderBy(order_col)
        concordant = col("positives").cast("decimal(19)") * F.sum("negatives").over(
            cumulative_window
        )
        discordant = col("negatives").cast("decimal(19)") * F.sum("positives").over(
            cumulative_window
        )
        with_concordance = df.withColumn(
            "_lead", col("_lead") + concordant - discordant
        )
        return with_concordance.groupBy(*keys).agg(
            *sum_columns(*CLASS_COUNT_COLUMNS, "_lead", *also_sum)
        )

    clamped_score = least(greatest("score", lit(-_BAND_LIMIT)), lit(_BAND_LIMIT))
    banded = score_counts.withColumns(
        {"_band": floor(clamped_score * _BANDS_PER_UNIT), "_lead": lit(0)}
    )
    totals = aggregate_concordance(
        aggregate_concordance(banded, ["_band", *by], "score"), by, "_band"
    )
    num_pairs = col("positives").cast("decimal(19)") * col("negatives")
    auc = try_divide(
        (num_pairs + col("_lead")).cast("double"), num_pairs.cast("double") * 2
    )
    return totals.withColumn("roc_auc", auc).drop("_lead")


def histogram_auc(positives: np.ndarray, negatives: np.ndarray) -> float | None:
    """Compute the ROC AUC from class counts in ascending score order, using arbitrary-precision integers."""
    counts = np.array([positives, negatives], np.int64)
    positives, negatives = counts[:, counts.any(axis=0)].astype(object)
    denominator = 2 * positives.sum() * negatives.sum()
    return (
        positives @ (2 * negatives.cumsum() - negatives) / denominator
        if denominator
        else None
    )


def approximate_roc_auc(
    score_counts: DataFrame, tolerance: float = 0.002, num_bins: int = 4096
) -> DataFrame:
    """Estimate the ROC AUC from one histogram of probabilities, guaranteed to be within ``tolerance``.

    Only pairs that share a bin but not a score introduce error, half a pair each. If there are too
    many of those, fall back to the exact AUC.
    """
    mixed = (F.min("score") < F.max("score")).alias("mixed")
    per_bin = score_counts.groupBy(floor(col("score") * num_bins).alias("bin")).agg(
        *sum_columns(*CLASS_COUNT_COLUMNS), mixed
    )
    histogram = per_bin.toArrow().sort_by("bin")
    positives, negatives, is_mixed = (
        histogram[name].to_numpy() for name in (*CLASS_COUNT_COLUMNS, "mixed")
    )
    row = (
        int(positives.sum()),
        int(negatives.sum()),
        histogram_auc(positives, negatives),
    )
    if np.sum(0.5 * positives * negatives * is_mixed) > tolerance * row[0] * row[1]:
        return roc_auc(score_counts)
    column_types = {"positives": "bigint", "negatives": "bigint", "roc_auc": "double"}
    return create_local_df(score_counts.sparkSession, [row], column_types)


def quality_report(
    score_counts: DataFrame,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute ``cases``, class and confusion counts, mean score, accuracy and AUC per group in one pass."""
    num_cases = col("positives") + col("negatives")
    measures = {
        **_confusion_counts(threshold),
        "_score_sum": col("score").cast("double") * num_cases,
    }
    report = roc_auc(score_counts.withColumns(measures), by, also_sum=list(measures))
    derived_columns = {
        "cases": num_cases,
        "mean_score": try_divide("_score_sum", num_cases),
        "accuracy": _accuracy(),
    }
    return report.withColumns(derived_columns).drop("_score_sum")


def probability_bucket(probability: Column | str) -> Column:
    """Round a stored probability to the nearest tenth, with ties to even.

    Rounding to 4 decimals first makes 0.35 an exact tie, which its float representation is not.
    """
    return (
        rint(
            scale_and_round(probability, PROBABILITY_DECIMALS)
            / 10.0 ** (PROBABILITY_DECIMALS - 1)
        )
        / 10.0
    )


def calibration(score_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the number of ``trips`` and the actual positive rate per probability bucket."""
    buckets = score_counts.groupBy(
        *by, probability_bucket("score").alias("prob_bucket")
    ).agg(*sum_columns(*CLASS_COUNT_COLUMNS))
    num_cases = col("positives") + col("negatives")
    positive_rate = round_half_even(col("positives") / num_cases, 3)
    return buckets.select(
        *by,
        "prob_bucket",
        num_cases.alias("trips"),
        positive_rate.alias("actual_positive_rate"),
    )


def auc_by_tree(groups: DataFrame, model: Ensemble) -> list[float | None]:
    """Compute the exact AUC of the model truncated after each tree, in a single job.

    ``groups`` has the model's feature columns, ``positives`` and ``negatives``.
    """

    def count_classes_by_score(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, positives, negatives = batch.columns
            for tree_index, log_odds in enumerate(
                model.stages(feature_matrix(features))
            ):
                scores, score_indices = np.unique(log_odds, return_inverse=True)
                counts = (
                    np.bincount(score_indices, weights).astype(np.int64)
                    for weights in (positives, negatives)
                )
                yield pa.record_batch(
                    [np.full(len(scores), tree_index), scores, *counts], output_columns
                )

    output_columns = ["tree", "score", *CLASS_COUNT_COLUMNS]
    # A few groups expand into many rows, so repartition across all cores however small the input is.
    parallelism = groups.sparkSession.sparkContext.defaultParallelism
    repartitioned = groups.select(*model.features, *CLASS_COUNT_COLUMNS).repartition(
        parallelism
    )
    score_counts = repartitioned.mapInArrow(
        count_classes_by_score,
        "tree bigint, score double, positives bigint, negatives bigint",
    )
    aucs = dict(roc_auc(score_counts, ["tree"]).select("tree", "roc_auc").collect())
    return [aucs.get(tree_index) for tree_index in range(len(model.trees))]


def find_early_stopping_point(
    aucs: Iterable[float | None], patience: int
) -> tuple[int, int]:
    """Return the best number of trees and the number evaluated before stopping.

    The first tree counts as an improvement, as does any with a higher AUC than all earlier ones. The
    search stops after ``patience`` consecutive trees without improvement.
    """
    best_num_trees = 0
    best_auc = None
    num_evaluated = 0
    for num_evaluated, auc in enumerate(aucs, start=1):
        if num_evaluated == 1 or (auc is not None and auc > best_auc):
            best_num_trees, best_auc = num_evaluated, auc
        elif num_evaluated - best_num_trees >= patience:
            break
    return best_num_trees, num_evaluated
