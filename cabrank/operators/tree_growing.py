"""Train gradient-boosted symmetric trees with one Spark pass per tree.

Growing one tree at a time would take a pass per level. Instead, training is pipelined: ``depth``
partial trees (``drafts``) are in progress at once, one level apart. A pass aggregates a gradient
histogram for each, which adds a level to all of them and completes the oldest. Upper levels are thus
chosen from slightly stale gradients, while leaf values always use current ones. The task that merges
the histograms also chooses the splits, so a pass returns only a few kilobytes.

Leaf values are integer multiples of ``LEAF_STEP``. Scores are therefore integers, their histogram is a
complete ranking, and the same pass yields the exact held-out AUC without a sort.

Splits and leaves use the second-order rule of Chen and Guestrin, "XGBoost: A Scalable Tree Boosting
System" (KDD 2016).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cabrank.operators.ensemble import TreeEvaluator, Tree, feature_matrix
from cabrank.operators.metrics import CLASS_COUNT_COLUMNS, histogram_auc
from cabrank.operators.shards import FinalizedAggregation, Shards

TRAIN_COUNTS = ("train_positives", "train_negatives")

# Quantization step for leaf values, in log-odds.
LEAF_STEP = 2.0**-12

# Losses and gradients are quantized at this scale, so that their sums are exact in any order.
_QUANTIZATION_SCALE = 2.0**20

# Cached scores are refreshed after this many trees. In between, each pass applies the newer trees on the fly.
_TREES_PER_REFRESH = 16

# Maximum absolute leaf value, before the learning rate is applied. It also bounds the score histogram.
_MAX_LEAF_VALUE = 4.0

# A shard has two batches, for training and held-out rows. A batch is four arrays with a column per
# group of rows: feature bins, score in ``LEAF_STEP`` units, positive count and negative count.
_BinnedBatch = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Splitter:
    """Executor-side split selection. Here tree borders are bin indices and leaves are in ``LEAF_STEP`` units."""

    borders: Sequence[Sequence[float]]
    depth: int
    learning_rate: float
    leaf_penalty: float
    seed: int

    @property
    def _bin_counts(self) -> list[int]:
        return [len(feature_borders) + 1 for feature_borders in self.borders]

    def advance(
        self,
        drafts: list[Tree],
        test_scores: range,
        rng: np.random.Generator,
        totals: list[np.ndarray],
    ) -> tuple[float, float | None, list[tuple], range, np.random.Generator]:
        """Return this pass's loss and AUC, plus the partial trees, held-out score range and RNG for the next.

        Trees are returned as plain tuples, because an executor has only a copy of their class.
        """
        test_counts, loss, *histograms = totals
        drafts = [
            self._deepen(draft, histogram, rng)
            for draft, histogram in zip(drafts, histograms)
        ]
        if len(drafts) == self.depth:
            test_scores = _reachable_score_range(test_scores, test_counts, drafts[0])
        return (
            float(loss),
            histogram_auc(*test_counts),
            [*map(tuple, drafts)],
            test_scores,
            rng,
        )

    def _deepen(
        self, draft: Tree, histogram: np.ndarray, rng: np.random.Generator
    ) -> Tree:
        """Return the partial tree extended by the highest-gain split, with recomputed leaf values."""
        candidates = []
        for feature, feature_histogram in enumerate(
            np.split(histogram, np.cumsum(self._bin_counts)[:-1], axis=1)
        ):
            left_sums = feature_histogram.cumsum(axis=1)[:, :-1]
            gradient, hessian = np.concatenate(
                [left_sums, feature_histogram.sum(axis=1, keepdims=True) - left_sums],
                axis=2,
            )
            leaf_values = np.clip(
                gradient / (hessian + self.leaf_penalty),
                -_MAX_LEAF_VALUE,
                _MAX_LEAF_VALUE,
            )
            # Noise on the scale of a chance gain decorrelates partial trees that see the same gradients.
            gains = (gradient * leaf_values).sum(axis=1) + rng.standard_normal(
                len(leaf_values)
            )
            split_bin = int(gains.argmax())
            candidates.append(
                (gains[split_bin], feature, split_bin, leaf_values[split_bin])
            )
        _, feature, split_bin, leaf_values = max(candidates)
        quantized_leaves = np.rint(leaf_values * self.learning_rate / LEAF_STEP).astype(
            int
        )
        return Tree(
            (*draft.features, feature),
            (*draft.borders, split_bin),
            tuple(quantized_leaves.tolist()),
        )


class TreeGrower(_Splitter):
    """Runs the training passes and converts completed trees to feature-value borders and log-odds leaves."""

    def grow(
        self, groups: DataFrame, prior: float
    ) -> Iterator[tuple[Tree, float, float | None]]:
        """Yield trees until closed, each with the total training loss and the held-out AUC after adding it.

        ``groups`` has the feature columns first, then the training and the held-out class counts.
        The first tree includes the ``prior`` log-odds.
        """
        rng = np.random.default_rng(self.seed)
        base_score = round(prior / LEAF_STEP)
        uncached = [Tree(leaves=(base_score,))]
        drafts = []
        completed_tree = None
        splitter = _Splitter(**vars(self))
        test_scores = range(base_score, base_score + 1)
        with Shards(groups, partial(_decode_shard, self.borders)) as shards:
            while True:
                if len(uncached) >= _TREES_PER_REFRESH:
                    shards.update(partial(_apply_trees, uncached))
                    uncached = []
                drafts.append(Tree())
                compute_stats = partial(
                    _compute_shard_stats,
                    self._bin_counts,
                    uncached,
                    drafts,
                    test_scores,
                )
                finalize = partial(splitter.advance, drafts, test_scores, rng)
                loss, auc, draft_tuples, test_scores, rng = shards.sum(
                    FinalizedAggregation(compute_stats, finalize)
                )
                if completed_tree:
                    yield self._in_real_units(completed_tree, base_score), loss, auc
                    base_score = 0

                drafts = [Tree(*fields) for fields in draft_tuples]
                if len(drafts) == self.depth:
                    completed_tree = drafts.pop(0)
                    uncached.append(completed_tree)

    def _in_real_units(self, tree: Tree, base_score: int) -> Tree:
        borders = tuple(
            self.borders[feature][split_bin]
            for feature, split_bin in zip(tree.features, tree.borders)
        )
        return Tree(
            tree.features,
            borders,
            tuple((base_score + leaf_value) * LEAF_STEP for leaf_value in tree.leaves),
        )


def _decode_shard(
    borders: Sequence[Sequence[float]], groups: pa.Table
) -> list[_BinnedBatch]:
    features = feature_matrix(groups.columns[: len(borders)])
    bins = np.array(
        [
            np.searchsorted(np.float32(feature_borders), values)
            for feature_borders, values in zip(borders, features)
        ]
    )
    bins = bins.astype(np.min_scalar_type(max(map(len, borders))))
    batches = []
    for count_cols in (TRAIN_COUNTS, CLASS_COUNT_COLUMNS):
        positives, negatives = (
            groups[name].to_numpy().astype(np.float64) for name in count_cols
        )
        has_rows = positives + negatives > 0
        scores = np.zeros(has_rows.sum(), np.int64)
        batches.append(
            (
                bins.compress(has_rows, axis=1),
                scores,
                positives[has_rows],
                negatives[has_rows],
            )
        )
    return batches


def _compute_shard_stats(
    bin_counts: list[int],
    uncached: list[Tree],
    drafts: list[Tree],
    test_scores: range,
    shard: list[_BinnedBatch],
) -> list[np.ndarray]:
    """Return a shard's held-out counts by (class, score), its training loss, and a histogram per partial tree."""
    train_batch, test_batch = _apply_trees(uncached, shard)
    loss, gradient, hessian = _compute_loss_and_derivatives(train_batch)
    bins = train_batch[0]
    evaluator = TreeEvaluator(bins)

    def build_histogram(draft: Tree) -> np.ndarray:
        """Return sums indexed by (gradient or Hessian, bin, leaf), with all features' bins concatenated."""
        leaf_indices = evaluator.leaf_numbers(draft)
        num_leaves = 2 ** len(draft.features)
        feature_histograms = []
        for feature_bins, num_bins in zip(bins, bin_counts):
            flat_indices = feature_bins.astype(np.intp) * num_leaves + leaf_indices
            feature_histograms.append(
                [
                    np.bincount(flat_indices, values, num_bins * num_leaves)
                    for values in (gradient, hessian)
                ]
            )
        return np.concatenate(feature_histograms, axis=1).reshape(2, -1, num_leaves)

    return [
        _count_by_score(test_batch, test_scores),
        loss,
        *map(build_histogram, drafts),
    ]


def _apply_trees(
    trees: Sequence[Tree], shard: list[_BinnedBatch]
) -> list[_BinnedBatch]:
    return [
        (bins, sum(map(TreeEvaluator(bins).values, trees), scores), *counts)
        for bins, scores, *counts in shard
    ]


def _compute_loss_and_derivatives(
    batch: _BinnedBatch,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, and each group's negative gradient and Hessian."""
    _, scores, positives, negatives = batch
    # Scores span a small integer range, so a lookup table avoids evaluating expensive functions per group.
    min_score = scores.min(initial=0)
    log_odds = np.arange(min_score, scores.max(initial=0) + 1) * LEAF_STEP
    losses = np.logaddexp(0.0, [-log_odds, log_odds])
    lookup_table = (
        np.rint(
            np.array([*losses, np.exp(-losses[0]), np.exp(-losses.sum(axis=0))])
            * _QUANTIZATION_SCALE
        )
        / _QUANTIZATION_SCALE
    )
    loss_if_positive, loss_if_negative, probability, variance = lookup_table.take(
        scores - min_score, axis=1, mode="clip"
    )

    row_counts = positives + negatives
    return (
        positives @ loss_if_positive + negatives @ loss_if_negative,
        positives - row_counts * probability,
        row_counts * variance,
    )


def _count_by_score(batch: _BinnedBatch, score_range: range) -> np.ndarray:
    _, scores, *class_counts = batch
    counts = np.array(
        [
            np.bincount(scores - score_range.start, weights, len(score_range))
            for weights in class_counts
        ]
    )
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _reachable_score_range(score_range: range, counts: np.ndarray, tree: Tree) -> range:
    """Return the range of scores that rows in the ``counts`` histogram can have after adding ``tree``."""
    observed_scores = np.flatnonzero(counts.any(axis=0)) + score_range.start
    return (
        range(
            observed_scores[0] + min(tree.leaves),
            observed_scores[-1] + max(tree.leaves) + 1,
        )
        if len(observed_scores)
        else score_range
    )
