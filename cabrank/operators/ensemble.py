"""Boosted symmetric (oblivious) tree ensembles, with batch scoring from Python or SQL.

In a symmetric tree, all nodes at a level share one split condition, so a row's split outcomes form the
bits of its leaf index. Scoring therefore takes only a few array operations per Arrow batch. As a single
SQL expression, a 200-tree model would be far too large for Spark's code generator.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SQL_FUNCTION_NAME = "model_log_odds"

_ROWS_PER_CHUNK = 20_000


class Tree(NamedTuple):
    """A symmetric tree. Level ``i`` adds ``2**i`` to the leaf index if input ``features[i]`` exceeds ``borders[i]``."""

    features: tuple[int, ...] = ()
    borders: tuple[float, ...] = ()
    leaves: tuple[float, ...] = ()


class TreeEvaluator:
    """Evaluates trees on a matrix of shape ``(n_features, n_samples)``.

    NaN represents null and never exceeds a border. Trees often share splits, so split results are cached.
    """

    def __init__(self, inputs: np.ndarray):
        self._inputs = inputs
        self._digits: dict[tuple[int, int, float], np.ndarray] = {}

    def leaf_numbers(self, tree: Tree) -> np.ndarray:
        leaf_indices = np.zeros(
            self._inputs.shape[1], np.min_scalar_type(2 ** len(tree.features) - 1)
        )
        for split in zip(count(), tree.features, tree.borders):
            if split not in self._digits:
                level, feature, border = split
                exceeds_border = self._inputs[feature] > border
                self._digits[split] = (
                    exceeds_border.astype(np.min_scalar_type(2**level)) * 2**level
                )
            leaf_indices += self._digits[split]
        return leaf_indices

    def values(self, tree: Tree) -> np.ndarray:
        # Leaf indices are always in range; "clip" is used only because it is the fastest mode of ``take``.
        return np.array(tree.leaves).take(self.leaf_numbers(tree), mode="clip")


@dataclass(frozen=True)
class Ensemble:
    """A binary classifier whose log-odds are the sum of its tree outputs, added in order.

    ``features`` names the inputs by position. ``preparation`` is saved with the model and holds the
    preprocessing parameters needed to reproduce the features used in training.
    """

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    preparation: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        for tree_number, tree in enumerate(self.trees, start=1):
            depth = len(tree.features)
            if len(tree.borders) != depth or len(tree.leaves) != 2**depth:
                raise ValueError(
                    f"tree {tree_number} of depth {depth} needs {depth} borders, {2**depth} leaves"
                )
            if not all(0 <= feature < len(self.features) for feature in tree.features):
                raise ValueError(
                    f"tree {tree_number} tests a feature that the model does not have"
                )

    def cut(self, n_trees: int) -> Ensemble:
        """Return the model truncated to its first ``n_trees`` trees."""
        return replace(self, trees=self.trees[:n_trees])

    def stages(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative log-odds after each tree for an ``(n_features, n_samples)`` matrix."""
        return accumulate(map(TreeEvaluator(inputs).values, self.trees))

    def evaluate(self, inputs: np.ndarray) -> np.ndarray:
        """Return the full ensemble's log-odds for an ``(n_features, n_samples)`` matrix."""
        self._expect(len(inputs))
        log_odds = np.zeros(inputs.shape[1])
        for start in range(0, len(log_odds), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            log_odds[chunk] = sum(
                map(TreeEvaluator(inputs[:, chunk]).values, self.trees)
            )
        return log_odds

    def log_odds(self, *inputs: Column | str) -> Column:
        """Return a column with each row's log-odds. Inputs default to the columns named in ``features``."""
        inputs = inputs or self.features
        self._expect(len(inputs))

        @arrow_udf("double")
        def log_odds(*columns: pa.Array) -> pa.Array:
            return pa.array(self.evaluate(feature_matrix(columns)))

        return log_odds(*inputs)

    def _expect(self, n_inputs: int) -> None:
        if n_inputs != len(self.features):
            raise ValueError(
                f"the model takes {len(self.features)} features {self.features}, not {n_inputs}"
            )


def feature_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric Arrow columns as the rows of a float32 matrix, converting null to NaN."""
    float_columns = (column.cast(pa.float32(), safe=False) for column in columns)
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in float_columns], np.float32
    )


def register_sql_function(
    spark: SparkSession, models: Mapping[str, Ensemble], name: str = SQL_FUNCTION_NAME
) -> None:
    """Register the SQL UDF ``model_log_odds('<model name>', feature, ...)``, which takes features by position."""
    models = dict(models)

    @arrow_udf("double")
    def model_log_odds(model_names: pa.Array, *columns: pa.Array) -> pa.Array:
        encoded_names = model_names.dictionary_encode(null_encoding="encode")
        log_odds = np.empty(len(model_names))
        for model_index, model_name in enumerate(encoded_names.dictionary.to_pylist()):
            if model_name not in models:
                raise ValueError(
                    f"unknown model {model_name!r}; {name} knows {sorted(models)}"
                )
            row_mask = encoded_names.indices.to_numpy() == model_index
            inputs = feature_matrix([column.filter(row_mask) for column in columns])
            log_odds[row_mask] = models[model_name].evaluate(inputs)
        return pa.array(log_odds)

    spark.udf.register(name, model_log_odds)
