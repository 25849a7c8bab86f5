"""Feature binning and lookup-table scoring based on a tree model's borders (split thresholds).

Rows that fall in the same bin for every feature get the same score, so they can be aggregated before
scoring. If there are few enough bin combinations, all scores can be precomputed and looked up without
leaving the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    log2,
    nanvl,
)

from cabrank.operators.ensemble import Ensemble
from cabrank.operators.skew import is_estimated_small
from cabrank.session import SCORE_TABLE_SIZE

# Every number exceeds this border and null does not, so a tree can split on missing values.
_NULL_BORDER = float(np.finfo(np.float32).min)

# Values are quantized to this many significant bits, giving under 40,000 distinct values per feature.
_BORDER_BITS = 7


def get_model_borders(*models: Ensemble) -> dict[str, list[float]]:
    """Return the sorted, distinct borders that the models' trees use for each feature."""
    borders = {name: set() for model in models for name in model.features}
    for model in models:
        for tree in model.trees:
            for feature_index, border in zip(tree.features, tree.borders):
                borders[model.features[feature_index]].add(border)
    return {name: sorted(values) for name, values in borders.items()}


def compute_candidate_borders(
    df: DataFrame, features: Sequence[str], weight_col: str, limit: int
) -> dict[str, list[float]]:
    """Return up to ``limit`` sorted borders per feature, forming bins of roughly equal weight.

    Uses exact counts of quantized values, because a quantile sketch would depend on row order.
    """
    unpivoted = df.where(col(weight_col) > 0).unpivot(
        weight_col, list(features), "feature", "value"
    )
    step = F.pow(lit(2.0), floor(log2(F.abs("value"))) + 1 - _BORDER_BITS)
    quantized = coalesce(ceil(col("value") / step) * step, lit(0.0))
    value_counts = (
        unpivoted.where(F.abs("value") < math.inf)
        .groupBy("feature", quantized.alias("value"))
        .agg(F.sum(weight_col).alias("weight"))
        .toArrow()
        .to_pandas()
    )
    borders = {name: [_NULL_BORDER] for name in features}
    for name, histogram in value_counts.sort_values("value").groupby("feature"):
        border_indices = np.arange(len(histogram) - 1)
        if len(histogram) > limit:
            cumulative_weight = histogram["weight"].cumsum().to_numpy()
            quantile_indices = np.searchsorted(
                cumulative_weight, cumulative_weight[-1] * np.arange(1, limit) / limit
            )
            border_indices = np.intersect1d(border_indices, quantile_indices)
        borders[name] += [
            value
            for value in histogram["value"].iloc[border_indices]
            if value > _NULL_BORDER
        ]
    return borders


def group_by_borders(
    df: DataFrame, borders: Mapping[str, Sequence[float]], *agg_exprs: Column
) -> DataFrame:
    """Aggregate the rows that fall in the same bin for every feature.

    The number of groups is bounded by the borders, regardless of row count. Each bin is represented
    by its upper edge, which scores exactly like any value in the bin.
    """
    group_keys = []
    for name, edges in borders.items():
        upper_edges = [_float_literal(border) for border in (*edges, math.inf)]
        group_keys.append(
            expr(_binary_search_sql(f"`{name}`", edges, upper_edges)).alias(name)
        )
    return (
        df.withColumns({name: _as_feature(col(name)) for name in borders})
        .groupBy(group_keys)
        .agg(*agg_exprs)
    )


def with_log_odds(
    df: DataFrame, model: Ensemble, inputs: Sequence[Column], output_col: str
) -> DataFrame:
    """Add the model's log-odds for ``inputs``, using a lookup table of precomputed scores.

    Falls back to evaluating the trees for each row if the table would be too large, or the input is
    too small to justify building it. Both paths return identical doubles.
    """
    borders = list(get_model_borders(model).values())
    if is_estimated_small(df) or math.prod(
        len(edges) + 1 for edges in borders
    ) > SCORE_TABLE_SIZE.of(df.sparkSession):
        return df.withColumn(output_col, model.log_odds(*inputs))

    combinations = np.meshgrid(
        *(np.float32([*edges, math.inf]) for edges in borders), indexing="ij"
    )
    scores = model.evaluate(np.reshape(combinations, (len(borders), -1)))
    lookup_table = df.sparkSession.createDataFrame(
        pa.table({"scores": [scores]})
    ).scalar()

    features = {f"_feature_{i}": _as_feature(value) for i, value in enumerate(inputs)}
    index_sql = "0"
    for feature, edges in zip(features, borders, strict=True):
        index_sql = f"({index_sql}) * {len(edges) + 1} + {_binary_search_sql(feature, edges, range(len(edges) + 1))}"
    return (
        df.withColumns(features)
        .withColumn(output_col, get(lookup_table, expr(index_sql)))
        .drop(*features)
    )


def _as_feature(value: Column) -> Column:
    """Cast to float and replace NaN with null, since Spark treats NaN as greater than every border."""
    return nanvl(value.cast("float"), lit(None).cast("float"))


def _binary_search_sql(
    column: str, borders: Sequence[float], results: Sequence[object]
) -> str:
    """Build SQL that returns ``results[n]``, where ``n`` is the number of sorted borders the column exceeds."""
    if not borders:
        return str(results[0])
    mid = len(borders) // 2
    upper_sql = _binary_search_sql(column, borders[mid + 1 :], results[mid + 1 :])
    lower_sql = _binary_search_sql(column, borders[:mid], results[: mid + 1])
    return f"if({column} > {_float_literal(borders[mid])}, {upper_sql}, {lower_sql})"


def _float_literal(value: float) -> str:
    return f"float('{float(value)!r}')"
