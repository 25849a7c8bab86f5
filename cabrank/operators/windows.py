"""Rolling means and lags over a global time ordering, without a single-partition sort.

A window with no partition key runs in one task, and Spark re-aggregates a sliding frame for every
row. Neither scales to a large table, so the computation is split into three steps:

1. Pre-aggregate the rows into per-second buckets holding sums, counts and the last value.
2. Use a ``Timeline`` to compute each bucket's window aggregates and predecessor, block by block.
3. Join the buckets (``Timeline.cells``) back to the rows, which are shuffled only for this join.
   Only the order within each second remains to be resolved; skewed seconds are range-partitioned first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from cabrank.functions.numbers import to_indicator
from cabrank.functions.times import epoch_seconds
from cabrank.operators.skew import (
    SkewedKeys,
    is_estimated_small,
    join_dimension,
    with_range_partition_id,
)
from cabrank.operators.timeline import SECOND, Timeline, get_field_or_default
from cabrank.session import SHUFFLE_PARTITIONS, WINDOW_TASK_ROWS


@dataclass(frozen=True)
class RollingSpec:
    """Defines column ``name`` as the mean of non-null ``value`` over a trailing window of ``seconds``.

    Both bounds are inclusive. If ``own_second`` is false, rows in the current row's second are
    excluded. If set, ``count_name`` names an extra column with the window's row count.
    """

    name: str
    value: str
    seconds: int
    own_second: bool = True
    count_name: str | None = None


@dataclass(frozen=True)
class LagSpec:
    """Defines column ``name`` as the previous row's ``value``, even if null. The first row gets ``first``.

    Rows are ordered by time, then by ``value``, then by the tie-breakers in ``ties``, with nulls first.
    """

    name: str
    value: str
    ties: tuple[str, ...] = ()
    first: float = 0.0


def with_window_features(
    df: DataFrame,
    time_col: str,
    rolling_specs: Sequence[RollingSpec] = (),
    lag: LagSpec | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add rolling means and a lag, either globally or partitioned by the ``by`` columns.

    Timestamps are truncated to whole seconds. Null keys form their own group.
    """
    rolling_cols = [
        name for spec in rolling_specs for name in (spec.count_name, spec.name) if name
    ]
    output_cols = [*df.columns, *rolling_cols, *([lag.name] if lag else [])]
    df = df.withColumn(SECOND, epoch_seconds(time_col))
    if not by:
        return _apply_windows_preaggregated(df, [], rolling_specs, lag).select(
            output_cols
        )

    # Most groups fit in a single task and would not benefit from pre-aggregation.
    num_tasks = _estimate_sort_tasks(df)
    skewed_keys = SkewedKeys(df, by, num_tasks)
    if not skewed_keys:
        return _apply_windows_per_row(df, by, rolling_specs, lag, num_tasks).select(
            output_cols
        )
    unskewed_df, skewed_df = skewed_keys.separate(df)
    # Wrap the keys in a struct to make the join null-safe: a struct of nulls is not itself null.
    skewed_result = _apply_windows_preaggregated(
        skewed_df.withColumn("_group", struct(*by)),
        ["_group"],
        rolling_specs,
        lag,
        num_tasks,
    )
    return (
        _apply_windows_per_row(unskewed_df, by, rolling_specs, lag, num_tasks)
        .select(output_cols)
        .union(skewed_result.select(output_cols))
    )


def _estimate_sort_tasks(df: DataFrame) -> int | None:
    """Estimate the number of tasks needed to sort ``df``, or return None if one is enough.

    Spark sizes tasks by compressed bytes, a poor estimate here because a task holds several sorted copies of its rows.
    """
    spark = df.sparkSession
    required_tasks = (
        1
        if is_estimated_small(df)
        else math.ceil(df.count() / WINDOW_TASK_ROWS.of(spark))
    )
    return (
        max(required_tasks, SHUFFLE_PARTITIONS.of(spark))
        if required_tasks > 1
        else None
    )


def _apply_windows_per_row(
    df: DataFrame,
    keys: Sequence[str],
    rolling_specs: Sequence[RollingSpec],
    lag: LagSpec | None,
    num_tasks: int | None,
) -> DataFrame:
    """Compute the windows without pre-aggregation. All windows share a single shuffle on ``keys``."""
    df = df.repartition(num_tasks, *keys) if num_tasks else df.repartition(*keys)
    if lag:
        group_window = Window.partitionBy(*keys).orderBy(SECOND, lag.value, *lag.ties)
        df = df.withColumn(lag.name, F.lag(lag.value, 1, lag.first).over(group_window))
    timeline = Timeline(df.withColumns(_rolling_measures(rolling_specs)), keys)
    _add_rolling_means(timeline, rolling_specs)
    return timeline.cells


def _apply_windows_preaggregated(
    df: DataFrame,
    keys: Sequence[str],
    rolling_specs: Sequence[RollingSpec],
    lag: LagSpec | None,
    num_tasks: int | None = None,
) -> DataFrame:
    bucket_keys = [SECOND, *keys]
    aggregates = [
        F.sum(value).alias(name)
        for name, value in _rolling_measures(rolling_specs).items()
    ]
    if lag:
        aggregates.append(F.max(lag.value).alias("_last"))
    timeline = Timeline(df.groupBy(bucket_keys).agg(*aggregates), keys, num_tasks)
    _add_rolling_means(timeline, rolling_specs)
    if not lag:
        return join_dimension(df, timeline.cells, bucket_keys)

    lag_default = lit(lag.first).cast(df.schema[lag.value].dataType)
    timeline.add_previous(["_last"], "_previous")
    timeline.add_column(
        "_before", get_field_or_default("_previous", "_last", lag_default)
    )
    return join_with_lag(df, timeline.cells, bucket_keys, lag, "_before", num_tasks)


def _rolling_measures(rolling_specs: Sequence[RollingSpec]) -> dict[str, Column]:
    """Return the per-row expressions that are summed to compute the rolling columns."""
    measures = {}
    for spec in rolling_specs:
        measures[f"_sum_{spec.value}"] = col(spec.value)
        measures[f"_n_{spec.value}"] = to_indicator(isnotnull(spec.value))
        if spec.count_name:
            measures["_rows"] = lit(1)
    return measures


def _add_rolling_means(
    timeline: Timeline, rolling_specs: Sequence[RollingSpec]
) -> None:
    for spec in rolling_specs:
        sum_cols = {
            "_window_sum": f"_sum_{spec.value}",
            "_window_n": f"_n_{spec.value}",
        }
        if spec.count_name:
            sum_cols[spec.count_name] = "_rows"
        timeline.add_trailing_sums(sum_cols, spec.seconds, spec.own_second)
        timeline.add_column(spec.name, try_divide("_window_sum", "_window_n"))


def join_with_lag(
    df: DataFrame,
    buckets: DataFrame,
    join_keys: Sequence[str],
    lag: LagSpec,
    default_col: str,
    num_tasks: int | None = None,
) -> DataFrame:
    """Join rows to their time buckets and add the lag, using ``default_col`` for each bucket's first row.

    Skewed buckets are range-partitioned into consecutive slices. Each slice acts as its own bucket,
    with the previous slice's last value as its ``default_col``. ``num_tasks`` sets the number of join partitions.
    """
    join_keys = list(join_keys)
    order_cols = [lag.value, *lag.ties]
    if skewed_keys := SkewedKeys(df, join_keys, num_tasks):
        unskewed_df, skewed_df = skewed_keys.separate(df)
        sliced_df = with_range_partition_id(
            skewed_df, [*join_keys, *order_cols], "_slice"
        )
        df = unskewed_df.withColumn("_slice", lit(0)).unionByName(sliced_df)

        slice_ends = sliced_df.groupBy(*join_keys, "_slice").agg(
            F.max(lag.value).alias("_end")
        )
        previous_end = F.lag(struct("_end")).over(
            Window.partitionBy(join_keys).orderBy("_slice")
        )
        # Safe to broadcast: there are only a few slices per shuffle partition.
        slices = broadcast(
            slice_ends.select(*join_keys, "_slice", previous_end.alias("_ahead"))
        )
        buckets = buckets.join(slices, join_keys, "left").fillna({"_slice": 0})
        buckets = buckets.withColumn(
            default_col, get_field_or_default("_ahead", "_end", col(default_col))
        ).drop("_ahead")
        join_keys.append("_slice")
    if num_tasks:
        df = df.repartition(num_tasks, *join_keys)
        buckets = buckets.repartition(num_tasks, *join_keys)
    lag_expr = expr(f"lag(`{lag.value}`, 1, `{default_col}`)").over(
        Window.partitionBy(join_keys).orderBy(order_cols)
    )
    return (
        df.join(buckets, join_keys, "left")
        .withColumn(lag.name, lag_expr)
        .drop("_slice")
    )
