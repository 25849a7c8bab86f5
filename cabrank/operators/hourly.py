"""Mergeable tip statistics for each hour of the week.

A *state* is a partial aggregate that holds a sum and two counts rather than a mean. States from any
batches can be merged in any order to get the state of all their trips, so an insert never has to
read earlier rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, floor, lit, try_divide

from cabrank.functions.numbers import round_half_even, sum_columns, total
from cabrank.functions.times import SECONDS_PER_HOUR, epoch_seconds, hour_of_week_fields
from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.operators.skew import join_dimension
from cabrank.operators.timeline import with_prefix_sums

HOUR_OF_WEEK_KEYS = ("hour_of_day", "day_of_week")
STATE_COLUMN_TYPES = {"tip_sum": "double", "tip_n": "bigint", "trip_n": "bigint"}
MEAN_DECIMALS = 3


def state_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce a group of trips to one state."""
    return [
        total("tip_amount").alias("tip_sum"),
        count("tip_amount").alias("tip_n"),
        count("*").alias("trip_n"),
    ]


def aggregate_partial_states(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate trips into one state per hour of the week and ``by`` group."""
    return (
        trips.withColumns(hour_of_week_fields(PICKUP_COLUMN))
        .groupBy(*by, *HOUR_OF_WEEK_KEYS)
        .agg(*state_aggregates())
    )


def merge_states(states: DataFrame, by: Sequence[str] = HOUR_OF_WEEK_KEYS) -> DataFrame:
    """Merge states into one per ``by`` group. The result can be merged again."""
    return states.groupBy(*by).agg(*sum_columns(*STATE_COLUMN_TYPES))


def finalize_states(
    states: DataFrame, by: Sequence[str] = HOUR_OF_WEEK_KEYS
) -> DataFrame:
    """Compute ``avg_tip`` and ``trip_count`` for each ``by`` group."""
    avg_tip = round_half_even(try_divide("tip_sum", "tip_n"), MEAN_DECIMALS)
    return merge_states(states, by).select(
        *by, avg_tip.alias("avg_tip"), col("trip_n").alias("trip_count")
    )


def rollup(states: DataFrame) -> DataFrame:
    """Compute final values per hour, per weekday and overall, with the aggregation level in ``grain``."""
    per_hour, per_day, overall = (
        finalize_states(states, by).withColumn("grain", lit(grain))
        for grain, by in (
            ("hour", ["hour_of_day"]),
            ("day", ["day_of_week"]),
            ("all", []),
        )
    )
    combined = per_hour.unionByName(per_day, allowMissingColumns=True)
    combined = combined.unionByName(overall, allowMissingColumns=True)
    return combined.select("grain", *HOUR_OF_WEEK_KEYS, "avg_tip", "trip_count")


def with_current_features(trips: DataFrame, states: DataFrame) -> DataFrame:
    """Add each trip's hour of the week and that hour's ``trip_count`` and ``avg_tip``."""
    # A week has 168 hours, so the broadcast has at most that many rows.
    hourly_features = broadcast(finalize_states(states))
    enriched = trips.withColumns(hour_of_week_fields(PICKUP_COLUMN)).join(
        hourly_features, list(HOUR_OF_WEEK_KEYS), "left"
    )
    return enriched.fillna({"trip_count": 0})


def with_point_in_time_features(trips: DataFrame) -> DataFrame:
    """Add ``earlier_trips`` and ``earlier_avg_tip`` for each trip's hour of the week.

    Only strictly earlier pickups count, so no future data leaks into model training.
    """
    pickup_states = (
        trips.groupBy(PICKUP_COLUMN)
        .agg(*state_aggregates())
        .withColumns(hour_of_week_fields(PICKUP_COLUMN))
    )
    calendar_hour = floor(epoch_seconds(PICKUP_COLUMN) / SECONDS_PER_HOUR)
    prefix_sum_columns = {
        "earlier_tip_sum": "tip_sum",
        "earlier_tip_n": "tip_n",
        "earlier_trips": "trip_n",
    }
    history = with_prefix_sums(
        pickup_states,
        HOUR_OF_WEEK_KEYS,
        calendar_hour,
        [PICKUP_COLUMN],
        prefix_sum_columns,
    )
    avg_tip = try_divide("earlier_tip_sum", "earlier_tip_n").alias("earlier_avg_tip")
    enriched = join_dimension(
        trips, history.select(PICKUP_COLUMN, "earlier_trips", avg_tip), [PICKUP_COLUMN]
    )
    return enriched.withColumns(hour_of_week_fields(PICKUP_COLUMN))
