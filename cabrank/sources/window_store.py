"""Stored window features that are updated incrementally when new or late trips arrive.

The store has one row per pickup second: that second's aggregates, the rolling mean tip shared by
all its trips, and the distance of the preceding trip. A month has under three million seconds
regardless of trip volume, and an update never reads or rewrites the stored trips themselves.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from cabrank.functions.numbers import to_indicator, round_half_even, sum_columns
from cabrank.functions.times import SECONDS_PER_HOUR, epoch_seconds
from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.operators.hourly import MEAN_DECIMALS, STATE_COLUMN_TYPES, state_aggregates
from cabrank.operators.timeline import SECOND, Timeline, get_field_or_default
from cabrank.operators.windows import LagSpec, join_with_lag
from cabrank.sources.files import materialize, new_scratch_path
from cabrank.sources.monthly import (
    find_adjacent_days,
    monthly_layout,
    collect_pickup_days,
    month_of,
    collect_pickup_months,
    pickup_day_filter,
)
from cabrank.sources.tables import SourceBatches, Table

WINDOW_SECONDS = 3 * SECONDS_PER_HOUR

_STATE_COLUMNS = {
    PICKUP_COLUMN: "timestamp_ntz",
    **STATE_COLUMN_TYPES,
    "last_distance": "float",
}
_ROLLING_COLUMNS = {
    **_STATE_COLUMNS,
    "window_trips": "bigint",
    "rolling_avg_tip_3h": "double",
}


def _aggregate_per_second(trips: DataFrame) -> DataFrame:
    return trips.groupBy(PICKUP_COLUMN).agg(
        *state_aggregates(), F.max("trip_distance").alias("last_distance")
    )


def _with_features(per_second_df: DataFrame) -> DataFrame:
    """Add window features to per-second aggregates, including each window's count of new trips (``added_n``)."""
    window_sums = {
        "tips": "tip_sum",
        "tipped": "tip_n",
        "window_trips": "trip_n",
        "added_trips": "added_n",
    }
    timeline = Timeline(per_second_df.withColumn(SECOND, epoch_seconds(PICKUP_COLUMN)))
    timeline.add_trailing_sums(window_sums, WINDOW_SECONDS)
    timeline.add_previous(["last_distance", "added_n"], "previous")
    features = {
        "rolling_avg_tip_3h": round_half_even(
            try_divide("tips", "tipped"), MEAN_DECIMALS
        ),
        "distance_before": get_field_or_default("previous", "last_distance", 0.0),
        "follows_added": col("previous.added_n") > 0,
    }
    return timeline.cells.withColumns(features)


class WindowStore:
    """Per-second window features stored at ``path``, which defaults to a new scratch folder.

    With ``lags=False`` the previous distance is not stored, so a trip only affects the next three hours.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, lags: bool = True):
        self._lags = lags
        self._columns = _ROLLING_COLUMNS | (
            {"distance_before": "float"} if lags else {}
        )
        self.table = Table(
            spark,
            path or new_scratch_path(spark, "second-windows"),
            monthly_layout(self._columns),
        )

    def rebuild(self, trips: DataFrame) -> None:
        """Overwrite the store with features computed from ``trips``."""
        self.table.replace(
            _with_features(_aggregate_per_second(trips).withColumn("added_n", lit(0)))
        )

    def add(self, trips: DataFrame, batches: SourceBatches | None = None) -> DataFrame:
        """Merge in new trips, recomputing only the surrounding days and rewriting only the affected months.

        Return the upserted rows, with each window's ``added_trips`` count and an ``is_new`` flag.
        """
        if self.table.holds(batches):
            trips = trips.limit(0)
        existing_df = self._around(collect_pickup_days(trips))
        merged_df = (
            existing_df.select(*_STATE_COLUMNS, lit(0).alias("added_n"))
            .union(_aggregate_per_second(trips).select(*_STATE_COLUMNS, "trip_n"))
            .groupBy(PICKUP_COLUMN)
            .agg(
                *sum_columns(*STATE_COLUMN_TYPES, "added_n"),
                F.max("last_distance").alias("last_distance"),
            )
        )
        is_new = to_indicator(col("added_n") == col("trip_n")).alias("is_new")
        affected_df = _with_features(merged_df).filter(
            (col("added_trips") > 0) | (col("follows_added") & self._lags)
        )
        updates_df = materialize(
            affected_df.select(*self._columns, "added_trips", is_new)
        )

        def upsert(df: DataFrame) -> DataFrame:
            unchanged_df = df.join(updates_df, PICKUP_COLUMN, "left_anti")
            return unchanged_df.select(*self._columns).union(
                updates_df.select(*self._columns)
            )

        self.table.rewrite(upsert, collect_pickup_months(updates_df), batches)
        return updates_df

    def _around(self, days: list[date]) -> DataFrame:
        """Read the per-second rows that trips on ``days`` can affect or depend on.

        The window is shorter than a day and the lag looks back one row, so it is enough to include the
        nearest stored day on either side.
        """
        days_to_read = set(days).union(*find_adjacent_days(self.table, days))
        return self.table.read(set(map(month_of, days_to_read))).filter(
            pickup_day_filter(days_to_read)
        )

    def features_of(self, trips: DataFrame) -> DataFrame:
        """Add ``rolling_avg_tip_3h`` and ``prev_trip_distance`` to the trips already aggregated in the store."""
        per_second_df = self.table.read().select(
            PICKUP_COLUMN, "rolling_avg_tip_3h", "distance_before"
        )
        lag = LagSpec("prev_trip_distance", "trip_distance")
        features_df = join_with_lag(
            trips, per_second_df, [PICKUP_COLUMN], lag, "distance_before"
        )
        return features_df.withColumn(lag.name, round_half_even(lag.name, 2)).drop(
            "distance_before"
        )
