"""Sinks for ``streams.start``.

``Warehouse.insert_feed``, ``HourlyStore.add`` and ``ZoneStore.upsert_vectors`` can be used as sinks directly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabrank.functions.numbers import sum_columns
from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.operators import metrics, predictions
from cabrank.operators.ensemble import Ensemble
from cabrank.operators.extra_features import make_batch_preprocessor
from cabrank.operators.metrics import CLASS_COUNT_COLUMNS
from cabrank.operators.search import find_nearest_neighbours
from cabrank.operators.zone_search import (
    to_search_results,
    get_searchable_items,
    build_vector_queries,
)
from cabrank.sources.files import get_or_create_bucketed
from cabrank.sources.monthly import monthly_layout
from cabrank.sources.tables import SourceBatches, Layout, Table
from cabrank.sources.window_store import WindowStore


class TripScoringSink:
    """Appends a prediction for every paid trip. ``zones`` is called only if the model uses zone features."""

    def __init__(self, model: Ensemble, table: Table, zones: Callable[[], DataFrame]):
        self.model = model
        self.table = table
        self._prepared = make_batch_preprocessor(model.preparation, zones)

    def __call__(self, trips: DataFrame, batch: SourceBatches) -> None:
        self.table.append(predictions.predict(self._prepared(trips), self.model), batch)


@dataclass
class ZoneSearchSink:
    """Appends the nearest zones for every request. Requests without a valid vector produce no rows."""

    zones: DataFrame
    table: Table

    def __call__(self, searches: DataFrame, batch: SourceBatches) -> None:
        self.table.append(
            to_search_results(
                find_nearest_neighbours(
                    build_vector_queries(searches), get_searchable_items(self.zones)
                )
            ),
            batch,
        )


class WindowFeatureSink:
    """Appends trips and incrementally updates the stored window features they affect."""

    _LAYOUT = monthly_layout({PICKUP_COLUMN: "timestamp_ntz", "trip_distance": "float"})

    def __init__(self, spark: SparkSession, path: str):
        self.trips = Table(spark, f"{path}/trips", self._LAYOUT)
        self.windows = WindowStore(spark, f"{path}/seconds")

    def __call__(self, trips: DataFrame, batch: SourceBatches) -> None:
        self.windows.add(trips, batch)
        self.trips.append(trips, batch)

    def features(self) -> DataFrame:
        """Return all ingested trips with their current rolling mean tip and previous distance."""
        return self.windows.features_of(self.trips.read())


class CalibrationSink:
    """Appends each batch's class counts per probability bucket, which are summed to build the report."""

    _LAYOUT = Layout(
        {"score": "double", **dict.fromkeys(CLASS_COUNT_COLUMNS, "bigint")}, ("score",)
    )

    def __init__(self, trips: DataFrame, path: str):
        self.table = Table(trips.sparkSession, path, self._LAYOUT)
        # The trips are static, so their outcomes are bucketed once and reused across batches and restarts without a shuffle.
        self.outcomes = get_or_create_bucketed(
            predictions.count_outcomes(trips), "trip_id", f"{path}/_outcomes"
        )

    def __call__(self, prediction_log: DataFrame, batch: SourceBatches) -> None:
        counts_df = predictions.join_outcome_counts(prediction_log, self.outcomes)
        buckets = counts_df.groupBy(metrics.probability_bucket("score").alias("score"))
        self.table.append(buckets.agg(*sum_columns(*CLASS_COUNT_COLUMNS)), batch)

    def report(self) -> DataFrame:
        return metrics.calibration(self.table.read())
