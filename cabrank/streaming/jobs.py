"""Jobs that replay an input through a streaming sink and return the sink's stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabrank.functions.trips import MODEL_SOURCE_COLUMNS, PICKUP_COLUMN
from cabrank.operators.hourly import finalize_states
from cabrank.operators.zones import get_vector_provenance
from cabrank.plans.scoring import SCORE_COLUMNS
from cabrank.plans.zones import warehouse_with_zones
from cabrank.sources.hourly_store import HourlyStore
from cabrank.sources.inputs import read_input
from cabrank.sources.models import TIP_CLASSIFIER, read_model
from cabrank.sources.schemas import TRIPS
from cabrank.sources.warehouse import Warehouse
from cabrank.streaming import sinks
from cabrank.streaming.streams import replay


def trip_load_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the trip feed as a stream, quarantining invalid rows and casting and appending the rest exactly once."""
    warehouse = Warehouse(spark, output_dir)
    replay(
        spark,
        data_dir,
        "trip_feed",
        warehouse.insert_feed,
        f"{warehouse.path}/_streams/trip_load",
    )
    return warehouse.trips.read().select(*TRIPS, "pickup_month")


def feature_state_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the hourly feature store from a stream of trips and return its final values."""
    store = HourlyStore(spark, output_dir)
    replay(
        spark,
        data_dir,
        "trips",
        store.add,
        f"{store.table.path}/_streams/trips",
        [PICKUP_COLUMN, "tip_amount"],
    )
    return finalize_states(store.states())


def window_features_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the rolling mean tip and previous distance, including rows affected by late trips."""
    warehouse = Warehouse(spark, output_dir)
    sink = sinks.WindowFeatureSink(spark, f"{warehouse.path}/window_features")
    columns = [PICKUP_COLUMN, "trip_distance", "tip_amount"]
    replay(
        spark,
        data_dir,
        "trips",
        sink,
        f"{warehouse.path}/_streams/window_features",
        columns,
    )
    return sink.features().select(
        PICKUP_COLUMN, "trip_distance", "rolling_avg_tip_3h", "prev_trip_distance"
    )


def score_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = TIP_CLASSIFIER,
    models_dir: str | None = None,
) -> DataFrame:
    """Score paid trips as they arrive, appending each prediction exactly once."""
    warehouse = Warehouse(spark, output_dir)
    ensemble = read_model(spark, data_dir, model, models_dir)
    sink = sinks.TripScoringSink(
        ensemble, warehouse.predictions, lambda: read_input(spark, data_dir, "zones")
    )
    replay(
        spark,
        data_dir,
        "trips",
        sink,
        f"{warehouse.path}/_streams/score",
        [*MODEL_SOURCE_COLUMNS, "pickup_zone_id"],
    )
    return warehouse.predictions.read().select(*SCORE_COLUMNS)


def calibration_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the calibration report from a stream of predictions."""
    warehouse = Warehouse(spark, output_dir)
    sink = sinks.CalibrationSink(
        read_input(spark, data_dir, "trips"), f"{warehouse.path}/calibration"
    )
    replay(
        spark,
        data_dir,
        "prediction_log",
        sink,
        f"{warehouse.path}/_streams/calibration",
    )
    return sink.report()


def search_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the exact nearest zones for each search request in a stream."""
    warehouse = Warehouse(spark, output_dir)
    sink = sinks.ZoneSearchSink(
        read_input(spark, data_dir, "zones"), warehouse.search_answers
    )
    replay(spark, data_dir, "zone_searches", sink, f"{warehouse.path}/_streams/search")
    return warehouse.search_answers.read()


def zone_vector_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of encoder deliveries, keeping the latest valid vector for each zone."""
    warehouse = warehouse_with_zones(spark, data_dir, output_dir)
    sink = warehouse.zones.upsert_vectors
    replay(
        spark, data_dir, "vector_feed", sink, f"{warehouse.path}/_streams/zone_vectors"
    )
    return get_vector_provenance(warehouse.zones.read())
