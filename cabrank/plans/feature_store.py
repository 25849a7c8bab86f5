"""Jobs that incrementally update stored features as trips arrive, and serve them.

In this module, ``output_dir`` is the directory of the single feature store that a job operates on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.operators import hourly
from cabrank.operators.cleaning import select_valid_trips
from cabrank.operators.hourly import STATE_COLUMN_TYPES, HOUR_OF_WEEK_KEYS
from cabrank.sources.hourly_store import HourlyStore
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.tables import SourceBatches
from cabrank.sources.warehouse import HISTORY
from cabrank.sources.window_store import WindowStore


def _build_store_from_history(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None
) -> HourlyStore:
    store = HourlyStore(spark, output_dir)
    store.add(read_input(spark, data_dir, "trips"), HISTORY)
    return store


def hourly_feature_store(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Ingest the history and then the feed, and return the mean tip and trip count per hour of the week."""
    store = _build_store_from_history(spark, data_dir, output_dir)
    store.add_feed(read_input(spark, data_dir, "trip_feed"))
    return hourly.finalize_states(store.states())


def feature_state_partials(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Write and return the mergeable hourly aggregation states of each feed batch."""
    store = HourlyStore(spark, output_dir)
    store.add_feed(read_input(spark, data_dir, "trip_feed"))
    return store.states()


def feature_state_compact(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Ingest the history and the feed, then compact their aggregation states to one per hour of the week."""
    store = _build_store_from_history(spark, data_dir, output_dir)
    store.add_feed(read_input(spark, data_dir, "trip_feed"))
    store.compact()
    return store.states().select(*HOUR_OF_WEEK_KEYS, *STATE_COLUMN_TYPES)


def feature_state_rollup(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Roll up the history's hourly aggregation states into mean tips per hour, per weekday and overall."""
    return hourly.rollup(
        _build_store_from_history(spark, data_dir, output_dir).states()
    )


def store_feature_join(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Join each valid feed trip to the stored mean tip and trip count for its hour of the week."""
    states = _build_store_from_history(spark, data_dir, output_dir).states()
    enriched_trips = hourly.with_current_features(
        select_valid_trips(read_input(spark, data_dir, "trip_feed")), states
    )
    return enriched_trips.select(
        "batch_no", PICKUP_COLUMN, *HOUR_OF_WEEK_KEYS, "trip_count", "avg_tip"
    )


def store_feature_as_of(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return each trip with its point-in-time hourly features, using only trips strictly before its pickup."""
    enriched_trips = hourly.with_point_in_time_features(
        read_input(spark, data_dir, "trips").select(PICKUP_COLUMN, "tip_amount")
    )
    return enriched_trips.select(
        PICKUP_COLUMN, *HOUR_OF_WEEK_KEYS, "earlier_trips", "earlier_avg_tip"
    )


def late_trip_backfill(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored rolling means with new feed batches and return the seconds that were recomputed.

    The first run builds the store from the history. Reruns are idempotent: batches already loaded are skipped.
    """
    store = WindowStore(spark, output_dir, lags=False)
    feed = read_input(spark, data_dir, "trip_feed")
    if not store.table.version():
        store.rebuild(read_input(spark, data_dir, "trips"))
    new_batches = sorted(
        set(SourceBatches.found_in(feed, "trip_feed").numbers)
        - store.table.loaded("trip_feed")
    )
    backfilled = store.add(
        select_valid_trips(feed.filter(feed["batch_no"].isin(new_batches))),
        SourceBatches("trip_feed", new_batches),
    )
    return backfilled.select(
        PICKUP_COLUMN, "is_new", "window_trips", "added_trips", "rolling_avg_tip_3h"
    )
