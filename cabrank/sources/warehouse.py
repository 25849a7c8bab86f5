"""The application's tables, and the multi-table writes that keep them consistent."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from cabrank.functions.vectors import DIMENSIONS
from cabrank.operators.cleaning import rejected_trips, select_valid_trips
from cabrank.operators.skew import with_bloom_filter_flag
from cabrank.sources import schemas
from cabrank.sources.files import new_scratch_path
from cabrank.sources.hourly_store import HourlyStore
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.models import ModelRegistry
from cabrank.sources.monthly import (
    monthly_layout,
    collect_pickup_days,
    month_of,
    pickup_day_filter,
)
from cabrank.sources.tables import SourceBatches, Layout, Table
from cabrank.sources.zone_store import ZoneStore

log = logging.getLogger(__name__)

# A static input is loaded as this single batch, so that rerunning a job does not duplicate it.
HISTORY = SourceBatches("history")

_TRIPS = monthly_layout({**schemas.TRIPS, "batch_no": "int"}, batch_no="NULL")
_REJECTED_TRIPS = Layout(
    {**schemas.TRIP_FEED, "verdict": "string"}, ("batch_no", "verdict")
)
_PREDICTIONS = monthly_layout(
    schemas.PREDICTIONS, "trip_id", predicted_at="date_trunc('SECOND', now())"
)
_SEARCH_RESULTS = Layout(
    {"search_id": "bigint", "zone_id": "bigint", "rank": "int", "distance": "double"},
    ("search_id", "rank"),
)


class Warehouse:
    """All tables and models under one root path, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path = path or new_scratch_path(spark, "warehouse")
        self.trips = Table(spark, f"{path}/trips", _TRIPS)
        self.rejected_trips = Table(spark, f"{path}/rejected_trips", _REJECTED_TRIPS)
        self.hourly = HourlyStore(spark, f"{path}/hourly_states")
        self.features = Table(
            spark, f"{path}/features", monthly_layout(schemas.FEATURES)
        )
        self.predictions = Table(spark, f"{path}/predictions", _PREDICTIONS)
        self.zones = ZoneStore(spark, f"{path}/zones")
        self.search_answers = Table(spark, f"{path}/search_answers", _SEARCH_RESULTS)
        self.models = ModelRegistry(spark, f"{path}/models")

    def create_tables(self) -> None:
        """Create the core tables if they do not exist. Other tables are created on first write."""
        for table in (
            self.trips,
            self.hourly.table,
            self.zones.table,
            self.predictions,
        ):
            table.create()

    def insert_trips(
        self, trips: DataFrame, batches: SourceBatches | None = None
    ) -> DataFrame:
        """Append validated trips and update the hourly aggregates. Return the inserted rows."""
        inserted_df = self.trips.append(trips, batches)
        self.hourly.follow(self.trips)
        return inserted_df

    def insert_feed(self, feed: DataFrame, batches: SourceBatches) -> None:
        """Quarantine invalid feed rows and insert the valid ones."""
        self.rejected_trips.append(rejected_trips(feed), batches)
        self.insert_trips(select_valid_trips(feed), batches)

    def load_feed(
        self, feed: DataFrame, source: str = "trip_feed", max_batches: int | None = None
    ) -> None:
        """Insert the feed's uncommitted batches, or the first ``max_batches`` of them.

        Each table tracks its own committed batches, so a load interrupted between two tables, or in the
        middle of a write, can be resumed by running it again.
        """
        committed = self.trips.loaded(source)
        pending = SourceBatches(
            source,
            sorted(set(SourceBatches.found_in(feed, source).numbers) - committed)[
                :max_batches
            ],
        )
        self.rejected_trips.append_missing(rejected_trips(feed), pending)
        self.trips.append_missing(select_valid_trips(feed), pending)
        self.hourly.follow(self.trips)
        log.info(
            "loaded %d batches of %s; %d were stored before",
            len(pending.numbers),
            source,
            len(committed),
        )

    def merge_trips(self, trips: DataFrame) -> DataFrame:
        """Insert the distinct trips not already stored, using null-safe equality. Return the inserted rows."""
        columns = list(schemas.TRIPS)
        days = collect_pickup_days(trips)
        existing_df = self.trips.read(set(map(month_of, days))).filter(
            pickup_day_filter(days)
        )
        # Prefilter with a Bloom filter to avoid shuffling existing rows that cannot match an incoming trip.
        existing_df = (
            with_bloom_filter_flag(existing_df, trips, columns, "_offered")
            .filter("_offered")
            .select(columns)
        )
        combined_df = existing_df.withColumn("_stored", lit(True)).union(
            trips.select(*columns, lit(False))
        )
        new_df = (
            combined_df.groupBy(columns)
            .agg(bool_or("_stored").alias("_stored"))
            .filter("NOT _stored")
        )
        return self.insert_trips(new_df)

    def over(self, data_dir: InputSource) -> StoredInputs:
        """Return an input source for batch jobs that reads from this warehouse and falls back to ``data_dir``."""
        return StoredInputs(self, data_dir)


@dataclass(frozen=True)
class StoredInputs:
    """Reads ``trips``, ``zones`` and ``prediction_log`` from the warehouse once their tables are populated."""

    warehouse: Warehouse
    data_dir: InputSource

    def read(self, name: str) -> DataFrame:
        warehouse = self.warehouse
        table = {
            "trips": warehouse.trips,
            "prediction_log": warehouse.predictions,
            "zones": warehouse.zones,
        }.get(name)
        if table and table.is_written():
            return table.read().select(*schemas.INPUTS[name])
        return read_input(warehouse.spark, self.data_dir, name)


def get_zone_store(data_dir: InputSource) -> ZoneStore | None:
    """Return the zone store backing a job's inputs, or None if its zones do not come from one."""
    if isinstance(data_dir, StoredInputs) and data_dir.warehouse.zones.is_written():
        return data_dir.warehouse.zones
    return None


def resolve_vector_dimensions(
    data_dir: InputSource, dimensions: int | None = None
) -> int:
    """Return the expected zone vector size: ``dimensions`` if set, else the zone store's, else the default."""
    zone_store = get_zone_store(data_dir)
    return dimensions or (zone_store.dimensions() if zone_store else DIMENSIONS)
