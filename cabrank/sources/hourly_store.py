"""The hourly feature store: a table of mergeable partial aggregation states, appended on each insert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabrank.operators.cleaning import select_valid_trips
from cabrank.operators.hourly import (
    STATE_COLUMN_TYPES,
    HOUR_OF_WEEK_KEYS,
    merge_states,
    aggregate_partial_states,
)
from cabrank.sources.files import new_scratch_path
from cabrank.sources.tables import SourceBatches, Layout, Table

_LAYOUT = Layout(
    {
        "batch_no": "int",
        **dict.fromkeys(HOUR_OF_WEEK_KEYS, "int"),
        **STATE_COLUMN_TYPES,
    },
    HOUR_OF_WEEK_KEYS,
    defaults={"batch_no": "NULL"},
)


class HourlyStore:
    """Hourly aggregates stored at ``path`` or in scratch space, loaded directly or incrementally from a table."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.table = Table(
            spark, path or new_scratch_path(spark, "hourly-states"), _LAYOUT
        )

    def states(self) -> DataFrame:
        return self.table.read()

    def add(self, trips: DataFrame, batches: SourceBatches) -> None:
        """Append partial aggregates for the trips, unless their batches were already processed."""
        group_cols = ["batch_no"] if "batch_no" in trips.columns else []
        self.table.append(aggregate_partial_states(trips, group_cols), batches)

    def add_feed(self, feed: DataFrame, source: str = "trip_feed") -> None:
        """Append partial aggregates for the valid rows of each unprocessed feed batch."""
        states = aggregate_partial_states(select_valid_trips(feed), ["batch_no"])
        self.table.append_missing(states, SourceBatches.found_in(feed, source))

    def follow(self, trips: Table) -> None:
        """Read and aggregate only the rows appended to a trip table since the last call."""
        if increment := self.table.news_from(trips, "trip_table"):
            self.add(*increment)

    def compact(self) -> None:
        """Merge the states into one per hour of the week. Later inserts append as before."""
        self.table.rewrite(merge_states)
