"""Jobs that validate, load and query trips."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    input_file_name,
    lit,
    regexp_extract,
    row_number,
)

from cabrank.functions.times import Period
from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.operators.cleaning import (
    rejected_trips,
    select_valid_trips,
    validation_status,
)
from cabrank.sources.files import materialize
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.monthly import read_period
from cabrank.sources.schemas import TRIPS
from cabrank.sources.tables import ROWS_PER_COMPACT_FILE, SourceBatches
from cabrank.sources.warehouse import HISTORY, Warehouse

log = logging.getLogger(__name__)

SCAN_RANGES = {
    "open": Period(datetime(2015, 1, 15)),
    "half_open": Period.half_open(datetime(2015, 1, 1), datetime(2015, 1, 2)),
    "closed": Period(datetime(2015, 1, 1), datetime(2015, 3, 1)),
}


def trip_load(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Create the tables and load the trip feed: quarantine, cast, partition by month and update aggregate states."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.create_tables()
    warehouse.load_feed(read_input(spark, data_dir, "trip_feed"))
    stored_trips = warehouse.trips.read().select(*TRIPS, "pickup_month")
    log.info("the trip table holds %d rows", stored_trips.count())
    return stored_trips


def trip_load_resume(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    stop_after: int = 4,
) -> DataFrame:
    """Load ``stop_after`` batches, resume with the full feed, and return totals per batch and month."""
    warehouse = Warehouse(spark, output_dir)
    feed = read_input(spark, data_dir, "trip_feed")
    warehouse.load_feed(feed, max_batches=stop_after)
    warehouse.load_feed(feed)
    by_batch_and_month = warehouse.trips.read().groupBy("batch_no", "pickup_month")
    return by_batch_and_month.agg(
        count("*").alias("row_count"), F.sum("tip_amount").alias("tip_sum")
    )


def trip_feed_validation(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid feed rows and return row counts by batch and validation status."""
    warehouse = Warehouse(spark, output_dir)
    feed = read_input(spark, data_dir, "trip_feed")
    warehouse.rejected_trips.append_missing(
        rejected_trips(feed), SourceBatches.found_in(feed, "trip_feed")
    )
    return feed.groupBy("batch_no", validation_status().alias("verdict")).agg(
        count("*").alias("row_count")
    )


def trip_merge_new(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the trip history, skipping duplicates, and return row counts per month."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.trips.append(read_input(spark, data_dir, "trips"), HISTORY)
    existing_trips = warehouse.trips.read()
    inserted_trips = warehouse.merge_trips(
        select_valid_trips(read_input(spark, data_dir, "trip_feed"))
    )
    stages = {
        "rows_before": existing_trips,
        "rows_added": inserted_trips,
        "rows_after": warehouse.trips.read(),
    }
    tagged_dfs = (
        df.select("pickup_month", lit(name).alias("stage"))
        for name, df in stages.items()
    )
    count_exprs = (count_if(col("stage") == name).alias(name) for name in stages)
    return reduce(DataFrame.union, tagged_dfs).groupBy("pickup_month").agg(*count_exprs)


def month_partitioned_write(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Write the trip history partitioned by month and sorted by pickup time, then summarise each stored partition."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.trips.append(read_input(spark, data_dir, "trips"), HISTORY)
    by_month = warehouse.trips.read().groupBy("pickup_month")
    return by_month.agg(
        count("*").alias("row_count"),
        F.min(PICKUP_COLUMN).alias("first_pickup"),
        F.max(PICKUP_COLUMN).alias("last_pickup"),
        F.sum("fare_amount").alias("fare_sum"),
    )


def time_range_scan(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    ranges: Mapping[str, Period] = SCAN_RANGES,
) -> DataFrame:
    """Write the trip history partitioned by month, then read each named time range with partition pruning."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.trips.append(read_input(spark, data_dir, "trips"), HISTORY)
    columns = [PICKUP_COLUMN, "trip_distance", "fare_amount", "tip_amount"]
    scans = (
        read_period(warehouse.trips, period).select(
            lit(name).alias("range_name"), *columns
        )
        for name, period in ranges.items()
    )
    return reduce(DataFrame.union, scans)


def trip_table_compact(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_COMPACT_FILE,
) -> DataFrame:
    """Append the history and each feed batch, then compact each monthly partition into files sorted by pickup time.

    Returns the stored trips with ``file_no``, the 1-based position of each row's file within its partition.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = read_input(spark, data_dir, "trip_feed")
    warehouse.trips.append(read_input(spark, data_dir, "trips"), HISTORY)
    batches = SourceBatches.found_in(feed, "trip_feed")
    warehouse.rejected_trips.append_missing(rejected_trips(feed), batches)
    for batch_no in sorted(batches.numbers):
        warehouse.trips.append_missing(
            select_valid_trips(feed), SourceBatches(batches.source, [batch_no])
        )
    warehouse.hourly.follow(warehouse.trips)
    warehouse.trips.compact(rows_per_file)

    # Each compacted partition comes from a single write, whose tasks are numbered in pickup order.
    task_id = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).cast("int")
    stored_trips = warehouse.trips.read().select(
        *TRIPS, "pickup_month", task_id.alias("task")
    )
    file_no = row_number().over(Window.partitionBy("pickup_month").orderBy("task"))
    files = (
        stored_trips.select("pickup_month", "task")
        .distinct()
        .withColumn("file_no", file_no)
    )
    return stored_trips.join(materialize(files), ["pickup_month", "task"]).select(
        *TRIPS, "pickup_month", "file_no"
    )
