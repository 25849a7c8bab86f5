"""SQL interface to a warehouse: tables are exposed as views, and models and helpers as functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.operators.ensemble import register_sql_function
from cabrank.operators.hourly import finalize_states
from cabrank.operators.predictions import outcomes
from cabrank.sources.files import Folder
from cabrank.sources.monthly import read_period
from cabrank.sources.scans import scanned_periods
from cabrank.sources.tables import Table
from cabrank.sources.warehouse import Warehouse

_FUNCTION_DEFINITIONS = (
    """dot_product(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
       RETURN aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (total, product) -> total + product)""",
    """cosine_distance(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) RETURNS DOUBLE
       RETURN abs(1 - try_divide(dot_product(a, b), sqrt(dot_product(a, a) * dot_product(b, b))))""",
)


def register(warehouse: Warehouse) -> None:
    """Register a snapshot of the warehouse for use with ``spark.sql`` in its session.

    Views: ``trips``, ``outcomes`` (the paid trips with ``trip_id`` and ``actual``), ``hourly_features``,
    ``features``, ``zones`` and ``predictions``.

    Functions: ``model_log_odds(name, feature, ...)`` for the registered models, ``dot_product(a, b)``
    and ``cosine_distance(a, b)``, which is null for a zero vector or mismatched dimensions.
    """
    _create_monthly_views(warehouse, Table.read)
    finalize_states(warehouse.hourly.states()).createOrReplaceTempView(
        "hourly_features"
    )
    warehouse.zones.read().createOrReplaceTempView("zones")
    register_sql_function(warehouse.spark, warehouse.models.load_all())
    for definition in _FUNCTION_DEFINITIONS:
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a statement against the views from ``register``, reading only the months and days it needs.

    Spark prunes partitions by ``pickup_month`` but cannot derive that from a filter on ``pickup_datetime``.
    The statement is therefore optimised first, without running, to extract each scan's time ranges, and then
    runs on views pruned to those ranges. A command, such as ``CREATE VIEW``, runs on the unpruned views.
    """
    spark = warehouse.spark
    register(warehouse)
    try:
        # Wrap the statement in a subquery so that a command fails to parse instead of executing.
        scans = list(
            scanned_periods(
                spark.sql(f"SELECT * FROM ({statement.rstrip().rstrip(';')}\n)"),
                PICKUP_COLUMN,
            )
        )
    except ParseException:
        return spark.sql(statement)

    def read_pruned(table: Table) -> DataFrame:
        table_prefix = Folder(spark, table.path).location() + "/"
        table_periods = [
            period
            for folder, periods in scans
            if folder.startswith(table_prefix)
            for period in periods
        ]
        return read_period(table, *table_periods) if table_periods else table.read()

    _create_monthly_views(warehouse, read_pruned)
    try:
        return spark.sql(statement)
    finally:
        _create_monthly_views(warehouse, Table.read)


def _create_monthly_views(
    warehouse: Warehouse, read_table: Callable[[Table], DataFrame]
) -> None:
    trips = read_table(warehouse.trips)
    trips.createOrReplaceTempView("trips")
    outcomes(trips).createOrReplaceTempView("outcomes")
    read_table(warehouse.features).createOrReplaceTempView("features")
    read_table(warehouse.predictions).createOrReplaceTempView("predictions")
