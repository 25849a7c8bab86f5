"""Layout and time-range reads for tables partitioned by pickup month."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, to_date

from cabrank.functions.times import Period, year_month
from cabrank.functions.trips import PICKUP_COLUMN
from cabrank.sources.schemas import Columns
from cabrank.sources.tables import Layout, Table


def monthly_layout(columns: Columns, *extra_sort_cols: str, **defaults: str) -> Layout:
    """Build a layout partitioned by pickup month and sorted by pickup time.

    Spark does not use Parquet statistics for ``timestamp_ntz``, but does for dates. The redundant
    ``pickup_date`` compresses to almost nothing and lets a scan skip the other days of a month.
    """
    derived_cols = {
        "pickup_date": f"to_date({PICKUP_COLUMN})",
        "pickup_month": f"year({PICKUP_COLUMN}) * 100 + month({PICKUP_COLUMN})",
    }
    columns = {**columns, "pickup_date": "date", "pickup_month": "int"}
    return Layout(
        columns,
        (PICKUP_COLUMN, *extra_sort_cols),
        "pickup_month",
        derived_cols | defaults,
        ordered=True,
    )


def collect_pickup_months(df: DataFrame) -> list[int]:
    """Return the distinct pickup months in ascending order."""
    return sorted(
        month for (month,) in df.select(year_month(PICKUP_COLUMN)).distinct().collect()
    )


def collect_pickup_days(df: DataFrame) -> list[date]:
    """Return the distinct pickup days in ascending order."""
    return sorted(
        day for (day,) in df.select(to_date(PICKUP_COLUMN)).distinct().collect()
    )


def read_period(table: Table, *periods: Period) -> DataFrame:
    """Read the rows of a ``monthly_layout`` table in any of the periods, pruning other months and days."""
    predicates = (
        period.overlaps_month("pickup_month")
        & period.overlaps_day("pickup_date")
        & period.contains(PICKUP_COLUMN)
        for period in periods
    )
    return table.read().filter(reduce(or_, predicates))


def month_of(day: date) -> int:
    return day.year * 100 + day.month


def pickup_day_filter(days: Iterable[date]) -> Column:
    """Build a predicate matching the rows of a ``monthly_layout`` table whose pickup date is in ``days``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"pickup_date IN ({date_literals or 'NULL'})")


def find_adjacent_days(
    table: Table, days: Collection[date]
) -> tuple[set[date], set[date]]:
    """Return the previous and next days with data in a ``monthly_layout`` table for each of ``days``."""
    months = set(map(month_of, days))
    return _find_adjacent(
        days,
        collect_pickup_days(
            table.read(months.union(*_find_adjacent(months, table.partitions())))
        ),
    )


def _find_adjacent(targets: Collection, sorted_values: list) -> tuple[set, set]:
    previous_indices = (bisect_left(sorted_values, value) - 1 for value in targets)
    next_indices = (bisect_right(sorted_values, value) for value in targets)
    return {sorted_values[i] for i in previous_indices if i >= 0}, {
        sorted_values[i] for i in next_indices if i < len(sorted_values)
    }
