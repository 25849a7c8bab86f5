"""Calendar fields and time ranges for local timestamps (``timestamp_ntz``).

``unix_seconds`` and ``date_trunc`` are deliberately avoided: they convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hour, lit, weekday

from cabrank.functions.numbers import as_column, to_indicator

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    return seconds_between(timestamp_ntz_literal(EPOCH), timestamp)


def add_seconds(timestamp: Column | str, seconds: Column | str) -> Column:
    return as_column(timestamp) + expr("INTERVAL 1 SECOND") * as_column(seconds)


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    origin = timestamp_ntz_literal(datetime.min)
    return add_seconds(origin, seconds_between(origin, timestamp))


def year_month(timestamp: Column | str) -> Column:
    """Return the year and month as a YYYYMM integer, such as 201503."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def day_of_week(timestamp: Column | str) -> Column:
    """Return the ISO day of the week (Monday is 1, Sunday is 7)."""
    return weekday(timestamp) + 1


def is_weekend(timestamp: Column | str) -> Column:
    return to_indicator(day_of_week(timestamp) >= 6)


def is_night(timestamp: Column | str) -> Column:
    """Return 1 from 22:00 (inclusive) to 06:00 (exclusive), otherwise 0."""
    return to_indicator(~hour(timestamp).between(6, 21))


def hour_of_week_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the hour and weekday columns, which together identify one of the 168 hours in a week."""
    return {"hour_of_day": hour(timestamp), "day_of_week": day_of_week(timestamp)}


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    return {**hour_of_week_fields(timestamp), "is_weekend": is_weekend(timestamp)}


@dataclass(frozen=True)
class Period:
    """An inclusive range of local timestamps from ``first`` to ``last``. ``None`` means unbounded."""

    first: datetime | None = None
    last: datetime | None = None

    @classmethod
    def half_open(cls, start: datetime, end: datetime) -> Period:
        return cls(start, end - _ONE_MICROSECOND)

    @classmethod
    def after(cls, timestamp: datetime) -> Period:
        return cls(timestamp + _ONE_MICROSECOND)

    @classmethod
    def of_month(cls, month: int) -> Period:
        """Return the period covering a calendar month given as a YYYYMM integer."""
        year, month_num = divmod(month, 100)
        return cls.half_open(
            datetime(year, month_num, 1),
            datetime(year + month_num // 12, month_num % 12 + 1, 1),
        )

    def contains(self, timestamp: Column | str) -> Column:
        predicate = lit(True)
        if self.first is not None:
            predicate &= as_column(timestamp) >= timestamp_ntz_literal(self.first)
        if self.last is not None:
            predicate &= as_column(timestamp) <= timestamp_ntz_literal(self.last)
        return predicate

    def overlaps_month(self, month: Column | str) -> Column:
        """Return a predicate for ``year_month`` values that overlap this period. Implied by ``contains``."""
        return as_column(month).between(
            *(bound.year * 100 + bound.month for bound in self._ends())
        )

    def overlaps_day(self, day: Column | str) -> Column:
        """Return a predicate for dates that overlap this period. Implied by ``contains``."""
        return as_column(day).between(
            *(timestamp_ntz_literal(bound).cast("date") for bound in self._ends())
        )

    def _ends(self) -> tuple[datetime, datetime]:
        return self.first or datetime.min, self.last or datetime.max
