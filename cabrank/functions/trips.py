"""Column expressions for a trip's label, surrogate key and model features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    substring,
    try_divide,
)

from cabrank.functions.numbers import (
    as_column,
    to_indicator,
    round_half_even,
    scale_and_round,
)
from cabrank.functions.times import calendar_fields, epoch_seconds

PICKUP_COLUMN = "pickup_datetime"

# A tip is generous when the tip-to-fare ratio exceeds this threshold.
GENEROUS_TIP_RATIO = 0.2

# Tip model features. Order matters because the trees reference features by index.
TRIP_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "trip_distance",
    "passenger_count",
    "fare_amount",
)

# Source columns needed to derive the features and the trip key.
MODEL_SOURCE_COLUMNS = (
    PICKUP_COLUMN,
    "trip_distance",
    "passenger_count",
    "fare_amount",
)


def is_paid(fare: Column | str = "fare_amount") -> Column:
    return as_column(fare) > 0


def tip_ratio(
    tip: Column | str = "tip_amount", fare: Column | str = "fare_amount"
) -> Column:
    """Return the tip-to-fare ratio as a double, or null if either input is null or the fare is 0."""
    return try_divide(as_column(tip).cast("double"), as_column(fare).cast("double"))


def is_generous_tip(
    tip: Column | str = "tip_amount",
    fare: Column | str = "fare_amount",
    threshold: float = GENEROUS_TIP_RATIO,
) -> Column:
    """Return the tip model's binary label: 1 if the tip ratio exceeds ``threshold``. A null ratio gives 0."""
    return to_indicator(tip_ratio(tip, fare) > threshold)


def trip_features(decimals: int | None = None) -> dict[str, Column]:
    """Return the six model features as floats, rounding distance and fare to ``decimals`` if given."""
    features = {name: col(name) for name in TRIP_FEATURES} | calendar_fields(
        PICKUP_COLUMN
    )
    if decimals is not None:
        features |= {
            name: round_half_even(name, decimals)
            for name in ("trip_distance", "fare_amount")
        }
    return {name: column.cast("float") for name, column in features.items()}


def trip_key() -> Column:
    """Return a deterministic 60-bit surrogate key, since trips have no source ID.

    The key is the first 15 hex digits of the MD5 of ``seconds|distance|fare``, with distance and fare in
    hundredths and empty when null. Any system with MD5 can recompute it. Duplicate trips share a key.
    """
    hash_input = concat_ws(
        "|",
        epoch_seconds(PICKUP_COLUMN).cast("string"),
        _format_hundredths("trip_distance"),
        _format_hundredths("fare_amount"),
    )
    return conv(substring(md5(hash_input), 1, 15), 16, 10).cast("bigint")


def _format_hundredths(name: str) -> Column:
    return coalesce(
        scale_and_round(name, 2).try_cast("bigint").cast("string"),
        _format_large_hundredths(name),
        lit(""),
    )


def _format_large_hundredths(name: str) -> Column:
    """Format a float of magnitude 2^56 or more as exact hundredths, which Java's formatting would round.

    Such a float is a bigint times 2^32, 2^64 or 2^96. The product can overflow a decimal, so its high and
    low digits are computed separately.
    """
    cases = []
    for scale in (2**96, 2**64, 2**32):
        scale_high, scale_low = divmod(scale, 10**9)
        factor = f"CAST(bigint(abs({name}) / {scale}D) AS DECIMAL(17))"
        low = f"{factor} * {scale_low}BD"
        high = f"CAST({factor} * {scale_high}BD + {low} DIV 1000000000 AS DECIMAL(38))"
        cases.append(
            f"WHEN abs({name}) >= {scale << 24}D THEN concat({high}, lpad({low} % 1000000000, 9, '0'))"
        )
    return expr(f"concat(if({name} < 0, '-', ''), CASE {' '.join(cases)} END, '00')")
