"""Zone table maintenance: directory upserts, embedding updates and vector quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cabrank.functions.vectors import (
    is_valid_vector,
    norm,
    vector_validation_error,
    zero_vector,
)
from cabrank.operators.embedding import (
    Encoder,
    WordHashEncoder,
    embed,
    grouped_random_vector,
)
from cabrank.operators.skew import first_per_key, fits_broadcast, join_dimension
from cabrank.sources.schemas import ZONE_RECORD

AIRPORT = "Airport"

# Columns and template used to build the zone description that is embedded.
TEXT_COLUMNS = ("zone_name", "borough", "zone_type")
TEXT_FORMAT = "%s, %s, %s zone, New York City"

# Fallback vector dimensions, and standard deviations for group centres, zones and airports.
FALLBACK_DIMENSIONS = 64
CENTRE_STDDEV = 0.5
ZONE_STDDEV = 0.3
AIRPORT_STDDEV = 0.2

UNIT_NORM_TOLERANCE = 0.01

_VECTOR_COLUMNS = ("encoded_at", "delivery_id", "embedding")


def deduplicate_zones(zones: DataFrame, *columns: str) -> DataFrame:
    """Return one row per zone, with all columns or only ``zone_id`` and ``columns``.

    Rows that share an id are assumed to be exact duplicates.
    """
    return (
        zones.select("zone_id", *columns).distinct()
        if columns
        else zones.dropDuplicates(["zone_id"])
    )


def with_zones(
    trips: DataFrame,
    zones: DataFrame,
    columns: Sequence[str],
    prefixes: Sequence[str] = ("pickup",),
) -> DataFrame:
    """Join numeric or string zone columns to trips on each ``<prefix>_zone_id``, e.g. as ``pickup_borough``."""
    unique_zones = deduplicate_zones(zones, *columns)
    can_broadcast = fits_broadcast(zones.select("zone_id", *columns))
    joined = trips
    for prefix in prefixes:
        lookup = unique_zones.toDF(
            *(f"{prefix}_{name}" for name in unique_zones.columns)
        )
        join_keys = [f"{prefix}_zone_id"]
        joined = (
            joined.join(broadcast(lookup), join_keys, "left")
            if can_broadcast
            else join_dimension(joined, lookup, join_keys, "left", trips)
        )
    return joined


def zone_text() -> Column:
    return format_string(
        TEXT_FORMAT, *(coalesce(name, lit("")) for name in TEXT_COLUMNS)
    )


def with_text_vectors(
    zones: DataFrame, encoder: Encoder = WordHashEncoder()
) -> DataFrame:
    """Deduplicate zones and recompute each embedding from the zone's description."""
    return deduplicate_zones(zones.select(*ZONE_RECORD)).withColumn(
        "embedding", embed(zone_text(), encoder)
    )


def with_fallback_vectors(zones: DataFrame, seed: int = 42) -> DataFrame:
    """Deduplicate zones and assign random embeddings clustered by ``vector_group``."""
    is_airport = col("zone_type") == AIRPORT
    unique_zones = deduplicate_zones(zones.drop("embedding"))
    unique_zones = unique_zones.withColumn(
        "vector_group", when(is_airport, AIRPORT).otherwise(col("borough"))
    )
    stddev = when(is_airport, AIRPORT_STDDEV).otherwise(ZONE_STDDEV)
    vector = grouped_random_vector(
        col("zone_id"),
        col("vector_group"),
        CENTRE_STDDEV,
        stddev,
        FALLBACK_DIMENSIONS,
        seed,
    )
    return unique_zones.withColumn("embedding", vector)


def get_latest_entries(directory: DataFrame) -> DataFrame:
    """Return the latest directory record for each zone, dropping entries with a null zone id."""
    valid_entries = directory.filter(isnotnull("zone_id"))
    return first_per_key(
        valid_entries, ["zone_id"], [desc("listed_at"), desc("entry_id")]
    ).select(*ZONE_RECORD)


def apply_directory(zones: DataFrame, directory: DataFrame) -> DataFrame:
    """Upsert the latest directory entries into the stored zones and add each zone's ``outcome``.

    An embedding is derived from the zone's text, so it is reset to the zero vector if and only if the text changes.
    """
    fields = [name for name in ZONE_RECORD if name != "zone_id"]
    existing = deduplicate_zones(zones).select(
        "zone_id", struct(*fields).alias("old"), *_VECTOR_COLUMNS
    )
    updates = get_latest_entries(directory).select(
        "zone_id", struct(*fields).alias("new")
    )
    old_text, new_text = (
        struct(*(f"{side}.{name}" for name in TEXT_COLUMNS)) for side in ("old", "new")
    )
    is_text_unchanged = isnotnull("old") & (isnull("new") | (old_text == new_text))
    return existing.join(updates, "zone_id", "full").select(
        "zone_id",
        when(is_text_unchanged, "kept")
        .when(isnull("old"), "inserted")
        .otherwise("changed")
        .alias("outcome"),
        *(coalesce("new", "old")[name].alias(name) for name in fields),
        when(is_text_unchanged, col("embedding"))
        .otherwise(zero_vector())
        .alias("embedding"),
        *(
            when(is_text_unchanged, col(name)).alias(name)
            for name in ("delivery_id", "encoded_at")
        ),
    )


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each zone. An invalid delivery never supersedes an older valid one."""
    valid_deliveries = deliveries.filter(
        isnotnull("zone_id") & is_valid_vector("embedding")
    )
    return first_per_key(
        valid_deliveries, ["zone_id"], [desc("encoded_at"), desc("delivery_id")]
    )


def apply_deliveries(zones: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deduplicate zones and apply each zone's latest valid delivery, unless the stored one is newer."""
    updates = get_latest_deliveries(deliveries).select(
        "zone_id", struct(*_VECTOR_COLUMNS).alias("offer")
    )
    # Structs compare field by field with nulls lowest, and ``greatest`` ignores the null of a zone with no update.
    latest_vector = greatest(struct(*_VECTOR_COLUMNS), "offer").alias("winner")
    merged = (
        deduplicate_zones(zones)
        .join(updates, "zone_id", "left")
        .select(*ZONE_RECORD, latest_vector)
    )
    return merged.select(
        *ZONE_RECORD, "winner.embedding", "winner.delivery_id", "winner.encoded_at"
    )


def get_rejected_deliveries(zones: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that fail validation, deduplicated by id, with the rejection ``reason``."""
    known_zones = zones.select("zone_id", lit(True).alias("known")).distinct()
    reason = (
        when(isnull("zone_id"), "no_zone_id")
        .when(isnull("known"), "unknown_zone")
        .otherwise(vector_validation_error("embedding"))
    )
    validated = join_dimension(deliveries, known_zones, ["zone_id"]).withColumn(
        "reason", reason
    )
    return (
        validated.filter(isnotnull("reason"))
        .drop("known")
        .dropDuplicates(["delivery_id"])
    )


def get_vector_provenance(zones: DataFrame) -> DataFrame:
    """Return each stored zone's source delivery id and vector norm (null if the vector is invalid)."""
    vector_norm = when(is_valid_vector("embedding"), norm("embedding"))
    return zones.select("zone_id", "delivery_id", vector_norm.alias("vector_norm"))


def vector_status(vector_col: str) -> Column:
    """Return the vector's first validation error, or else ``not_unit`` or ``ok`` depending on its norm."""
    norm_status = when(
        F.abs(norm(vector_col) - 1.0) > UNIT_NORM_TOLERANCE, "not_unit"
    ).otherwise("ok")
    return coalesce(vector_validation_error(vector_col), norm_status)
