"""Schemas of the input tables and the feature table, as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

TRIPS = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "smallint",
    "trip_distance": "float",
    "pickup_lon": "float",
    "pickup_lat": "float",
    "dropoff_lon": "float",
    "dropoff_lat": "float",
    "fare_amount": "float",
    "tip_amount": "float",
    "total_amount": "float",
    "pickup_zone_id": "bigint",
    "dropoff_zone_id": "bigint",
}
TRIP_FLOATS = tuple(name for name, dtype in TRIPS.items() if dtype == "float")

# The feed is unvalidated, so it uses wider numeric types than the trip table.
TRIP_FEED = {
    "batch_no": "int",
    **TRIPS,
    "passenger_count": "bigint",
    **dict.fromkeys(TRIP_FLOATS, "double"),
}

ZONE_RECORD = {
    "zone_id": "bigint",
    "zone_name": "string",
    "borough": "string",
    "zone_type": "string",
    "centre_lon": "double",
    "centre_lat": "double",
}
ZONES = {**ZONE_RECORD, "embedding": "array<float>"}
ZONE_FEED = {"entry_id": "bigint", "listed_at": "timestamp_ntz", **ZONE_RECORD}

VECTOR_FEED = {
    "delivery_id": "bigint",
    "encoded_at": "timestamp_ntz",
    "zone_id": "bigint",
    "embedding": "array<float>",
}

ZONE_SEARCHES = {
    "search_id": "bigint",
    "asked_at": "timestamp_ntz",
    "phrase": "string",
    "borough": "string",
    "query_vector": "array<float>",
}

PREDICTIONS = {
    "trip_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "tip_probability": "float",
    "predicted_at": "timestamp_ntz",
}

MODEL_TREES = {
    "model_name": "string",
    "tree_no": "int",
    "split_features": "array<int>",
    "split_borders": "array<float>",
    "leaf_values": "array<double>",
}

FEATURES = {
    "pickup_datetime": "timestamp_ntz",
    "hour_of_day": "int",
    "day_of_week": "int",
    "is_weekend": "int",
    "trip_distance": "double",
    "passenger_count": "smallint",
    "fare_amount": "double",
    "rolling_avg_tip_3h": "double",
    "prev_trip_distance": "double",
    "target": "int",
}

INPUTS: Mapping[str, Columns] = {
    "trips": TRIPS,
    "trip_feed": TRIP_FEED,
    "zones": ZONES,
    "zone_feed": ZONE_FEED,
    "vector_feed": VECTOR_FEED,
    "zone_searches": ZONE_SEARCHES,
    "prediction_log": PREDICTIONS,
    "model_trees": MODEL_TREES,
    "documents": {"doc_id": "bigint", "text": "string"},
}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
