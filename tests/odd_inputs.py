"""Small synthetic versions of all input tables, with deliberately invalid records and edge cases."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from cabrank.sources.schemas import TRIPS
from tests.support import write_input

# Job period boundaries (+/- 1 second), a daylight-saving gap, a month boundary and implausible timestamps.
BOUNDARY_TIMESTAMPS = [
    *(
        datetime(2015, month, day) + timedelta(seconds=offset)
        for month, day in ((1, 1), (1, 2), (1, 15), (1, 16), (3, 1), (5, 1), (6, 30))
        for offset in (-1, 0, 1)
    ),
    datetime(2015, 1, 1, 3),
    datetime(2015, 3, 8, 2, 30),
    datetime(2015, 3, 31, 23, 59, 59),
    datetime(2015, 4, 1, 1),
    datetime(1969, 12, 31, 23, 30),
    datetime(1970, 1, 1, 0, 30),
    datetime(2041, 3, 9, 12),
]
BOROUGHS = ["Velmora", "Velmora", "Velmora", "velmora", "Velmora ", "Île", "Île", None]
LONG_NAME = "x" * 3000 + " End"
ZONE_NAMES = [
    "Quay",
    "Old Gate",
    "100% Row",
    "a_b .* Lane",
    "Pré-Vert",
    "霧 🚕 Docks",
    "Two\nLines",
    "",
    None,
    LONG_NAME,
]
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 64,
    [0.0] * 384,
    [None] + [1.0] * 383,
    [1.0] * 383 + [math.nan],
    [-math.inf] + [1.0] * 383,
]
ZONE_IDS = [*range(1, 60), 5_000_000_001]


def trip_key(trip: dict) -> int:
    """Compute the trip key independently of the library implementation."""
    epoch_seconds = int(
        (trip["pickup_datetime"] - datetime(1970, 1, 1)).total_seconds()
    )
    measures = (trip["trip_distance"], trip["fare_amount"])
    parts = [
        "" if value is None else str(round(float(np.float32(value)) * 100))
        for value in measures
    ]
    return int(
        hashlib.md5("|".join([str(epoch_seconds), *parts]).encode()).hexdigest()[:15],
        16,
    )


def _generate_trip(rng: random.Random, pickup: datetime) -> dict:
    fare = rng.choice(
        [
            None,
            0.0,
            -5.0,
            0.004,
            3.0,
            10.0,
            199.996,
            1e12,
            *[round(rng.uniform(3, 60), 2)] * 10,
        ]
    )
    duration = rng.choice([None, -90, 30, 60, 900, 7200, 90_000])
    return dict.fromkeys(TRIPS, rng.choice([None, 0.0, 36.5])) | {
        "pickup_datetime": pickup,
        "dropoff_datetime": duration and pickup + timedelta(seconds=duration),
        "passenger_count": rng.choice([None, 0, 1, 1, 2, 6]),
        "trip_distance": rng.choice(
            [None, 0.0, 0.1, 1.015, 2.5, 730.4, round(rng.uniform(0, 20), 3)]
        ),
        "fare_amount": fare,
        "tip_amount": rng.choice(
            [None, 0.0, -1.0, 0.6, 2.0, 0.125, round(rng.uniform(0, 15), 2), 12.0]
        ),
        "pickup_zone_id": rng.choice(
            [None, 999, 1, 1, 1, rng.choice(ZONE_IDS), rng.choice(ZONE_IDS)]
        ),
        "dropoff_zone_id": rng.choice(
            [None, 999, 2, rng.choice(ZONE_IDS), rng.choice(ZONE_IDS)]
        ),
    }


def _generate_trips(rng: random.Random) -> list[dict]:
    start_times = [
        datetime(2015, 1, 15),
        datetime(2015, 1, 31, 18),
        datetime(2015, 3, 7, 22),
        datetime(2015, 5, 9),
    ]
    random_pickups = [
        rng.choice(start_times) + timedelta(minutes=10 * rng.randrange(100))
        for _ in range(260)
    ]
    trips = [
        _generate_trip(rng, pickup)
        for pickup in random_pickups + [datetime(2015, 1, 15, 8)] * 40
    ]
    trips += [
        _generate_trip(rng, pickup) | {"fare_amount": 9.5}
        for pickup in BOUNDARY_TIMESTAMPS
    ]
    trips.append(
        _generate_trip(rng, datetime(2015, 1, 15, 1))
        | {"fare_amount": 7.0, "tip_amount": 1e30}
    )
    duplicate_trip = _generate_trip(rng, datetime(2015, 1, 15, 9, 0, 7)) | {
        "fare_amount": 12.0,
        "trip_distance": 3.0,
    }
    return trips + [duplicate_trip] * (len(trips) // 2)


def _generate_trip_feed(rng: random.Random, trips: list[dict]) -> list[dict]:
    existing_pickups = [trip["pickup_datetime"] for trip in rng.sample(trips, 50)]
    late_pickups = [
        pickup + timedelta(seconds=rng.choice([0, 0.75, -600]))
        for pickup in existing_pickups
    ]
    rows = [
        _generate_trip(rng, pickup)
        for pickup in [*late_pickups, datetime(2015, 2, 28, 23), datetime(2015, 8, 2)]
    ]
    edge_cases = [
        {"pickup_datetime": None, "passenger_count": -1},
        {"pickup_datetime": datetime(1969, 12, 31, 23, 59, 59, 500_000)},
        {"pickup_datetime": datetime(2106, 1, 1), "tip_amount": math.nan},
        {"pickup_datetime": datetime(2105, 12, 31, 23, 59, 59, 999_999)},
        {"dropoff_datetime": datetime(1960, 1, 1, 0, 0, 0, 250_000)},
        {"passenger_count": 255},
        {"passenger_count": 256},
        {"passenger_count": 2**40, "fare_amount": math.inf},
        {"tip_amount": math.nan},
        {"pickup_lon": -math.inf},
        {"total_amount": -1e39},
        {"total_amount": 3.4028235e38},
    ]
    rows += (
        [rows[0] | overrides for overrides in edge_cases]
        + rows[:6]
        + rng.sample(trips, 12)
    )
    return [row | {"batch_no": rng.choice([-3, 0, 1, 2, 7, 8])} for row in rows]


def _generate_vector(rng: random.Random) -> list[float]:
    centroid = np.random.default_rng(rng.randrange(3)).normal(size=384)
    noise = np.random.default_rng(rng.randrange(10**9)).normal(size=384)
    return (
        (centroid + noise * rng.choice([0.5, 1.5])) * rng.choice([0.0457, 1e-20, 1e20])
    ).tolist()


def _generate_zone_record(rng: random.Random, zone_id: int | None) -> dict:
    return {
        "zone_id": zone_id,
        "zone_name": rng.choice(ZONE_NAMES),
        "borough": rng.choice(BOROUGHS),
        "zone_type": rng.choice(["Airport", "airport", "Housing", "Housing", None]),
        "centre_lon": rng.choice([None, rng.uniform(-34, -33)]),
        "centre_lat": rng.uniform(36, 37),
    }


def _generate_zones(rng: random.Random) -> list[dict]:
    shared_vector = _generate_vector(rng)
    vectors = (
        [_generate_vector(rng) for _ in range(3)]
        + INVALID_VECTORS
        + [shared_vector] * 20
    )
    vectors += [_generate_vector(rng) for _ in range(len(ZONE_IDS) - len(vectors))]
    zones = [
        _generate_zone_record(rng, zone_id) | {"embedding": vector}
        for zone_id, vector in zip(ZONE_IDS, vectors)
    ]
    for index in (4, 35, 50):
        zones[index]["zone_name"] = "QVX Field"
    return zones + rng.sample(zones, 8) + [zones[36]] * 15


def _generate_searches(rng: random.Random, zones: list[dict]) -> list[dict]:
    phrases = [
        None,
        "",
        " ",
        "%",
        "_",
        ".*",
        "Quay",
        "quay",
        "Quay",
        "é",
        "🚕",
        "o\nL",
        "x End",
        "Old Gates",
        "Ga",
    ]
    vectors = [
        zones[12]["embedding"],
        zones[36]["embedding"],
        *INVALID_VECTORS,
        *(_generate_vector(rng) for _ in range(21)),
    ]
    return [
        {
            "search_id": 100 + index,
            "asked_at": datetime(2015, 7, 1),
            "phrase": phrases[index % len(phrases)],
            "borough": rng.choice([*BOROUGHS, "Nowhere"]),
            "query_vector": vector,
        }
        for index, vector in enumerate(vectors)
    ]


def _generate_model_trees(rng: random.Random) -> list[dict]:
    borders = [
        [0.5, 5.5, 8.0, 21.5],
        [2.5, 5.0],
        [0.5],
        [-1.0, 0.1, 2.5, 9.0],
        [0.5, 1.0],
        [3.0, 10.0, 30.0],
    ]
    trees = []
    for model_name, num_trees in (
        ("tip_classifier", 40),
        ("tip_challenger", 8),
        ("tip_baseline", 3),
    ):
        for tree_no in range(1, num_trees + 1):
            features = rng.choices(range(6), k=rng.choice([0, 1, 3, 6, 6, 9]))
            trees.append(
                {
                    "model_name": model_name,
                    "tree_no": tree_no,
                    "split_features": features,
                    "split_borders": [
                        rng.choice(borders[feature]) for feature in features
                    ],
                    "leaf_values": [
                        rng.randint(-300, 300) / 1024 for _ in range(2 ** len(features))
                    ],
                }
            )
    return trees


def write_edge_case_inputs(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    trips = _generate_trips(rng)
    zones = _generate_zones(rng)

    def sample_timestamp() -> datetime:
        return datetime(2015, 7, rng.randint(1, 3))

    def sample_zone_id() -> int | None:
        return rng.choice([None, 777, 3, 3, *rng.sample(ZONE_IDS, 4)])

    zone_feed = [_generate_zone_record(rng, sample_zone_id()) for _ in range(40)]
    zone_feed += [zone | {"centre_lat": None} for zone in rng.sample(zones, 20)]
    zone_feed = [
        entry | {"entry_id": entry_id, "listed_at": sample_timestamp()}
        for entry_id, entry in enumerate(zone_feed)
    ]
    vector_feed = [
        {
            "delivery_id": delivery_id,
            "encoded_at": sample_timestamp(),
            "zone_id": sample_zone_id(),
            "embedding": vector,
        }
        for delivery_id, vector in enumerate(
            [_generate_vector(rng) for _ in range(50)] + INVALID_VECTORS * 2
        )
    ]
    prediction_log = [
        {
            "trip_id": rng.choice([1234, *[trip_key(trip)] * 9]),
            "pickup_datetime": trip["pickup_datetime"],
            "tip_probability": rng.choice(
                [0.0, 0.25, 0.35, 0.5, 1.0, round(rng.random(), 4)]
            ),
            "predicted_at": sample_timestamp(),
        }
        for trip in rng.choices(trips, k=160)
    ]
    texts = [
        None,
        "",
        " ",
        "?!",
        "a",
        "Word word WORD",
        "霧の港",
        "é",
        "é",
        "filler " * 30_000 + "finale",
    ]
    tables = {
        "trips": trips,
        "trip_feed": _generate_trip_feed(rng, trips),
        "zones": zones,
        "zone_feed": zone_feed + zone_feed[:5],
        "vector_feed": vector_feed + vector_feed[::9],
        "zone_searches": _generate_searches(rng, zones),
        "prediction_log": prediction_log + prediction_log[:9],
        "model_trees": _generate_model_trees(rng),
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts * 2)
        ],
    }
    for table_name, rows in tables.items():
        write_input(data_dir, table_name, rng.sample(rows, len(rows)))
