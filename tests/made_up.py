"""Synthetic input rows for tests with hand-computed expected results."""

from datetime import datetime, timedelta

from tests.odd_inputs import trip_key

SATURDAY = datetime(2015, 1, 3)

# A decision stump with log-odds of 0 up to two miles and ln 3 beyond, giving probabilities of 0.5 and 0.75.
STUMP = {
    "model_name": "tip_classifier",
    "tree_no": 1,
    "split_features": [3],
    "split_borders": [2.0],
}
STUMP["leaf_values"] = [0.0, 1.0986122886681098]


def timestamp_at(seconds):
    return SATURDAY + timedelta(seconds=seconds)


def make_trip(pickup, distance=1.0, fare=10.0, tip=1.0, **overrides):
    return {
        "pickup_datetime": pickup,
        "trip_distance": distance,
        "fare_amount": fare,
        "tip_amount": tip,
        **overrides,
    }


def make_prediction(trip, probability):
    pickup = trip["pickup_datetime"]
    return {
        "trip_id": trip_key(trip),
        "pickup_datetime": pickup,
        "tip_probability": probability,
        "predicted_at": pickup,
    }


def make_vector(*leading_values):
    return [*leading_values, *[0.0] * (384 - len(leading_values))]
