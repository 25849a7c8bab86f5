"""Model features beyond the standard six. Training and scoring share the same definitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
    substring_index,
    xxhash64,
)

from cabrank.functions.times import SECONDS_PER_HOUR
from cabrank.functions.trips import PICKUP_COLUMN, is_paid
from cabrank.functions.vectors import DIMENSIONS
from cabrank.operators.clustering import UnitVectorCache
from cabrank.operators.matrices import to_normalized_matrix, to_vectors
from cabrank.operators.windows import LagSpec, RollingSpec, with_window_features
from cabrank.operators.zone_search import get_searchable_items
from cabrank.operators.zones import with_zones
from cabrank.sources.files import materialize

RECENT_HISTORY_FEATURES = ("prior_avg_tip_3h", "prev_trip_distance")
HISTORY_SECONDS = 3 * SECONDS_PER_HOUR


def with_extra_features(
    trips: DataFrame, config: Mapping[str, object], load_zones: Callable[[], DataFrame]
) -> DataFrame:
    """Add the extra features defined by ``config``, a model's ``preparation`` mapping.

    If ``history_seconds`` is set, ``trips`` must contain the full history and only paid trips are returned.
    ``load_zones`` is called only if ``zone_anchors`` is set.
    """
    if lookback_seconds := config.get("history_seconds"):
        trips = with_recent_history(trips.filter(is_paid()), lookback_seconds)
    return make_batch_preprocessor(
        {"zone_anchors": config.get("zone_anchors")}, load_zones
    )(trips)


def make_batch_preprocessor(
    config: Mapping[str, object], load_zones: Callable[[], DataFrame]
) -> Callable:
    """Return a per-batch version of ``with_extra_features``. Zone similarities are computed only once."""
    if "history_seconds" in config:
        raise ValueError(
            "this model looks at earlier trips, so it cannot score a batch on its own"
        )
    if not (centroids := config.get("zone_anchors")):
        return lambda trips: trips
    similarities = materialize(compute_zone_similarity(load_zones(), centroids))
    return lambda trips: with_zones(trips, similarities, similarities.columns[1:])


def with_recent_history(
    trips: DataFrame, lookback_seconds: int = HISTORY_SECONDS
) -> DataFrame:
    """Add the rolling mean tip over ``lookback_seconds`` and the previous trip's distance.

    The rolling window excludes the trip's own pickup second. Ties between trips with identical model
    inputs are broken by source file position, so the tip cannot leak into the ordering.
    """
    avg_tip_col, prev_distance_col = RECENT_HISTORY_FEATURES
    tiebreakers = {
        "_file": xxhash64(substring_index(input_file_name(), "/", -1)),
        "_split": input_file_block_start(),
        "_row": monotonically_increasing_id(),
    }
    rolling = RollingSpec(avg_tip_col, "tip_amount", lookback_seconds, own_second=False)
    lag = LagSpec(
        prev_distance_col,
        "trip_distance",
        ties=("fare_amount", "passenger_count", *tiebreakers),
    )
    return with_window_features(
        trips.withColumns(tiebreakers), PICKUP_COLUMN, [rolling], lag
    ).drop(*tiebreakers)


def fit_zone_centroids(
    zones: DataFrame, k: int = 4, seed: int = 42, dimensions: int = DIMENSIONS
) -> list[list[float]]:
    """Cluster all valid zone vectors with spherical k-means and return up to ``k`` centroids."""
    with UnitVectorCache(get_searchable_items(zones, dimensions), seed) as vectors:
        return vectors.fit(vectors.draw(k)).tolist()


def compute_zone_similarity(
    zones: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute the cosine similarity of each valid zone to each centroid, as ``likeness_0``, ``likeness_1``, ..."""
    matrix = np.array(centroids)

    @arrow_udf("array<float>")
    def similarity(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_normalized_matrix(vectors) @ matrix.T)

    scored = get_searchable_items(zones, matrix.shape[1]).select(
        "item_id", similarity("vector").alias("likeness")
    )
    similarity_exprs = (f"likeness[{i}] AS likeness_{i}" for i in range(len(centroids)))
    return scored.selectExpr("item_id AS zone_id", *similarity_exprs)
