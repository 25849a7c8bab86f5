"""DuckDB reference queries for the jobs in ``search``."""

from cabrank.plans.shared_sql import (
    DISTINCT_ZONES,
    generous_tip_label,
    rounded,
    is_valid_vector,
)

VALID_ZONES = f"(SELECT * FROM {DISTINCT_ZONES} WHERE {is_valid_vector('embedding')})"
VALID_SEARCHES = f"""(
    SELECT search_id, borough AS wanted, query_vector FROM zone_searches WHERE {is_valid_vector("query_vector")})"""


def _cosine_distance(left: str, right: str) -> str:
    return f"abs(1 - list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[]))"


def rank_zones(
    searches: str = VALID_SEARCHES, condition: str = "true", zones: str = VALID_ZONES
) -> str:
    """Build a subquery for all search-zone pairs matching ``condition``, with ``distance`` and ``rank`` columns."""
    return f"""(
    WITH s AS MATERIALIZED {searches}, z AS MATERIALIZED {zones}
    SELECT *, {rounded("unrounded", 4)} AS distance,
           (row_number() OVER (PARTITION BY search_id ORDER BY distance, zone_id))::INT AS rank,
           count(*) OVER (PARTITION BY search_id) AS matches
    FROM (SELECT * EXCLUDE (query_vector, embedding), {_cosine_distance("query_vector", "embedding")} AS unrounded
          FROM s, z)
    WHERE {condition})"""


IN_RADIUS = "unrounded < 0.5"
IN_BOROUGH = "unrounded < 0.7 AND (wanted IS NULL OR wanted = borough)"

KNN_EXACT = (
    f"SELECT search_id, zone_id, rank, distance FROM {rank_zones()} WHERE rank <= 5"
)

RADIUS_SEARCH = f"""
SELECT search_id, zone_id, rank, distance, matches AS zones_in_radius
FROM {rank_zones(condition=IN_RADIUS)} WHERE rank <= 5
"""

HYBRID_SEARCH = f"""
SELECT search_id, zone_id, rank, distance, borough FROM {rank_zones(condition=IN_BOROUGH)} WHERE rank <= 5
"""

_REPORT_MODES = f"""(
    SELECT unnest(['nearest', 'radius', 'hybrid']) AS search_id, 'Velmora' AS wanted, embedding AS query_vector
    FROM (SELECT * FROM {VALID_ZONES} WHERE contains(zone_name, 'QVX') ORDER BY zone_id LIMIT 1))"""
_MODE_CONDITION = f"CASE search_id WHEN 'radius' THEN {IN_RADIUS} WHEN 'hybrid' THEN {IN_BOROUGH} ELSE true END"

SIMILAR_ZONE_REPORT = f"""
SELECT search_id AS search_mode, rank, zone_id, zone_name, borough, zone_type, distance
FROM {rank_zones(_REPORT_MODES, _MODE_CONDITION)} WHERE rank <= 5
"""

_EXAMPLES = f"""(
    SELECT DISTINCT ON (search_id) search_id, zone_id AS example_zone_id, embedding AS query_vector
    FROM zone_searches JOIN {VALID_ZONES} ON phrase <> '' AND contains(zone_name, phrase) ORDER BY zone_id)"""

SEARCH_BY_EXAMPLE = f"""
SELECT search_id, example_zone_id, zone_id, rank, distance FROM {rank_zones(_EXAMPLES)} WHERE rank <= 5
"""

SIMILAR_ZONE_TRIP_STATS = f"""
SELECT search_id, count(DISTINCT zone_id)::INT AS neighbours, count(actual) AS trips,
       avg(tip_amount::DOUBLE) AS avg_tip, avg(actual) AS positive_share
FROM ({KNN_EXACT})
LEFT JOIN (SELECT *, {generous_tip_label()} AS actual FROM trips WHERE fare_amount > 0) ON pickup_zone_id = zone_id
GROUP BY ALL
"""

ROUTE_SIMILARITY = f"""
WITH routes AS (
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS trips, avg({generous_tip_label()}) AS positive_share
    FROM trips WHERE fare_amount > 0 AND pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    GROUP BY ALL),
z AS MATERIALIZED {VALID_ZONES}
SELECT * EXCLUDE (unrounded), {rounded("unrounded", 4)} AS distance
FROM (SELECT routes.*, {_cosine_distance("p.embedding", "d.embedding")} AS unrounded
      FROM routes LEFT JOIN z p ON p.zone_id = pickup_zone_id LEFT JOIN z d ON d.zone_id = dropoff_zone_id)
"""
