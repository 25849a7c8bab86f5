"""DuckDB reference queries for the jobs in ``zones``."""

from cabrank.plans.shared_sql import (
    DISTINCT_ZONES,
    is_finite_vector,
    norm,
    is_valid_vector,
)

_CURRENT_ENTRIES = """(
    SELECT DISTINCT ON (zone_id) * FROM zone_feed WHERE zone_id IS NOT NULL
    ORDER BY listed_at DESC, entry_id DESC)"""
_FIELDS = ("zone_name", "borough", "zone_type", "centre_lon", "centre_lat")

ZONE_LOAD = f"SELECT zone_id, {', '.join(_FIELDS)}, 384 AS dims, 0 AS nonzero_values FROM {_CURRENT_ENTRIES}"

ZONE_UPSERT = f"""
SELECT zone_id,
       CASE WHEN z.zone_id IS NULL THEN 'inserted'
            WHEN e.zone_id IS NULL THEN 'kept'
            WHEN e.zone_name IS DISTINCT FROM z.zone_name OR e.borough IS DISTINCT FROM z.borough
                 OR e.zone_type IS DISTINCT FROM z.zone_type THEN 'changed'
            ELSE 'kept' END AS outcome,
       {", ".join(f"if(e.zone_id IS NULL, z.{name}, e.{name}) AS {name}" for name in _FIELDS)},
       if(outcome = 'kept' AND {is_valid_vector("embedding")}, 0, 1) AS needs_embedding
FROM {DISTINCT_ZONES} z FULL JOIN {_CURRENT_ENTRIES} e USING (zone_id)
"""

CURRENT_ZONE_VECTORS = f"""
SELECT zone_id, borough, delivery_id, coalesce(d.embedding, z.embedding) AS embedding
FROM {DISTINCT_ZONES} z
LEFT JOIN (SELECT DISTINCT ON (zone_id) * FROM vector_feed WHERE {is_valid_vector("embedding")}
           ORDER BY encoded_at DESC, delivery_id DESC) d USING (zone_id)
"""

ZONE_VECTOR_MERGE = f"""
SELECT zone_id, delivery_id, if({is_valid_vector("embedding")}, {norm("embedding")}, NULL) AS vector_norm
FROM ({CURRENT_ZONE_VECTORS})
"""

VECTOR_AUDIT = f"""
SELECT borough,
       CASE WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) <> 384 THEN 'wrong_size'
            WHEN NOT {is_finite_vector("embedding")} THEN 'not_finite'
            WHEN {norm("embedding")} = 0 THEN 'placeholder'
            WHEN abs({norm("embedding")} - 1) > 0.01 THEN 'not_unit'
            ELSE 'ok' END AS status,
       count(*) AS zone_count
FROM {DISTINCT_ZONES} GROUP BY ALL
"""

VECTOR_NORMALIZE = f"""
SELECT zone_id, unnest(range(len(embedding)))::INT AS pos,
       (unnest(embedding)::DOUBLE / (length + 1e-8))::FLOAT AS value
FROM (SELECT *, {norm("embedding")} AS length FROM {DISTINCT_ZONES} WHERE {is_finite_vector("embedding")})
"""
