"""DuckDB reference queries for the jobs in ``zone_pipeline`` that can be expressed in SQL."""

from cabrank.plans.shared_sql import DISTINCT_ZONES, is_valid_vector
from cabrank.plans.zones_sql import ZONE_UPSERT

ZONE_INDEX_SYNC = f"""
WITH at_start AS (SELECT zone_id, embedding::DOUBLE[] AS old FROM {DISTINCT_ZONES} WHERE {is_valid_vector("embedding")}),
delivered AS (
    SELECT DISTINCT ON (zone_id) zone_id, delivery_id, embedding::DOUBLE[] AS offered
    FROM vector_feed WHERE {is_valid_vector("embedding")} ORDER BY encoded_at DESC, delivery_id DESC),
merged AS (
    SELECT *, coalesce(offered, if(needs_embedding = 0, old, NULL)) AS new
    FROM ({ZONE_UPSERT}) LEFT JOIN at_start USING (zone_id) LEFT JOIN delivered USING (zone_id))
SELECT zone_id, (old IS NOT NULL)::INT AS indexed_at_start, 1 - needs_embedding AS indexed_after_upsert,
       (new IS NOT NULL)::INT AS indexed_after_merge, delivery_id,
       list_cosine_similarity([x FOR x IN old], [x FOR x IN new]) AS similarity
FROM merged
"""
