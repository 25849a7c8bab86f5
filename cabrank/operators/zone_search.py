"""Convert zones and search requests to and from the vector search schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from cabrank.functions.vectors import DIMENSIONS, is_valid_vector
from cabrank.operators.phrases import find_first_phrase_matches
from cabrank.operators.skew import join_dimension

# Cosine distance thresholds for similar zones, without and with a borough filter.
RADIUS = 0.5
BOROUGH_RADIUS = 0.7


def to_search_items(zones: DataFrame) -> DataFrame:
    """Project zones to the vector search item schema."""
    return zones.selectExpr(
        "zone_id AS item_id", "borough AS label", "embedding AS vector"
    )


def get_searchable_items(zones: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return search items for the zones with a valid vector, without deduplicating."""
    return to_search_items(zones).filter(is_valid_vector("vector", dimensions))


def build_vector_queries(
    searches: DataFrame,
    radius: float | None = None,
    in_borough: bool = False,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Build ``find_nearest_neighbours`` queries from the searches with a valid vector."""
    columns = [
        "search_id AS query_id",
        "query_vector AS vector",
        *(["borough AS label"] if in_borough else []),
    ]
    queries = searches.filter(is_valid_vector("query_vector", dimensions)).selectExpr(
        *columns
    )
    return queries if radius is None else queries.withColumn("radius", lit(radius))


def build_search_mode_queries(example: DataFrame, borough: str) -> DataFrame:
    """Build the ``nearest``, ``radius`` and ``hybrid`` queries from a single example's ``vector``."""
    modes = (
        ("nearest", None, None),
        ("radius", RADIUS, None),
        ("hybrid", BOROUGH_RADIUS, borough),
    )
    mode_structs = array(*(struct(*map(lit, mode)) for mode in modes))
    return example.select(
        "vector", inline(mode_structs).alias("query_id", "radius", "label")
    )


def with_example_zones(searches: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the lowest ``zone_id`` whose name contains each search's ``phrase``, dropping unmatched searches."""
    return join_dimension(
        searches,
        find_first_phrase_matches(searches, zones, "zone_name", "zone_id"),
        ["phrase"],
        "inner",
    )


def to_search_results(neighbours: DataFrame, *extra_cols: str) -> DataFrame:
    """Map the output of ``find_nearest_neighbours`` back to search and zone column names."""
    return neighbours.selectExpr(
        "query_id AS search_id", "item_id AS zone_id", "rank", "distance", *extra_cols
    )
