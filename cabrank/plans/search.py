"""Jobs that run exact nearest neighbour search over zones using cosine distance.

``dimensions`` is the required vector length. It defaults to that of the stored zone vectors, falling back to 384.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from cabrank.functions.numbers import to_indicator, round_half_even, total
from cabrank.functions.trips import is_generous_tip, is_paid
from cabrank.functions.vectors import (
    DISTANCE_DECIMALS,
    cosine_distance,
    is_valid_vector,
)
from cabrank.operators.embedding import Encoder, WordHashEncoder, embed
from cabrank.operators.hourly import state_aggregates
from cabrank.operators.pair_distance import with_pair_distance
from cabrank.operators.search import DEFAULT_NEIGHBOURS, find_nearest_neighbours
from cabrank.operators.skew import join_dimension, deduplicate_by_key
from cabrank.operators.zone_search import (
    BOROUGH_RADIUS,
    RADIUS,
    to_search_results,
    get_searchable_items,
    build_search_mode_queries,
    build_vector_queries,
    with_example_zones,
    to_search_items,
)
from cabrank.operators.zones import TEXT_COLUMNS, deduplicate_zones, with_text_vectors
from cabrank.plans.zones import warehouse_with_zones
from cabrank.sources.files import materialize
from cabrank.sources.inputs import InputSource, read_input
from cabrank.sources.warehouse import get_zone_store, resolve_vector_dimensions

EXAMPLE_NAME = "QVX"
EXAMPLE_BOROUGH = "Velmora"


def _with_zone_details(
    results: DataFrame, zones: DataFrame, *columns: str
) -> DataFrame:
    """Join the given zone columns to the search results. Only the matched zones are deduplicated."""
    return (
        results.join(zones.select("zone_id", *columns), "zone_id")
        .select(*results.columns, *columns)
        .distinct()
    )


def _read_queries_and_items(
    spark: SparkSession, data_dir: InputSource, dimensions: int | None, **limits
) -> tuple[DataFrame, DataFrame]:
    """Read the searches and zones that have valid vectors and return them as ``(queries, items)``."""
    vector_size = resolve_vector_dimensions(data_dir, dimensions)
    queries = build_vector_queries(
        read_input(spark, data_dir, "zone_searches"), dimensions=vector_size, **limits
    )
    return queries, get_searchable_items(
        read_input(spark, data_dir, "zones"), vector_size
    )


def _find_first_zone_by_name(zones: DataFrame, name: str, dimensions: int) -> DataFrame:
    return (
        get_searchable_items(zones.filter(col("zone_name").contains(name)), dimensions)
        .orderBy("item_id")
        .limit(1)
    )


def knn_exact(
    spark: SparkSession,
    data_dir: InputSource,
    k: int = DEFAULT_NEIGHBOURS,
    dimensions: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest zones for each query vector."""
    return to_search_results(
        find_nearest_neighbours(
            *_read_queries_and_items(spark, data_dir, dimensions), k
        )
    )


def radius_search(
    spark: SparkSession,
    data_dir: InputSource,
    radius: float = RADIUS,
    k: int = DEFAULT_NEIGHBOURS,
    dimensions: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest zones within ``radius`` of each query vector, and count all zones in that radius."""
    queries, items = _read_queries_and_items(spark, data_dir, dimensions, radius=radius)
    neighbours = find_nearest_neighbours(
        queries, deduplicate_by_key(items, "item_id"), k, count_matches=True
    )
    return to_search_results(neighbours, "matches AS zones_in_radius")


def hybrid_search(
    spark: SparkSession,
    data_dir: InputSource,
    radius: float = BOROUGH_RADIUS,
    k: int = DEFAULT_NEIGHBOURS,
    dimensions: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest zones within ``radius`` of each query vector, filtered by the query's borough."""
    neighbours = find_nearest_neighbours(
        *_read_queries_and_items(
            spark, data_dir, dimensions, radius=radius, in_borough=True
        ),
        k,
    )
    return _with_zone_details(
        to_search_results(neighbours), read_input(spark, data_dir, "zones"), "borough"
    )


def similar_zone_report(
    spark: SparkSession,
    data_dir: InputSource,
    name: str = EXAMPLE_NAME,
    borough: str = EXAMPLE_BOROUGH,
    k: int = DEFAULT_NEIGHBOURS,
    dimensions: int | None = None,
) -> DataFrame:
    """Run nearest, radius and borough-filtered searches for the first zone whose name contains ``name``."""
    zones = read_input(spark, data_dir, "zones")
    vector_size = resolve_vector_dimensions(data_dir, dimensions)
    neighbours = find_nearest_neighbours(
        build_search_mode_queries(
            _find_first_zone_by_name(zones, name, vector_size), borough
        ),
        get_searchable_items(zones, vector_size),
        k,
    )
    enriched_results = _with_zone_details(
        to_search_results(neighbours), zones, *TEXT_COLUMNS
    )
    return enriched_results.selectExpr(
        "search_id AS search_mode", "rank", "zone_id", *TEXT_COLUMNS, "distance"
    )


def fallback_zone_search(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    name: str = EXAMPLE_NAME,
    borough: str = EXAMPLE_BOROUGH,
    seed: int = 42,
) -> DataFrame:
    """Write fallback vectors to the zone table and return each zone's distance and ``similar_zone_report`` ranks.

    Distances and ranks are null if no zone matches ``name``.
    """
    store = warehouse_with_zones(spark, data_dir, output_dir).zones
    store.draw_fallback_vectors(seed)
    zones = store.read()
    vector_size = store.dimensions()
    example_zone = _find_first_zone_by_name(zones, name, vector_size)
    results = to_search_results(
        find_nearest_neighbours(
            build_search_mode_queries(example_zone, borough),
            get_searchable_items(zones, vector_size),
        )
    )
    modes = ("nearest", "radius", "hybrid")
    ranks = results.groupBy("zone_id").pivot("search_id", modes).min("rank")

    example_id, _, vector = example_zone.first() or (None, None, None)
    distance = cosine_distance("embedding", lit(vector).cast("array<float>"))
    return zones.join(ranks, "zone_id", "left").select(
        *("zone_id", "borough", "zone_type", "embedding"),
        to_indicator(col("zone_id") == example_id).alias("is_example"),
        round_half_even(distance, DISTANCE_DECIMALS).alias("distance"),
        *(col(mode).alias(f"{mode}_rank") for mode in modes),
    )


def search_by_example(
    spark: SparkSession,
    data_dir: InputSource,
    k: int = DEFAULT_NEIGHBOURS,
    dimensions: int | None = None,
) -> DataFrame:
    """For each search, find the nearest neighbours of the first zone whose name contains the search phrase."""
    searches = read_input(spark, data_dir, "zone_searches").select(
        "search_id", "phrase"
    )
    zones = read_input(spark, data_dir, "zones").filter(
        is_valid_vector("embedding", resolve_vector_dimensions(data_dir, dimensions))
    )
    examples = materialize(with_example_zones(searches, zones))
    queries = deduplicate_zones(zones.join(examples, "zone_id", "left_semi"))
    neighbours = find_nearest_neighbours(
        queries.selectExpr("zone_id AS query_id", "embedding AS vector"),
        to_search_items(zones),
        k,
    )
    results = join_dimension(
        examples.withColumnRenamed("zone_id", "query_id"),
        neighbours,
        ["query_id"],
        "inner",
    )
    return results.selectExpr(
        "search_id",
        "query_id AS example_zone_id",
        "item_id AS zone_id",
        "rank",
        "distance",
    )


def text_search(
    spark: SparkSession,
    data_dir: InputSource,
    encoder: Encoder = WordHashEncoder(),
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Embed search phrases and zone descriptions with ``encoder`` and find the nearest zones for each phrase.

    Stored zone embeddings are reused if they were produced by the same encoder.
    """
    phrases = read_input(spark, data_dir, "zone_searches").filter(
        col("phrase").rlike("[A-Za-z0-9]")
    )
    queries = phrases.select(
        col("search_id").alias("query_id"), embed("phrase", encoder).alias("vector")
    )
    zones = read_input(spark, data_dir, "zones")
    store = get_zone_store(data_dir)
    embedded_zones = (
        zones
        if store and store.is_embedded_by(encoder)
        else with_text_vectors(zones, encoder)
    )
    return to_search_results(
        find_nearest_neighbours(queries, to_search_items(embedded_zones), k)
    ).select("search_id", "rank", "zone_id", "distance")


def similar_zone_trip_stats(
    spark: SparkSession,
    data_dir: InputSource,
    k: int = DEFAULT_NEIGHBOURS,
    dimensions: int | None = None,
) -> DataFrame:
    """Aggregate trip counts and tip statistics over the paid pickups in each search's nearest zones.

    Returns one row per valid search, even if no zone has a vector yet.
    """
    queries, items = _read_queries_and_items(spark, data_dir, dimensions)
    neighbours = materialize(
        find_nearest_neighbours(queries, items, k).selectExpr(
            "query_id", "item_id AS pickup_zone_id"
        )
    )
    paid_trips = read_input(spark, data_dir, "trips").filter(is_paid())
    join_keys = ["pickup_zone_id"]
    neighbour_trips = join_dimension(
        paid_trips, neighbours.select(join_keys).distinct(), join_keys, "left_semi"
    )
    zone_stats = neighbour_trips.groupBy(join_keys).agg(
        *state_aggregates(), F.sum(is_generous_tip()).alias("generous")
    )
    neighbour_stats = queries.select("query_id").join(
        join_dimension(neighbours, zone_stats, join_keys, in_file_order=True),
        "query_id",
        "left",
    )
    return neighbour_stats.groupBy(col("query_id").alias("search_id")).agg(
        count("pickup_zone_id").cast("int").alias("neighbours"),
        total("trip_n").alias("trips"),
        try_divide(F.sum("tip_sum"), F.sum("tip_n")).alias("avg_tip"),
        try_divide(F.sum("generous"), F.sum("trip_n")).alias("positive_share"),
    )


def route_similarity(
    spark: SparkSession, data_dir: InputSource, dimensions: int | None = None
) -> DataFrame:
    """Return each route's paid trip count, generous tip rate and cosine distance between its zone vectors."""
    route_keys = ["pickup_zone_id", "dropoff_zone_id"]
    paid_trips = (
        read_input(spark, data_dir, "trips").filter(is_paid()).dropna(subset=route_keys)
    )
    routes = paid_trips.groupBy(route_keys).agg(
        count("*").alias("trips"), avg(is_generous_tip()).alias("positive_share")
    )
    items = get_searchable_items(
        read_input(spark, data_dir, "zones"),
        resolve_vector_dimensions(data_dir, dimensions),
    )
    return with_pair_distance(routes, items, *route_keys)
