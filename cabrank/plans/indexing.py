"""Jobs that build, query and update the approximate nearest neighbour (ANN) zone index.

In this module, ``output_dir`` is the index directory. Jobs that share a directory build the index once
and update it when the zones change. Zones read from a warehouse have their own index.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit, struct

from cabrank.operators.search import DEFAULT_NEIGHBOURS, find_nearest_neighbours
from cabrank.operators.vector_index import EXHAUSTIVE, VectorIndex
from cabrank.operators.zone_search import (
    BOROUGH_RADIUS,
    RADIUS,
    to_search_results,
    get_searchable_items,
    build_vector_queries,
    to_search_items,
)
from cabrank.operators.zones import deduplicate_zones, get_latest_deliveries
from cabrank.session import short_batches
from cabrank.sources.files import fingerprint_input_files, materialize, new_scratch_path
from cabrank.sources.inputs import InputSource, create_local_df, read_input
from cabrank.sources.warehouse import get_zone_store, resolve_vector_dimensions

EFFORTS = {"low": 0.0, "default": 1.0, "full": EXHAUSTIVE}

_RECALL_COLUMNS = {
    "setting": "string",
    "searches": "bigint",
    "exact_rows": "bigint",
    "recall": "double",
    "scanned_share": "double",
}


def zone_index(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> VectorIndex:
    """Return an up-to-date zone index from ``output_dir``, falling back to the warehouse index, then to a new one."""
    if not output_dir and (store := get_zone_store(data_dir)):
        return store.index()
    zones = read_input(spark, data_dir, "zones")
    path = output_dir or new_scratch_path(spark, "zone-index")
    return VectorIndex.of(
        to_search_items(zones),
        fingerprint_input_files(zones),
        path,
        resolve_vector_dimensions(data_dir),
    )


def _read_queries(spark: SparkSession, data_dir: InputSource, **limits) -> DataFrame:
    return build_vector_queries(
        read_input(spark, data_dir, "zone_searches"),
        dimensions=resolve_vector_dimensions(data_dir),
        **limits,
    )


def ann_index_build(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Build and save the index, and return each zone's cell and distance to the cell centroid."""
    return (
        zone_index(spark, data_dir, output_dir)
        .describe()
        .withColumnRenamed("item_id", "zone_id")
    )


def ann_search(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    effort: float = 1.0,
    radius: float = RADIUS,
) -> DataFrame:
    """Find the approximate nearest zones within ``radius`` of each query vector. Lower ``effort`` reduces recall."""
    queries = _read_queries(spark, data_dir, radius=radius)
    return to_search_results(
        zone_index(spark, data_dir, output_dir).search(queries, effort=effort)
    )


def ann_hybrid_search(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    effort: float = 1.0,
    radius: float = BOROUGH_RADIUS,
) -> DataFrame:
    """Run an ANN search filtered by each query's borough, probing only cells that contain zones in that borough."""
    queries = _read_queries(spark, data_dir, radius=radius, in_borough=True)
    return to_search_results(
        zone_index(spark, data_dir, output_dir).search(queries, effort=effort)
    )


def ann_index_update(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored index with the latest vectors from the feed, then search it."""
    # Avoid the warehouse's own index, which must stay in sync with its zone table.
    index = zone_index(
        spark, data_dir, output_dir or new_scratch_path(spark, "zone-index")
    )
    boroughs = deduplicate_zones(read_input(spark, data_dir, "zones"), "borough")
    latest_vectors = get_latest_deliveries(
        read_input(spark, data_dir, "vector_feed")
    ).join(boroughs, "zone_id")
    index.update(to_search_items(latest_vectors))
    with short_batches(spark):
        return materialize(
            to_search_results(index.search(_read_queries(spark, data_dir)))
        )


def zone_neighbours(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    effort: float = 1.0,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each zone, excluding the zone itself."""
    neighbours = zone_index(spark, data_dir, output_dir).neighbours(k, effort)
    return neighbours.selectExpr(
        "query_id AS zone_id", "item_id AS neighbour_id", "rank", "distance"
    )


def ann_recall(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    efforts: Mapping[str, float] = EFFORTS,
) -> DataFrame:
    """Measure recall against exact search and the fraction of query-zone pairs scanned, per effort setting."""
    index = zone_index(spark, data_dir, output_dir)
    queries = _read_queries(spark, data_dir)
    exact_neighbours = find_nearest_neighbours(
        queries,
        get_searchable_items(
            read_input(spark, data_dir, "zones"), index.info.dimensions
        ),
    )
    distance_thresholds = (
        to_search_results(exact_neighbours)
        .groupBy("search_id")
        .agg(F.max("distance").alias("reach"))
    )

    # All settings run as one batch of queries, so the index is scanned once.
    effort_map = create_map(
        *(lit(part) for setting in efforts.items() for part in setting)
    )
    trial_queries = queries.select("*", explode(effort_map).alias("setting", "effort"))
    trial_queries = trial_queries.withColumn(
        "query_id", struct("setting", col("query_id").alias("search_id"))
    )
    ann_results = index.search(
        trial_queries, effort=col("effort"), count_matches=True
    ).select("query_id.*", "*")
    by_setting = ann_results.join(distance_thresholds, "search_id").groupBy("setting")
    totals = by_setting.agg(
        expr("count_if(distance <= reach)"),
        expr("sum(matches) FILTER (WHERE rank = 1)"),
    )

    query_count = queries.count()
    exact_rows = query_count * min(DEFAULT_NEIGHBOURS, len(index))
    total_pairs = query_count * len(index)
    metrics = {
        setting: (hits / exact_rows, scanned_pairs / total_pairs)
        for setting, hits, scanned_pairs in totals.collect()
    }
    rows = [
        (setting, query_count, exact_rows, *metrics.get(setting, (None, None)))
        for setting in efforts
    ]
    return create_local_df(spark, rows, _RECALL_COLUMNS)
