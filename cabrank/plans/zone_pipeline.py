"""End-to-end zone jobs covering storage, vector indexing and search."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from cabrank.functions.numbers import to_indicator
from cabrank.operators.embedding import Encoder, WordHashEncoder
from cabrank.operators.matrices import to_normalized_matrix, piecewise, rowwise_dot
from cabrank.operators.search import DEFAULT_NEIGHBOURS, find_nearest_neighbours
from cabrank.operators.skew import join_dimension
from cabrank.operators.zone_search import (
    BOROUGH_RADIUS,
    RADIUS,
    get_searchable_items,
    with_example_zones,
)
from cabrank.plans.zones import warehouse_with_zones
from cabrank.sources.files import materialize
from cabrank.sources.inputs import InputSource, read_input


def zone_embed_search(
    spark: SparkSession,
    data_dir: InputSource,
    output_dir: str | None = None,
    encoder: Encoder = WordHashEncoder(),
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Embed, store and index the zones, then find the nearest neighbours of the zone matching each search phrase.

    Each search runs in three modes over the stored vectors: ``nearest`` and ``hybrid`` use exact search, and
    ``radius`` uses the index. Embedding is skipped if this encoder has already embedded the zones.
    """
    store = warehouse_with_zones(spark, data_dir, output_dir).zones
    if not store.is_embedded_by(encoder):
        store.embed(encoder)
    items = get_searchable_items(store.read())

    def join_vectors(df: DataFrame, join_key: str, output_col: str) -> DataFrame:
        vectors = items.selectExpr(f"item_id AS {join_key}", f"vector AS {output_col}")
        return join_dimension(
            df,
            vectors.join(df.select(join_key), join_key, "left_semi"),
            [join_key],
            "inner",
        )

    searches = read_input(spark, data_dir, "zone_searches").select(
        "search_id", "phrase", "borough"
    )
    examples = materialize(
        with_example_zones(searches, store.read()).withColumnRenamed(
            "zone_id", "example_zone_id"
        )
    )
    examples = materialize(join_vectors(examples, "example_zone_id", "vector"))

    def build_queries(mode: str, *constraint_exprs: str) -> DataFrame:
        query_id_expr = (
            f"struct(search_id, '{mode}' AS search_mode, example_zone_id) AS query_id"
        )
        return examples.selectExpr(query_id_expr, "vector", *constraint_exprs)

    hybrid_queries = build_queries(
        "hybrid", f"{BOROUGH_RADIUS}D AS radius", "borough AS label"
    )
    exact_df = find_nearest_neighbours(
        hybrid_queries.unionByName(build_queries("nearest"), allowMissingColumns=True),
        items,
        k,
    )
    radius_df = store.index().search(build_queries("radius", f"{RADIUS}D AS radius"), k)
    matches_df = materialize(
        exact_df.union(radius_df).selectExpr(
            "query_id.*", "item_id AS zone_id", "rank", "distance"
        )
    )
    result_df = join_vectors(matches_df, "zone_id", "embedding").join(
        examples.select("search_id", "vector"), "search_id"
    )
    return result_df.selectExpr(
        *("search_id", "search_mode", "rank", "example_zone_id", "zone_id", "distance"),
        *("embedding", "vector AS example_embedding"),
    )


def zone_index_sync(
    spark: SparkSession, data_dir: InputSource, output_dir: str | None = None
) -> DataFrame:
    """Index the stored zones, upsert the zone feed, merge the vector feed, and report the index changes.

    The flags indicate whether a zone was indexed after each step. ``similarity`` is the cosine similarity
    between a zone's vectors in the initial and final index.
    """
    store = warehouse_with_zones(spark, data_dir, output_dir).zones
    initial_df = store.index().entries()
    store.apply_directory(read_input(spark, data_dir, "zone_feed"))
    upserted_df = store.index().entries()
    store.merge_vectors(read_input(spark, data_dir, "vector_feed"))
    final_df = store.index().entries()

    @arrow_udf("double")
    @piecewise
    def cosine_similarity(old_vectors: pa.Array, new_vectors: pa.Array) -> pa.Array:
        return pa.array(
            rowwise_dot(
                to_normalized_matrix(old_vectors), to_normalized_matrix(new_vectors)
            )
        )

    df = store.read().select("zone_id", "delivery_id")
    snapshots = {
        "indexed_at_start": initial_df,
        "indexed_after_upsert": upserted_df,
        "indexed_after_merge": final_df,
    }
    for name, entries in snapshots.items():
        df = df.join(
            entries.selectExpr("item_id AS zone_id", f"true AS {name}"),
            "zone_id",
            "left",
        )
    old_df = initial_df.selectExpr("item_id", "vector AS old")
    new_df = final_df.selectExpr("item_id", "vector AS new")
    drift_df = old_df.join(new_df.hint("merge"), "item_id").select(
        "item_id", cosine_similarity("old", "new")
    )
    df = df.join(drift_df.toDF("zone_id", "similarity"), "zone_id", "left")
    return df.select(
        "zone_id",
        *(to_indicator(col(name)).alias(name) for name in snapshots),
        "delivery_id",
        "similarity",
    )
