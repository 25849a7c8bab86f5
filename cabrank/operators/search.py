"""Nearest neighbour search by cosine distance, with optional radius, label and index-cell filters.

Query-item pairs are never materialized as rows. A task multiplies a block of queries by its partition
of the items and keeps each query's top ``k``; Spark then merges those partial results. A query set
within the size limit is broadcast, so the items are scanned without a shuffle. A larger one is split
into blocks, each of which reads the cells that it probes from shared files, so neither side is
replicated. Both sides are shuffled into tiles only if tasks cannot access those files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    expr,
    pmod,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from cabrank.operators.shortlist import shortlist
from cabrank.operators.skew import deterministic_salt
from cabrank.session import BROADCAST_BYTES, SHUFFLE_PARTITIONS, VECTOR_BLOCK_ROWS
from cabrank.sources.files import materialize
from cabrank.sources.vector_files import VectorFiles

DEFAULT_NEIGHBOURS = 5

_GRID_ROW_BYTES = 32


def find_nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    count_matches: bool = False,
    cell_filter: Callable[[list[int]], Column] | None = None,
) -> DataFrame:
    """Return the ``k`` nearest items for each query, as ``query_id, item_id, rank, distance``.

    ``queries`` has ``query_id`` and ``vector``; ``items`` has an integer ``item_id`` and ``vector``.
    All vectors must be valid and have the same dimension. Optional query columns filter the items
    before ranking:

    * ``radius``: the unrounded distance must be strictly below it; null means no limit.
    * ``label``: must equal the item's ``label``; null matches all items.
    * ``cells``: must contain the item's ``cell``.

    Distances are rounded to 4 decimals and ties go to the lower ``item_id``. Duplicate items are
    returned once. ``count_matches`` adds ``matches``, the total number of matching items; it requires
    deduplicated items. ``cell_filter`` turns the probed cells into a predicate that prunes the scan.
    """
    has_cells = "cells" in queries.columns
    queries = _with_defaults(
        queries, {"radius": "NULL", "label": "NULL", "cells": "array(0)"}
    ).selectExpr(
        "query_id",
        "vector AS query_vector",
        "coalesce(double(radius), double('infinity')) AS radius",
        "string(label) AS wanted",
        "CAST(cells AS array<bigint>)",
    )
    items = _with_defaults(items, {"label": "NULL"})
    item_exprs = [
        "bigint(item_id)",
        "vector",
        "string(label)",
        "bigint(cell)" if has_cells else "0L AS cell",
    ]
    schema = StructType([queries.schema["query_id"]]).toNullable()
    schema = (
        schema.add("item_id", "long").add("distance", "double").add("matches", "long")
    )

    block_size = VECTOR_BLOCK_ROWS.of(queries.sparkSession)
    queries_head = queries.limit(block_size + 1)
    # Count first: cell selection is expensive, and a count does not evaluate it.
    if (has_cells and queries_head.count() > block_size) or (
        query_block := queries_head.toArrow()
    ).num_rows > block_size:
        scan = (
            _scan_from_files
            if VectorFiles.available(queries.sparkSession)
            else _search_in_blocks
        )
        candidates = scan(
            materialize(queries), items.selectExpr(item_exprs), k, schema, block_size
        )
    else:
        if cell_filter:
            items = items.filter(
                cell_filter(
                    pc.unique(pc.list_flatten(query_block["cells"])).to_pylist()
                )
            )
        candidates = _scan_in_place(
            query_block, items.selectExpr(item_exprs), k, schema
        )

    query_window = Window.partitionBy("query_id")
    rank = dense_rank().over(query_window.orderBy("distance", "item_id")).alias("rank")
    count_columns = (
        [F.sum("matches").over(query_window).alias("matches")] if count_matches else []
    )
    return (
        candidates.select("query_id", "item_id", rank, "distance", *count_columns)
        .filter(col("rank") <= k)
        .distinct()
    )


def _with_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"{sql} AS {name}"
            for name, sql in defaults.items()
            if name not in df.columns
        ),
    )


def _scan_in_place(
    query_block: pa.Table, items: DataFrame, k: int, schema: StructType
) -> DataFrame:
    broadcast_queries = items.sparkSession.sparkContext.broadcast(query_block)
    items_to_scan = items if query_block.num_rows else items.limit(0)
    return items_to_scan.mapInArrow(
        lambda batches: shortlist(broadcast_queries.value, batches, k).to_batches(),
        schema,
    )


def _scan_from_files(
    queries: DataFrame, items: DataFrame, k: int, schema: StructType, size: int
) -> DataFrame:
    """Search each block of queries by streaming the items in its probed cells from shared files."""
    vector_files = VectorFiles.write(items, "cell")

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_block in batches:
            item_batches = vector_files.read(
                pc.list_flatten(query_block["cells"]).to_numpy()
            )
            yield from shortlist(pa.table(query_block), item_batches, k).to_batches()

    # Range boundaries are sampled, so target half the block size to keep each partition within one block.
    num_blocks = max(
        math.ceil(2 * queries.count() / size),
        queries.sparkSession.sparkContext.defaultParallelism,
    )
    # Co-locate queries by their lowest cell ids, since they then share most other cells too.
    repartitioned = queries.repartitionByRange(
        num_blocks, F.slice(sort_array("cells"), 1, 3), xxhash64("query_id")
    )
    return repartitioned.mapInArrow(search_blocks, schema)


def _search_in_blocks(
    queries: DataFrame, items: DataFrame, k: int, schema: StructType, size: int
) -> DataFrame:
    """Search by shuffling each block of queries together with every item shard that it may match.

    Cells are hashed into regions of about one shard, and a query is replicated only to the regions that
    it probes. A region with many items or many queries is split further, on the oversized side only.
    """
    num_regions = max(math.ceil(items.count() / size), 1)
    probed_regions = array_distinct(
        transform("cells", lambda cell: pmod(xxhash64(cell), num_regions))
    )
    queries = queries.withColumn("region", explode(probed_regions))
    items = items.withColumn("region", pmod(xxhash64("cell"), num_regions))

    num_splits = ceil(count("*") / size)
    block_counts = queries.groupBy("region").agg(num_splits.alias("blocks"))
    shard_counts = items.groupBy("region").agg(num_splits.alias("shards"))
    grid = block_counts.join(shard_counts, "region")
    if num_regions * _GRID_ROW_BYTES <= BROADCAST_BYTES.of(queries.sparkSession):
        grid = broadcast(grid)

    tiled_queries = (
        queries.join(grid, "region")
        .withColumn("block", pmod(xxhash64("query_id"), "blocks"))
        .withColumn("shard", expr("explode(sequence(0, shards - 1))"))
    )
    tiled_items = (
        items.withColumn("shard", xxhash64("item_id", deterministic_salt()))
        .join(grid, "region")
        .withColumn("shard", pmod("shard", "shards"))
        .withColumn("block", expr("explode(sequence(0, blocks - 1))"))
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        query_rows = tile.filter(tile["item_id"].is_null())
        item_rows = tile.filter(tile["item_id"].is_valid())
        return shortlist(query_rows, item_rows.to_batches(), k)

    tile_keys = ["region", "block", "shard"]
    combined = tiled_queries.unionByName(tiled_items, allowMissingColumns=True).drop(
        "blocks", "shards"
    )
    # Tiles are small but compute-intensive, so their partitions must not be coalesced by size.
    repartitioned = combined.repartition(
        SHUFFLE_PARTITIONS.of(queries.sparkSession) * 4, *tile_keys
    )
    return repartitioned.groupBy(tile_keys).applyInArrow(search_tile, schema)
