"""Compute the cosine distance between the two items referenced by each row of a table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from cabrank.functions.numbers import round_half_even
from cabrank.functions.vectors import DISTANCE_DECIMALS
from cabrank.operators.matrices import pack, rowwise_dot, unpack_vectors
from cabrank.operators.skew import join_dimension
from cabrank.session import SHUFFLE_PARTITIONS, VECTOR_BLOCK_ROWS, VECTOR_LOOKUP_ROWS
from cabrank.sources.files import materialize
from cabrank.sources.vector_files import VectorFiles

# This many pairs of vectors fit in the CPU cache.
_PAIRS_PER_CHUNK = 128

_ITEM_COLUMNS = ("item_id", "vector")
_TASKS_PER_BLOCK = 4
_PAIRS_PER_TILE = 1_000_000
_RIGHT_ITEMS_PER_LEFT = 20


def with_pair_distance(
    pairs: DataFrame, items: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Add the rounded ``distance`` between the items in ``left_col`` and ``right_col``; null if either is missing.

    ``items`` has an ``item_id`` and a valid ``vector``, and may contain duplicates. The vectors are written
    once, in blocks, and only ids are shuffled to the tasks that read them. If tasks cannot access the
    scratch space, each vector is instead shuffled to every tile of pairs that needs it.
    """
    items = items.select(*_ITEM_COLUMNS)
    add_distances = (
        _distances_by_block
        if VectorFiles.available(pairs.sparkSession)
        else _distances_by_tile
    )
    with_distances = add_distances(pairs, items, [left_col, right_col])
    return with_distances.select(
        *pairs.columns, round_half_even("distance", DISTANCE_DECIMALS).alias("distance")
    )


def _distances_by_block(
    pairs: DataFrame, items: DataFrame, ends: Sequence[str]
) -> DataFrame:
    """Compute distances with pairs sorted by their items' blocks, so a task loads only two blocks at a time."""
    spark = pairs.sparkSession
    min_blocks = math.isqrt(4 * spark.sparkContext.defaultParallelism)
    num_blocks = max(
        math.ceil(2 * items.count() / VECTOR_LOOKUP_ROWS.of(spark)), min_blocks
    )
    item_block, *pair_blocks = (
        pmod(xxhash64(col(name).cast("string")), lit(num_blocks))
        for name in ("item_id", *ends)
    )
    vector_files = VectorFiles.write(items.withColumn("block", item_block), "block")
    columns = pairs.columns
    schema = pairs.withColumn("distance", lit(None).cast("double")).schema

    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = {}
        for batch in batches:
            _, starts, sizes = np.unique(
                batch["_tile"].to_numpy(), return_index=True, return_counts=True
            )
            for tile_pairs in map(batch.slice, starts, sizes):
                block_ids = {tile_pairs[name][0].as_py() for name in ("_low", "_high")}
                cache = {block: cache[block] for block in block_ids & cache.keys()}
                cache |= {
                    block: _vectors_by_id(vector_files.read([block]))
                    for block in block_ids - cache.keys()
                }
                distances = _compute_distances(
                    [tile_pairs[name] for name in ends],
                    cache[min(block_ids)] | cache[max(block_ids)],
                )
                yield tile_pairs.select(columns).append_column("distance", distances)

    # Consecutive tiles share their higher block, so assign each task a contiguous range of tiles.
    num_tiles = num_blocks * (num_blocks + 1) // 2
    num_partitions = min(
        max(SHUFFLE_PARTITIONS.of(spark), _TASKS_PER_BLOCK * num_blocks), num_tiles
    )
    tiled = pairs.withColumns(
        {"_low": least(*pair_blocks), "_high": greatest(*pair_blocks)}
    )
    tiled = tiled.withColumn("_tile", expr("_high * (_high + 1) DIV 2 + _low"))
    repartitioned = tiled.repartitionById(
        num_partitions, expr(f"int(_tile * {num_partitions} DIV {num_tiles})")
    )
    return repartitioned.sortWithinPartitions("_tile").mapInArrow(
        add_distances, schema.toNullable()
    )


def _vectors_by_id(batches: Iterable[pa.RecordBatch]) -> dict[object, bytes]:
    return {
        item_id: vector
        for batch in batches
        for item_id, vector in zip(*(batch[name].to_pylist() for name in _ITEM_COLUMNS))
    }


def _distances_by_tile(
    pairs: DataFrame, items: DataFrame, ends: Sequence[str]
) -> DataFrame:
    """Compute distances per tile: the pairs of a small block of left items and as many right items as fit in a task."""
    left_col, right_col = ends
    tile_rows = VECTOR_BLOCK_ROWS.of(pairs.sparkSession)
    num_blocks = math.ceil(items.count() / math.ceil(tile_rows / _RIGHT_ITEMS_PER_LEFT))
    columns = pairs.columns
    schema = pairs.withColumn("distance", lit(None).cast("double")).schema
    pairs = materialize(
        pairs.withColumn("_block", pmod(xxhash64(left_col), lit(num_blocks)))
    )
    tiles_needed = greatest(
        approx_count_distinct(right_col) / tile_rows, count("*") / _PAIRS_PER_TILE
    )
    tiled = join_dimension(
        pairs,
        pairs.groupBy("_block").agg(ceil(tiles_needed).alias("_parts")),
        ["_block"],
        in_file_order=True,
    )
    tiled = tiled.select(
        *columns, xxhash64("_block", pmod(xxhash64(right_col), "_parts")).alias("_tile")
    )

    required_ids = tiled.select(
        col("_tile").alias("tile"), explode(array(*ends)).alias("item_id")
    ).distinct()
    packed_items = items.dropDuplicates(["item_id"]).withColumn(
        "vector", arrow_udf(pack, "binary")("vector")
    )
    vectors = required_ids.join(packed_items.hint("merge"), "item_id")

    def add_distances(tile_pairs: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        distances = _compute_distances(
            [tile_pairs[name] for name in ends],
            _vectors_by_id(tile_vectors.to_batches()),
        )
        return tile_pairs.select(columns).append_column("distance", distances)

    return (
        tiled.groupBy("_tile")
        .cogroup(vectors.groupBy("tile"))
        .applyInArrow(add_distances, schema.toNullable())
    )


def _compute_distances(
    sides: Sequence[pa.Array], vectors: Mapping[object, bytes]
) -> pa.Array:
    """Compute cosine distances between the packed vectors for two id columns; null if either is missing."""
    sides = [np.array([*map(vectors.get, side.to_pylist())], object) for side in sides]
    both_found = np.logical_and(*(side.astype(bool) for side in sides))
    valid_indices = np.flatnonzero(both_found)
    distances = np.zeros(len(both_found))
    for start in range(0, len(valid_indices), _PAIRS_PER_CHUNK):
        indices = valid_indices[start : start + _PAIRS_PER_CHUNK]
        left, right = (
            unpack_vectors(side[indices]).astype(np.float64) for side in sides
        )
        distances[indices] = np.abs(
            1.0
            - rowwise_dot(left, right)
            / np.sqrt(rowwise_dot(left, left) * rowwise_dot(right, right))
        )
    return pa.array(distances, mask=~both_found)
