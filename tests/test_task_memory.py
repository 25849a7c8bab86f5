"""The code that runs inside tasks, on one Arrow batch of as many vectors as Spark sends at a time."""

import tracemalloc
from datetime import datetime
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cabrank.operators.clustering import _draw_lots
from cabrank.operators.embedding import embed
from cabrank.operators.matrices import pack, pieces, to_vectors, normalize_rows
from cabrank.operators.probing import CellProber
from cabrank.operators.shards import Shards
from cabrank.operators.shortlist import shortlist
from cabrank.operators.vector_index import MAX_CELLS, VectorIndex
from cabrank.plans import indexing, zone_pipeline
from tests.support import settings

NUM_ROWS = 10_000
BATCH_BYTES = NUM_ROWS * 384 * 4
ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def vectors():
    return to_vectors(np.random.default_rng(0).normal(size=(NUM_ROWS, 384)))


@pytest.fixture(scope="module")
def item(spark):
    return spark.sql(
        "SELECT 1 AS item_id, '' AS label, array_repeat(1F, 384) AS vector"
    )


@pytest.fixture(scope="module")
def index(item, tmp_path_factory):
    return VectorIndex.build(item, str(tmp_path_factory.mktemp("index")))


@pytest.fixture
def udfs(monkeypatch):
    """The Python functions behind the Arrow UDFs that a test defines, by name."""
    functions, arrow_udf = {}, F.arrow_udf

    def noting(*arguments):
        if callable(arguments[0]):
            return arrow_udf(*arguments)
        return lambda function: arrow_udf(
            functions.setdefault(function.__name__, function), *arguments
        )

    monkeypatch.setattr(F, "arrow_udf", noting)
    return functions


def measure_peak_memory(function, *arguments):
    """The result of a call, and the most bytes that Python and NumPy held for it."""
    tracemalloc.start()
    try:
        return function(*arguments), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_full_batch_is_cached_as_several_shards(spark):
    rows = spark.range(0, NUM_ROWS, 1, 1).selectExpr(
        "array_repeat(float(id), 384) AS vector"
    )
    with Shards(rows, len) as shards:
        sizes = shards.collect(int)
    assert sum(sizes) == NUM_ROWS and max(sizes) < NUM_ROWS / 3


def test_centre_distances_take_less_memory_than_their_batch(index, vectors, udfs):
    index.describe()
    distances, peak = measure_peak_memory(
        udfs["distance"], pack(vectors), pa.array([0] * NUM_ROWS)
    )
    assert len(distances) == NUM_ROWS and peak < BATCH_BYTES


def test_placing_new_vectors_takes_less_memory_than_their_batch(index, item, vectors):
    with patch.object(
        type(item), "mapInArrow", autospec=True, side_effect=type(item).mapInArrow
    ) as mapped:
        index.update(item)
    place = mapped.call_args.args[1]
    batch = pa.record_batch(
        {
            "item_id": range(NUM_ROWS),
            "label": [""] * NUM_ROWS,
            "digest": range(NUM_ROWS),
            "vector": vectors,
        }
    )
    placed, peak = measure_peak_memory(pa.Table.from_batches, place([batch]))
    assert placed["item_id"].to_pylist() == list(range(NUM_ROWS)) and peak < BATCH_BYTES


def test_comparing_old_and_new_vectors_takes_less_memory_than_their_batch(
    spark, data, index, vectors, udfs
):
    with patch.object(zone_pipeline, "warehouse_with_zones") as warehouse:
        store = warehouse.return_value.zones
        store.index.return_value = index
        store.read.return_value = spark.sql("SELECT 1 AS zone_id, 1 AS delivery_id")
        zone_pipeline.zone_index_sync(spark, data())
    similarities, peak = measure_peak_memory(
        udfs["similarity"], pack(vectors), pack(vectors)
    )
    assert (
        similarities.to_numpy() == pytest.approx(np.ones(NUM_ROWS))
        and peak < BATCH_BYTES
    )


def test_embedding_makes_no_spare_copies_of_its_batch(spark, udfs):
    embed("text")
    embedded, peak = measure_peak_memory(
        udfs["embedding"], pa.array([f"zone {n % 9000}" for n in range(NUM_ROWS)])
    )
    assert (
        embedded[:1000] == embedded[9000:] and peak - embedded.nbytes < BATCH_BYTES / 2
    )


def test_searching_takes_less_memory_than_its_batch(vectors):
    limits = {"radius": [2.0] * 100, "wanted": ["a"] * 100, "cells": [[0]] * 100}
    queries = pa.table(
        {"query_id": range(100), "query_vector": vectors[::100], **limits}
    )
    items = pa.record_batch(
        {
            "item_id": range(NUM_ROWS),
            "vector": vectors,
            "label": ["a"] * NUM_ROWS,
            "cell": [0] * NUM_ROWS,
        }
    )
    found, peak = measure_peak_memory(shortlist, queries, [items], 1)
    assert found["item_id"].to_pylist() == list(range(0, NUM_ROWS, 100)) and set(
        found["matches"].to_pylist()
    ) == {NUM_ROWS}
    assert peak < BATCH_BYTES


@pytest.fixture
def no_long_batches(spark, monkeypatch):
    """Sends all rows to one task, which fails if it is handed more than 2 MB of them at once."""

    def checked(batches):
        for batch in batches:
            if batch.nbytes > 2e6:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from pieces([batch])

    for module in ("matrices", "shards", "shortlist", "vector_index"):
        monkeypatch.setattr(f"cabrank.operators.{module}.pieces", checked)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        yield


@pytest.fixture(scope="module")
def zones(vectors):
    return [
        {"zone_id": n, "embedding": vector}
        for n, vector in enumerate(vectors[:2000].to_pylist())
    ]


def test_building_an_index_hands_tasks_short_batches(
    spark, data, zones, no_long_batches
):
    described = indexing.ann_index_build(spark, data(zones=zones)).collect()
    assert sorted(row.zone_id for row in described) == list(range(len(zones)))
    assert spark.conf.get(ARROW_MAX_BYTES_KEY, None) is None


@pytest.mark.parametrize("limit", ["16k", "32m"])
def test_the_sessions_own_batch_limit_is_kept(spark, index, limit):
    with settings(spark, {ARROW_MAX_BYTES_KEY: limit}):
        index.describe()
        assert spark.conf.get(ARROW_MAX_BYTES_KEY) == limit


def test_drawn_directions_do_not_keep_their_shard_alive():
    drawn = _draw_lots(
        0.1, 42, np.random.default_rng(0).normal(size=(200, 384)).astype(np.float32)
    )
    assert drawn and all(row.flags.owndata for row in drawn.values())


def test_updating_an_index_hands_tasks_short_batches(
    spark, data, zones, vectors, no_long_batches
):
    new = vectors[-len(zones) :].to_pylist()
    day = datetime(2015, 1, 1)
    feed = [
        {"delivery_id": n, "encoded_at": day, "zone_id": n, "embedding": vector}
        for n, vector in enumerate(new)
    ]
    searches = [{"search_id": 1, "asked_at": day, "query_vector": new[7]}]
    found = indexing.ann_index_update(
        spark, data(zones=zones, vector_feed=feed, zone_searches=searches)
    ).collect()
    assert len(found) == 5 and (1, 7, 1, 0.0) in found


def test_choosing_among_the_most_cells_takes_less_memory_than_a_batch(spark, udfs):
    centres = normalize_rows(np.random.default_rng(0).normal(size=(MAX_CELLS, 16)))
    CellProber(spark.sparkContext.broadcast(centres), np.full(MAX_CELLS, 5), 0.1).cells(
        5, "vector", lit(0.0)
    )
    cells, peak = measure_peak_memory(
        udfs["probe"], to_vectors(centres[:300]), pa.array([0.0] * 300)
    )
    assert cells.to_pylist() == [[cell] for cell in range(300)] and peak < BATCH_BYTES
