"""Tests for searching embeddings stored by upstream jobs, using an index kept in sync with the zone table."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pytest

from cabrank.operators.embedding import WordHashEncoder
from cabrank.operators.matrices import normalize_rows
from cabrank.plans import indexing, search, zone_pipeline, zones
from cabrank.sources.inputs import read_input
from cabrank.sources.schemas import ZONE_RECORD
from cabrank.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    crash_before_publishing,
    make_input_df,
    collect_sorted_tuples,
    write_input,
)

NOW = datetime(2015, 7, 1)


def make_basis_vector(axis):
    return np.eye(384)[axis].tolist()


def brute_force_nearest_zones(stored_zones, example_id, radius=3.0, borough=None):
    """Return (distance, zone id) for the five zones nearest to the example zone, computed by brute force."""
    vectors = normalize_rows(np.stack(stored_zones["embedding"]))
    distances = 1 - vectors @ vectors[stored_zones["zone_id"] == example_id][0]
    mask = (distances < radius) & (
        (stored_zones["borough"] == borough) | (borough is None)
    )
    return sorted(
        zip(np.abs(np.rint(distances[mask] * 1e4)) / 1e4, stored_zones["zone_id"][mask])
    )[:5]


@dataclass(frozen=True)
class QueryOnlyEncoder(WordHashEncoder):
    """Test double that identifies as the default encoder but fails if asked to encode a zone description."""

    def __repr__(self):
        return repr(WordHashEncoder())

    def __call__(self, texts):
        assert not any(text.endswith("zone, New York City") for text in texts)
        return WordHashEncoder()(texts)


def test_embed_store_index_and_search_end_to_end(spark, odd_dir, tmp_path):
    result = zone_pipeline.zone_embed_search(spark, odd_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    stored_zones = warehouse.zones.read().toPandas()
    expected = []
    vectors = {
        zone_id: list(vector)
        for zone_id, vector in zip(stored_zones["zone_id"], stored_zones["embedding"])
    }
    for query in (
        read_input(spark, odd_dir, "zone_searches").where("phrase != ''").collect()
    ):
        matching_ids = stored_zones["zone_id"][
            stored_zones["zone_name"].str.contains(query.phrase, regex=False, na=False)
        ]
        modes = (
            {"hybrid": (0.7, query.borough), "nearest": (), "radius": (0.5,)}
            if len(matching_ids)
            else {}
        )
        expected += [
            (
                query.search_id,
                mode,
                rank,
                min(matching_ids),
                zone_id,
                distance,
                vectors[zone_id],
                vectors[min(matching_ids)],
            )
            for mode, filters in modes.items()
            for rank, (distance, zone_id) in enumerate(
                brute_force_nearest_zones(stored_zones, min(matching_ids), *filters), 1
            )
        ]
    assert expected and collect_sorted_tuples(result) == sorted(expected)
    from_stored_vectors = search.text_search(
        spark, warehouse.over(odd_dir), QueryOnlyEncoder()
    )
    assert_same_rows(from_stored_vectors, search.text_search(spark, odd_dir))


def test_reset_zone_is_excluded_from_search_until_reembedded(spark, tmp_path):
    write_input(
        tmp_path,
        "zone_searches",
        [{"search_id": 1, "asked_at": NOW, "query_vector": make_basis_vector(1)}],
    )
    warehouse = Warehouse(spark)
    store = warehouse.zones
    store.replace(
        make_input_df(
            spark,
            "zones",
            [{"zone_id": n, "embedding": make_basis_vector(n)} for n in range(6)],
        )
    )

    def search_zone_ids():
        return [
            row.zone_id
            for row in indexing.ann_search(
                spark, warehouse.over(str(tmp_path))
            ).collect()
        ]

    assert search_zone_ids() == [1]
    centres_file = store.index().info.centres_file
    rename_feed = make_input_df(
        spark,
        "zone_feed",
        [{"entry_id": 1, "listed_at": NOW, "zone_id": 1, "zone_name": "New"}],
    )
    with crash_before_publishing("/index-"):
        store.apply_directory(rename_feed)
    assert search_zone_ids() == []

    delivery = {
        "delivery_id": 1,
        "encoded_at": NOW,
        "zone_id": 1,
        "embedding": make_basis_vector(1),
    }
    store.merge_vectors(make_input_df(spark, "vector_feed", [delivery]))
    assert search_zone_ids() == [1]
    assert store.index().info.centres_file == centres_file

    store.replace(
        make_input_df(
            spark, "zones", [{"zone_id": 9, "embedding": make_basis_vector(1)}]
        )
    )
    assert search_zone_ids() == [9]


@pytest.mark.parametrize("name", ["QVX", "no such zone"])
def test_search_over_stored_fallback_vectors(spark, odd_dir, tmp_path, name):
    result = search.fallback_zone_search(spark, odd_dir, str(tmp_path), name)
    warehouse = Warehouse(spark, str(tmp_path))
    columns = ["zone_id", "embedding"]
    assert_same_rows(
        result.select(columns), zones.embed_by_group(spark, odd_dir).select(columns)
    )
    records = read_input(spark, odd_dir, "zones").select(*ZONE_RECORD).distinct()
    assert_same_rows(warehouse.zones.read().select(*ZONE_RECORD), records)

    stored_zones = result.toPandas()
    example_ids = sorted(
        row.zone_id for row in records.collect() if name in (row.zone_name or "")
    )[:1]
    assert list(stored_zones["zone_id"][stored_zones["is_example"] == 1]) == example_ids
    assert set(stored_zones["distance"].notna()) == {bool(example_ids)}
    report = (
        search.similar_zone_report(spark, warehouse.over(odd_dir), name)
        .toPandas()
        .sort_values("rank")
    )
    for mode, filters in {
        "nearest": (),
        "radius": (0.5,),
        "hybrid": (0.7, "Velmora"),
    }.items():
        expected = (
            brute_force_nearest_zones(stored_zones, *example_ids, *filters)
            if example_ids
            else []
        )
        ranked = stored_zones.dropna(subset=f"{mode}_rank").sort_values(f"{mode}_rank")
        for rows in (ranked, report[report["search_mode"] == mode]):
            assert list(zip(rows["distance"], rows["zone_id"])) == expected
