import math
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from cabrank.operators.embedding import SentenceModelEncoder, WordHashEncoder
from cabrank.operators.zones import with_fallback_vectors
from cabrank.plans import zones
from cabrank.sources.inputs import read_input
from cabrank.sources.schemas import ZONE_RECORD, ZONES
from cabrank.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_sorted_tuples


def pairwise_similarities(pdf):
    vectors = np.stack(pdf["embedding"])
    return vectors @ vectors.T


def pairwise_equality_mask(column):
    return column.to_numpy()[:, None] == column.to_numpy()


def test_refresh_embeds_descriptions_and_preserves_other_columns(
    spark, odd_dir, tmp_path
):
    embedded_df = zones.zone_embed_refresh(spark, odd_dir, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path)).zones.read().select(*ZONE_RECORD)
    assert_same_rows(
        stored_df, read_input(spark, odd_dir, "zones").select(*ZONE_RECORD).distinct()
    )

    pdf = embedded_df.join(stored_df, "zone_id").fillna("").toPandas()
    texts = (
        pdf["zone_name"]
        + ", "
        + pdf["borough"]
        + ", "
        + pdf["zone_type"]
        + " zone, New York City"
    )
    assert (pdf["zone_text"] == texts).all() and (pdf["dims"] == 384).all()
    assert (
        np.stack(pdf["embedding"]) == WordHashEncoder()(list(texts)).astype(np.float32)
    ).all()
    same_borough = pairwise_equality_mask(pdf["borough"])
    same_type = pairwise_equality_mask(pdf["zone_type"])
    assert (
        pairwise_similarities(pdf)[same_borough & same_type].mean()
        > pairwise_similarities(pdf)[~same_borough & ~same_type].mean()
    )


@pytest.mark.parametrize(
    ("size", "value", "message"),
    [(64, 1.0, "384 values"), (384, math.nan, "not finite")],
)
def test_invalid_encoder_output_leaves_zone_table_unchanged(
    spark, odd_dir, tmp_path, size, value, message
):
    with pytest.raises(PythonException, match=message):
        zones.zone_embed_refresh(
            spark,
            odd_dir,
            str(tmp_path),
            lambda texts: np.full((len(texts), size), value),
        )
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).zones.read().select(*ZONES),
        read_input(spark, odd_dir, "zones"),
    )


@pytest.mark.parametrize(
    "job", [zones.zone_upsert, zones.zone_vector_merge], ids=lambda job: job.__name__
)
def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path, job):
    warehouse = Warehouse(spark, str(tmp_path))
    job(spark, odd_dir, warehouse.path)
    first_zones_df = warehouse.zones.read()
    first_rejected_df = warehouse.zones.rejected.read()
    job(spark, odd_dir, warehouse.path)
    assert_same_rows(warehouse.zones.read(), first_zones_df)
    assert_same_rows(warehouse.zones.rejected.read(), first_rejected_df)
    if job is zones.zone_vector_merge:
        reasons = {
            reason
            for (reason,) in collect_sorted_tuples(first_rejected_df.select("reason"))
        }
        assert reasons >= {
            "no_zone_id",
            "unknown_zone",
            "wrong_size",
            "not_finite",
            "placeholder",
        }


def test_document_embedding_depends_only_on_its_text(spark, odd_dir):
    rows = (
        zones.embed_documents(spark, odd_dir)
        .join(read_input(spark, odd_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 20
    for row in rows:
        expected = WordHashEncoder()([row.text or ""])[0].astype(np.float32)
        assert row.dims == 384 and row.embedding == expected.tolist()
        assert np.linalg.norm(expected) == pytest.approx(
            float(any(map(str.isalnum, row.text or ""))), abs=1e-6
        )


def test_word_hash_encoder_uses_full_text_and_normalizes_case_and_unicode():
    filler = "filler " * 50_000
    vectors = WordHashEncoder()(
        [filler + "one", filler + "two", "Pré-Vert!", "pré vert", "harbour"]
    )
    assert (vectors[0] != vectors[1]).any()
    assert (vectors[2] == vectors[3]).all()
    assert abs(vectors[2] @ vectors[4]) < 0.3


class CountingModel:
    """Fake sentence model with a four-token limit that encodes text as counts of the letters a and b."""

    max_seq_length = 6

    def __init__(self, name):
        self.tokenizer = self

    def __call__(self, texts, **_):
        return {
            "offset_mapping": [
                [(start, start + 1) for start in range(len(text))] for text in texts
            ]
        }

    def num_special_tokens_to_add(self):
        return 2

    def encode(self, texts):
        return [[text[:4].count("a"), text[:4].count("b")] for text in texts]


def test_sentence_encoder_does_not_truncate_text_over_max_seq_length(monkeypatch):
    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=CountingModel),
    )
    assert SentenceModelEncoder()(["b", "aaaabbb"]) == pytest.approx(
        np.array([[0, 1], [0.8, 0.6]])
    )


def test_fallback_vectors_cluster_by_borough_with_separate_airport_cluster(spark):
    zones_df = spark.range(400).selectExpr(
        "id AS zone_id",
        "nullif(string(id % 4), '0') AS borough",
        "if(id % 9 = 0, 'Airport', NULL) AS zone_type",
    )
    pdf = with_fallback_vectors(zones_df).toPandas()
    similarities = pairwise_similarities(pdf)
    group = pdf["vector_group"]
    same_group = pairwise_equality_mask(group) & ~np.eye(len(pdf), dtype=bool)
    assert np.diag(similarities) == pytest.approx(1, abs=1e-5)
    assert similarities[
        same_group & group.isin(["1", "2", "3"]).to_numpy()
    ].mean() == pytest.approx(0.73, abs=0.08)
    assert similarities[
        same_group & (group == "Airport").to_numpy()
    ].mean() == pytest.approx(0.86, abs=0.08)
    assert similarities[same_group & group.isna().to_numpy()].mean() == pytest.approx(
        0, abs=0.05
    )
    assert similarities[~pairwise_equality_mask(group)].mean() == pytest.approx(
        0, abs=0.1
    )


def test_fallback_vector_is_independent_of_other_zones(spark, odd_dir):
    subset_filter = col("zone_id") > 40
    subset_run_df = with_fallback_vectors(
        read_input(spark, odd_dir, "zones").where(subset_filter)
    )
    full_run_df = zones.embed_by_group(spark, odd_dir).where(
        subset_filter & (col("dims") == 64)
    )
    assert_same_rows(
        full_run_df.select("zone_id", "embedding"),
        subset_run_df.select("zone_id", "embedding"),
    )
