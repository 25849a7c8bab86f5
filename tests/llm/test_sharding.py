"""Test that the external shuffle preserves rows, balances shards and gives a reproducible random order."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, lit

from cabrank.llm import queries
from cabrank.llm.sharding import fisher_yates, write_shuffled_shards
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns
from tests.support import collect_sorted_tuples


def assert_shards_balanced_and_contiguous(sharded_df, num_shards):
    positions = collect_sorted_tuples(sharded_df.select("shard", "slot"))
    counts = [
        sum(shard == shard_id for shard, _ in positions)
        for shard_id in range(num_shards)
    ]
    assert max(counts) - min(counts) <= 1
    assert positions == [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]


def test_all_permutations_are_equally_likely():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert len(counts) == 24
    assert all(870 < count < 1130 for count in counts.values())


def test_order_is_random_and_depends_on_seed_not_partitioning(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, "same" if n % 3 else generate_text(n, 20)) for n in range(1003)]
    )

    def shuffle_and_collect_ids(df, dir_name, seed):
        sharded_df = write_shuffled_shards(
            df, str(tmp_path / dir_name), 8, seed=seed, bucket_bytes=4000
        )
        assert_shards_balanced_and_contiguous(sharded_df, 8)
        return [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]

    baseline_ids = shuffle_and_collect_ids(docs_df, "first", 1)
    assert sorted(baseline_ids) == list(range(1003))
    assert abs(np.corrcoef(baseline_ids, range(1003))[0, 1]) < 0.1
    assert 0.45 < np.mean(np.diff(baseline_ids) > 0) < 0.55
    assert shuffle_and_collect_ids(docs_df.repartition(5), "second", 1) == baseline_ids
    assert shuffle_and_collect_ids(docs_df, "third", 2) != baseline_ids


def test_preserves_edge_case_rows_and_columns(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (None, None),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(0, 200_000)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "tags", array(lit("a"), lit(None))
    )
    sharded_df = write_shuffled_shards(
        docs_df.withColumn("shard", lit("old")), str(tmp_path / "shards"), 9
    )
    assert collect_sorted_tuples(
        sharded_df.select(docs_df.columns)
    ) == collect_sorted_tuples(docs_df)
    assert_shards_balanced_and_contiguous(sharded_df, 9)


def test_heavily_duplicated_row_is_distributed_across_shards(
    spark, tmp_path, as_if_large
):
    docs_df = make_documents_df(
        spark, [(n, "own") if n % 3 else (None, "same") for n in range(900)]
    )
    sharded_df = write_shuffled_shards(
        docs_df, str(tmp_path / "shards"), 6, bucket_bytes=2000
    )
    assert collect_sorted_tuples(
        sharded_df.select(docs_df.columns)
    ) == collect_sorted_tuples(docs_df)
    duplicates_per_shard = [
        row["count"]
        for row in sharded_df.filter("doc_id IS NULL")
        .groupBy("shard")
        .count()
        .collect()
    ]
    assert len(duplicates_per_shard) == 6
    assert max(duplicates_per_shard) < 80


def test_accepts_empty_table_and_rejects_existing_output_path(spark, tmp_path):
    assert (
        write_shuffled_shards(
            make_documents_df(spark, []), str(tmp_path / "shards"), 8
        ).count()
        == 0
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shuffled_shards(
            make_documents_df(spark, [(1, "x")]), str(tmp_path / "shards"), 8
        )


def test_query_digests(spark, tiny_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, tiny_dir, "documents").collect()
    }
    result_df = queries.shuffled_shards(spark, tiny_dir)
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
    assert collect_sorted_tuples(result_df.drop("shard", "slot")) == expected
    assert_shards_balanced_and_contiguous(result_df, 8)
