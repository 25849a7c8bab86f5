"""Test skewed ids: a third of the rows are duplicates of one row, and another third have a null id."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cabrank.llm.exchange import shard_documents
from cabrank.llm.jaccard_join import cluster_near_duplicates
from cabrank.llm.language_model import unigram_baseline
from cabrank.llm.substring_dedup import substring_dedup_report
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import collect_sorted_tuples

GROUP_SIZE = 400
TEXT = generate_text(0, 40)
OTHER_ROWS = [
    (doc_id, generate_text(doc_id, 40)) for doc_id in range(2, GROUP_SIZE + 1)
]


@pytest.fixture
def docs(spark):
    return make_documents_df(
        spark, [(0, TEXT), (None, TEXT)] * GROUP_SIZE + [(1, TEXT), *OTHER_ROWS]
    )


def test_sharding_is_balanced_and_deterministic(docs):
    sharded_df = shard_documents(docs, size=100 << 20)
    sizes = [size for _, size in sharded_df.groupBy("shard").count().collect()]
    assert sum(sizes) == 3 * GROUP_SIZE
    assert max(sizes) < 2 * sum(sizes) / len(sizes)
    assert collect_sorted_tuples(
        sharded_df.select("shard", "doc_id")
    ) == collect_sorted_tuples(sharded_df.select("shard", "doc_id"))


def test_link_counts_include_duplicate_rows(docs):
    link_counts_df = (
        cluster_near_duplicates(docs)
        .filter("n_links > 0")
        .groupBy("doc_id", "component_id", "n_links")
        .count()
    )
    assert collect_sorted_tuples(link_counts_df) == [
        (0, 0, GROUP_SIZE, GROUP_SIZE),
        (1, 0, GROUP_SIZE, 1),
    ]


def test_substring_dedup_ignores_matches_between_identical_rows(docs):
    counts_df = (
        substring_dedup_report(docs)
        .groupBy(when(F.size("spans") > 0, col("doc_id")))
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [(None, 3 * GROUP_SIZE - 1), (1, 1)]


def test_training_counts_include_duplicate_rows(docs):
    baseline_df = (
        unigram_baseline(docs, lit(True)).groupBy("n_known", "train_tokens").count()
    )
    assert collect_sorted_tuples(baseline_df) == [
        (41, 41 * 3 * GROUP_SIZE, 3 * GROUP_SIZE)
    ]
