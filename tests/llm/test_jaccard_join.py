"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabrank.llm import queries, queries_sql
from cabrank.llm.components import find_connected_components, find_local_roots
from cabrank.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from cabrank.llm.prefix_filter import PrefixFilter
from cabrank.llm.staging import workspace
from cabrank.llm.words import build_shingle_sets
from cabrank.sources.inputs import create_local_df
from tests.llm.corpora import (
    ascii_words,
    connected_components,
    make_documents_df,
    make_near_duplicate,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples


def shingles(text, width):
    words = ascii_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width, threshold):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= Fraction(str(threshold)) * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = connected_components(shingle_sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )


def make_edge_case_corpus():
    rng = random.Random(0)
    base_text = generate_text(0, 120)
    long_text = generate_text(1, 40_000)
    chain_words = generate_text(2, 400).split()
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "ONE\x0btwo",
        "É",
        "é",
        "a b",
        "a b",
        "x" * 50_000,
    ]
    texts += [base_text] * 6 + [
        make_near_duplicate(base_text, rng.randint(1, 4), seed) for seed in range(50)
    ]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 120, 4)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, rng.randint(1, 12))}"
        for seed in range(10, 40)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(3, 60))) for _ in range(60)]
    texts += [long_text, make_near_duplicate(long_text, 100, 0)]
    return list(zip(rng.sample(range(-500, 2**40), len(texts)), texts, strict=True))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé \n\0", max_size=40), max_size=5),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    hash_sets = [
        set(hashes[start:end]) for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    shingle_sets = [shingles(text, width) for text in texts]
    assert list(np.diff(offsets)) == list(map(len, shingle_sets))
    assert [len(a & b) for a, b in combinations(hash_sets, 2)] == [
        len(a & b) for a, b in combinations(shingle_sets, 2)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [(3, 0.9, {}), (5, 0.8, {"block_members": 6}), (2, 0.3, {"max_matches": 30})],
)
def test_links_and_components_match_brute_force(spark, width, threshold, options):
    rows = make_edge_case_corpus()
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), width, threshold, **options
    )
    assert collect_sorted_tuples(clusters_df) == brute_force(rows, width, threshold)


def test_similarity_threshold_is_inclusive(spark, as_if_large):
    words = [f"w{i}" for i in range(13)]
    rows = [
        (1, " ".join(words[:11])),
        (2, " ".join(words[:12])),
        (3, " ".join(words[2:13])),
    ]
    assert collect_sorted_tuples(
        cluster_near_duplicates(make_documents_df(spark, rows), 3, 0.9)
    ) == [(1, 9, 1, 1), (2, 10, 1, 1), (3, 9, 3, 0)]


def test_prefix_is_extended_only_while_cost_decreases():
    prefix_filter = PrefixFilter(3, Fraction(9, 10), max_matches=8)
    assert prefix_filter.cheapest_matches(np.full(100, 5), shortest=11) == 8
    assert (
        prefix_filter.cheapest_matches(np.array([2] * 13 + [10_000] * 87), shortest=11)
        == 3
    )
    assert (
        prefix_filter.cheapest_matches(np.array([2] * 11 + [10_000] * 89), shortest=11)
        == 1
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (3, make_near_duplicate(text, 1, 0)),
        (3, make_near_duplicate(text, 1, 0)),
        (None, text),
        (7, None),
        (8, None),
        (9, "x"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "size")) == [
        (3, "extra"),
        (7, "extra"),
        (8, "extra"),
        (9, "extra"),
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_connected_components_on_long_chain_and_random_graph(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(rng.sample(range(60, 200), 2) for _ in range(90)),
    ]
    expected = connected_components(range(200), edges)
    assert list(find_local_roots(200, *np.array(edges).T)) == list(expected.values())
    edges_df = create_local_df(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        {"node": "bigint", "root": "bigint"},
    )
    with workspace(spark) as stage:
        assert collect_sorted_tuples(find_connected_components(edges_df, stage)) == [
            pair for pair in expected.items() if pair[0] != pair[1]
        ]


def test_query_matches_reference_sql(spark, tiny_dir):
    expected = run_duckdb_query(tiny_dir, queries_sql.JACCARD_COMPONENTS_SQL)
    assert_same_rows(queries.jaccard_components(spark, tiny_dir), expected)
