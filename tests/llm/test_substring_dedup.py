"""Test BWT merging against sorted suffixes, and substring deduplication against a brute-force sliding window."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabrank.llm import bwt, queries
from cabrank.llm.substring_dedup import (
    substring_dedup_report,
    deduplicate_substrings,
    find_repeated_spans,
)
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples


def brute_force_spans(rows, length):
    seen, spans = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def assert_spans_match_brute_force(spark, rows, length, **options):
    actual = find_repeated_spans(
        make_documents_df(spark, rows), length, **options
    ).collect()
    expected = {
        doc_id: spans
        for doc_id, spans in brute_force_spans(rows, length).items()
        if spans
    }
    assert {row.doc_id: list(map(tuple, row.spans)) for row in actual} == expected


@settings(deadline=None, max_examples=200)
@given(
    shards=st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=40),
        min_size=1,
        max_size=4,
    ),
    depth=st.integers(1, 20),
)
def test_bwt_merge_matches_sorted_suffix_order_and_lcp(shards, depth):
    transforms, contexts = [], []
    for shard in map(bytes, shards):
        data = np.frombuffer(shard, np.uint8)
        suffix_array = bwt.build_suffix_array(data, depth)
        transforms.append(data[suffix_array - 1])
        contexts += [
            (shard * (depth + 1))[offset : offset + depth] for offset in suffix_array
        ]
    interleave, lcp = bwt.merge(transforms, depth)
    merged = [contexts[row] for row in interleave]
    assert sorted(interleave) == list(range(len(contexts)))
    assert merged == sorted(contexts)
    assert list(lcp) == [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *merged], merged, strict=False)
    ]


def test_finds_duplicates_shared_passages_and_self_overlaps(spark):
    base = generate_text(0, 150)
    passage = generate_text(1, 60, "fr")
    long_text = generate_text(2, 30_000, "de")
    texts = [
        base,
        base,
        make_near_duplicate(base, 3, 0),
        None,
        "",
        "a" * 100,
        "b" * 101,
        "ab" * 9000,
        passage[:60],
        passage[60:],
    ]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30)}"
        for seed in range(3, 9)
    ]
    texts += [
        long_text,
        long_text[5000:90_000],
        base[:99],
        base[:100],
        f"{generate_text(9, 40)} | {generate_text(9, 40)}",
    ]
    ids = random.Random(0).sample(range(-(2**40), 2**40), len(texts))
    assert_spans_match_brute_force(spark, list(zip(ids, texts, strict=True)), 100)


def test_splitting_skewed_anchors_does_not_change_the_result(spark):
    base = generate_text(0, 60)
    line = generate_text(1, 12)
    texts = [base] * 25 + [make_near_duplicate(base, 1, seed) for seed in range(25)]
    texts += [
        f"{generate_text(seed % 20, 20)} {line} {generate_text(-seed, 20)}"
        for seed in range(2, 40)
    ]
    assert_spans_match_brute_force(spark, list(enumerate(texts)), 100, merge_copies=8)


@pytest.mark.parametrize("length", [1, 13])
def test_short_window_lengths_on_a_small_alphabet(spark, length):
    rng = random.Random(length)
    assert_spans_match_brute_force(
        spark,
        [(n, "".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(30)],
        length,
    )


def test_null_ids_and_duplicate_rows(spark):
    text = generate_text(0, 50)
    size = len(text)
    rows = [(None, text), (1, text), (1, text), (2, text), (3, None)]
    result_df = substring_dedup_report(
        with_clashing_columns(make_documents_df(spark, rows))
    ).selectExpr("doc_id", "n_bytes", "length(kept)")
    assert collect_sorted_tuples(result_df) == [
        (None, size, size),
        (1, size, size),
        (1, size, size),
        (2, size, 0),
        (3, 0, 0),
    ]


def test_deduplication_preserves_columns_and_utf8_boundaries(spark):
    # Each pair of accented letters shares one of two UTF-8 bytes, so the duplicate span starts and ends mid-character.
    passage = generate_text(0, 30)
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(1, f"xé{passage}éy"), (2, f"vĩ{passage}èw"), (3, None), (4, "")]
        )
    )
    result_df = deduplicate_substrings(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == [
        (1, f"xé{passage}éy"),
        (2, "vw"),
        (3, None),
        (4, ""),
    ]


def test_empty_table(spark):
    assert substring_dedup_report(make_documents_df(spark, [])).count() == 0


def test_query_digests(spark, tiny_dir):
    texts = dict(
        zip(
            *pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    expected = []
    for doc_id, spans in brute_force_spans(texts.items(), 100).items():
        deduplicated = bytearray(data := texts[doc_id].encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(queries.repeated_substrings(spark, tiny_dir)) == expected
    )
