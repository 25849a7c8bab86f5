"""Test decontamination against a brute-force reference that scores every window of every document."""

import math
import re
from collections import Counter

import pytest

from cabrank.llm import queries
from cabrank.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_benchmark_passages,
)
from cabrank.sources.inputs import create_local_df
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicate,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_tuples

PREAMBLE = generate_text(99, 12)
BENCHMARK_ITEMS = [(n, generate_text(n, 15 + 9 * n)) for n in range(6)] + [
    (n, f"{PREAMBLE} {generate_text(n, 30)}") for n in range(6, 10)
]


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, {"item_id": "bigint", "text": "string"})


def shingles(text, width):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def brute_force(rows, width, threshold):
    items = {
        item_id: Counter(shingles(text, width)) for item_id, text in BENCHMARK_ITEMS
    }
    item_freq = Counter(shingle for item in items.values() for shingle in item)

    def total_weight(counts):
        return sum(
            count * math.ceil(100 * math.log1p(len(items) / max(item_freq[s], 1)))
            for s, count in counts.items()
        )

    for doc_id, text in rows:
        doc_shingles = shingles(text, width)
        for item_id, item in items.items():
            windows = (
                Counter(doc_shingles[i : i + item.total()])
                for i in range(len(doc_shingles) - item.total() + 1)
            )
            scores = [
                total_weight(window & item) / total_weight(window | item)
                for window in windows
            ]
            if max(scores, default=0) >= threshold:
                yield doc_id, item_id, max(scores), scores.index(max(scores))


def make_corpus():
    passages = [
        make_near_duplicate(text, num_edits, n)
        for n, text in BENCHMARK_ITEMS
        for num_edits in range(4)
    ]
    passages += [
        PREAMBLE,
        generate_text(7, 30),
        BENCHMARK_ITEMS[5][1][:150],
        f"{BENCHMARK_ITEMS[0][1]} {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]}",
        "",
    ]
    return [
        (
            n,
            f"{generate_text(-n, n % 3 * 20)} {text} {generate_text(100 + n, n % 2 * 20)}",
        )
        for n, text in enumerate(passages, 1)
    ]


def test_matches_brute_force_within_radius(spark):
    docs = make_documents_df(spark, make_corpus())
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    all_matches = collect_sorted_tuples(
        find_benchmark_passages(docs, benchmark_df, 3, 0.6, radius=64, blocks=32)
    )
    assert [row[:4] for row in all_matches] == list(brute_force(make_corpus(), 3, 0.6))

    radius_matches = collect_sorted_tuples(
        find_benchmark_passages(docs, benchmark_df, 3, 0.6, radius=9, blocks=5)
    )
    expected = {row for row in all_matches if row[4] <= 9}
    assert {row[4] for row in expected} >= {0, 7, 8, 9}
    assert expected <= set(radius_matches)
    assert max(row[4] for row in radius_matches) <= 9


def test_report_handles_dirty_rows_and_ignores_case_and_punctuation(spark, as_if_large):
    text = BENCHMARK_ITEMS[2][1]
    benchmark_df = make_benchmark_df(
        spark,
        [(1, text), (1, text), (2, text.title()), (3, None), (4, ""), (5, "too short")],
    )
    rows = [(1, None), (2, ""), (3, "too short"), (None, text), (4, text), (4, text)]
    rows += [
        (5, f"{generate_text(50, 100_000)} «{text.upper().replace(' ', ',\n')}»"),
        (6, generate_text(51, 500)),
    ]
    report_df = contamination_report(
        with_clashing_columns(make_documents_df(spark, rows)),
        with_clashing_columns(benchmark_df),
    )
    clean = (False, [], 0.0)
    contaminated = (True, [1, 2], 1.0)
    assert collect_sorted_tuples(report_df) == [
        (n, *(contaminated if n in (4, 5) else clean))
        for n in (None, 1, 2, 3, 4, 4, 5, 6)
    ]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [
                (1, BENCHMARK_ITEMS[0][1]),
                (2, generate_text(50, 40)),
                (3, None),
                (None, "x"),
            ],
        )
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    ) == collect_sorted_tuples(docs.filter("NOT doc_id <=> 1"))


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, BENCHMARK_ITEMS[0][1])], [])]
)
def test_empty_tables(spark, rows, items):
    assert (
        find_benchmark_passages(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ).count()
        == 0
    )


def test_query_flags_verbatim_matches_and_requires_shingle_overlap(spark, small_dir):
    items = [
        row.text for row in queries.read_table(spark, small_dir, "benchmark").collect()
    ]
    docs = queries.read_table(spark, small_dir, "documents").collect()
    benchmark_shingles = {shingle for item in items for shingle in shingles(item, 5)}
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    overlapping_ids = {
        doc.doc_id
        for doc in docs
        if len(benchmark_shingles.intersection(shingles(doc.text, 5))) >= 8
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, small_dir).collect()
        if row.contaminated
    }
    assert set() < verbatim_ids <= flagged_ids <= overlapping_ids
