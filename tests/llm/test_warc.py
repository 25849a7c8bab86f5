"""Test WARC round trips and reads at arbitrary split boundaries. All pages and corrupt bytes are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabrank.llm import queries
from cabrank.llm.warc import parse_page_id, read_warc, write_warc
from cabrank.llm.warc_records import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode,
    read_records_in_range,
)
from cabrank.sources.inputs import create_local_df
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import collect_sorted_tuples


def make_pages_df(spark, rows):
    return create_local_df(
        spark, rows, {"page_id": "bigint", "url": "string", "html": "string"}
    )


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def build_archive(blocks, level=0):
    return b"".join(encode({"WARC-Type": "resource"}, block, level) for block in blocks)


def read_in_splits(data, split_bytes):
    splits = (
        read_records_in_range(io.BytesIO(data), len(data), offset, offset + split_bytes)
        for offset in range(0, len(data), split_bytes)
    )
    return [record.block for split in splits for record in split]


FALSE_BOUNDARY_PAYLOADS = [
    GZIP_MAGIC,
    gzip.compress(b"no record"),
    build_archive([b"inner"]),
    build_archive([b"a", b"b"], 6),
    b"\r\n\r\n",
]


@settings(deadline=None)
@given(
    blocks=st.lists(
        st.lists(st.sampled_from(FALSE_BOUNDARY_PAYLOADS) | st.binary()).map(b"".join),
        max_size=6,
    ),
    split=st.integers(1, 400),
    level=st.integers(0, 1),
)
def test_each_record_is_read_by_exactly_one_split(blocks, split, level):
    assert read_in_splits(build_archive(blocks, level), split) == blocks


def test_large_nested_archive_is_read_as_a_single_record():
    rng = random.Random(0)
    blocks = [
        b"before",
        build_archive([rng.randbytes(3000) for _ in range(80)]),
        b"after",
    ]
    assert read_in_splits(build_archive(blocks), 20_000) == blocks


@pytest.mark.parametrize("split", [50, 1000, 10**6])
def test_corrupt_archive_raises_regardless_of_split_size(split):
    data = build_archive([generate_text(n, 40).encode() for n in range(20)], 6)
    for corrupt_data in (
        data[:-3],
        data[:1500] + b"\0\0\0\0" + data[1504:],
        b"junk" + data,
    ):
        with pytest.raises(CorruptArchiveError):
            read_in_splits(corrupt_data, split)


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, as_if_large):
    rows = [
        (
            n,
            f"https://a.example/{n}",
            f"é {generate_text(n, 30)}" if n % 3 else "<p>common</p>",
        )
        for n in range(-5, 60)
    ]
    rows += [
        (60, None, None),
        (61, "http://a.example/ b\r\nWARC-Type: x", ""),
        (62, "", "WARC/1.1\r\n\r\n\x1f\x8b"),
    ]
    rows += [
        (63, "u:long", generate_text(0, 300_000)),
        rows[0],
        (None, "u:none", "<p>common</p>"),
    ]
    output_dir = tmp_path / "with space%20"
    assert write_warc(
        with_clashing_columns(make_pages_df(spark, rows)), str(output_dir)
    ) == len(rows)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.iterdir()
    )

    records_df = read_warc(spark, str(output_dir), split_bytes=5000)
    columns = [parse_page_id("record_id"), parse_page_id("refers_to"), "record_type"]
    columns += ["payload", "payload_bytes", "payload_digest"]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id for other_id, _, text in rows[:-1] if (text or "") == (html or "")
        )
        record_fields = (
            (None, "response", payload)
            if page_id in (None, canonical_id)
            else (canonical_id, "revisit", b"")
        )
        expected.append((page_id, *record_fields, len(payload), digest(html)))
    assert collect_sorted_tuples(records_df.select(columns)) == [
        expected[-1],
        *sorted(expected[:-1], key=lambda row: row[0]),
    ]
    urls_df = records_df.filter(parse_page_id("record_id").isin(60, 61)).select("url")
    assert collect_sorted_tuples(urls_df) == [
        ("about:blank",),
        ("http://a.example/%20b%0D%0AWARC-Type:%20x",),
    ]


def test_small_payloads_are_not_deduplicated_and_archives_are_not_overwritten(
    spark, tmp_path
):
    pages_df = make_pages_df(spark, [(n, "u:x", "ab" * (1 + n % 2)) for n in range(4)])
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=4)
    revisits_df = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert collect_sorted_tuples(revisits_df.select(parse_page_id("record_id"))) == [
        (3,)
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_table(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "none")) == 0
    assert read_warc(spark, str(tmp_path / "none")).count() == 0


def test_query_digests(spark, tiny_dir):
    rows = queries.read_table(spark, tiny_dir, "pages").collect()
    expected = sorted(
        (row.page_id, len(row.html.encode()), digest(row.html)) for row in rows
    )
    assert [
        row[:3]
        for row in collect_sorted_tuples(queries.warc_round_trip(spark, tiny_dir))
    ] == expected
