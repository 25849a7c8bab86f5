"""Test sequence packing against the reference tokenizer and a sequential deficit round-robin scheduler."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabrank.llm import queries
from cabrank.llm.packing import pack_sequences
from cabrank.llm.round_robin import WEIGHT_SCALE, RoundRobinScheduler
from cabrank.llm.tokenizing import TextEncoder
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns

SPACES = [" ", "  ", "\n", "\t", "\xa0", "\u2003", "\u3000", "\x85", "\x1c"]
FRAGMENTS = [*SPACES, "'s", "'", "a", "the", "é", "9", "?!", "語"]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request, tokenizer_dir):
    vocabulary = Path(tokenizer_dir, request.param).read_text(encoding="utf-8")
    return TextEncoder(vocabulary, np.dtype("<u2")), Tokenizer.from_str(vocabulary)


@pytest.fixture(scope="module")
def ids_of(tokenizer_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_dir))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)
        | st.text()
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, reference_tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        list(token_ids[start:end])
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == expected


def reference_window_allocations(scheduler, length):
    remaining = {queue: queue.tokens for queue in scheduler.queues}
    deficits = Counter()
    while capacity := min(length, sum(remaining.values())):
        window = {}
        for i, queue in enumerate(scheduler.queues):
            deficits[queue] += capacity * queue.share
            min_required = capacity - sum(
                remaining[later_queue] for later_queue in scheduler.queues[i + 1 :]
            )
            window[queue.number] = allocated = min(
                max(deficits[queue] // WEIGHT_SCALE, min_required), remaining[queue]
            )
            deficits[queue] -= allocated * WEIGHT_SCALE
            remaining[queue] -= allocated
            capacity -= allocated
        assert capacity == 0
        assert min(window.values()) >= 0
        yield window


@settings(deadline=None)
@given(
    queues=st.lists(
        st.tuples(st.integers(1, 300), st.integers(0, 9)), min_size=1, max_size=6
    ),
    length=st.integers(1, 40),
    data=st.data(),
)
def test_partition_resumes_with_deficits_from_previous_windows(queues, length, data):
    scheduler = RoundRobinScheduler.of(
        *(dict(enumerate(column)) for column in zip(*queues, strict=True))
    )
    windows = list(reference_window_allocations(scheduler, length))
    start_window = data.draw(st.integers(0, len(windows) - 1))
    capacities = np.array([sum(window.values()) for window in windows[start_window:]])
    for queue_id, allocated in scheduler.turns(start_window * length, capacities):
        assert list(allocated) == [
            window[queue_id] for window in windows[start_window:]
        ]


def test_deficits_do_not_overflow_after_a_hundred_trillion_tokens():
    sizes = {0: 7 * 10**13, 1: 2 * 10**13, 2: 10**13}
    for queue_id, allocated in RoundRobinScheduler.of(sizes, sizes).turns(
        10**14 - 10**9, np.full(1000, 1024)
    ):
        assert np.abs(allocated - 1024 * sizes[queue_id] / 10**14).max() < 2


def unpack_sequences(sequences, length):
    """Reassemble each document's token ids from the packed sequences, asserting that they have no gaps."""
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} <= {length}
    token_ids_by_doc = defaultdict(list)
    for row in sequences:
        token_ids = np.frombuffer(row.ids, "<u4")
        offset = 0
        for piece in row.pieces:
            assert (piece.offset, piece.start) == (
                offset,
                len(token_ids_by_doc[piece.doc_id]) % piece.doc_tokens,
            )
            token_ids_by_doc[piece.doc_id] += list(
                token_ids[offset : (offset := offset + piece.length)]
            )
        assert offset == row.n_tokens
        assert len(token_ids) == (offset if offset.bit_count() == 1 else length)
    return token_ids_by_doc


def count_tokens_by_source(sequences, rows):
    source_by_doc = {row[0]: row[3] for row in rows}
    return [
        sum(
            (Counter({source_by_doc[p.doc_id]: p.length}) for p in row.pieces),
            Counter(),
        )
        for row in sequences
    ]


def test_packs_each_token_once_and_preserves_source_mixture_per_sequence(
    spark, tokenizer_dir, ids_of
):
    rows = [
        (n, generate_text(n, 5 + n % 50), None, ["web", "web", "books", None][n % 4])
        for n in range(120)
    ]
    rows += [
        (200, None, None, "web"),
        (201, "", None, "code"),
        (202, generate_text(0, 20_000), None, "code"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*rows, rows[0], (None, "no id", None, "web")])
    )
    sequences = sorted(
        pack_sequences(
            docs, queries.tokenizer_path(tokenizer_dir), 100, block_tokens=1500
        ).collect()
    )
    expected = {row[0]: ids_of(row[1]) for row in rows} | {
        0: 2 * ids_of(rows[0][1]),
        None: ids_of("no id"),
    }
    assert unpack_sequences(sequences, 100) == expected

    windows = count_tokens_by_source(sequences, [*rows, (None, "", None, "web")])
    totals = sum(windows, Counter())
    for window in windows:
        assert all(
            abs(window[source] - window.total() * totals[source] / totals.total()) < 3
            for source in totals
        )


def test_weights_apply_to_sources_with_remaining_tokens(
    spark, tokenizer_dir, ids_of, as_if_large
):
    rows = [(n, generate_text(n, 40), None, "abcd"[n % 4]) for n in range(60)]
    docs = make_documents_df(spark, rows)
    weights = {"a": 5, "b": 2, "c": 1}
    packed_df = pack_sequences(
        docs, queries.tokenizer_path(tokenizer_dir), 48, weights, block_tokens=500
    )
    sequences = sorted(packed_df.collect())
    assert unpack_sequences(sequences, 48) == {row[0]: ids_of(row[1]) for row in rows}
    windows = count_tokens_by_source(sequences, rows)
    assert windows[0] == {"a": 30, "b": 12, "c": 6}
    assert next(window for window in windows if "a" not in window) == {"b": 32, "c": 16}
    assert windows[-2] == {"d": 48}


def test_sources_beyond_the_limit_share_a_queue(spark, tokenizer_dir, ids_of):
    rows = [(n, generate_text(n, 10), None, f"site{n}") for n in range(30)]
    packed_df = pack_sequences(
        make_documents_df(spark, rows),
        queries.tokenizer_path(tokenizer_dir),
        64,
        max_sources=3,
    )
    assert unpack_sequences(sorted(packed_df.collect()), 64) == {
        row[0]: ids_of(row[1]) for row in rows
    }


def test_empty_table(spark, tokenizer_dir):
    assert (
        pack_sequences(
            make_documents_df(spark, []), queries.tokenizer_path(tokenizer_dir)
        ).count()
        == 0
    )


def test_query_checksums(spark, tiny_dir, ids_of):
    token_ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in queries.read_table(spark, tiny_dir, "documents").collect()
    }
    pieces = queries.mixture_packing(spark, tiny_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in pieces:
        token_ids = np.array(token_ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
