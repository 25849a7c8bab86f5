"""Encode batches of text as token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from collections.abc import Container
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cabrank.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    iter_chunk_ranges,
    unpack_binary,
)

_CHUNK_BYTES = 512 << 10
_WORDS_PER_CALL = 64
_TEXTS_PER_CALL = 64

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def _build_byte_class(values: Container[int]) -> bytes:
    return bytes(value in values for value in range(256))


def _byte_class_mask(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(byte_class), bool)


_LETTERS = _build_byte_class(string.ascii_letters.encode())


def token_id_dtype(tokenizer_json: str, *extra_ids: int) -> np.dtype:
    """Return the smallest little-endian dtype (uint16 or uint32) that fits all token ids."""
    max_id = max([*Tokenizer.from_str(tokenizer_json).get_vocab().values(), *extra_ids])
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


class TextEncoder:
    """Batch encoder equivalent to ``encode(text, add_special_tokens=False)`` without truncation or padding.

    A byte-level BPE always starts a new token at a space or newline that precedes a visible character,
    and at punctuation that follows a letter. For these tokenizers, texts are split at those boundaries and
    each distinct word is encoded once per batch. This is several times faster, especially for large batches.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._dtype = dtype
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        reserved_bytes = set("".join(token.content for token in added_tokens).encode())
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._by_word = (
            isinstance(tokenizer.model, models.BPE)
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and not (
                tokenizer.model.end_of_word_suffix
                or tokenizer.model.continuing_subword_prefix
            )
            and vocabulary.keys() >= set(pre_tokenizer.alphabet())
            and reserved_bytes <= set(range(0x21, 0x7F))
            and not any(token.rstrip or token.single_word for token in added_tokens)
        )
        if not self._by_word:
            return
        # Disable the model's cache: it would never be hit, and is not freed when the task ends.
        tokenizer.model._resize_cache(0)
        self._unsplit = Tokenizer(tokenizer.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        added_lead_bytes = {ord(token.content[0]) for token in added_tokens}
        self._opens_word = _build_byte_class(
            set(range(256)) - {*_WHITESPACE_LEAD_BYTES, *added_lead_bytes}
        )
        self._ends_word = _build_byte_class(
            set(string.punctuation.encode()) - reserved_bytes
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into flat token ids and per-text offsets. Null texts produce no tokens."""
        data, offsets = unpack_binary(texts)
        if not self._by_word or not len(data):
            return self._call(self._tokenizer, data, offsets)
        word_chunks = [
            self._cut(texts[start:end])
            for start, end in iter_chunk_ranges(offsets, _CHUNK_BYTES)
        ]
        dict_encoded = pa.chunked_array(
            [words for words, _ in word_chunks]
        ).dictionary_encode()
        word_indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks]
        )
        word_token_ids = self._encode_words(dict_encoded.chunk(0).dictionary)

        ids, lengths = [], []
        for words, text_offsets in word_chunks:
            chunk_token_ids, id_offsets = unpack_binary(
                word_token_ids.take(word_indices[: len(words)]), self._dtype
            )
            ids.append(chunk_token_ids)
            lengths.append(np.diff(id_offsets[text_offsets]))
            word_indices = word_indices[len(words) :]
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts into a flat array of words and per-text offsets into it."""
        data, offsets = unpack_binary(texts)
        is_boundary = np.append(self._word_starts(data, offsets), True)
        is_boundary[1:-1] |= _byte_class_mask(data[:-1], _LETTERS) & _byte_class_mask(
            data[1:], self._ends_word
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return pack_binary(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and newlines followed by a visible character in the same row."""
        can_start_word = np.append(_byte_class_mask(data, self._opens_word), False)
        can_start_word[offsets] = False
        return ((data == 0x20) | (data == 0x0A)) & can_start_word[1:]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids. A space plus letters skips regex splitting, which is half the cost."""
        is_plain = pc.match_substring_regex(words.cast(pa.string()), r"^ \pL+$")
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        plain_ids = self._strung(self._unsplit, plain_words) or self._strung(
            self._tokenizer, plain_words
        )
        ids = pc.replace_with_mask(words, is_plain, plain_ids)
        return pc.replace_with_mask(
            ids, pc.invert(is_plain), self._strung(self._tokenizer, other_words)
        )

    def _strung(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array | None:
        """Encode concatenated words and split the ids by word. Return None if a token crosses a word boundary."""
        data, offsets = unpack_binary(words)
        is_boundary = np.append(~self._word_starts(data, offsets)[offsets[:-1]], True)
        is_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._call(tokenizer, data, offsets[is_boundary])
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        id_offsets = np.searchsorted(token_offsets, offsets)
        return (
            pack_binary(ids, id_offsets)
            if np.array_equal(token_offsets[id_offsets], offsets)
            else None
        )

    def _call(
        self, tokenizer: Tokenizer, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, self._dtype)], []
        for texts in batched(
            pack_binary(data, offsets).cast(pa.string()).to_pylist(), _TEXTS_PER_CALL
        ):
            ids_per_text = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(ids_per_text), self._dtype))
            lengths += map(len, ids_per_text)
        return np.concatenate(ids), lengths_to_offsets(lengths)
