"""Encode texts as token ids using a `tokenizers` vocabulary file.

Most words in a corpus repeat, so each worker encodes a distinct word once and caches the result. The ids are identical
to those produced by running the tokenizer on the full text.
"""

import os
import re
import string
from collections.abc import Iterable
from itertools import chain, count, pairwise, repeat
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from castgauge.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from castgauge.llm.words import byte_class, byte_class_mask, to_utf8_buffer

_ASCII_LETTERS = byte_class(rb"[A-Za-z]")
_ASCII_OTHERS = byte_class(rb"[^A-Za-z\x80-\xff]")
# In UTF-8, the letters from U+00C0 to U+00FF are the lead byte C3 followed by one of these continuation bytes.
_LATIN_LEAD_BYTE = 0xC3
_LATIN_CONTINUATION_BYTES = byte_class(rb"[\x80-\x96\x98-\xb6\xb8-\xbf]")
# Bytes that cannot start or end a whitespace character. Non-ASCII whitespace starts with C2, E1, E2 or E3.
_NON_SPACE_START_BYTES = byte_class(rb"[\x21-\x7e\xc3-\xe0\xe4-\xff]")

# Covers every kind of word boundary, to detect tokenizers whose output depends on context across a boundary.
_PROBE_TEXT = (
    " ".join(
        f"It{mark}s {mark}{mark}Éa  b{mark}\n é{mark}\nC" for mark in string.printable
    )
    + " don't  \n\n a "
)
_WORDS_PER_BATCH = 500
BYTES_PER_BATCH = 4 << 20


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def _letter_spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each Latin, Greek or Cyrillic letter to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else [(text, None)]
        )
        return [piece for piece, _ in pre_tokens]

    pieces_by_code = {
        code: pre_tokenize(f"a{chr(code)}a")
        for code in range(0x530)
        if category(chr(code)) in ("Lu", "Ll")
    }
    letters = {
        code: pieces[0][1:-1]
        for code, pieces in pieces_by_code.items()
        if len(pieces) == 1
    }
    return letters | {ord(" "): "".join(pre_tokenize(" a"))[:-1]}


class Encoder:
    """A tokenizer wrapper with a bounded word cache.

    Texts are split before a space that precedes a word, after an isolated newline, and between a Latin letter and a
    non-letter ASCII character. Standard BPE pre-tokenizers already split at these boundaries. For tokenizers that
    don't, the encoder falls back to encoding full texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        special_as_text: bool = False,
        max_cached_words: int = 300_000,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._max_cached_words = max_cached_words
        self._spellings = _letter_spellings(self._tokenizer)
        self._is_plain = re.compile(
            f" ?[{''.join(map(chr, self._spellings)).strip()}]+"
        ).fullmatch
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._in_added_token = np.zeros((256, 256), bool)
        for byte_pair in chain.from_iterable(
            pairwise(token.encode()) for token in added_tokens
        ):
            self._in_added_token[byte_pair] = True
        self._entries: dict[str, int] = {}
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)
        self._by_word = not any(map(self._is_plain, added_tokens))
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word &= self.encode(pa.array([_PROBE_TEXT]), 0)[0].tolist() == [
            *expected,
            0,
        ]
        self._keep_first(0)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Each text ends with `end_id`; nulls are treated as empty."""
        parts = [
            self._encode_slice(texts[rows].fill_null(""), end_id)
            for rows in slice_by_bytes(texts, BYTES_PER_BATCH)
        ]
        ids, counts = map(
            np.concatenate, zip((self._ids[:0], self._offsets[:0]), *parts)
        )
        return ids, counts_to_offsets(counts)

    def _encode_slice(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffer(texts)
        word_offsets = self._cuts(data, offsets)
        cache_indices = self._look_up(
            to_binary_array(data, word_offsets).view(pa.string())
        )
        # Arrow's allocator would otherwise retain the lookup's hash table memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        starts = self._offsets[cache_indices]
        counts = self._offsets[1:][cache_indices] - starts
        token_offsets = counts_to_offsets(counts)[
            np.searchsorted(word_offsets, offsets)
        ]
        chunks = [
            slice(start, start + (1 << 16))
            for start in range(0, max(len(cache_indices), 1), 1 << 16)
        ]
        ids = np.concatenate(
            [self._ids[concat_ranges(starts[chunk], counts[chunk])] for chunk in chunks]
        )
        # Frequent words tend to be cached first, so evict the newest entries when the cache is full.
        while max(len(self._entries), len(self._ids) // 8) > self._max_cached_words:
            self._keep_first(len(self._entries) * 3 // 4)
        return np.insert(ids, token_offsets[1:], end_id), np.diff(token_offsets) + 1

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data) > 1:
            ends_letter = byte_class_mask(data, _ASCII_LETTERS).copy()
            ends_letter[1:] |= (data[:-1] == _LATIN_LEAD_BYTE) & byte_class_mask(
                data[1:], _LATIN_CONTINUATION_BYTES
            )
            is_non_space = byte_class_mask(data, _NON_SPACE_START_BYTES)
            is_boundary[1:-1] = ends_letter[:-1] & byte_class_mask(
                data[1:], _ASCII_OTHERS
            )
            is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
            is_boundary[2:-1] |= (
                is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
            )
            ambiguous = np.flatnonzero(
                is_boundary[:-1]
                & byte_class_mask(data, self._in_added_token.any(axis=0).tobytes())
            )
            is_boundary[ambiguous] = ~self._in_added_token[
                data[ambiguous - 1], data[ambiguous]
            ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        dict_encoded = pc.dictionary_encode(words)
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._entries.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        new_words = distinct_words[cache_indices < 0]
        cache_indices[cache_indices < 0] = len(self._entries) + np.arange(
            len(new_words)
        )
        self._entries.update(zip(new_words, count(len(self._entries))))
        ids = [self._ids]
        counts = []
        for start in range(0, len(new_words), _WORDS_PER_BATCH):
            encoded = self._encode_words(new_words[start : start + _WORDS_PER_BATCH])
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            counts.extend(map(len, encoded))
        self._ids = np.concatenate(ids)
        self._offsets = np.concatenate(
            [self._offsets, self._offsets[-1] + np.cumsum(counts, dtype=np.int64)]
        )
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode_words(self, words: Iterable[str]) -> list[list[int]]:
        """Encode words, passing alphabetic ones (single pre-tokens) directly to the model for a severalfold speedup."""
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if self._by_word and self._is_plain(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]

    def _keep_first(self, n_words: int) -> None:
        for _ in range(len(self._entries) - n_words):
            self._entries.popitem()
        self._offsets = self._offsets[: n_words + 1]
        self._ids = self._ids[: self._offsets[-1]]


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, special_as_text: bool = False
) -> WorkerSingleton[Encoder]:
    """Return a per-worker encoder. The driver reads and broadcasts the file, so executors don't need a local copy.

    If `special_as_text` is set, special token strings in the input are encoded as ordinary text.
    """
    return WorkerSingleton(
        spark,
        Encoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        special_as_text,
    )
