"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from castgauge.llm.batches import counts_to_offsets, concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

SPACE = ord(" ")


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte that matches a character class and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Every non-ASCII character counts as a letter.
LETTERS = byte_class(rb"[A-Za-z\x80-\xff]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")
NON_SPACE = byte_class(rb"\S")
CHARACTER_STARTS = byte_class(rb"[^\x80-\xbf]")


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a `byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offsets delimiting each. Texts must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


class TokenizedTexts:
    """A batch of non-null texts tokenized into words, where a word is a maximal run of bytes in one byte class.

    `data` holds the newline-terminated texts, delimited by `offsets`. Word i is `data[starts[i]:ends[i]]`,
    and text t contains the words `bounds[t]:bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes = ALPHANUMERIC):
        self.data, self.offsets = to_utf8_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        self._inside = byte_class_mask(self.data, alphabet)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self._inside, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and the word offsets into it."""
        mask = self._inside.copy()
        mask[self.ends] = True
        buffer = self.data[mask]
        offsets = counts_to_offsets(self.lengths + 1)
        buffer[offsets[1:] - 1] = SPACE
        return buffer, offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        hashes = mix(self._load(self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self._load(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            mix(chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            counts_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than `length` bytes (at most 8) and their `length`-byte prefix hashes."""
        word_indices = np.flatnonzero(self.lengths > length)
        return word_indices, mix(
            self._load(self.starts[word_indices], np.array([length])) ^ GOLDEN_GAMMA
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's `width`-word shingles and the per-text offsets into them.

        A text with at least one word but fewer than `width` produces a single shingle of all its words.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        text_starts = self.bounds[:-1] + width * np.arange(len(counts))
        padded_hashes = np.zeros(
            len(self.starts) + width * (len(counts) + 1), np.uint64
        )
        padded_hashes[concat_ranges(text_starts, self.counts)] = self.hashes()
        rolling_hashes = padded_hashes[:-width].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[shift : shift - width]
        return mix(
            rolling_hashes[concat_ranges(text_starts, counts)]
        ), counts_to_offsets(counts)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Load up to eight bytes from each start offset as a uint64, shifting out any bytes beyond the length."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
            np.uint64
        )


def value_counts_by_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their counts, and the segment offsets into both arrays."""
    sorted_values = values.copy()
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        sorted_values[start:stop].sort()
    is_run_start = np.ones(len(sorted_values) + 1, bool)
    is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )
