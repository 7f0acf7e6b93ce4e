"""An adaptive context-mixing range coder for one block of token ids.

Ids are ranked by their frequency in the block. Frequent ids each get their own symbol; rarer ids share a symbol and are
distinguished by uniformly coded extra bits. The next symbol is predicted from order-2, order-1 and order-0 context
counts. The three predictions are interpolated with weights based on the counts observed in each context (Witten and
Bell, 1991). Counts start at zero in every block and are never serialized: the decoder rebuilds them from the decoded
symbols by applying the same updates as the encoder.

The block is split into lanes that share the model but each have their own 64-bit range coder. Lanes advance in lockstep
using vectorized operations, and the model is updated between phases of several steps. Only integer arithmetic is used,
so decoding is deterministic across platforms.

Layout, in little-endian 32-bit words: a zlib-compressed header, then each lane's words. The header holds the number of
ids, distinct ids and order-2 contexts; the distinct ids in rank order; the contexts; and the word count of each lane.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np

from castgauge.llm.batches import counts_to_offsets

# Number of symbols for each extra-bit width. Together they cover over four million ranks.
_SYMBOLS_BY_EXTRA_BITS = {0: 128, 1: 48, 2: 32, 4: 24, 7: 12, 10: 4, 13: 4, 20: 4}
_EXTRA_BITS = np.repeat(
    list(_SYMBOLS_BY_EXTRA_BITS), list(_SYMBOLS_BY_EXTRA_BITS.values())
).astype(np.uint64)
_FIRST_RANK = counts_to_offsets(1 << _EXTRA_BITS.astype(np.int64))
_SYMBOLS = len(_EXTRA_BITS)

_PRECISION = 16
_CONTEXT_RANKS = 768
_MAX_PAIRS = 1024
_MIN_PAIR_COUNT = 32
_MAX_LANES = 8192
_WORD = np.uint64(1 << 32)


class _Model:
    """Symbol counts per context. Rows are the order-1 contexts followed by the frequent order-2 contexts in `pairs`.

    When used as context, all ids with rank `_CONTEXT_RANKS` or higher share one bucket.
    """

    def __init__(self, n_ranks: int, pairs: np.ndarray):
        self.width = min(n_ranks, _CONTEXT_RANKS)
        self._parents = pairs % self.width
        rows = np.tile(np.arange(self.width, dtype=np.int32), self.width)
        rows[pairs] = self.width + np.arange(len(pairs))
        self._first_cells = rows * _SYMBOLS
        self._counts = np.zeros((self.width + len(pairs), _SYMBOLS), np.uint32)
        self._parent_cells = (
            self._parents[:, None] * _SYMBOLS + np.arange(_SYMBOLS)
        ).ravel()

    def first_cells(self, pairs: np.ndarray) -> np.ndarray:
        """Return the row offset in the flattened count table for each pair of context ranks."""
        return self._first_cells.take(pairs).astype(np.int64)

    def learn(self, cells: np.ndarray) -> None:
        """Increment the given (context, symbol) counts, propagating order-2 counts to their order-1 parents."""
        increments = np.bincount(cells.ravel(), minlength=self._counts.size).astype(
            np.uint32
        )
        counts = self._counts.reshape(-1)
        counts += increments
        np.add.at(counts, self._parent_cells, increments[self.width * _SYMBOLS :])

    def intervals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's interval start and nonzero size in the mixed distribution, scaled to 2 ** _PRECISION."""
        order1 = self._counts[: self.width]
        order2 = self._counts[self.width :]
        uniform = np.full((1, _SYMBOLS), (1 << _PRECISION) // _SYMBOLS - 1, np.uint32)
        mixed1 = _blend_counts(
            order1,
            _blend_counts(order1.sum(axis=0, keepdims=True, dtype=np.uint32), uniform),
        )
        sizes = (
            np.concatenate(
                [mixed1, _blend_counts(order2, mixed1[self._parents])],
                dtype=np.uint16,
                casting="unsafe",
            )
            + 1
        )
        return (
            np.cumsum(sizes, axis=1, dtype=np.uint16) - sizes
        ).ravel(), sizes.ravel()


def _blend_counts(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Interpolate counts with a lower-order distribution whose weight grows with the context's distinct symbols."""
    escape_count = 2 * np.count_nonzero(counts, axis=1, keepdims=True) + 1
    total = counts.sum(axis=1, keepdims=True, dtype=np.int64) + escape_count
    count_weight = (((1 << _PRECISION) - _SYMBOLS) << 16) // total
    backoff_weight = (escape_count << 16) // total
    return (
        counts * count_weight.astype(np.uint32)
        + lower_order * backoff_weight.astype(np.uint32)
    ) >> 16


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps. More lanes are faster, but each adds about five bytes of overhead."""
    n_lanes = max(1, min(_MAX_LANES, 3 * math.isqrt(n_ids), n_ids // 128))
    return n_lanes, -(-n_ids // n_lanes)


def _iter_phases(n_steps: int) -> Iterator[range]:
    """Yield the step ranges between model updates. Phases get longer because the model changes less as it converges."""
    start = 0
    while start < n_steps:
        stop = min(2 * start + 2, n_steps)
        yield range(start, stop)
        start = stop


class _Encoders:
    """One range encoder per lane. Output words are buffered as 64-bit values so carry propagation can be deferred."""

    def __init__(self, n_lanes: int, n_steps: int):
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = np.full(n_lanes, ~np.uint64(0))
        self._words = np.zeros((n_steps + 1, n_lanes), np.uint64)
        self._next = np.arange(n_lanes)

    def narrow(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        extra_bits: np.ndarray,
        extras: np.ndarray,
    ) -> None:
        """Narrow each lane's range to its symbol's interval, then to one of 2 ** extra_bits equal subintervals."""
        words = self._words.reshape(-1)
        unit = self._range >> _PRECISION
        self._range = (unit * sizes) >> extra_bits
        low_delta = unit * starts + self._range * extras
        self._low += low_delta
        words[self._next[self._low < low_delta] - len(low_delta)] += 1
        renorm_lanes = np.flatnonzero(self._range < _WORD)
        low = self._low[renorm_lanes]
        words[self._next[renorm_lanes]] = low >> 32
        self._next[renorm_lanes] += len(low_delta)
        self._low[renorm_lanes] = low << 32
        self._range[renorm_lanes] <<= 32

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush and return per-lane word counts and all words in lane order. Lanes can safely be zero-padded."""
        self._words.reshape(-1)[self._next] = (self._low >> 32) + (
            self._low % _WORD > 0
        )
        word_counts = self._next // len(self._low) + 1
        words = self._words[: word_counts.max()]
        for row in range(len(words) - 1, 0, -1):
            words[row - 1] += words[row] >> 32
        return (
            word_counts,
            words.T.astype(np.uint32, order="C")[
                np.arange(len(words)) < word_counts[:, None]
            ],
        )


def encode_ids(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids."""
    frequency = np.bincount(ids)
    distinct_ids = np.flatnonzero(frequency)
    alphabet = distinct_ids[np.argsort(-frequency[distinct_ids], kind="stable")]
    rank_by_id = np.zeros(len(frequency), np.int32)
    rank_by_id[alphabet] = np.arange(len(alphabet))
    symbol_by_rank = np.searchsorted(_FIRST_RANK, np.arange(len(alphabet)), "right") - 1
    extra_bits_by_rank = _EXTRA_BITS[symbol_by_rank]
    extra_by_rank = (np.arange(len(alphabet)) - _FIRST_RANK[symbol_by_rank]).astype(
        np.uint64
    )

    n_lanes, n_steps = _lane_shape(len(ids))
    # Two padding rows of rank 0 provide the initial context for each lane.
    ranks = np.zeros((n_steps + 2, n_lanes), np.int32)
    ranks[2:] = (
        np.pad(rank_by_id[ids], (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T
    )
    width = min(len(alphabet), _CONTEXT_RANKS)
    contexts = np.minimum(ranks, width - 1)
    contexts = contexts[:-2] * width + contexts[1:-1]
    pairs = _frequent_contexts(contexts)

    model = _Model(len(alphabet), pairs)
    encoders = _Encoders(n_lanes, n_steps)
    for phase in _iter_phases(n_steps):
        starts, sizes = model.intervals()
        cells = np.empty((len(phase), n_lanes), np.int64)
        for step, cell in zip(phase, cells):
            rank = ranks[step + 2].astype(np.int64)
            np.add(
                model.first_cells(contexts[step]), symbol_by_rank.take(rank), out=cell
            )
            encoders.narrow(
                starts.take(cell),
                sizes.take(cell),
                extra_bits_by_rank.take(rank),
                extra_by_rank.take(rank),
            )
        if phase.stop < n_steps:
            model.learn(cells)
    word_counts, words = encoders.finish()
    header = np.concatenate(
        [[len(ids), len(alphabet), len(pairs)], alphabet, pairs, word_counts]
    )
    return zlib.compress(header.astype("<u4").tobytes()) + words.astype("<u4").tobytes()


def _frequent_contexts(contexts: np.ndarray) -> np.ndarray:
    """Return the order-2 contexts that are frequent enough to model separately."""
    frequency = np.bincount(contexts.ravel())
    frequent = np.flatnonzero(frequency >= _MIN_PAIR_COUNT)
    return frequent[np.argsort(-frequency[frequent], kind="stable")[:_MAX_PAIRS]]


def decode_ids(data: bytes) -> np.ndarray:
    """Decompress the output of `encode_ids` into little-endian uint32 token ids."""
    decompressor = zlib.decompressobj()
    header = np.frombuffer(decompressor.decompress(data), "<u4")
    n_ids, n_ranks, n_pairs = header[:3].tolist()
    n_lanes, n_steps = _lane_shape(n_ids)
    alphabet, pairs, word_counts = np.split(header[3:], [n_ranks, n_ranks + n_pairs])
    words = np.insert(
        np.frombuffer(decompressor.unused_data, "<u4"),
        counts_to_offsets(word_counts)[1:],
        0,
    )
    model = _Model(n_ranks, pairs.astype(np.int64))

    # Each decoder tracks the code relative to the start of its interval, so no carry handling is needed.
    read_positions = counts_to_offsets(word_counts + 1)[:-1] + 2
    code = words[read_positions - 2].astype(np.uint64) << 32 | words[read_positions - 1]
    range_size = np.full(n_lanes, ~np.uint64(0))
    prev_rank = prev2_rank = np.zeros(n_lanes, np.int64)
    ids = np.empty((n_steps, n_lanes), "<u4")
    for phase in _iter_phases(n_steps):
        starts, sizes = model.intervals()
        cells = np.empty((len(phase), n_lanes), np.int64)
        for row, step in enumerate(phase):
            unit = range_size >> _PRECISION
            row_offsets = model.first_cells(prev2_rank * model.width + prev_rank)
            cell = cells[row] = _find_cells(
                starts, row_offsets, (code // unit).astype(np.uint16)
            )
            symbol = cell & (_SYMBOLS - 1)
            range_size = (unit * sizes.take(cell)) >> _EXTRA_BITS.take(symbol)
            code -= unit * starts.take(cell)
            rank = _FIRST_RANK.take(symbol)
            extra_lanes = np.flatnonzero(code >= range_size)
            extra, code[extra_lanes] = np.divmod(
                code[extra_lanes], range_size[extra_lanes]
            )
            rank[extra_lanes] += extra.view(np.int64)
            ids[step] = alphabet.take(rank)
            prev2_rank = prev_rank
            prev_rank = np.minimum(rank, model.width - 1)
            renorm_lanes = np.flatnonzero(range_size < _WORD)
            code[renorm_lanes] = code[renorm_lanes] << 32 | words.take(
                read_positions[renorm_lanes]
            )
            range_size[renorm_lanes] <<= 32
            read_positions[renorm_lanes] += 1
        if phase.stop < n_steps:
            model.learn(cells)
    return ids.T.ravel()[:n_ids]


def _find_cells(
    starts: np.ndarray, cells: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Binary search each row for the last cell with start <= target, advancing the row offsets in `cells` in place."""
    stride = _SYMBOLS // 2
    while stride:
        cells += (starts[stride:].take(cells) <= targets).view(np.uint8) * np.uint8(
            stride
        )
        stride //= 2
    return cells
