"""Test the array helpers against plain Python reference implementations."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from castgauge.llm.batches import rebatch_by_bytes, slice_by_bytes
from castgauge.llm.training import minimise
from castgauge.llm.words import TokenizedTexts, value_counts_by_segment

TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(["a", "b", "é", " ", ", ", "\n", "longerthan8"])).map(
        "".join
    ),
    min_size=1,
)


def has_same_grouping(left, right):
    return len(left) == len(right) and len(set(left)) == len(set(right)) == len(
        set(zip(left, right))
    )


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_token_and_shingle_hashes_match_iff_texts_match(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts])[1:])
    expected_tokens = [re.findall(r"\w+", text) for text in texts]
    assert tokenized.spaced()[0].tobytes().decode().split() == sum(expected_tokens, [])
    assert has_same_grouping(tokenized.hashes().tolist(), sum(expected_tokens, []))

    shingles = [
        [tuple(row[i : i + 3]) for i in range(max(len(row) - 2, bool(row)))]
        for row in expected_tokens
    ]
    hashes, offsets = tokenized.shingles(3)
    assert has_same_grouping(hashes.tolist(), sum(shingles, []))
    _, counts, offsets = value_counts_by_segment(hashes, offsets)
    assert [sorted(segment) for segment in np.split(counts, offsets[1:-1])] == [
        sorted(Counter(s).values()) for s in shingles
    ]


@given(st.lists(st.lists(st.integers(0, 900), min_size=1)))
@settings(deadline=None, database=None)
def test_batching_limits_size_and_preserves_rows(sizes):
    batches = [
        pa.record_batch({"text": ["x" * size for size in batch]}) for batch in sizes
    ]
    sliced = [
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], 1000)
    ]
    for result in (sliced, list(rebatch_by_bytes(batches, "text", 1000))):
        lengths = [list(map(len, batch["text"].to_pylist())) for batch in result]
        assert sum(lengths, []) == sum(sizes, [])
        assert all(sum(batch[:-1]) <= 1000 for batch in lengths)


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        residual = y - x * x
        return 1 + (1 - x) ** 2 + 100 * residual**2, np.array(
            [2 * x - 2 - 400 * x * residual, 200 * residual]
        )

    np.testing.assert_allclose(minimise(rosenbrock, np.zeros(2)), [1, 1], atol=1e-3)
