"""Tests for bin packing (checked by brute force) and sequence packing (checked against each document's token IDs)."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castgauge.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from castgauge.llm.packing import pack_documents, packing_layout, place_pieces
from castgauge.llm.queries import packed_pieces
from castgauge.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    as_bytes,
    make_edge_case_rows,
    crc32_of,
    documents,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of, collect_sorted_tuples

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


@cache
def fewest_bins(sizes, capacity, rooms=()):
    if not sizes:
        return len(rooms)
    placements = {
        (*rooms[:i], free_space - sizes[-1], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    }
    return min(
        fewest_bins(sizes[:-1], capacity, tuple(sorted(placement)))
        for placement in placements
        if min(placement) >= 0
    )


def get_item_sizes(bins):
    return sorted(
        size
        for group in bins
        for size, copies in group.content
        for _ in range(copies * group.count)
    )


@given(st.lists(st.integers(5, 22) | st.integers(1, 40), max_size=9))
@settings(deadline=None, database=None, max_examples=300)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    histogram = np.bincount(np.array(sizes, int), minlength=41)
    fixed_bins = reduce_by_dominance(histogram)
    remaining_sizes = np.repeat(np.arange(41), histogram).tolist()
    assert sorted(get_item_sizes(fixed_bins) + remaining_sizes) == sorted(
        sizes
    ) and all(group.free >= 0 for group in fixed_bins)
    assert sum(group.count for group in fixed_bins) + fewest_bins(
        tuple(remaining_sizes), 40
    ) == fewest_bins(tuple(sorted(sizes)), 40)


def test_each_dominance_rule_produces_expected_bin():
    histogram = np.bincount([100, 70, 30, 50, 26, 22, 90], minlength=101)
    assert sorted(
        get_item_sizes([group]) for group in reduce_by_dominance(histogram)
    ) == [[22, 26, 50], [30, 70], [90], [100]]


@given(st.lists(st.integers(1, 30), max_size=120))
@settings(deadline=None, database=None)
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    remaining_capacities = []
    for size in sorted(sizes, reverse=True):
        best_fit = min(
            (free_space for free_space in remaining_capacities if free_space >= size),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or 30) - size)
    bins = best_fit_decreasing(np.bincount(np.array(sizes, int), minlength=31))
    assert get_item_sizes(bins) == sorted(sizes)
    assert sorted(group.free for group in bins for _ in range(group.count)) == sorted(
        remaining_capacities
    )


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    counts = {size: 10**9 // (size + 50) for size in range(1, 4097)}
    plan = pack_histogram(counts, 4096)
    assert len(plan) < 4 * 4096
    assert (
        sum(group.count for group in plan)
        < 1.0001 * sum(size * count for size, count in counts.items()) / 4096
    )


def assert_gapless(chunks, capacity):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def reference_chunks(rows, capacity):
    ids_per_doc = reference_token_ids(
        WORD_TOKENIZER_FILE, [text for _, text in rows], 1
    )
    return [
        (doc_id, start // capacity, start, token_ids[start : start + capacity])
        for (doc_id, _), token_ids in zip(rows, ids_per_doc)
        for start in range(0, len(token_ids), capacity)
    ]


def test_packed_sequences_contain_token_ids_at_layout_offsets(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(150)
    ] + make_edge_case_rows()
    df = with_conflicting_columns(documents(spark, rows))
    layout = rows_of(
        packing_layout(df, resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1, 256)
    )
    packed_df = pack_documents(
        df.repartition(3), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1, 256
    )
    sequences = dict(collect_sorted_tuples(packed_df, "sequence_id", "ids"))
    assert assert_gapless(layout, 256) == len(sequences)
    actual = [
        (
            chunk["doc_id"],
            chunk["piece"],
            chunk["start"],
            sequences[chunk["sequence_id"]][4 * chunk["offset"] :][
                : 4 * chunk["length"]
            ],
        )
        for chunk in layout
    ]
    assert Counter(actual) == Counter(
        (*key, as_bytes(ids)) for *key, ids in reference_chunks(rows, 256)
    )
    assert pack_documents(
        df.limit(0), resolve_tokenizer_path(WORD_TOKENIZER_FILE), 1
    ).isEmpty()


def test_ranks_frequent_lengths_across_buckets_and_rejects_oversized_chunks(spark):
    columns = [
        "id AS doc_id",
        "0 AS piece",
        "if(id % 3 = 0, 4L, 3L) AS length",
        "'x' AS offset",
    ]
    chunks_df = spark.range(9000).selectExpr(*columns)
    # Best fit alone would need 3500 sequences; dominance reduction finds the optimal 4 + 3 + 3 packing.
    assert (
        assert_gapless(
            rows_of(place_pieces(with_conflicting_columns(chunks_df), 10)), 10
        )
        == 3000
    )
    with pytest.raises(ValueError, match="capacity"):
        place_pieces(chunks_df, 3)


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = reference_chunks(
        collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        ),
        4096,
    )
    layout = rows_of(packed_pieces(spark, data_dir))
    assert sorted(tuple(chunk.values())[:5] for chunk in layout) == sorted(
        (*key, len(ids), crc32_of(ids)) for *key, ids in expected
    )
    assert assert_gapless(layout, 4096) == -(
        -sum(chunk["length"] for chunk in layout) // 4096
    )
