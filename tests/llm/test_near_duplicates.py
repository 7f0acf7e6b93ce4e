"""Tests for BagMinHash and near-duplicate clustering, checked against exact all-pairs weighted Jaccard similarity."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from castgauge.llm.bag_minhash import (
    Bags,
    shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from castgauge.llm.components import connected_components
from castgauge.llm.near_duplicates import NearDuplicateDetector
from castgauge.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    session_settings,
    collect_sorted_tuples,
)


def reference_shingle_counts(text):
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(map(roots.get, edge))
        roots |= (
            {node: low for node, root in roots.items() if root == high}
            if low != high
            else {}
        )
    return roots


def reference_duplicate_clusters(rows):
    bags = {doc_id: reference_shingle_counts(text) for doc_id, text in rows}
    inverted_index = defaultdict(set)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].add(doc_id)
    candidate_pairs = {
        (a, b)
        for group in set(map(frozenset, inverted_index.values()))
        for a in group
        for b in group
        if a < b
    }
    return reference_connected_components(
        bags,
        [
            (a, b)
            for a, b in candidate_pairs
            if jaccard_similarity(bags[a], bags[b]) >= 0.8
        ],
    )


def apply_random_edits(text, n_edits, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([3, 1, 7], [5, 1, 6]),
        ([1000, 1], [700, 300]),
        ([1] * 300, [1] * 240),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    elements = np.concatenate([np.arange(len(one)), np.arange(len(other))]).astype(
        np.uint64
    )
    bags = Bags(
        elements,
        np.array(one + other),
        np.array([0, len(one), len(elements), len(elements)]),
    )
    expected = jaccard_similarity(
        Counter(dict(enumerate(one))), Counter(dict(enumerate(other)))
    )
    first, second, empty = compute_signatures(bags, 20_000)
    assert (first == second).mean() == pytest.approx(expected, abs=0.012)
    assert (
        weighted_jaccard(bags)[0].tolist() == [1, expected, 0]
        and not (first == empty).any()
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array([generate_text(i, 1 + i**2) * (1 + i % 3) for i in range(30)])
    batch_signatures = compute_signatures(shingle_bags(texts, 5), 64)
    for i in range(30):
        np.testing.assert_array_equal(
            compute_signatures(shingle_bags(texts[i : i + 1], 5), 64)[0],
            batch_signatures[i],
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((999, node) for node in range(500, 900))]
    edges += [rng.sample(range(100, 400), 2) for _ in range(200)]
    edges_df = create_df(
        spark, "node bigint, root bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = {
        node: root
        for node, root in reference_connected_components(range(1000), edges).items()
        if node != root
    }
    assert sorted(collect_sorted_tuples(connected_components(edges_df))) == sorted(
        expected.items()
    )


@pytest.mark.parametrize(("block_texts", "settings"), [(800, {}), (4, LARGE_DATA_CONF)])
def test_clusters_match_all_pairs_reference_regardless_of_block_size(
    spark, block_texts, settings
):
    # Build close variants of a base text, plus distant variants that match only their own close variants.
    base_text = generate_text(1, 150)
    distant_variants = [apply_random_edits(base_text, 4, seed) for seed in range(15)]
    texts = (
        [base_text] * 30
        + [apply_random_edits(base_text, 2, seed) for seed in range(20, 45)]
        + distant_variants
    )
    texts += [
        apply_random_edits(text, 2, 50 + seed)
        for seed, text in enumerate(distant_variants)
    ] + [generate_text(seed) for seed in range(2, 30)]
    texts += [
        f"{generate_text(2)} {generate_text(2)}",
        "Short one.",
        "short ONE",
        "short two",
    ]
    rows = list(enumerate(texts))
    with session_settings(spark, settings):
        actual = collect_sorted_tuples(
            NearDuplicateDetector(block_texts=block_texts).classes(
                documents(spark, rows)
            ),
            "doc_id",
            "class_id",
        )
    assert dict(actual) == reference_duplicate_clusters(rows)


def test_large_cluster_avoids_all_pairs_comparison_with_dissimilar_pivot(
    spark, monkeypatch
):
    base_text = generate_text(1, 200)
    rows = list(
        enumerate(
            [
                apply_random_edits(base_text, 9, 0),
                *(apply_random_edits(base_text, 1, seed) for seed in range(1, 400)),
            ]
        )
    )
    max_rows_per_pivot = []
    original_verified_links = NearDuplicateDetector._verified_links

    def spy_verified_links(self, tiles, texts):
        max_rows_per_pivot.append(
            tiles.groupBy("pivot").count().groupBy().max("count").first()[0] or 0
        )
        return original_verified_links(self, tiles, texts)

    monkeypatch.setattr(NearDuplicateDetector, "_verified_links", spy_verified_links)
    clusters_df = NearDuplicateDetector(block_texts=10).classes(documents(spark, rows))
    assert collect_sorted_tuples(clusters_df.select("class_id").distinct()) == [
        (0,),
        (1,),
    ]
    assert max(max_rows_per_pivot) < 2 * len(rows)


def test_deduplication_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, "?"),
        (4, "other text"),
    ]
    df = with_conflicting_columns(
        documents(
            spark, rows + make_edge_case_rows() + [(5000, generate_text(0, 149_000))]
        )
    ).select("text", "*")
    df = df.toDF("copy_of_text", *df.columns[1:])
    deduplicated_df = NearDuplicateDetector().keep_one(df)
    assert deduplicated_df.columns == df.columns
    expected_df = (
        df.select("doc_id").distinct().filter("(doc_id IN (2, 1001, 5000)) IS NOT TRUE")
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == collect_sorted_tuples(
        expected_df
    )


def test_empty_input_returns_no_clusters(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).isEmpty()


def test_near_duplicate_classes_match_reference_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    expected = reference_duplicate_clusters(
        collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    actual = sorted(collect_sorted_tuples(near_duplicate_classes(spark, data_dir)))
    assert actual == sorted(
        (doc_id, root, doc_id != root) for doc_id, root in expected.items()
    )
