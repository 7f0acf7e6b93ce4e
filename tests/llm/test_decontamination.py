"""Test benchmark overlap against hand-computed, brute-force and SQL references. The benchmark items are synthetic."""

import random
from collections import Counter

import pytest

from castgauge.llm.decontamination import BenchmarkMatcher
from castgauge.llm.queries import benchmark_overlap
from castgauge.session import MAX_BROADCAST_ROWS
from castgauge.sources.storage import list_paths, get_scratch_root
from tests.llm.corpus import (
    STATEMENTS,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    rows_of,
    run_statement,
    session_settings,
    collect_sorted_tuples,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_question_and_answer_match_spans_use_original_text_offsets(spark):
    items = [
        (10, "Which café is it?", "The blue one"),
        (9, None, "blue ONE"),
        (None, "no id", "?!"),
    ]
    benchmark_df = create_df(
        spark, "item_id bigint, question string, answer string", items * 2
    )
    text = "😀 Ünï... WHICH\tcafé -- is_it? Well: the blue one; no id. The blue ones."
    (result,) = rows_of(
        BenchmarkMatcher(benchmark_df, ["question", "answer"]).report(
            documents(spark, [(1, text)])
        )
    )
    passages = [text[span["start"] : span["end"]] for span in result["spans"]]
    assert passages == ["WHICH\tcafé -- is_it", "the blue one", "no id"]
    assert (result["n_words"], result["n_hit"], result["item_ids"]) == (
        15,
        9,
        ["10", "9"],
    )


@pytest.mark.parametrize("max_automaton_chars", [10**6, 60])
def test_matches_equal_brute_force_with_single_or_multiple_automata(
    spark, max_automaton_chars
):
    rng = random.Random(3)
    items = [
        (item_id, rng.choices("abcd", k=rng.randint(2, 9))) for item_id in range(14)
    ]
    texts = [rng.choices("abcde", k=rng.randint(0, 40)) for _ in range(150)]
    expected = []
    for doc_id, words in enumerate(texts):
        matches = [
            (str(item_id), range(doc_offset, doc_offset + ngram_size))
            for item_id, item in items
            for ngram_size in [min(4, len(item))]
            for item_offset in range(len(item) - ngram_size + 1)
            for doc_offset in range(len(words))
            if words[doc_offset : doc_offset + ngram_size]
            == item[item_offset : item_offset + ngram_size]
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len({position for _, span in matches for position in span}),
                sorted(dict(matches)),
            )
        )
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(item_id, " ".join(item)) for item_id, item in items]
    )
    matcher = BenchmarkMatcher(
        benchmark_df, window=4, max_automaton_chars=max_automaton_chars
    )
    report_df = matcher.report(documents(spark, list(enumerate(map(" ".join, texts)))))
    assert (
        sorted(
            collect_sorted_tuples(report_df, "doc_id", "n_words", "n_hit", "item_ids")
        )
        == expected
    )


def test_drops_documents_at_five_percent_overlap_and_keeps_edge_case_rows(spark):
    item = generate_text(99, 13, "bb")
    rows = [
        (1, f"{generate_text(5, 247)} {item}"),
        (2, f"{generate_text(5, 248)} {item}"),
        (3, item.rpartition(" ")[0]),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    matcher = BenchmarkMatcher(create_df(spark, ITEMS_SCHEMA, [(1, item)]))
    assert collect_sorted_tuples(
        matcher.drop_contaminated(docs_df)
    ) == collect_sorted_tuples(docs_df.filter("NOT doc_id <=> 1"))
    assert collect_sorted_tuples(
        matcher.report(docs_df).filter("n_hit > 0"), "doc_id", "n_hit"
    ) == [(1, 13), (2, 13)]
    assert matcher.report(docs_df.limit(0)).isEmpty()
    assert (
        BenchmarkMatcher(create_df(spark, ITEMS_SCHEMA, []))
        .drop_contaminated(docs_df)
        .count()
        == docs_df.count()
    )


@pytest.mark.parametrize("max_broadcast_rows", ["1000", "0"])
def test_sharded_benchmark_materializes_only_matches(spark, max_broadcast_rows):
    items = [(item_id, generate_text(item_id, 13, "bb")) for item_id in range(6)]
    contaminated_text = " ".join(text for _, text in items)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(1, contaminated_text), (2, contaminated_text), *make_edge_case_rows()],
        )
    )
    with session_settings(spark, {MAX_BROADCAST_ROWS: max_broadcast_rows}):
        pattern = f"{get_scratch_root(spark)}/*/benchmark-matches-*"
        existing_paths = set(list_paths(spark, pattern))
        matcher = BenchmarkMatcher(
            create_df(spark, ITEMS_SCHEMA, items),
            max_automaton_chars=len(contaminated_text) // 2,
        )
        clean_df = matcher.drop_contaminated(docs_df)
        assert Counter(collect_sorted_tuples(clean_df)) == Counter(
            collect_sorted_tuples(docs_df.filter("doc_id IS NULL OR doc_id > 2"))
        )
    new_paths = set(list_paths(spark, pattern)) - existing_paths
    assert new_paths and all(
        spark.read.parquet(path).count() == 1 for path in new_paths
    )


def test_benchmark_overlap_matches_reference_sql(spark, tiny_dir):
    expected = run_statement(STATEMENTS["benchmark_overlap"], tiny_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(rows_of(benchmark_overlap(spark, tiny_dir)), expected)
