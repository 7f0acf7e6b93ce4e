"""Tests for cross-parsing (checked by brute force) and language identification."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, expr

from castgauge.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from castgauge.llm.queries import language_predictions
from castgauge.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    SYLLABLES,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of, collect_sorted_tuples


def reference_phrase_starts(sample, text):
    starts = []
    for position in range(len(text)):
        if not starts or text[starts[-1] : position + 1] not in sample:
            starts.append(position)
    return starts


@given(
    st.text("ab", max_size=300),
    st.text("abc", min_size=1, max_size=40),
    st.integers(1, 30),
)
@example("ab" * 70 + "a", "ab", 400)
@settings(deadline=None, database=None)
def test_phrase_starts_match_greedy_parse_across_lanes(sample, text, repeats):
    start_mask = SuffixAutomaton(sample.encode()).phrase_starts(
        np.frombuffer(text.encode() * repeats, np.uint8)
    )
    assert np.flatnonzero(start_mask).tolist() == reference_phrase_starts(
        sample, text * repeats
    )


@pytest.fixture(scope="module")
def model(spark):
    # Train on imbalanced classes, a heavily duplicated text, and rows with no usable text or label.
    rows = [
        (0, generate_text(n, 40, lang), lang)
        for lang, count in zip(SYLLABLES, (900, 30, 3))
        for n in range(count)
    ]
    unusable_rows = [(1, None, "dd"), (2, "12 34", "dd"), (3, generate_text(1), None)]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, rows + rows[:1] * 2000 + unusable_rows)
        )
    )


def test_classifies_short_texts_despite_class_imbalance(spark, model):
    rows = [
        (n, generate_text(5000 + n, 4, lang).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    assert model.languages == list(SYLLABLES)
    predictions = dict(
        collect_sorted_tuples(
            identify_languages(documents(spark, rows), model), "doc_id", "lang_pred"
        )
    )
    assert predictions == {doc_id: lang for doc_id, _, lang in rows}


def test_scores_full_text_and_handles_edge_case_rows(spark, model):
    df = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (1, f"{generate_text(1, 3000)} {generate_text(1, 9000, 'bb')}"),
            ],
        )
    )
    predictions = rows_of(identify_languages(df, model))
    assert len(predictions) == df.count() and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {
        row["doc_id"]
        for row in predictions
        if (row["lang_pred"], row["score"]) == ("und", 0)
    } == set(range(1000, 1004))
    filtered_df = filter_by_language(df.filter("length(text) > 30000"), model, ["bb"])
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        df.filter("doc_id = 1")
    )


def test_tie_breaking_empty_training_set_and_language_limit(spark):
    df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    assert (
        collect_sorted_tuples(
            identify_languages(df, fit_language_model(df)), "lang_pred", "score"
        )
        == [("yy", 0.5)] * 2
    )
    assert (
        collect_sorted_tuples(
            identify_languages(df, fit_language_model(df.limit(0))),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 2
    )
    assert filter_by_language(df, fit_language_model(df.limit(0))).count() == 2
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(df, max_languages=1)


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.01")
    predictions_df = language_predictions(spark, data_dir)
    labelled_df = spark.read.parquet(f"{data_dir}/documents.parquet").join(
        predictions_df, "doc_id"
    )
    assert (
        labelled_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.99
    )
    masked_df = labelled_df.selectExpr(
        "doc_id", "text", "if(held_out, 'xx', lang) AS lang", "lang AS source"
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_tuples(
        language_predictions(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions_df)
