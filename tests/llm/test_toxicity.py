"""Tests for ordinal toxicity grading. The toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from castgauge.llm import toxicity
from castgauge.llm.tables import read_corpus_table
from castgauge.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows_of, collect_sorted_tuples

TOXIC_WORD_BY_GRADE = {0: "", 1: "grumblet", 2: "snarkwit", 5: "vilegrox"}
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_text(seed):
    grade = random.Random(seed).choice([0, 0, 0, *TOXIC_WORD_BY_GRADE])
    return (
        grade,
        f"{generate_text(seed, 30)} {TOXIC_WORD_BY_GRADE[grade]} {generate_text(-seed, 10)}",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_labelled_text(doc_id)[1]) for doc_id in range(400)]
    labels = [(doc_id, make_labelled_text(doc_id)[0]) for doc_id in range(400)] + [
        (None, 5),
        (3, None),
        (999, 5),
    ]
    return fit_toxicity(
        documents(spark, rows + rows[:9]),
        create_df(spark, LABELS_SCHEMA, labels),
        max_training_rows=300,
    )


def test_predicts_ordinal_grades_for_unseen_texts(spark, model):
    scored_rows = rows_of(
        score_toxicity(
            documents(spark, [(n, make_labelled_text(n)[1]) for n in range(500, 600)]),
            model,
        )
    )
    assert (np.diff(model.thresholds) > 0).all() and list(model.grades) == list(
        TOXIC_WORD_BY_GRADE
    )
    for row in scored_rows:
        expected_grade = make_labelled_text(row["doc_id"])[0]
        assert (row["grade"], row["toxic"]) == (expected_grade, expected_grade > 0)
        assert row["severity"] == pytest.approx(expected_grade, abs=0.8)


def test_fit_cumulative_link_recovers_known_parameters():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 2))
    levels = np.searchsorted(
        [-0.5, 0.4, 2.0], features @ [3.0, -1.0] + rng.logistic(size=len(features))
    )
    sparse_features = pa.array(
        [[{"column": 0, "value": a}, {"column": 1, "value": b}] for a, b in features]
    )
    weights, thresholds = toxicity.fit_cumulative_link(
        sparse_features, levels, 2, lasso=0.1
    )
    np.testing.assert_allclose([*weights, *thresholds], [3, -1, -0.5, 0.4, 2], atol=0.1)


def test_scores_full_text_and_retains_edge_case_rows(spark, model):
    toxic_rows = [(1, generate_text(7, 50_000) + " VILEGROX!"), (2, "You vilegroxes.")]
    df = with_conflicting_columns(documents(spark, make_edge_case_rows() + toxic_rows))
    assert collect_sorted_tuples(drop_toxic(df, model)) == collect_sorted_tuples(
        df.filter("doc_id IS NULL OR doc_id > 2")
    )
    scored_rows = rows_of(score_toxicity(df, model))
    assert len(scored_rows) == df.count() and all(
        0 <= row["severity"] <= 5 for row in scored_rows
    )


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)]
)
def test_model_is_constant_with_fewer_than_two_grades(spark, labels, severity):
    df = documents(spark, [(1, None), (2, "word")])
    constant_model = fit_toxicity(df, create_df(spark, LABELS_SCHEMA, labels))
    assert (
        collect_sorted_tuples(score_toxicity(df, constant_model), "severity", "toxic")
        == [(severity, severity > 0)] * 2
    )
    assert score_toxicity(df.limit(0), constant_model).isEmpty()


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark, sample_data):
    documents_df, labels_df = (
        read_corpus_table(spark, str(sample_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions_df = score_toxicity(
        documents_df.filter("doc_id % 4 = 0"),
        fit_toxicity(documents_df, labels_df.filter("doc_id % 4 > 0")),
    )
    labelled_df = labels_df.selectExpr("doc_id", "toxic AS truth").join(
        predictions_df, "doc_id"
    )
    y_true, y_pred = np.array(collect_sorted_tuples(labelled_df, "truth", "toxic")).T
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.005
