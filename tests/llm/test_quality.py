"""Tests for the adaptive quality rules and the additive quality classifier."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from castgauge.llm.additive_model import fit_additive_model
from castgauge.llm.quality_model import (
    FEATURES,
    fit_quality_model,
    score_quality,
    text_features,
)
from castgauge.llm.quality_rules import BASE_COUNTS, QualityRules, text_counts
from castgauge.llm.queries import quality_scores, quality_rule_results
from tests.llm.corpus import (
    STATEMENTS,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    get_query_plan,
    rows_of,
    run_statement,
    session_settings,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
EXPECTED_COUNTS = {
    None: (0, 0, 0, 0, 0),
    " \n \n ": (0, 0, 0, 0, 0),
    "a a a": (3, 3, 0, 0, 0),
    "a a a a": (4, 4, 0, 0, 4),
    "a b c x a b\x0bc y z b c y": (12, 12, 0, 0, 10),
    "ab c d a bc d": (6, 8, 0, 0, 0),
    "#😀 <\n#😀 <\n#😀 < \n\n|": (4, 13, 7, 1, 0),
}


def with_symbols(text):
    return text.replace(" ", "# ")


def test_text_counts_match_expected_values_without_python_udfs(spark):
    counts_df = text_counts(
        documents(spark, list(enumerate(EXPECTED_COUNTS))).repartition(2), "text"
    )
    assert {
        text: tuple(counts)
        for text, *counts in collect_sorted_tuples(counts_df, "text", *BASE_COUNTS)
    } == EXPECTED_COUNTS
    plan = get_query_plan(counts_df)
    assert (
        "Python" not in plan
        and plan.count("regexp_extract_all") == 1
        and plan.count("sort_array") == 2
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_thresholds_adapt_per_source_with_fallback_for_small_groups(spark, settings):
    style_by_group = {
        ("aa", "forum"): with_symbols,
        ("aa", None): str,
        ("aa", "news"): str,
        (None, "code"): with_symbols,
    }
    count_by_style = {with_symbols: 12, str: 50}
    rows = [
        (0, style(generate_text(n)), *group)
        for group, style in style_by_group.items()
        for n in range(count_by_style[style])
    ]
    groups = [*style_by_group, ("aa", "rare"), (None, None), ("rare", "forum")]
    rows += [
        (doc_id, with_symbols(generate_text(-doc_id)), *group)
        for doc_id, group in enumerate(groups, start=1)
    ]
    with session_settings(spark, settings):
        results_df = QualityRules(min_group_size=10).judge(
            with_conflicting_columns(documents(spark, rows))
        )
        rejected_rows = collect_sorted_tuples(
            results_df.filter("NOT kept"), "doc_id", "outliers"
        )
    assert rejected_rows == [(doc_id, ["symbols"]) for doc_id in (2, 3, 5, 7)]


def test_rules_handle_edge_case_rows_and_empty_input(spark):
    df = documents(spark, make_edge_case_rows())
    results_df = QualityRules().judge(df)
    assert results_df.count() == df.count()
    assert collect_sorted_tuples(results_df.filter("kept"), "doc_id") == [
        (1008,),
        (1009,),
        (1009,),
        (None,),
    ]
    assert (
        collect_sorted_tuples(QualityRules().judge(df.limit(2)), "base_failed", "kept")
        == [(True, False)] * 2
    )
    assert QualityRules().judge(df.limit(0)).isEmpty()


def test_rule_results_match_reference_sql_and_labels(spark, tiny_dir):
    results_df = quality_rule_results(spark, tiny_dir)
    assert_same_rows(
        rows_of(results_df.drop("kept", "outliers")),
        run_statement(STATEMENTS["text_counts"], tiny_dir),
    )
    labelled_df = results_df.join(
        spark.read.parquet(f"{tiny_dir}/labels.parquet"), "doc_id"
    ).filter("NOT base_failed")
    assert collect_sorted_tuples(labelled_df.select("quality", "kept").distinct()) == [
        (0, False),
        (1, True),
    ]


def test_additive_model_learns_nonlinear_effect_and_pairwise_interaction():
    rng = np.random.default_rng(1)
    features = rng.uniform(-1, 1, (9000, 4))
    logits = 3 * np.sign(features[:, 1] * features[:, 3]) + 2 * np.cos(
        4 * features[:, 0]
    )
    probabilities = 1 / (1 + np.exp(-logits))
    model = fit_additive_model(
        features[:8000], rng.random(8000) < probabilities[:8000], n_pairs=1
    )
    assert model.terms[-1].features == (1, 3)
    assert np.ptp(model.terms[0].table) > 3 * np.std(model.terms[2].table)
    assert (
        np.mean((model.predict(features[8000:]) > 0.5) == (probabilities[8000:] > 0.5))
        > 0.95
    )


def test_text_features_match_expected_values():
    actual = dict(
        zip(
            FEATURES,
            text_features(pa.array(["no", "Go go go 42!\nGo go go 42!", "42!"]))[1],
        )
    )
    expected = {
        "word_length": 18 / 8,
        "distinct_words": 3 / 8,
        "doubled_words": 2 / 8,
        "repeated_triples": 2 / 8,
    }
    expected |= {
        "repeated_lines": 1 / 2,
        "digits": 4 / 26,
        "upper_case": 2 / 26,
        "symbols": 2 / 26,
    }
    assert {name: actual[name] for name in expected} == expected


def test_quality_model_handles_edge_case_rows_and_missing_labels(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id)
                if doc_id % 2
                else with_symbols(generate_text(doc_id))
            ),
        )
        for doc_id in range(200)
    ]
    df = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(100)]
        + [(None, 1), (150, None), (1000, 0), (1009, 1)],
    )
    model = fit_quality_model(df, labels_df, max_training_rows=80)
    scored_rows = rows_of(score_quality(df, model))
    assert len(scored_rows) == df.count() and all(
        0 < row["score"] < 1 for row in scored_rows
    )
    assert all(
        row["predicted"] == row["doc_id"] % 2
        for row in scored_rows
        if row["doc_id"] in range(200)
    )
    assert set(list(model.importances())[:2]) == {"symbols", "word_length"}
    empty_model = fit_quality_model(df.limit(0), labels_df)
    assert collect_sorted_tuples(
        score_quality(df, empty_model).select("score", "predicted").distinct()
    ) == [(0.5, 1)]
    assert score_quality(df.limit(0), model).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.01"
    predictions_df = quality_scores(spark, str(data_dir))
    labelled_df = spark.read.parquet(f"{data_dir}/labels.parquet").join(
        predictions_df, "doc_id"
    )
    assert (
        labelled_df.filter("held_out")
        .agg(avg(expr("int(quality = predicted)")))
        .first()[0]
        > 0.97
    )
    flipped_labels_df = labelled_df.withColumn(
        "quality", expr("if(held_out, 1 - quality, quality)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert collect_sorted_tuples(
        quality_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(predictions_df)
