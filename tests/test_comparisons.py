"""Tests for leaderboards and pairwise comparisons: options, expected values and bootstrap confidence intervals."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from castgauge import Bootstrap, Results, error_table, load_summaries
from castgauge.operators.error_matrix import (
    ErrorMatrix,
    Statistic,
    sample_block_counts,
    model_statistics,
)
from castgauge.operators.ranking import ComparisonRules
from castgauge.plans import leaderboards
from tests.builders import assign_ids, write_tables
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    rows_of,
    collect_sorted_tuples,
)

FIELDS = [
    "dataset_path",
    "model_name",
    "test_error",
    "training_time_s",
    "inference_time_s",
    "num_forecasts",
]
RUNS = [
    dict(zip(FIELDS, run), lib_version="0.7.0")
    for run in [
        ("d1", "a", 1.0, 10, 5, 100),
        ("d1", "b", 2.0, 20, 10, None),
        ("d2", "a", 1.5, 30, 15, 200),
        ("d2", "b", 3.0, 40, 20, 200),
        ("d2", "c", 3000.0, None, 1, 200),
    ]
]


@pytest.fixture(scope="module")
def summaries(spark):
    return load_summaries(spark, RUNS)


def test_leaderboard_reports_normalized_timings_and_confidence_intervals(summaries):
    results = Results(summaries, baseline="b", missing="error", excluded_models=["c"])
    best, _ = rows_of(results.leaderboard(Bootstrap(20), per_forecasts=1000))
    assert best == pytest.approx(
        {
            "model_name": "a",
            **dict.fromkeys(["win_rate", "win_rate_lower", "win_rate_upper"], 1.0),
            **dict.fromkeys(
                ["skill_score", "skill_score_lower", "skill_score_upper"], 0.5
            ),
            "median_training_time_s_per1000": 125,
            "median_inference_time_s_per1000": 62.5,
            "median_e2e_time_s_per1000": 187.5,
            "training_corpus_overlap": None,
            "num_failures": 0,
            "n_setups": 2,
        }
    )


@pytest.mark.parametrize(
    ("rules", "win_rate", "skill_score"),
    [
        ({}, 0.125, 1 - 10),
        ({"missing": "drop", "max_relative_error": None}, 0, 1 - 1000),
    ],
)
def test_missing_results_are_imputed_or_dropped(
    summaries, rules, win_rate, skill_score
):
    *_, worst = rows_of(Results(summaries, baseline="b", **rules).leaderboard())
    assert (worst["model_name"], worst["num_failures"]) == ("c", 1)
    assert (worst["win_rate"], worst["skill_score"]) == pytest.approx(
        (win_rate, skill_score)
    )


@pytest.mark.parametrize(
    ("baseline", "message"),
    [("b", "models lack results"), ("nobody", "lacks usable results")],
)
def test_missing_results_raise_in_error_mode(summaries, baseline, message):
    with pytest.raises(ValueError, match=message):
        Results(summaries, baseline=baseline, missing="error").leaderboard()


@pytest.mark.parametrize(
    "rules",
    [
        {"included_models": ["seasonal_naive"], "excluded_models": ["a"]},
        {"included_models": ["a"]},
        {"missing": "ignore"},
        {"baseline": None},
    ],
)
def test_invalid_comparison_rules_raise(rules):
    with pytest.raises(ValueError):
        ComparisonRules(**rules)


def test_head_to_head_without_baseline_is_sorted_by_mean_rank(spark):
    renamed_runs = [
        run | {"model_name": {"a": "z"}.get(run["model_name"], run["model_name"])}
        for run in RUNS
    ]
    pairs = rows_of(
        Results(
            load_summaries(spark, renamed_runs), baseline=None, missing="drop"
        ).head_to_head()
    )
    assert [row["model_1"] + row["model_2"] for row in pairs] == [
        left + right for left in "zbc" for right in "zbc"
    ]
    assert [row["skill_score"] for row in pairs[:3]] == pytest.approx([0, 0.5, 0.99])


def test_error_table_relative_to_baseline(summaries):
    errors_df = error_table(summaries, row_columns=["dataset_path"], baseline="b").drop(
        "setup_id"
    )
    assert collect_sorted_tuples(errors_df) == [
        ("d1", 0.5, 1, None),
        ("d2", 0.5, 1, 1000),
    ]


def test_load_summaries_normalizes_files_dataframes_and_dicts(spark, tmp_path):
    legacy_csv = tmp_path / "old.csv"
    legacy_csv.write_text(
        'model_name,cutoff,quantile_levels,MASE\na,-8,"[0.10, 0.5]",1\nb,-8,"[0.1,0.5]",9\n'
    )
    df = spark.sql(
        "SELECT 'b' model_name, -8 initial_cutoff, array(0.1D, 0.5D) quantile_levels, 2.0 MASE"
    )
    records = [
        {"model_name": "c", "cutoff": -8, "quantile_levels": [0.1, 0.50001], "mase": 3}
    ]
    errors_df = error_table(
        load_summaries(spark, str(legacy_csv), df, records), "mase", ["initial_cutoff"]
    )
    assert collect_sorted_tuples(errors_df.drop("setup_id")) == [("-8", 1, 2, 3)]


def test_data_quality_issues_log_warnings(spark, tmp_path, caplog):
    reruns = [
        RUNS[0] | {"lib_version": "0.6.0rc1", "trained_on_this_dataset": True},
        {"model_name": "a"},
    ]
    data_dir = write_tables(tmp_path, summaries=assign_ids("summary_id", RUNS + reruns))
    leaderboards.leaderboard(spark, data_dir, baseline="b")
    for fallback_model in ("a", "nobody"):
        leaderboards.leaderboard_without_leakage(
            spark, data_dir, baseline="b", stand_in=fallback_model
        )
    expected = [
        "superseded",
        "old_version",
        "bad_version",
        "no_baseline",
        "itself trained",
        "nobody has no results",
    ]
    assert [phrase for phrase in expected if phrase not in caplog.text] == []


def test_block_counts_follow_multinomial_distribution():
    counts = np.array(
        [sample_block_counts(block, 1050, 100, Bootstrap(4000)) for block in range(11)]
    )
    probabilities = np.array([100] * 10 + [50]) / 1050
    assert (counts.sum(axis=0) == 1050).all()
    np.testing.assert_allclose(counts.mean(axis=1), 1050 * probabilities, rtol=0.01)
    np.testing.assert_allclose(
        counts.var(axis=1), 1050 * probabilities * (1 - probabilities), rtol=0.1
    )


def test_multi_block_intervals_match_numpy_bootstrap_regardless_of_row_order(spark):
    rng = np.random.default_rng(5)
    errors = rng.lognormal([0, 0.2, -0.1], 0.5, (300, 3))
    errors_df = create_df(
        spark, "setup_id bigint, errors array<double>", list(enumerate(errors.tolist()))
    )
    statistics = [*model_statistics(), Statistic("mean_error", lambda errors: errors)]

    def estimate(df):
        models_df = create_df(
            spark, "model bigint, model_name string", list(enumerate("abc"))
        )
        return rows_of(
            ErrorMatrix(df, models_df, 3).estimate(
                statistics, Bootstrap(), block_setups=64
            )
        )

    estimates = estimate(errors_df)
    resampled = errors[rng.integers(300, size=(10_000, 300))]
    reference_stats = {
        "win_rate": (2 - resampled.argsort(axis=2).argsort(axis=2)).mean(axis=1) / 2,
        "skill_score": 1 - np.exp(np.log(resampled).mean(axis=1)),
        "mean_error": resampled.mean(axis=1),
    }
    assert len(estimates) == 3
    for row in estimates:
        for name, values in reference_stats.items():
            bounds = np.quantile(values[:, row["cell"]], [0.025, 0.975])
            assert [row[f"{name}_lower"], row[f"{name}_upper"]] == pytest.approx(
                bounds, abs=0.1 * np.ptp(bounds)
            )
    assert_same_rows(
        estimate(errors_df.repartition(5).sortWithinPartitions(desc("setup_id"))),
        estimates,
    )


def test_comparisons_scale_to_many_models_without_pivoting(spark, tmp_path):
    rows = [
        {"dataset_path": "full", "model_name": f"m{n:04d}", "test_error": 1 + n / 100}
        for n in range(6000)
    ]
    rows.append(rows[0] | {"dataset_path": "sparse"})
    data_dir = write_tables(tmp_path, summaries=assign_ids("summary_id", rows))
    missing_df = leaderboards.missing_results(spark, data_dir)
    leaderboard_df = leaderboards.leaderboard_bootstrap(
        spark, data_dir, n_resamples=20, baseline="m0000"
    )
    assert "m5999" not in get_query_plan(missing_df) + get_query_plan(leaderboard_df)
    assert collect_sorted_tuples(missing_df, "model_name") == [
        (row["model_name"],) for row in rows[1:-1]
    ]
    win_rates = [
        rate
        for _, rate in collect_sorted_tuples(leaderboard_df, "model_name", "win_rate")
    ]
    np.testing.assert_allclose(win_rates, (np.linspace(1, 0, 6000) + 0.5) / 2)

    # Include enough models to split the pairs across multiple tasks.
    options = {
        "baseline": "m0000",
        "included_models": [row["model_name"] for row in rows[:200]],
    }
    pairwise_df = leaderboards.pairwise_bootstrap(
        spark, data_dir, n_resamples=2, **options
    )
    pairs = collect_sorted_tuples(pairwise_df, "model_1", "model_2", "win_rate")
    assert len(pairs) == 200**2 and all(
        rate == 0.5 + (a < b) / 4 - (a > b) / 4 for a, b, rate in pairs
    )


def test_bootstrap_jobs_preserve_point_estimates(spark, tiny_dir):
    result_df = leaderboards.leaderboard_bootstrap(spark, tiny_dir).select(
        "model_name", "win_rate", "skill_score"
    )
    assert_same_rows(
        rows_of(result_df),
        rows_of(leaderboards.leaderboard(spark, tiny_dir).select(*result_df.columns)),
    )

    pairs = {
        (row["model_1"], row["model_2"]): row
        for row in rows_of(leaderboards.pairwise_bootstrap(spark, tiny_dir))
    }
    assert len(pairs) == result_df.count() ** 2
    for (left, right), row in pairs.items():
        assert row["win_rate_lower"] + pairs[right, left][
            "win_rate_upper"
        ] == pytest.approx(1)
        assert (
            row["skill_score_lower"] <= row["skill_score"] <= row["skill_score_upper"]
        )
