"""Test user-defined multivariate forecasters, input formats, series metrics and ranking rules."""

import numpy as np
import pandas as pd
import pytest

from castgauge import (
    INPUT_FORMATS,
    Benchmark,
    Bootstrap,
    MultivariateForecaster,
    Results,
    evaluate,
    load_summaries,
    multivariate_frames,
    build_window_inputs,
)
from castgauge.forecasters import InputFormat
from castgauge.operators.error_matrix import ErrorMatrix
from castgauge.operators.windows import KEPT_KEY
from castgauge.sources.tables import read_table
from castgauge_examples.autoregression import plugin_multivariate_forecast
from castgauge_examples.metrics import MedianMase, WeightedRmsse
from castgauge_examples.statistics import bootstrap_custom_statistics, central_errors
from tests.builders import (
    INF,
    NAN,
    daily_timestamps,
    assign_ids,
    prediction,
    series,
    task,
    write_tables,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    create_df,
    rows_of,
    session_settings,
    collect_sorted_tuples,
    run_and_count_materialized_rows,
)


@INPUT_FORMATS.register
class InputDescription(InputFormat):
    """Input format that serializes the long-format DataFrames as CSV text."""

    name = "described"

    def convert(self, window):
        frames = INPUT_FORMATS.create("Long_Frames").convert(window)
        return " | ".join(
            pdf.to_csv(index=False, lineterminator=";") for pdf in frames[:3]
        )


class InputReportingForecaster(MultivariateForecaster):
    """Forecaster that raises an error containing its input, so tests can inspect it."""

    name = "telltale"
    input_format = "described"

    def fit(self, data):
        raise LookupError(data)

    def forecast(self, fitted, data):
        return {}


@pytest.fixture
def benchmark(spark, tmp_path):
    column_roles = {
        "known_dynamic_columns": ["holiday", "visits"],
        "past_dynamic_columns": ["temperature"],
    }
    tasks = [
        task(
            1, 1, target=["visits", "demand"], static_columns=["region"], **column_roles
        )
    ]
    array_columns = {
        "visits": [3, 4, 99],
        "temperature": [5, 6, 99],
        "holiday": ["a", None, "c"],
    }
    data = [series("s", [1, NAN, 99], **array_columns, region="north", capacity=99)]
    return Benchmark.load(spark, write_tables(tmp_path, eval_tasks=tasks, series=data))


def test_multivariate_long_frames_in_spark(benchmark):
    past_df, future_df, static_df = (
        df.drop(*KEPT_KEY) for df in multivariate_frames(benchmark)
    )
    first, second, third = daily_timestamps(3)
    assert collect_sorted_tuples(past_df) == [
        (first, 1, 3, None, 5, "a"),
        (second, None, 4, None, 6, None),
    ]
    assert (collect_sorted_tuples(future_df), collect_sorted_tuples(static_df)) == (
        [(third, None, None, "c")],
        [("north", None)],
    )


def reference_autoregression(row, targets):
    timestamps = pd.DatetimeIndex(row["past_timestamps"] + row["future_timestamps"])
    n_past = len(row["past_timestamps"])
    columns = [
        name
        for name in (*targets, "price", "temperature")
        if row[f"past_{name}"] is not None
    ]
    pdf = pd.DataFrame(
        {
            c: pd.Series(row[f"past_{c}"] + (row.get(f"future_{c}") or []), dtype=float)
            for c in columns
        }
    )
    pdf = (
        pdf.reindex(range(len(timestamps))).replace([INF, -INF], NAN).ffill().fillna(0)
    )
    scales = pdf[:n_past].abs().max().replace(0, 1).to_numpy()
    values = pdf.to_numpy() / scales

    def build_features(t):
        return [
            1,
            *values[t - 1, : len(targets)],
            *values[t, len(targets) :],
            timestamps[t].dayofweek >= 5,
        ]

    penalty = np.sqrt(0.1) * np.eye(len(columns) + 2)[1:]
    responses = np.vstack(
        [values[1:n_past, : len(targets)], np.zeros((len(penalty), len(targets)))]
    )
    weights = np.linalg.lstsq(
        [*map(build_features, range(1, n_past)), *penalty], responses
    )[0]
    for t in range(n_past, len(timestamps)):
        values[t, : len(targets)] = (
            build_features(t) @ weights if n_past > 1 else values[0, : len(targets)]
        )
    return (values * scales)[n_past:].T


def test_vector_autoregression_matches_ridge_regression(spark, rough_dir):
    forecasts_by_key = {}
    for *key, name, forecast in collect_sorted_tuples(
        plugin_multivariate_forecast(spark, rough_dir)
    ):
        forecasts_by_key.setdefault(tuple(key), {})[name] = forecast
    benchmark = Benchmark.load(spark, rough_dir)
    assert sum(
        map(len, forecasts_by_key.values())
    ) == benchmark.slots.count() and 2 in map(len, forecasts_by_key.values())
    for row in rows_of(build_window_inputs(benchmark)):
        if forecasts := forecasts_by_key.get(tuple(row[name] for name in KEPT_KEY)):
            expected = reference_autoregression(row, list(forecasts))[: len(forecasts)]
            np.testing.assert_allclose(
                list(forecasts.values()), expected, rtol=1e-7, atol=1e-7
            )


def test_series_metrics_work_as_primary_and_extra_metrics(spark, tmp_path):
    primary_metric, *extra_metrics = (
        {"name": name} for name in (MedianMase.name, "MAE", WeightedRmsse.name)
    )
    metric_config = {"eval_metric": primary_metric, "extra_metrics": extra_metrics}
    values = {"a": [0, 1, 2], "b": [1, 3, 10], "c": [0, 4, 400], "constant": [7, 7, 0]}
    data_dir = write_tables(
        tmp_path,
        eval_tasks=[task(1, 1, **metric_config)],
        series=[series(name, row) for name, row in values.items()],
        predictions=assign_ids(
            "prediction_id", [prediction(name, [0.0]) for name in values]
        ),
    )
    summaries = evaluate(
        Benchmark.load(spark, data_dir), read_table(spark, data_dir, "predictions")
    ).summaries
    assert collect_sorted_tuples(summaries, "test_error", "extra_scores") == [
        (5, [103, (2 * 1 + 5 * 3 + 100 * 4) / 8])
    ]


def test_order_statistics_are_exact_and_intervals_match_numpy_bootstrap(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    errors = np.append(rng.lognormal(0, 2, 101), 1).clip(0.01, 100)
    rows = [
        {"dataset_path": str(n), "model_name": "seasonal_naive", "test_error": 1.0}
        for n in range(102)
    ]
    rows += [
        {"dataset_path": str(n), "model_name": "other", "test_error": errors[n]}
        for n in range(101)
    ]
    result_df = bootstrap_custom_statistics(
        spark, write_tables(tmp_path, summaries=assign_ids("summary_id", rows))
    )
    (_, *stats), baseline = collect_sorted_tuples(result_df)
    assert baseline == ("seasonal_naive", *[1] * 6)
    sorted_samples = np.sort([errors, *errors[rng.integers(102, size=(20_000, 102))]])
    distributions = np.median(sorted_samples, axis=1), sorted_samples[:, 25:-25].mean(
        axis=1
    )
    for (estimate, lower, upper), distribution in zip(
        np.reshape(stats, (2, 3)), distributions
    ):
        quantiles = np.quantile(distribution, [0.005, 0.06, 0.94, 0.995])
        assert estimate == pytest.approx(distribution[0])
        assert (
            quantiles[0] <= lower <= quantiles[1]
            and quantiles[2] <= upper <= quantiles[3]
        )

    def run_small_bootstrap():
        return rows_of(
            Results(load_summaries(spark, rows)).rule_intervals(
                central_errors, Bootstrap(5)
            )
        )

    with session_settings(spark, LARGE_DATA_CONF):
        segmented_rows = run_small_bootstrap()
    assert_same_rows(segmented_rows, run_small_bootstrap())


def test_resample_statistics_are_exact_without_materializing_draws(spark):
    n_setups, n_resamples = 3002, 130
    continuous_errors = np.random.default_rng(7).lognormal(0, 1, n_setups).tolist()
    setups = [
        (setup_id, [error, float(round(error))])
        for setup_id, error in enumerate(continuous_errors)
    ]
    models = create_df(
        spark, "model_name string, model long", [("smooth", 0), ("tied", 1)]
    )
    matrix = ErrorMatrix(
        create_df(spark, "setup_id long, errors array<double>", setups), models, 2
    )
    captured = {}

    def spy_rule(draws):
        captured.update(draws=draws, figures=central_errors(draws))
        return captured["figures"]

    _, n_materialized = run_and_count_materialized_rows(
        spark,
        lambda: matrix.apply_rule(spy_rule, Bootstrap(n_resamples), block_setups=700),
    )
    assert n_materialized < n_setups * n_resamples / 5
    stats = {
        (resample, model): values
        for resample, model, *values in collect_sorted_tuples(captured["figures"])
    }
    assert len(stats) == 2 * (n_resamples + 1)
    for key, sample in (
        captured["draws"].toArrow().to_pandas().groupby(["resample", "model_name"])
    ):
        sorted_errors = np.sort(np.repeat(sample["error"], sample["weight"]))
        assert len(sorted_errors) == n_setups
        assert stats[key] == pytest.approx(
            [np.median(sorted_errors), sorted_errors[750:-750].mean()], rel=1e-12
        )
