"""Tests for forecasters: holdout accuracy, data leakage, determinism and failure handling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from castgauge import FORECASTERS, Benchmark, SeriesForecaster, slot_inputs
from castgauge.forecasters import PretrainedForecaster
from castgauge.forecasters.fits.arima import fit_arima
from castgauge.forecasters.fits.smoothing import fit_ces, fit_ets, fit_theta
from castgauge.operators.windows import SLOT_KEY
from castgauge.plans import benchmarks
from castgauge_examples.smoothing import plugin_smoothing_forecast
from tests.builders import INF, NAN, series, task, write_tables
from tests.support import assert_same_rows, rows_of, collect_sorted_tuples

EDGE_CASE_HISTORIES = {
    "one": [7],
    "gaps": [NAN] * 30,
    "flat": [2] * 30,
    "infinite": [1, INF, -INF] * 10,
    "huge": [1e300, -1e300] * 15,
}


@FORECASTERS.register
class FailOnNegativeForecaster(SeriesForecaster):
    """Forecasts the historical mean, but raises if the series starts with a negative value."""

    name = "picky"
    trained_on = [1]

    def fit(self, values, seasonality):
        if values[0] < 0:
            raise ValueError("negative start")
        return values.mean()

    def forecast(self, fitted, horizon):
        return {"forecast": [fitted] * horizon}


class TwoStepNetwork(PretrainedForecaster):
    """Extrapolates the last difference for two steps, with quantiles at fixed offsets from that trend."""

    name = "two_step"

    def loader(self, spark):
        def predict_batch(contexts):
            trend = contexts[:, -1:] + (
                contexts[:, -1:] - contexts[:, -2:-1]
            ) * np.array([1, 2])
            return None, trend[:, :, None] + np.array([-1, 0, 4])

        return lambda: predict_batch


def filled(history, is_valid=np.isfinite):
    values = pd.Series(history, dtype=float)
    return values.where(is_valid(values)).ffill().fillna(0).to_numpy()[-1000:]


def collect_with_actuals(spark, data_dir, forecasts_df):
    slots_df = Benchmark.load(spark, data_dir).slots.select(
        *SLOT_KEY, "past", "actual", "seasonality", "quantile_levels"
    )
    return rows_of(forecasts_df.join(slots_df, SLOT_KEY, "full"))


@pytest.mark.parametrize("name", ["statistical_ensemble", "boosted_trees", "auto_mix"])
def test_edge_case_histories_produce_finite_forecasts_without_leakage(
    spark, tmp_path, name
):
    histories = EDGE_CASE_HISTORIES | {
        str(seed): list(np.random.default_rng(seed).normal(9, 1, 40))
        for seed in range(3)
    }
    tasks = [
        task(
            seasonality=4,
            quantile_levels=[0.2, 0.9],
            past_dynamic_columns=["temperature"],
        )
    ]

    def run_forecaster(future):
        rows = [
            series(
                key, history + [future] * 3, temperature=[future] * (len(history) + 3)
            )
            for key, history in histories.items()
        ]
        data_dir = write_tables(
            tmp_path / str(future),
            eval_tasks=tasks,
            series=rows[:: 1 if future > 0 else -1],
        )
        forecasts_df = FORECASTERS.create(name).predict(
            slot_inputs(Benchmark.load(spark, data_dir))
        )
        return rows_of(forecasts_df.select("series_id", "forecast", "quantiles"))

    first_run = run_forecaster(100.0)
    assert (
        np.isfinite([[row["forecast"], *row["quantiles"]] for row in first_run]).sum()
        == len(histories) * 9
    )
    assert_same_rows(run_forecaster(-5.0), first_run)


@pytest.mark.parametrize("fit", [fit_ets, fit_arima, fit_theta, fit_ces])
def test_models_recover_trend_and_seasonality_with_calibrated_intervals(fit):
    time = np.arange(132)
    signal = 50 + 0.05 * time + 6 * np.sin(2 * np.pi * time / 12)
    values = signal + np.random.default_rng(0).normal(size=(60, len(time)))
    with np.errstate(all="ignore"):
        batch_fit = fit(values[:, :-12], 12, 12)
        single_fit = fit(values[:1, :-12], 12, 12)
    assert np.abs(batch_fit["forecast"] - signal[-12:]).mean() < 0.6
    assert (
        0.7
        < (
            np.abs(values[:, -12:] - batch_fit["forecast"])
            < 1.2816 * batch_fit["deviations"]
        ).mean()
        < 0.92
    )
    np.testing.assert_allclose(
        single_fit["forecast"][0], batch_fit["forecast"][0], rtol=1e-12
    )


def test_arima_recovers_ar1_process():
    values = np.random.default_rng(1).normal(size=(20, 600))
    for time in range(1, 600):
        values[:, time] -= 0.6 * values[:, time - 1]
    fitted = fit_arima(values, 1, 2)
    np.testing.assert_allclose(
        fitted["forecast"], values[:, -1:] * [-0.6, 0.36], atol=0.35
    )
    np.testing.assert_allclose(
        fitted["deviations"].mean(axis=0), [1, np.hypot(1, 0.6)], rtol=0.05
    )


def test_arima_selects_higher_order_for_ar4_process():
    values = np.random.default_rng(3).normal(size=(20, 500))
    for time in range(4, 500):
        values[:, time] -= 0.7 * values[:, time - 4]
    assert {model_spec[:7] for model_spec in fit_arima(values, 1, 1)["form"]} <= {
        "ARIMA(4",
        "ARIMA(5",
    }


def test_pretrained_model_forecasts_autoregressively_at_task_quantile_levels(
    spark, tmp_path
):
    tasks = [
        task(1, 5, quantile_levels=[0.05, 0.6]),
        task(2, 5, eval_metric={"name": "rmse"}),
    ]
    series_rows = [
        series("falling", [99, 99, 9, 7, *[0] * 5]),
        series("late", [NAN, 3, *[0] * 5]),
    ]
    benchmark = Benchmark.load(
        spark, write_tables(tmp_path, eval_tasks=tasks, series=series_rows)
    )
    forecaster = TwoStepNetwork(
        context_length=2, levels=[0.1, 0.5, 0.9], batch_size=1, safeguards=True
    )
    result = collect_sorted_tuples(
        forecaster.predict(slot_inputs(benchmark)), *SLOT_KEY, "forecast", "quantiles"
    )
    assert [row[-2:] for row in result] == [
        ([5, 3, 1, 0, 0], [[4, 2, 0, 0, 0], [5, 3, 1, 0, 0]]),
        ([3] * 5, [[3] * 5] * 2),
        ([6, 4, 2, 0, 0], []),
        ([3] * 5, []),
    ]


def test_series_failure_is_isolated_to_its_task(spark, tmp_path, out):
    series_rows = [series("a", [1, 3, 4]), series("a", [-1, 3, 4], dataset_id=2)]
    data_dir = write_tables(
        tmp_path, eval_tasks=[task(1, 1), task(2, 1, dataset_id=2)], series=series_rows
    )
    benchmarks.run_benchmark(
        spark,
        data_dir,
        out,
        model="PICKY",
        settings={"max_context": 2},
        display_name="shown",
    )
    summaries_df = spark.read.csv(f"{out}/shown.csv", header=True, escape='"').where(
        "training_time_s IS NOT NULL"
    )
    assert collect_sorted_tuples(
        summaries_df, "model_name", "status", "mase", "trained_on_this_dataset"
    ) == [
        ("shown", "ok", "1.0", "true"),
        ("shown", "rejected", None, "false"),
    ]
    errors_df = spark.read.parquet(f"{out}/forecasts.parquet").where(
        col("error").contains("negative start")
    )
    assert collect_sorted_tuples(errors_df, "task_id") == [(2,)]


def test_forecaster_registry_rejects_unknown_and_duplicate_names():
    with pytest.raises(ValueError, match="Unknown forecaster"):
        FORECASTERS.create("crystal_ball")
    with pytest.raises(ValueError, match="already taken"):
        FORECASTERS.register(
            type("Other", (FailOnNegativeForecaster,), {"name": "Naive"})
        )


def test_smoothing_plugin_selects_alpha_that_minimizes_sse(spark, tiny_dir):
    def smooth(values, alpha):
        levels = pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()
        return ((values[1:] - levels[:-1]) ** 2).sum(), levels[-1]

    for row in collect_with_actuals(
        spark, tiny_dir, plugin_smoothing_forecast(spark, tiny_dir)
    ):
        history = filled(row["past"])
        sse, level = smooth(history, row["alpha"])
        assert [row["sse"], *row["forecast"]] == pytest.approx(
            [sse, *[level] * len(row["actual"])]
        )
        assert (
            sse
            <= min(smooth(history, percent / 100)[0] for percent in range(1, 100, 7))
            + 1e-9
        )
