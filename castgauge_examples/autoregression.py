"""Example custom multivariate forecaster that uses all targets and covariates of a series jointly."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from castgauge.forecasters import FORECASTERS, MultivariateForecaster, SeriesWindow
from castgauge.operators.windows import SLOT_KEY, Benchmark
from castgauge.plans.forecasts import forecast_benchmark


class Regression(NamedTuple):
    """Fitted model that predicts the scaled targets as `constants + [lagged targets, drivers] @ weights`.

    `drivers` holds the exogenous regressors over the forecast horizon.
    """

    constants: np.ndarray
    weights: np.ndarray
    scales: np.ndarray
    last: np.ndarray
    drivers: np.ndarray


def _forward_fill(values: np.ndarray, length: int) -> np.ndarray:
    """Pad `values` to `length` and forward-fill missing or non-finite entries. Leading gaps are filled with 0."""
    padded = np.concatenate([[0.0], values, np.full(length - len(values), np.nan)])
    return padded[np.maximum.accumulate(np.isfinite(padded) * np.arange(length + 1))][
        1:
    ]


def _max_abs_scale(history: np.ndarray) -> float:
    return np.abs(history).max() or 1.0


@FORECASTERS.register
class VectorAutoregression(MultivariateForecaster):
    """Ridge regression of each target on the lag-1 values of all targets, the numeric covariates and a weekend flag."""

    name = "vector_autoregression"
    input_format = "arrays"

    def __init__(self, penalty: float = 0.1):
        self.penalty = penalty

    def fit(self, data: SeriesWindow) -> Regression:
        n_past = len(data.past_timestamps)
        targets = np.column_stack(
            [_forward_fill(data.past[name], n_past) for name in data.targets]
        )
        scales = np.array([_max_abs_scale(history) for history in targets.T])
        targets = targets / scales

        dates = np.concatenate([data.past_timestamps, data.future_timestamps]).astype(
            "datetime64[D]"
        )
        exog = [~np.is_busday(dates)]
        for name, history in data.past.items():
            if name not in data.targets and history.dtype.kind in "fiu":
                values = _forward_fill(
                    np.concatenate([history, data.future.get(name, [])]), len(dates)
                )
                exog.append(values / _max_abs_scale(values[:n_past]))
        exog = np.column_stack(exog)

        features = np.hstack([targets[:-1], exog[1:n_past]])
        labels = targets[1:]
        weights = np.zeros((features.shape[1], len(scales)))
        intercepts = targets[-1]
        if n_past > 1:
            # Centre the features so that the intercepts are not penalised.
            centred = features - features.mean(axis=0)
            weights = np.linalg.solve(
                centred.T @ centred + self.penalty * np.eye(len(weights)),
                centred.T @ labels,
            )
            intercepts = labels.mean(axis=0) - features.mean(axis=0) @ weights
        return Regression(intercepts, weights, scales, targets[-1], exog[n_past:])

    def forecast(self, fitted: Regression, data: SeriesWindow) -> dict[str, np.ndarray]:
        trajectory = [fitted.last]
        for exog in fitted.drivers:
            trajectory.append(
                fitted.constants
                + np.concatenate([trajectory[-1], exog]) @ fitted.weights
            )
        return dict(zip(data.targets, (np.array(trajectory[1:]) * fitted.scales).T))


def plugin_multivariate_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `VectorAutoregression` over every series of every window. The library validates and times its forecasts."""
    forecasts_df = forecast_benchmark(
        VectorAutoregression(), Benchmark.load(spark, data_dir), output_dir
    )
    return forecasts_df.select(*SLOT_KEY, "forecast")
