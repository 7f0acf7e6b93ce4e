"""Example custom univariate forecaster that fits one series at a time."""

from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from castgauge.forecasters import FORECASTERS, SeriesForecaster
from castgauge.operators.windows import SLOT_KEY, Benchmark
from castgauge.plans.forecasts import forecast_benchmark

WEIGHTS = np.arange(1, 100) / 100


class SmoothingFit(NamedTuple):
    """Fit result for one series: the smoothing factor, its sum of squared one-step errors, and the final level."""

    alpha: float
    sse: float
    level: float


@FORECASTERS.register
class SimpleSmoothing(SeriesForecaster):
    """Simple exponential smoothing, with the smoothing factor chosen per series by grid search."""

    name = "simple_smoothing"
    extra_fields = "alpha double, sse double"

    def fit(self, values: np.ndarray, seasonality: int) -> SmoothingFit:
        levels = np.full(len(WEIGHTS), values[0])
        sse = np.zeros(len(WEIGHTS))
        for value in values[1:]:
            errors = value - levels
            sse += errors * errors
            levels += WEIGHTS * errors
        best_index = sse.argmin()
        return SmoothingFit(WEIGHTS[best_index], sse[best_index], levels[best_index])

    def forecast(self, fitted: SmoothingFit, horizon: int) -> dict[str, Any]:
        return {
            "alpha": fitted.alpha,
            "sse": fitted.sse,
            "forecast": np.full(horizon, fitted.level),
        }


def plugin_smoothing_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `SimpleSmoothing` over every slot. The library validates, times and writes its forecasts as usual."""
    forecasts_df = forecast_benchmark(
        SimpleSmoothing(), Benchmark.load(spark, data_dir), output_dir
    )
    return forecasts_df.select(*SLOT_KEY, "alpha", "sse", "forecast")
