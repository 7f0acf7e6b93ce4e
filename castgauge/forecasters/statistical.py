"""Statistical models fitted independently to each series.

Spark prepares and partitions the slots, and handles fallbacks, quantiles and ensembles. Only the numerical fit, in
`castgauge.forecasters.fits`, runs in Python, on matrices of series.
"""

from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, when

from castgauge.forecasters.base import (
    DEFAULT_MAX_CONTEXT,
    FORECASTERS,
    LocalEnsemble,
    LocalForecaster,
    point_as_quantiles,
)
from castgauge.forecasters.batching import BatchFunction, apply_in_batches
from castgauge.forecasters.fits.arima import fit_arima
from castgauge.forecasters.fits.smoothing import fit_ces, fit_ets, fit_theta
from castgauge.functions import arrays, baselines
from castgauge.operators.postprocessing import median_quantiles

FALLBACK_FORM = "seasonal naive"


class StatisticalForecaster(LocalForecaster):
    """A fitted model with normal quantiles. Also outputs its `form` and flags seasonal naive fallbacks in `fell_back`.

    `mixes_shapes` indicates that `fit` supports the `mixed` batches of `apply_in_batches`.
    """

    fit: ClassVar[BatchFunction]
    mixes_shapes: ClassVar[bool] = False
    shares_work = True

    def model(self) -> Column:
        schema = "form string, forecast array<double>, deviations array<double>"
        input_columns = col("context"), col("seasonality"), col("horizon")
        return apply_in_batches(
            type(self).fit, schema, *input_columns, mixed=self.mixes_shapes
        )

    def outputs(self, model: Column) -> dict[str, Column]:
        use_fallback = ~arrays.all_finite(
            concat(model["forecast"], model["deviations"])
        )
        fallback = baselines.seasonal_naive(
            col("context"), col("seasonality"), col("horizon")
        )
        quantiles = baselines.normal_quantiles(
            model["forecast"], model["deviations"], col("z_scores")
        )
        return {
            "form": when(use_fallback, FALLBACK_FORM).otherwise(model["form"]),
            "fell_back": use_fallback,
            "forecast": when(use_fallback, fallback).otherwise(model["forecast"]),
            "quantiles": when(use_fallback, point_as_quantiles(fallback)).otherwise(
                quantiles
            ),
            "inference_time_s": model["seconds"],
        }


@FORECASTERS.register
class AutoEts(StatisticalForecaster):
    """Exponential smoothing, with trend and seasonal components selected by AICc."""

    name = "auto_ets"
    fit = fit_ets
    mixes_shapes = True


@FORECASTERS.register
class AutoArima(StatisticalForecaster):
    """Seasonal ARIMA, with differencing selected by statistical tests and orders by AICc."""

    name = "auto_arima"
    fit = fit_arima
    mixes_shapes = True


@FORECASTERS.register
class AutoTheta(StatisticalForecaster):
    """The optimised Theta method, with seasonal adjustment for seasonal series."""

    name = "auto_theta"
    fit = fit_theta
    mixes_shapes = True


@FORECASTERS.register
class AutoCes(StatisticalForecaster):
    """Complex exponential smoothing, with seasonal adjustment for seasonal series."""

    name = "auto_ces"
    fit = fit_ces
    mixes_shapes = True


@FORECASTERS.register
class StatisticalEnsemble(LocalEnsemble):
    """Median ensemble of the four models' point and quantile forecasts. Also outputs each member's forecast."""

    name = "statistical_ensemble"

    def __init__(self, max_context: int | None = DEFAULT_MAX_CONTEXT):
        members = {
            "ets": AutoEts(),
            "arima": AutoArima(),
            "theta": AutoTheta(),
            "ces": AutoCes(),
        }
        super().__init__(members, max_context)

    def combine(self, forecasts: Column, quantiles: Column) -> dict[str, Column]:
        member_forecasts = {
            name: forecasts[index] for index, name in enumerate(self.members)
        }
        return member_forecasts | {
            "forecast": arrays.stepwise_median(forecasts),
            "quantiles": median_quantiles(quantiles),
        }
