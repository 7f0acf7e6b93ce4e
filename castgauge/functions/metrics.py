"""Forecast accuracy metrics.

A metric computes a `term` for each forecast step. The terms are aggregated over all series and steps of one window and
target, and `finish` converts the aggregate to a score. Because terms are column expressions, any number of metrics
share one aggregation. To add a metric, subclass `Metric` (or `SeriesMetric` to score each series first) and register
it with `METRICS`.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    upper,
    when,
    zip_with,
)

from castgauge.functions import arrays
from castgauge.functions.numbers import clip_lower, defined, divide, finite, ln1p
from castgauge.registry import Registry


@dataclass(frozen=True)
class StepInputs:
    """Metric inputs for a single forecast step. Spark computes only the columns that are used.

    `quantile_loss` is twice the pinball loss, averaged over the quantile levels.
    """

    actual: Column
    forecast: Column
    quantile_levels: Column
    quantiles: Column
    quantile_loss: Column
    past: Column
    seasonality: Column
    abs_scale: Column
    squared_scale: Column

    @property
    def error(self) -> Column:
        """Actual value minus forecast; null where the actual value is missing."""
        return self.actual - self.forecast


@dataclass(frozen=True)
class SeriesInputs:
    """Metric inputs for one series' full forecast, as arrays indexed by step. `quantiles` has one array per level."""

    actual: Column
    forecast: Column
    quantile_levels: Column
    quantiles: Column
    past: Column
    seasonality: Column
    abs_scale: Column
    squared_scale: Column

    def step(self, actual: Column, index: Column) -> StepInputs:
        """Build the inputs for the step at `index`, given its actual value."""

        def pinball_loss(level: Column, forecast: Column) -> Column:
            return 2 * F.abs(
                (actual - forecast[index])
                * ((actual <= forecast[index]).cast("double") - level)
            )

        losses = zip_with(self.quantile_levels, self.quantiles, pinball_loss)
        return StepInputs(
            actual=actual,
            forecast=self.forecast[index],
            quantile_levels=self.quantile_levels,
            quantiles=transform(self.quantiles, lambda forecast: forecast[index]),
            quantile_loss=try_divide(arrays.total(losses), size(self.quantile_levels)),
            past=self.past,
            seasonality=self.seasonality,
            abs_scale=self.abs_scale,
            squared_scale=self.squared_scale,
        )

    def terms(self, term_fn: Callable[[StepInputs], Column]) -> Column:
        """Return an array of `term_fn` evaluated at each step, dropping nulls and NaNs."""
        return array_compact(
            transform(
                self.actual, lambda actual, i: defined(term_fn(self.step(actual, i)))
            )
        )


class Metric(ABC):
    """Base class for metrics. `epsilon` is the lower bound on the denominator, for metrics that have one.

    A metric with `needs_quantiles` is rejected for tasks without quantile levels. `prefers_mean` indicates that the
    optimal point forecast is the mean of the forecast distribution rather than the median. The full series history is
    carried with the forecasts only if a selected metric reads it.
    """

    name: ClassVar[str]
    pooling: ClassVar[Literal["mean", "median", "series"]] = "mean"
    needs_quantiles: ClassVar[bool] = False
    prefers_mean: ClassVar[bool] = False

    def __init__(self, epsilon: float | Column = 0.0):
        self.epsilon = epsilon

    @abstractmethod
    def term(self, step: StepInputs) -> Column:
        """Return one step's contribution to the metric. Null and NaN terms are skipped."""

    def finish(self, pooled: Column, mean_abs_actual: Column) -> Column:
        """Compute the final score from the aggregated terms and the mean absolute actual value of the same steps."""
        return pooled

    def floored(self, denominator: Column) -> Column:
        """Clip a denominator to at least `epsilon`, preserving missing values."""
        return clip_lower(denominator, lit(self.epsilon))


class SeriesMetric(Metric):
    """Base class for metrics that score each series separately and then apply a custom aggregation."""

    pooling = "series"

    def figure(self, series: SeriesInputs) -> Column:
        """Return the per-series score, by default the mean of its terms. Series without a finite score are excluded."""
        return arrays.mean(series.terms(self.term))

    def weight(self, series: SeriesInputs) -> Column:
        """Return the per-series weight passed to `combine`."""
        return lit(1.0)

    @abstractmethod
    def combine(self, series_scores: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate per-series rows (`keys`, `figure` and `weight`) into one row per key with a `score` column."""


METRICS: Registry[Metric] = Registry("metric")


def finite_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or null if it is not finite, so that one zero denominator cannot dominate the score."""
    return finite(try_divide(numerator, denominator))


class _RootMixin(Metric):
    prefers_mean = True

    def finish(self, pooled: Column, mean_abs_actual: Column) -> Column:
        return sqrt(pooled)


class _WeightedMixin(Metric):
    def finish(self, pooled: Column, mean_abs_actual: Column) -> Column:
        return divide(pooled, self.floored(mean_abs_actual))


@METRICS.register
class MAE(Metric):
    """Mean absolute error."""

    name = "MAE"

    def term(self, step: StepInputs) -> Column:
        return F.abs(step.error)


@METRICS.register
class WAPE(_WeightedMixin, MAE):
    """Mean absolute error relative to the mean absolute actual value."""

    name = "WAPE"


@METRICS.register
class MASE(Metric):
    """Mean absolute error, with each series scaled by its in-sample seasonal error."""

    name = "MASE"

    def term(self, step: StepInputs) -> Column:
        return finite_ratio(F.abs(step.error), self.floored(step.abs_scale))


@METRICS.register
class MSE(Metric):
    """Mean squared error."""

    name = "MSE"
    prefers_mean = True

    def term(self, step: StepInputs) -> Column:
        return step.error**2


@METRICS.register
class RMSE(_RootMixin, MSE):
    """Root mean squared error."""

    name = "RMSE"


@METRICS.register
class RMSSE(_RootMixin):
    """Root mean squared error, with each series scaled by its in-sample squared seasonal error."""

    name = "RMSSE"

    def term(self, step: StepInputs) -> Column:
        return finite_ratio(step.error**2, self.floored(step.squared_scale))


@METRICS.register
class RMSLE(_RootMixin):
    """Root mean squared error of ln(1 + value)."""

    name = "RMSLE"
    prefers_mean = False

    def term(self, step: StepInputs) -> Column:
        return (ln1p(step.actual) - ln1p(step.forecast)) ** 2


@METRICS.register
class MAPE(Metric):
    """Mean absolute percentage error, as a fraction."""

    name = "MAPE"

    def term(self, step: StepInputs) -> Column:
        return finite_ratio(F.abs(step.error), F.abs(step.actual))


@METRICS.register
class SMAPE(Metric):
    """Symmetric mean absolute percentage error, ranging from 0 to 2."""

    name = "SMAPE"

    def term(self, step: StepInputs) -> Column:
        return finite_ratio(
            2 * F.abs(step.error), F.abs(step.actual) + F.abs(step.forecast)
        )


@METRICS.register
class MQL(Metric):
    """Mean quantile loss."""

    name = "MQL"
    needs_quantiles = True

    def term(self, step: StepInputs) -> Column:
        return step.quantile_loss


@METRICS.register
class WQL(_WeightedMixin, MQL):
    """Mean quantile loss relative to the mean absolute actual value."""

    name = "WQL"


@METRICS.register
class SQL(Metric):
    """Mean quantile loss, with each series scaled by its in-sample seasonal error."""

    name = "SQL"
    needs_quantiles = True

    def term(self, step: StepInputs) -> Column:
        return finite_ratio(step.quantile_loss, self.floored(step.abs_scale))


STANDARD_METRICS = tuple(METRICS.names())


def quantile_metric_names() -> list[str]:
    """Return the uppercase names of the metrics that require quantile forecasts."""
    return [
        name.upper() for name in METRICS.names() if METRICS.create(name).needs_quantiles
    ]


def point_forecast(metric_name: Column, mean: Column, median: Column) -> Column:
    """Select the point forecast for a metric: the mean for squared-error metrics, otherwise the median."""
    mean_metric_names = [
        name.upper() for name in METRICS.names() if METRICS.create(name).prefers_mean
    ]
    return when(upper(metric_name).isin(mean_metric_names), mean).otherwise(median)
