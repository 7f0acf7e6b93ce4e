"""Example custom metrics. Once registered, they can be referenced by name anywhere, including in task definitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, sqrt, try_divide

from castgauge.functions import arrays
from castgauge.functions.metrics import (
    METRICS,
    Metric,
    SeriesInputs,
    SeriesMetric,
    StepInputs,
)
from castgauge.functions.numbers import finite
from castgauge.operators.ordered import exact_median
from castgauge.operators.windows import Benchmark
from castgauge.plans.metrics import score_windows
from castgauge.sources.tables import read_table


@METRICS.register
class Bias(Metric):
    """Mean of forecast minus actual. Positive values indicate over-forecasting."""

    name = "bias"

    def term(self, step: StepInputs) -> Column:
        return step.forecast - finite(step.actual)


@METRICS.register
class MedianAbsoluteError(Metric):
    """Exact median of the absolute errors, which is robust to outliers."""

    name = "median_ae"
    pooling = "median"

    def term(self, step: StepInputs) -> Column:
        return F.abs(step.forecast - finite(step.actual))


@METRICS.register
class MedianMase(SeriesMetric):
    """Exact median of the per-series MASE, which measures accuracy on a typical series."""

    name = "median_mase"

    def term(self, step: StepInputs) -> Column:
        return F.abs(finite(step.actual) - step.forecast)

    def figure(self, series: SeriesInputs) -> Column:
        return try_divide(super().figure(series), self.floored(series.abs_scale))

    def combine(self, series_scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return exact_median(series_scores_df, keys, col("figure"), "score")


@METRICS.register
class WeightedRmsse(SeriesMetric):
    """Mean of the per-series RMSSE, weighted by each series' volume over the last `horizon` steps of its history."""

    name = "weighted_rmsse"
    prefers_mean = True

    def term(self, step: StepInputs) -> Column:
        return (finite(step.actual) - step.forecast) ** 2

    def figure(self, series: SeriesInputs) -> Column:
        return sqrt(
            try_divide(super().figure(series), self.floored(series.squared_scale))
        )

    def weight(self, series: SeriesInputs) -> Column:
        return arrays.total(
            arrays.filter_finite(arrays.tail(series.past, size(series.actual))), F.abs
        )

    def combine(self, series_scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        weighted_mean = try_divide(
            F.sum(col("figure") * col("weight")), F.sum("weight")
        )
        return series_scores_df.groupBy(*keys).agg(weighted_mean.alias("score"))


def custom_metric(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = ("bias", "median_ae")
) -> DataFrame:
    """Score the valid submitted forecasts per window and target using any registered metrics."""
    metrics = {name: METRICS.create(name) for name in names}
    return score_windows(
        Benchmark.load(spark, data_dir),
        read_table(spark, data_dir, "predictions"),
        metrics,
    )


def series_level_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid submitted forecasts with two metrics that are computed per series and then aggregated."""
    return custom_metric(spark, data_dir, names=[MedianMase.name, WeightedRmsse.name])
