"""Baseline forecasters implemented as column expressions, so they need no Python workers or shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, size, transform, when

from castgauge.forecasters.base import (
    DEFAULT_MAX_CONTEXT,
    FORECASTERS,
    LocalForecaster,
    point_as_quantiles,
)
from castgauge.functions import arrays, baselines
from castgauge.functions.numbers import or_zero


class BaselineForecaster(LocalForecaster):
    """A forecaster whose `model` column is its point forecast.

    If `intervals` is set, quantiles assume random-walk errors. Otherwise, every quantile equals the point forecast.
    """

    def __init__(
        self, max_context: int | None = DEFAULT_MAX_CONTEXT, intervals: bool = False
    ):
        super().__init__(max_context)
        self.intervals = intervals

    def lag(self) -> Column:
        """Return the random-walk lag used for prediction intervals."""
        return lit(1)

    def prepare(self, inputs: DataFrame) -> DataFrame:
        return inputs.withColumn(
            "context",
            arrays.forward_filled_tail(
                col("past"), self.max_context, keep_infinities=True
            ),
        )

    def outputs(self, model: Column) -> dict[str, Column]:
        if not self.intervals:
            return {"forecast": model, "quantiles": point_as_quantiles(model)}
        stddevs = baselines.random_walk_stddevs(
            col("context"), col("horizon"), self.lag()
        )
        quantiles = arrays.let(
            stddevs,
            lambda sigma: baselines.normal_quantiles(model, sigma, col("z_scores")),
        )
        # Standard deviations require a full pass over the context, so skip them for tasks with no quantile levels.
        return {
            "forecast": model,
            "quantiles": when(size("quantile_levels") == 0, array()).otherwise(
                quantiles
            ),
        }


@FORECASTERS.register
class SeasonalNaive(BaselineForecaster):
    """Repeats the last season. The forecast reads only that season, so no context limit is needed."""

    name = "seasonal_naive"

    def __init__(self, max_context: int | None = None, intervals: bool = False):
        super().__init__(max_context, intervals)

    def model(self) -> Column:
        return baselines.seasonal_naive(
            col("context"), col("seasonality"), col("horizon")
        )

    def lag(self) -> Column:
        return when(size("context") > col("seasonality"), col("seasonality")).otherwise(
            1
        )


@FORECASTERS.register
class Naive(BaselineForecaster):
    """Repeats the last value."""

    name = "naive"

    def model(self) -> Column:
        return baselines.naive(col("context"), col("horizon"))


@FORECASTERS.register
class Drift(BaselineForecaster):
    """Extrapolates linearly from the first and last values. Undefined forecast values are replaced with 0."""

    name = "drift"

    def model(self) -> Column:
        return transform(baselines.drift(col("context"), col("horizon")), or_zero)
