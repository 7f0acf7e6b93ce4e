"""Features and targets for regression forecasters, one row per reading, with no lookahead or cross-item leakage."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    floor,
    greatest,
    hour,
    lit,
    median,
    min_by,
    month,
    size,
    stddev_pop,
    struct,
    weekday,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from castgauge.functions.names import column
from castgauge.functions.numbers import defined, is_finite
from castgauge.operators.joins import lookup_join
from castgauge.operators.ordered import OrderedGroups
from castgauge.operators.series import nan_to_null
from castgauge.operators.timelines import READING_KEY, forward_fill_target
from castgauge.sources.storage import materialize

MISSING_TEXT = "_NA_"

# Lags must leave at least this many training rows per series. Short series use only the first few lags.
_MIN_TRAINING_ROWS = 10
_SHORT_SERIES_LENGTH = 30
_SHORT_SERIES_LAG_COUNT = 5

_MIN_SPREAD = 1e-9
_SMOOTHING_RADIX = 7


def _select_lags(candidates: Sequence[int], usable_length: Column) -> Column:
    max_lag = greatest(lit(1), usable_length - _MIN_TRAINING_ROWS)
    lags = F.filter(lit(list(candidates)), lambda lag: lag <= max_lag)
    return when(
        usable_length < _SHORT_SERIES_LENGTH, F.slice(lags, 1, _SHORT_SERIES_LAG_COUNT)
    ).otherwise(lags)


def build_training_table(
    timelines: OrderedGroups,
    target: str,
    seasonality: int,
    lags: Sequence[int],
    known_covariates: Sequence[str],
    static_columns: Sequence[str],
) -> DataFrame:
    """Return the forward-filled target with lags, calendar fields, a running index, known covariates and static values.

    Each dataset uses the `lags` that fit its median series length after seasonal differencing. Past-only covariates
    are excluded because they are unavailable at forecast time.
    """
    lags = sorted(lags)
    schema = timelines.whole.schema

    def normalize_missing(name: str, value: Column) -> Column:
        data_type = schema[name].dataType
        is_string = isinstance(data_type, StringType)
        return (
            coalesce(value, lit(MISSING_TEXT))
            if is_string
            else nan_to_null(value, data_type)
        ).alias(name)

    filled = forward_fill_target(timelines, target, lags[-1])
    lagged = filled.with_windowed(
        lambda window: {"_lagged": array(*(F.lag("y", n).over(window) for n in lags))}
    )
    first_reading = min_by(struct("ts", *map(column, static_columns)), "ts")
    with_stats = lagged.with_position("running_index").with_totals(
        _earliest=first_reading, _length=count("*")
    )
    readings = materialize(with_stats.to_frame(), "lagged-readings")

    # Series lengths have low cardinality, so the built-in exact median needs little state even for a huge dataset.
    lengths = readings.filter("running_index = 0").groupBy("dataset_id")
    dataset_lags = lengths.agg(
        _select_lags(lags, floor(median("_length")) - seasonality).alias("lags")
    )
    readings = lookup_join(
        readings, materialize(dataset_lags, "lags"), ["dataset_id"], ["item_id", "ts"]
    )
    return readings.select(
        *READING_KEY,
        "running_index",
        "y",
        "lags",
        F.slice("_lagged", 1, size("lags")).alias("lag_values"),
        hour("ts").alias("hour_of_day"),
        weekday("ts").alias("day_of_week"),
        dayofmonth("ts").alias("day_of_month"),
        month("ts").alias("month_of_year"),
        *(normalize_missing(name, column(name)) for name in known_covariates),
        *(normalize_missing(name, col("_earliest")[name]) for name in static_columns),
    )


def build_smoothing_features(
    timelines: OrderedGroups, target: str, seasonality: int, alpha: float
) -> DataFrame:
    """Return the forward-filled target with rolling and exponentially weighted means of its past values.

    `rolling_mean` covers one season, lagged by one season. `weighted_mean` weights the previous value by `alpha` and
    the previous weighted mean by `1 - alpha`, starting from the first value.

    The recurrence expands to a sum of past values with geometrically decaying weights, which underflow to zero after a
    fixed lookback. Each pass combines a few lagged partial sums into a longer span, and all passes share one sort, so
    no item needs a sequential scan from its start. Infinite values never decay and are summed separately.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"The weight must lie strictly between 0 and 1, not {alpha}")
    decay = 1 - alpha
    n_passes = math.ceil(
        math.log(math.log(math.ulp(0.0)) / math.log(decay), _SMOOTHING_RADIX)
    )
    filled = forward_fill_target(
        timelines, target, max(_SMOOTHING_RADIX**n_passes, 2 * seasonality)
    )

    def build_initial_columns(window: WindowSpec) -> dict[str, Column]:
        y = col("y")
        previous = F.lag("y").over(window)
        is_second = F.lag("y", 2).over(window).isNull()
        return {
            "rolling_mean": avg(y).over(
                window.rowsBetween(1 - 2 * seasonality, -seasonality)
            ),
            "_infinite": F.sum(when(~is_finite(y), y)).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_sum": when(is_second, previous).otherwise(alpha * previous),
        }

    def extend_weighted_sum(span: int, window: WindowSpec) -> dict[str, Column]:
        offsets = range(span, span * _SMOOTHING_RADIX, span)
        decayed_sums = (
            decay**offset * zeroifnull(F.lag("_sum", offset).over(window))
            for offset in offsets
        )
        return {"_sum": sum(decayed_sums, col("_sum"))}

    smoothed = filled.with_windowed(build_initial_columns)
    for pass_index in range(n_passes):
        smoothed = smoothed.with_windowed(
            partial(extend_weighted_sum, _SMOOTHING_RADIX**pass_index)
        )
    return smoothed.to_frame().select(
        *READING_KEY,
        "y",
        defined("rolling_mean").alias("rolling_mean"),
        defined(coalesce("_infinite", "_sum")).alias("weighted_mean"),
    )


def build_difference_features(
    timelines: OrderedGroups, target: str, seasonality: int
) -> DataFrame:
    """Compute the `first`, `seasonal` and combined (`both`) differences of the forward-filled target.

    `scaled` is the seasonal difference standardized per item. Use `centre` (mean) and `spread` (standard deviation) to
    invert the scaling. Items with near-zero variance get a `spread` of 1.
    """

    def compute_differences(window: WindowSpec) -> dict[str, Column]:
        y = col("y")
        first_lag, seasonal_lag, combined_lag = (
            F.lag(y, n).over(window) for n in (1, seasonality, seasonality + 1)
        )
        return {
            "first": defined(y - first_lag),
            "seasonal": defined(y - seasonal_lag),
            "both": defined((y - first_lag) - (seasonal_lag - combined_lag)),
        }

    differenced = forward_fill_target(timelines, target, seasonality + 1).with_windowed(
        compute_differences
    )
    readings = differenced.with_totals(
        centre=avg("seasonal"), spread=stddev_pop("seasonal")
    ).to_frame()
    scale = when(col("spread") < _MIN_SPREAD, 1.0).otherwise(defined("spread"))
    return readings.select(
        *READING_KEY,
        "first",
        "seasonal",
        "both",
        defined("centre").alias("centre"),
        scale.alias("spread"),
        defined((col("seasonal") - col("centre")) / scale).alias("scaled"),
    )
