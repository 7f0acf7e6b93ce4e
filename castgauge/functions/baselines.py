"""Closed-form forecasts from an array of past values, evaluated in the JVM.

These expressions reference `past` several times, so pass a column reference rather than an expensive expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    flatten,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    transform,
    when,
    zip_with,
)

from castgauge.functions import arrays
from castgauge.functions.numbers import or_zero


def seasonal_naive(
    past: Column,
    seasonality: Column | int,
    horizon: Column | int,
    tile_short: bool = False,
) -> Column:
    """Repeat the last `seasonality` values unchanged, or return zeros if `past` is empty.

    If `past` is shorter than one season, repeat its last value, or tile the whole array when `tile_short` is set.
    """
    size = F.size(past)
    period = when(size >= seasonality, seasonality).otherwise(size if tile_short else 1)
    cycles = array_repeat(
        F.slice(past, -period, period), ceil(horizon / period).cast("int")
    )
    return when(size == 0, array_repeat(lit(0.0), horizon)).otherwise(
        F.slice(flatten(cycles), 1, horizon)
    )


def naive(past: Column, horizon: Column | int) -> Column:
    """Repeat the last value."""
    return array_repeat(arrays.last(past), horizon)


def drift(past: Column, horizon: Column | int) -> Column:
    """Continue the straight line through the first and the last value; a single value is repeated."""

    def extrapolate(values: Column) -> Column:
        last_value = arrays.last(values)
        total_change = when(F.size(values) > 1, last_value - values[0]).otherwise(0.0)
        n_intervals = greatest(F.size(values) - 1, lit(1))
        return transform(
            sequence(lit(1), lit(horizon)),
            lambda step: last_value + step * total_change / n_intervals,
        )

    return arrays.let(past, extrapolate)


def rms_lagged_difference(past: Column, lag: Column | int = 1) -> Column:
    """Return the RMS of the lagged differences, or 0 if there are none. `past` must have no missing values."""
    return arrays.let(
        arrays.lagged_differences(past, lag),
        lambda diffs: sqrt(
            arrays.total(diffs, lambda d: d * d) / greatest(F.size(diffs), lit(1))
        ),
    )


def normal_quantiles(forecast: Column, stddevs: Column, z_scores: Column) -> Column:
    """Return `forecast + z * stddevs` for each z-score, replacing undefined entries with 0."""
    return transform(
        z_scores,
        lambda z: zip_with(
            forecast, stddevs, lambda point, sd: or_zero(point + z * sd)
        ),
    )


def random_walk_stddevs(
    past: Column, horizon: Column | int, lag: Column | int = 1
) -> Column:
    """Return the standard deviation of the (seasonal) naive forecast at each step.

    It grows with the square root of the number of `lag` periods ahead.
    """
    steps = arrays.indices(lit(horizon))
    return arrays.let(
        rms_lagged_difference(past, lag),
        lambda sigma: transform(
            steps, lambda step: sigma * sqrt(floor(step / lag) + 1)
        ),
    )
