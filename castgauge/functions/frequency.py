"""Time series frequency inference and per-frequency task settings."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_diff,
    dayofmonth,
    floor,
    forall,
    greatest,
    lit,
    lower,
    rint,
    sequence,
    size,
    struct,
    translate,
    weekday,
    when,
)

from castgauge.functions import arrays, calendar
from castgauge.functions.calendar import DAY, HOUR, MINUTE, WEEK
from castgauge.functions.text import first_match, lookup

# Inferred frequency units and their lengths (in months or seconds), largest first.
MONTHLY_UNITS = {"year": 12, "quarter": 3, "month": 1}
FIXED_UNITS = {"week": WEEK, "day": DAY, "hour": HOUR, "minute": MINUTE, "second": 1}

# The nominal length, seasonal period and frequency class that pretrained forecasters assume for each unit.
NOMINAL_SECONDS = {
    "year": int(365.25 * DAY),
    "quarter": 90 * DAY,
    "month": 30 * DAY,
    "weekday": DAY,
}
SEASONAL_PERIODS = {
    "year": 4,
    "quarter": 4,
    "month": 12,
    "week": 52,
    "day": 365,
    "weekday": 365,
}
FREQUENCY_CLASSES = {"year": 2, "quarter": 2, "month": 1, "week": 1}

# Exclusive upper bound on the step length, in seconds, for each resampling frequency. Longer steps are yearly.
RESAMPLING_LIMITS = {
    "s": MINUTE,
    "min": HOUR,
    "h": DAY,
    "D": WEEK,
    "W": 32 * DAY,
    "ME": 100 * DAY,
    "QE": 200 * DAY,
}

# Task (horizon, seasonality) settings, keyed by the resolution keywords used in each metadata source.
DEFAULT_SETTINGS = (12, 1)
SETTINGS_BY_RESOLUTION = {
    "minutely": (60, 60),
    "15_minutes": (96, 96),
    "hourly": (24, 24),
    "daily": (7, 7),
    "weekly": (4, 52),
    "monthly": (12, 12),
    "quarterly": (4, 4),
    "yearly": (1, 1),
}
SETTINGS_BY_TITLE_WORD = {
    "15min": (96, 96),
    "30min": (48, 48),
    "hourly": (24, 24),
    "1h": (24, 24),
    "daily": (14, 7),
    "weekly": (8, 1),
    "monthly": (12, 12),
    "quarterly": (8, 4),
    "yearly": (1, 1),
}
SETTINGS_BY_CONFIG_SUFFIX = {
    "10T": (144, 144),
    "15T": (96, 96),
    "30T": (48, 48),
    "1H": (24, 24),
    "1D": (14, 7),
    "1W": (8, 1),
    "1M": (12, 12),
    "1Q": (8, 4),
    "1Y": (1, 1),
}
SETTINGS_BY_RESAMPLING_UNIT = {
    "s": (60, 1),
    "min": (60, 60),
    "h": (24, 24),
    "D": (14, 7),
    "W": (8, 1),
    "ME": (12, 12),
    "QE": (8, 4),
    "YE": (1, 1),
}


def _settings_struct(horizon: int, seasonality: int) -> Column:
    return struct(lit(horizon).alias("horizon"), lit(seasonality).alias("seasonality"))


def default_settings() -> Column:
    """Return struct(horizon, seasonality) for a dataset with unknown resolution."""
    return _settings_struct(*DEFAULT_SETTINGS)


def task_settings(
    settings: Mapping[str, tuple[int, int]], predicate: Callable[[str], Column]
) -> Column:
    """Return struct(horizon, seasonality) for the first key that satisfies `predicate`, or the default settings."""
    return first_match(
        {key: _settings_struct(*pair) for key, pair in settings.items()},
        predicate,
        default_settings(),
    )


def settings_for_resolution(resolution: Column) -> Column:
    """Return struct(horizon, seasonality) for a catalog entry's resolution string, such as "15-Minutes"."""
    return task_settings(
        SETTINGS_BY_RESOLUTION, translate(lower(resolution), "- ", "__").contains
    )


def _frequency_struct(unit: str, multiple: Column) -> Column:
    return struct(lit(unit).alias("unit"), multiple.cast("bigint").alias("multiple"))


def _largest_unit(units: Mapping[str, int], distance: Column) -> Column:
    return arrays.let(
        distance,
        lambda gap: first_match(
            {
                unit: _frequency_struct(unit, gap / length)
                for unit, length in units.items()
            },
            lambda unit: gap % units[unit] == 0,
        ),
    )


def _all_adjacent_pairs(
    times: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    return forall(
        sequence(lit(1), size(times) - 1), lambda i: predicate(times[i - 1], times[i])
    )


def _constant_distance(
    times: Column, distance_fn: Callable[[Column, Column], Column]
) -> Column:
    return arrays.let(
        distance_fn(times[0], times[1]),
        lambda gap: when(
            _all_adjacent_pairs(
                times, lambda prev, curr: distance_fn(prev, curr) == gap
            ),
            gap,
        ),
    )


def _constant_gap(times: Column) -> Column:
    return _constant_distance(times, lambda prev, curr: curr - prev)


def _constant_month_gap(times: Column) -> Column:
    on_month_boundary = forall(times, lambda time: dayofmonth(time) == 1) | forall(
        times, calendar.is_month_end
    )
    same_time_of_day = _all_adjacent_pairs(
        times, lambda a, b: calendar.time_of_day(a) == calendar.time_of_day(b)
    )
    month_gap = _constant_distance(
        times, lambda a, b: calendar.month_number(b) - calendar.month_number(a)
    )
    return when(on_month_boundary & same_time_of_day, month_gap)


def _are_consecutive_weekdays(times: Column) -> Column:
    def is_next_weekday(prev: Column, curr: Column) -> Column:
        gap_days = when(weekday(prev) == 4, 3).otherwise(1)
        return (weekday(prev) <= 4) & (
            curr - prev == calendar.seconds_to_interval(gap_days * DAY)
        )

    return _all_adjacent_pairs(times, is_next_weekday)


def is_regular(times: Column) -> Column:
    """Check whether three or more ascending timestamps have a regular frequency.

    They must be equally spaced, consecutive weekdays, or evenly spaced month starts or month ends.
    """
    return (
        _constant_gap(times).isNotNull()
        | _are_consecutive_weekdays(times)
        | _constant_month_gap(times).isNotNull()
    )


def infer_frequency(times: Column) -> Column:
    """Infer struct(unit, multiple) from an array of ascending timestamps.

    Return null if there are fewer than three timestamps or no frequency matches. Month boundaries are checked first,
    because three of them can be equally spaced by chance.
    """
    return when(
        size(times) >= 3,
        coalesce(
            _largest_unit(MONTHLY_UNITS, _constant_month_gap(times)),
            _largest_unit(
                FIXED_UNITS, calendar.interval_to_seconds(_constant_gap(times))
            ),
            when(
                _are_consecutive_weekdays(times), _frequency_struct("weekday", lit(1))
            ),
        ),
    )


def model_defaults(unit: Column, multiple: Column) -> dict[str, Column]:
    """Return the step length, seasonal period and frequency class that models derive from a frequency."""
    seconds = coalesce(
        lookup(NOMINAL_SECONDS, unit), lookup(FIXED_UNITS, unit) * multiple
    )
    steps_per_day = when(
        unit.isNotNull(), greatest(rint(DAY / seconds).cast("int"), lit(1))
    )
    return {
        "step_seconds": seconds.cast("bigint"),
        "seasonal_period": coalesce(lookup(SEASONAL_PERIODS, unit), steps_per_day),
        "frequency_class": coalesce(
            lookup(FREQUENCY_CLASSES, unit), when(unit.isNotNull(), 0)
        ),
    }


def advance_by_frequency(
    time: Column, n_steps: Column, unit: Column, multiple: Column, start_time: Column
) -> Column:
    """Advance a timestamp by a positive number of steps at the frequency of a series starting at `start_time`.

    For days and finer units, each step adds a fixed interval. Otherwise it rolls forward to the next date on the
    series' schedule, such as every other Tuesday or its quarter ends, and preserves the time of day.
    """
    month_args = (
        lookup(MONTHLY_UNITS, unit) * multiple,
        calendar.month_number(start_time),
        n_steps,
    )
    anchored_date = coalesce(
        when(
            unit == "week",
            calendar.nth_next_day(
                time, 7 * multiple, date_diff(start_time, time), n_steps
            ),
        ),
        when(unit == "weekday", calendar.nth_next_business_day(time, n_steps)),
        when(
            dayofmonth(start_time) == 1,
            calendar.nth_next_month_start(time, *month_args),
        ),
        calendar.nth_next_month_end(time, *month_args),
    )
    fixed_step_time = time + calendar.seconds_to_interval(
        n_steps * multiple * lookup(FIXED_UNITS, unit)
    )
    return coalesce(
        calendar.midnight(anchored_date) + calendar.time_of_day(time), fixed_step_time
    )


def resampling_unit(step_seconds: Column) -> Column:
    """Return the calendar unit to resample to, given the data's most common step length."""
    units = {unit: unit for unit in RESAMPLING_LIMITS}
    return first_match(units, lambda unit: step_seconds < RESAMPLING_LIMITS[unit], "YE")


def resampling_count(step_seconds: Column, unit: Column) -> Column:
    """Return the `resampling_unit` multiplier: whole minutes, hours or days per step, or 1 for other units."""
    unit_seconds = lookup({"min": MINUTE, "h": HOUR, "D": DAY}, unit)
    return coalesce(floor(step_seconds / unit_seconds).cast("bigint"), lit(1))
