"""Calendar arithmetic on TIMESTAMP_NTZ columns. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    expr,
    find_in_set,
    floor,
    greatest,
    last_day,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substring_index,
    weekday,
    when,
    year,
)

from castgauge.functions.numbers import integer_divide
from castgauge.functions.text import lookup

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 7 * 86400

# Units of a calendar step such as "15min" or "3ME", following the pandas offset aliases.
FIXED_UNIT_SECONDS = {"s": 1, "min": MINUTE, "h": HOUR, "D": DAY}
FINE_UNIT_MICROSECONDS = {"us": 1, "ms": 1000}
PERIOD_END_MONTHS = {"ME": 1, "QE": 3, "YE": 12}
PERIOD_START_MONTHS = {"MS": 1, "QS": 3, "YS": 12}
MONTH_ANCHORS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
WEEK_ANCHORS = {
    "W-MON": 0,
    "W-TUE": 1,
    "W-WED": 2,
    "W-THU": 3,
    "W-FRI": 4,
    "W-SAT": 5,
    "W-SUN": 6,
    "W": 6,
}
BUSINESS_DAY = "B"
STEP_UNITS = (
    *FINE_UNIT_MICROSECONDS,
    *FIXED_UNIT_SECONDS,
    *PERIOD_END_MONTHS,
    *PERIOD_START_MONTHS,
    *(
        f"{period}-{month}"
        for period in ("QE", "YE", "QS", "YS")
        for month in MONTH_ANCHORS.split(",")
    ),
    *WEEK_ANCHORS,
    BUSINESS_DAY,
)


def seconds_to_interval(seconds: Column | int) -> Column:
    """Convert an integer number of seconds to an interval."""
    return expr("INTERVAL 1 SECOND") * seconds


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to an exact decimal number of seconds."""
    return interval.cast("decimal(18, 6)")


def from_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds, which is how Spark reads nanosecond Parquet timestamps, to a timestamp."""
    return expr("TIMESTAMP_NTZ'1970-01-01'") + expr(
        "INTERVAL 1 MICROSECOND"
    ) * integer_divide(nanos, 1000)


def midnight(time: Column) -> Column:
    """Return the start of the day (00:00) for a timestamp or date."""
    return time.cast("date").cast("timestamp_ntz")


def time_of_day(time: Column) -> Column:
    """Return the interval since midnight."""
    return time - midnight(time)


def month_number(time: Column) -> Column:
    """Return the number of months since January of year 0, for computing month differences."""
    return year(time) * 12 + F.month(time) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` value."""
    return F.add_months(expr("DATE'2000-01-01'"), (month_index - 2000 * 12).cast("int"))


def is_month_end(time: Column) -> Column:
    """Check whether the timestamp falls on the last day of its month."""
    return time.cast("date") == last_day(time)


def week_end(time: Column) -> Column:
    """Return 00:00 on the Sunday of the timestamp's Monday-to-Sunday week."""
    return midnight(date_add(time.cast("date"), 6 - weekday(time)))


def month_end(time: Column) -> Column:
    """Return 00:00 on the last day of the timestamp's month."""
    return midnight(last_day(time))


def add_months(time: Column, months: Column) -> Column:
    """Add whole months, clamping the day to the target month's length. Month ends map to month ends."""
    target_date = F.add_months(time.cast("date"), months.cast("int"))
    return midnight(
        when(is_month_end(time), last_day(target_date)).otherwise(target_date)
    ) + time_of_day(time)


def step_count(step: Column) -> Column:
    """Extract the multiplier of a calendar step: 15 for "15min", 1 for "D"."""
    return coalesce(regexp_extract(step, r"^\d*", 0).try_cast("bigint"), lit(1))


def step_unit(step: Column) -> Column:
    """Extract the unit of a calendar step: "min" for "15min", or an empty string for a bare number."""
    return regexp_replace(step, r"^\d+", "")


def nth_next_month_start(
    time: Column, period_months: Column, anchor_month: Column, moves: Column
) -> Column:
    """Return the `moves`-th month start after `time`, recurring every `period_months` months from `anchor_month`."""
    return month_start(
        (floor((month_number(time) - anchor_month) / period_months) + moves)
        * period_months
        + anchor_month
    )


def nth_next_month_end(
    time: Column, period_months: Column, anchor_month: Column, moves: Column
) -> Column:
    """Like `nth_next_month_start`, but for month ends."""
    return date_sub(
        nth_next_month_start(
            date_add(time.cast("date"), 1), period_months, anchor_month + 1, moves
        ),
        1,
    )


def nth_next_day(
    time: Column, period: Column | int, anchor_offset: Column, moves: Column
) -> Column:
    """Return the `moves`-th date after `time`, recurring every `period` days from `time` plus `anchor_offset` days."""
    return date_add(
        time.cast("date"),
        (pmod(anchor_offset - 1, lit(period)) + 1 + period * (moves - 1)).cast("int"),
    )


def nth_next_business_day(time: Column, moves: Column) -> Column:
    """Return the `moves`-th business day (Monday to Friday) after `time`."""
    workdays = least(weekday(time), lit(4)) + moves
    return date_add(
        time.cast("date"),
        (floor(workdays / 5) * 7 + workdays % 5 - weekday(time)).cast("int"),
    )


def advance(time: Column, unit: Column, moves: Column) -> Column:
    """Advance a timestamp by a positive number of steps. Return null if `unit` is not in `STEP_UNITS`.

    Anchored units (weeks, business days, period starts and ends) roll forward to the next *strictly later* anchor date
    and preserve the time of day: one "ME" step takes 1 June to 30 June, and 30 June to 31 July. Periods start in
    January and end in December unless the unit specifies an anchor month, as in "QE-NOV".
    """
    period = substring_index(unit, "-", 1)
    anchor = find_in_set(substring_index(unit, "-", -1), lit(MONTH_ANCHORS)) - 1
    anchored_date = coalesce(
        nth_next_month_end(time, lookup(PERIOD_END_MONTHS, period), anchor, moves),
        nth_next_month_start(
            time, lookup(PERIOD_START_MONTHS, period), greatest(anchor, lit(0)), moves
        ),
        nth_next_day(time, 7, lookup(WEEK_ANCHORS, unit) - weekday(time), moves),
        when(unit == BUSINESS_DAY, nth_next_business_day(time, moves)),
    )
    return coalesce(
        time + seconds_to_interval(moves * lookup(FIXED_UNIT_SECONDS, unit)),
        time
        + expr("INTERVAL 1 MICROSECOND") * moves * lookup(FINE_UNIT_MICROSECONDS, unit),
        midnight(anchored_date) + time_of_day(time),
    )
