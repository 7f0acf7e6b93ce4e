"""Column expressions over per-series arrays. Each runs in time linear in the array length, apart from sorting."""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_min,
    array_repeat,
    arrays_overlap,
    ceil,
    coalesce,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from castgauge.functions.numbers import defined, finite


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark re-evaluates an expression inside a lambda for every element. Binding it first keeps a pass over an array
    from becoming quadratic.
    """
    return transform(F.array(value), body)[0]


def compute_once(value: Column) -> Column:
    """Prevent downstream filters from recomputing `value`. Use at most once per `select` or `withColumn`.

    Predicate pushdown inlines a projected expression into the filter regardless of its cost. Spark does not push a
    filter on a generator's output below that generator, and this generator yields exactly one row.
    """
    return explode(F.array(value))


def doubles(numbers: Iterable[float]) -> Column:
    """Build an array literal from finite numbers in a single JVM call rather than one per element."""
    return expr(
        f"CAST(array({', '.join(f'{float(number)!r}D' for number in numbers)}) AS array<double>)"
    )


def indices(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], which is empty when `count` is 0."""
    return F.slice(sequence(lit(0), count), 1, count)


def tail(values: Column, count: Column | int) -> Column:
    """Return the last `count` elements, or the whole array if it is shorter or `count` is null."""
    size = F.size(values)
    tail_size = least(size, lit(count))
    return F.slice(values, size - tail_size + 1, tail_size)


def last(values: Column) -> Column:
    """Return the last element, or null for an empty array."""
    return try_element_at(values, lit(-1))


def nan_to_null(values: Column | str) -> Column:
    """Replace NaN elements with null. Checks for NaN first, which is much cheaper than rewriting the array."""
    return coalesce(
        when(array_contains(values, math.nan), transform(values, defined)), values
    )


def all_finite(values: Column | str) -> Column:
    """Check that the array is non-null and contains no null, NaN or infinite values."""
    # arrays_overlap returns null, not false, if the array contains a null. Unlike a lambda, it supports codegen.
    return arrays_overlap(values, lit([math.nan, math.inf, -math.inf])).eqNullSafe(
        False
    )


def filter_finite(values: Column | str) -> Column:
    """Drop null, NaN and infinite values from the array."""
    return F.filter(values, lambda value: F.abs(value) < math.inf)


def total(
    values: Column | str, func: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum `func` over the elements of an array without nulls."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))


def mean(values: Column) -> Column:
    """Return the mean of the non-null values, or null if there are none or the mean is NaN."""
    return let(
        array_compact(values),
        lambda non_null: defined(try_divide(total(non_null), F.size(non_null))),
    )


def sorted_quantile(sorted_values: Column, level: Column | float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null for an empty array."""
    position = (F.size(sorted_values) - 1) * level
    lower = get(sorted_values, floor(position).cast("int"))
    upper = get(sorted_values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - floor(position))


def median(values: Column) -> Column:
    """Return the median of a non-empty array without nulls, averaging the two middle values if its length is even."""

    def sorted_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            sorted_values[shiftright(size - 1, 1)] / 2
            + sorted_values[shiftright(size, 1)] / 2
        )

    return let(sort_array(values), sorted_median)


def stepwise_median(lists: Column) -> Column:
    """Return the element-wise median of several equal-length arrays."""
    return let(
        lists,
        lambda rows: transform(
            rows[0], lambda _, i: median(transform(rows, lambda row: row[i]))
        ),
    )


def split_segments(values: Column, is_start: Callable[[Column], Column]) -> Column:
    """Split an array at index 0 and wherever `is_start(index)` is true, returning an array of struct(start, length)."""
    size = F.size(values)
    return let(
        F.filter(indices(size), lambda i: (i == 0) | is_start(i)),
        lambda starts: transform(
            starts,
            lambda start, index: struct(
                start.alias("start"),
                (coalesce(get(starts, index + 1), size) - start).alias("length"),
            ),
        ),
    )


def runs(values: Column) -> Column:
    """Return the runs of consecutive equal values in an array without nulls."""
    return split_segments(values, lambda i: values[i] != get(values, i - 1))


def commonest(values: Column) -> Column:
    """Return the mode of an array without nulls, or null for an empty array. Ties resolve to the smallest value."""

    def sorted_mode(sorted_values: Column) -> Column:
        sort_keys = transform(
            runs(sorted_values),
            lambda run: struct(-run["length"], run["start"].alias("start")),
        )
        return sorted_values[array_min(sort_keys)["start"]]

    return let(sort_array(values), sorted_mode)


def forward_fill(values: Column) -> Column:
    """Replace each null with the previous non-null value, or 0 if there is none."""

    def fill(array: Column) -> Column:
        segments = split_segments(array, lambda i: array[i].isNotNull())
        return flatten(
            transform(
                segments,
                lambda run: array_repeat(
                    coalesce(array[run["start"]], lit(0.0)), run["length"]
                ),
            )
        )

    return let(values, fill)


def forward_filled_tail(
    values: Column, count: int | None, keep_infinities: bool
) -> Column:
    """Apply `forward_fill` and return the last `count` values, or all of them if `count` is None.

    Infinities are filled like nulls unless `keep_infinities` is set. An all-finite tail is returned unchanged.
    """

    def take_tail(array: Column) -> Column:
        return array if count is None else tail(array, count)

    filled = forward_fill(values if keep_infinities else transform(values, finite))
    return when(all_finite(take_tail(values)), take_tail(values)).otherwise(
        let(filled, take_tail)
    )


def rises_strictly(times: Column) -> Column:
    """Check that an array of timestamps is strictly increasing and contains no nulls."""
    initial = get(times, 0) - expr("INTERVAL 1 MICROSECOND")
    latest = aggregate(
        times, initial, lambda previous, current: when(current > previous, current)
    )
    return (F.size(times) == 0) | latest.isNotNull()


def lagged_differences(
    values: Column,
    lag: Column | int,
    then: Callable[[Column], Column] = lambda difference: difference,
) -> Column:
    """Compute each `values[i] - values[i - lag]` and apply `then` to it. Timestamp differences are intervals."""
    count = greatest(F.size(values) - lag, lit(0))
    current_values = F.slice(values, least(lit(lag), F.size(values)) + 1, count)
    lagged_values = F.slice(values, 1, count)
    return zip_with(
        current_values, lagged_values, lambda current, lagged: then(current - lagged)
    )
