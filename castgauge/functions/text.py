"""Helpers for parsing strings into typed values and matching against small lookup tables."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    create_map,
    forall,
    isnotnull,
    lit,
    lower,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    rint,
    split,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from castgauge.functions.arrays import let

_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_WHOLE_NUMBER = r"\A([+-]?\d+)(\.0*)?\z"
_NUMBER_LIST = r"\A\s*\[([-+.,\deE\s]*)\]\s*\z"
# Capture groups: the local date and time, then the sign, hours and minutes of the UTC offset.
_ISO_TIME = r"\A(\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"


def is_number(text: Column) -> Column:
    """Check whether the string is a decimal number. Literals such as NaN and Infinity do not match."""
    return text.rlike(_DECIMAL_NUMBER)


def to_number(text: Column) -> Column:
    """Parse a decimal number as a double, returning null for invalid input."""
    return when(is_number(text), text.try_cast("double"))


def to_double(text: Column) -> Column:
    """Like `to_number`, but also accept infinity literals such as inf or -Infinity."""
    return when(
        is_number(text) | text.rlike(r"(?i)\A[+-]?inf(inity)?\z"),
        text.try_cast("double"),
    )


def to_whole_number(text: Column) -> Column:
    """Parse an integer value such as 12 or 12.0 as a bigint, returning null for invalid input."""
    return regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("bigint")


def to_levels(text: Column) -> Column:
    """Parse a list of quantile levels such as "[0.1, 0.5]", rounding to 4 decimal places.

    Return an empty array for null input, and null if the string is not a list of numbers.
    """
    parts = split(regexp_extract(text, _NUMBER_LIST, 1), ",")
    parsed = transform(parts, lambda part: rint(part.try_cast("double") * 1e4) / 1e4)
    validated = let(parsed, lambda levels: when(forall(levels, isnotnull), levels))
    return when(
        text.isNull() | text.rlike(r"\A\s*\[\s*\]\s*\z"), array().cast("array<double>")
    ).otherwise(validated)


def to_boolean(text: Column) -> Column:
    """Parse "true" or "false" case-insensitively, returning null for any other input."""
    return lookup({"true": True, "false": False}, lower(text))


def to_time(text: Column) -> Column:
    """Parse an ISO date or datetime (T or space separator) as a UTC TIMESTAMP_NTZ, returning null for invalid input."""

    def extract(group: int) -> Column:
        return regexp_extract(text, _ISO_TIME, group)

    def parse_offset(group: int) -> Column:
        return concat(extract(2), lit("0"), extract(group)).cast("int")

    utc_time = extract(1).try_cast("timestamp_ntz") - make_dt_interval(
        hours=parse_offset(3), mins=parse_offset(4)
    )
    has_zone = substring(text, 17, 32).rlike("[-+Z]")
    return when(
        text.rlike(_ISO_TIME),
        when(has_zone, utc_time).otherwise(text.try_cast("timestamp_ntz")),
    )


def format_iso_timestamp(time: Column) -> Column:
    """Format a timestamp as ISO 8601, such as 2024-06-01T00:00:00."""
    return translate(time.cast("string"), " ", "T")


def strip(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace, unlike `trim`, which removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def texts(values: Iterable[str]) -> Column:
    """Build an array<string> literal that keeps its element type when empty."""
    return array(*map(lit, values)).cast("array<string>")


def lookup(mapping: Mapping[str, Any], key: Column) -> Column:
    """Look up `key` in a small literal map, returning null if it is not found."""
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return try_element_at(map_col, key)


def first_match(
    mapping: Mapping[Any, Any], predicate: Callable[[Any], Column], default: Any = None
) -> Column:
    """Return the value of the first key, in mapping order, that satisfies `predicate`, or `default` if none does."""
    return coalesce(
        *(when(predicate(key), value) for key, value in mapping.items()), lit(default)
    )


def first_matching_name(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose condition is true, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in checks.items()))


def matching_names(checks: Mapping[str, Column]) -> Column:
    """Return the names of all checks whose condition is true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
