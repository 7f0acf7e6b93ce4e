"""Arithmetic helpers for data with missing values.

Throughout the library, a number is *missing* if it is null or NaN, and results report both as null. Infinities are
valid values and follow IEEE arithmetic. Spark differs on both points: it includes NaN in sorts and averages, and does
not allow division by zero. These helpers apply the library's semantics whether or not ANSI mode is enabled.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    log1p,
    nanvl,
    try_divide,
    when,
)


def defined(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def or_zero(value: Column | str) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(defined(value), lit(0.0))


def divide(numerator: Column, denominator: Column) -> Column:
    """Divide with IEEE semantics: x/0 is infinite, and 0/0 is missing (null)."""
    return defined(
        when(denominator == 0, numerator * math.inf).otherwise(
            try_divide(numerator, denominator)
        )
    )


def clip_lower(value: Column, lower: Column) -> Column:
    """Clip a value to a lower bound. Unlike `greatest`, this preserves nulls."""
    return when(value < lower, lower).otherwise(value)


def clip(value: Column, lower: float | None, upper: float | None) -> Column:
    """Clip a value to the given bounds, preserving nulls. Either bound may be None."""
    lower = -math.inf if lower is None else float(lower)
    upper = math.inf if upper is None else float(upper)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def comparable(score: Column | str) -> Column:
    """Round a score for comparison, so that floating-point summation order does not break ties."""
    return F.round(score, 9)


def ln(value: Column) -> Column:
    """Compute the natural logarithm, returning -inf at 0 where Spark returns null."""
    return when(value == 0, -math.inf).otherwise(F.ln(value))


def ln1p(value: Column) -> Column:
    """Compute ln(1 + value), returning -inf at -1 where Spark returns null."""
    return when(value == -1, -math.inf).otherwise(log1p(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of two integers or two intervals."""
    return call_function("div", dividend, lit(divisor))
