"""The standard normal quantile function (inverse CDF), which Spark lacks, accurate to double precision."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, least, lit, ln, signum, sqrt, when

from castgauge.functions.arrays import doubles

# Numerator and denominator coefficients, highest power first, of the three rational approximations in Wichura (1988),
# "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        0.0007745450142783414,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-09,
        0.0005475938084995345,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-07,
        2.7115555687434876e-05,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-07,
        1.8463183175100548e-05,
        0.0007868691311456133,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def _evaluate_rational(coefficients: Sequence[Sequence[float]], x: Column) -> Column:
    numerator, denominator = (
        aggregate(
            doubles(polynomial),
            lit(0.0),
            lambda acc, coefficient: acc * x + coefficient,
        )
        for polynomial in coefficients
    )
    return numerator / denominator


def normal_quantile(level: Column) -> Column:
    """Return the standard normal z-score for cumulative probability `level`. The result is exactly 0 at 0.5."""
    offset = level - 0.5
    r = sqrt(-ln(least(level, 1 - level)))
    tail_z = when(r <= 5, _evaluate_rational(_TAIL_COEFFICIENTS, r - 1.6)).otherwise(
        _evaluate_rational(_FAR_TAIL_COEFFICIENTS, r - 5)
    )
    central_z = offset * _evaluate_rational(
        _CENTRAL_COEFFICIENTS, 0.180625 - offset * offset
    )
    return when(F.abs(offset) <= 0.425, central_z).otherwise(signum(offset) * tail_z)
