"""Precision-sensitive rounding and formatting of doubles."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorweave.functions.columns import ColumnOrName, as_column

MAX_DOUBLE = sys.float_info.max

# Multiplier used to split a double into two 26-bit halves (Dekker, 1971).
_SPLITTER = 2.0**27 + 1
# Doubles of this magnitude or greater have no fractional part.
_INTEGRAL_THRESHOLD = 2.0**52


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN or infinity, and null for null. Uses a range check to allow predicate pushdown."""
    return as_column(value).between(-MAX_DOUBLE, MAX_DOUBLE)


def as_decimal(value: ColumnOrName) -> Column:
    """Cast a reading to decimal so that 0.1 + 0.2 equals 0.3. Return null for magnitudes of 1e20 or more."""
    return as_column(value).try_cast("decimal(38,18)")


def exceeds_tolerance(
    left: ColumnOrName, right: ColumnOrName, tolerance: float
) -> Column:
    """Check whether two readings, compared as decimals, differ by more than ``tolerance``.

    Uses doubles except near the threshold, so few rows need the slower decimal arithmetic.
    """
    approx_diff = F.abs(as_column(left) - as_column(right))
    exact_check = F.abs(
        F.try_subtract(as_decimal(left), as_decimal(right))
    ) > as_decimal(F.lit(tolerance))
    return F.coalesce(
        F.when(F.abs(approx_diff - tolerance) < 1e-3, exact_check),
        approx_diff > tolerance,
    )


def rounded_mean(value: ColumnOrName, digits: int) -> Column:
    """Aggregate readings into their decimal mean, rounding ties away from zero.

    Floating-point sums depend on row order, so ties would round nondeterministically. Readings with
    up to three decimal places (nearly all of them) are summed as integer thousandths, and only the
    rest need the slower decimal arithmetic. Falls back to doubles only when the sum could overflow.
    """
    value = as_column(value)
    thousandths = F.rint(value * 1000)
    is_fixed_point = thousandths / 1000 == value
    fixed_point_sum = (
        F.try_sum(F.when(is_fixed_point, thousandths.try_cast("bigint"))).cast(
            "decimal(19,0)"
        )
        / 1000
    )
    decimal_sum = F.try_sum(F.when(~is_fixed_point, as_decimal(value)))
    exact_mean = F.try_divide(
        F.zeroifnull(fixed_point_sum) + F.zeroifnull(decimal_sum), F.count(value)
    )
    in_range = F.sum(F.abs(value)) < _INTEGRAL_THRESHOLD
    return F.when(in_range, F.round(exact_mean, digits).cast("double")).otherwise(
        F.round(F.avg(value), digits)
    )


def round_binary(value: ColumnOrName, digits: int) -> Column:
    """Round the exact binary value of a double, ties to even, as Python and ``printf`` do.

    Spark's ``round`` and ``bround`` use the decimal representation, so they treat 0.15 as a tie
    although the double is slightly smaller. Scaling can also create a false tie, which is resolved
    using the sign of the product's rounding error. Signed zero is preserved.
    """
    if not 0 <= digits <= 7:
        raise ValueError("the error of the product is exact for 0 to 7 digits only")
    value, scale = as_column(value), 10.0**digits
    scaled = value * scale
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    rounded = F.signum(value) * F.abs(F.rint(scaled + tie_correction)) / scale
    return F.when(F.abs(scaled) < _INTEGRAL_THRESHOLD, rounded).otherwise(value)


def plain_decimal(value: ColumnOrName) -> Column:
    """Format a finite double as the shortest decimal string that round-trips, without an exponent.

    A string cast is enough for short numbers. For the rest, Java before version 19 may emit extra
    digits, so lower precisions are tried first and the scientific notation is then expanded.
    """
    value = as_column(value)
    value_str = value.cast("string")
    magnitude = F.abs(value)
    candidates = F.array(
        *(
            F.format_string(f"%.{precision}e", magnitude)
            for precision in (0, 14, 15, 16)
        )
    )
    lossless = F.filter(candidates, lambda text: text.cast("double") == magnitude)
    unsigned = F.get(F.transform(lossless, _expand_scientific_notation), 0)
    signed = F.concat(F.when(value < 0, "-").otherwise(""), unsigned)
    return F.when(
        (F.length(value_str) < 16) & ~value_str.contains("E"), value_str
    ).otherwise(signed)


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert ``1.250e+03`` to ``1250.0`` and ``1.250e-03`` to ``0.00125``."""
    digits = F.regexp_replace(scientific, r"\.|e.*", "")
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    zeros = F.repeat(F.lit("0"), F.abs(exponent) + 1)
    padded = F.concat(zeros, digits, zeros)
    with_decimal_point = F.overlay(
        padded, F.lit("."), F.length(zeros) + exponent + 2, 0
    )
    return F.regexp_replace(with_decimal_point, r"^0+(?=\d)|(?<=\d)0+$", "")
