"""Numeric helpers and number formatting without scientific notation or thousands separators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, concat, floor, format_string, lit, rint, when


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < math.inf


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def whole_number_text(value: Column, *, half_even: bool = False) -> Column:
    """Format as an integer, rounding half away from zero by default; null if not finite."""
    rounded = rint(value) if half_even else F.round(value)
    sign = when(rounded < 0, "-").otherwise("")
    return when(is_finite(value), concat(sign, _format_whole_number(F.abs(rounded))))


def format_one_decimal(value: Column, *, half_even: bool = False) -> Column:
    """Format a non-negative value to one decimal place, rendering infinity as ``inf``."""
    rounded = bround(value, 1) if half_even else F.round(value, 1)
    return (
        when(value < 1e15, rounded.cast("decimal(17,1)").cast("string"))
        .when(is_finite(value), concat(_format_whole_number(value), lit(".0")))
        .when(value.isNotNull(), "inf")
    )


def _format_whole_number(magnitude: Column) -> Column:
    """Format a non-negative whole number, with exact digits across the 32-bit float range.

    Formatting a double keeps only 17 significant digits, so values that overflow a long are
    rebuilt in decimal arithmetic by concatenating their quotient and remainder on division by 10.
    """
    base_tens, base_units = divmod(2**65, 10)
    high = floor(magnitude / 2.0**65).cast("decimal(19,0)")
    low = (magnitude % 2.0**65 / 4).cast("long").cast("decimal(19,0)") * 4
    units = high * base_units + low
    exact_digits = concat(
        (high * base_tens + floor(units / 10)).cast("string"),
        (units % 10).cast("string"),
    )
    return (
        when(magnitude < 2.0**63, magnitude.cast("long").cast("string"))
        .when(magnitude < 2.0**128, exact_digits)
        .otherwise(format_string("%.0f", magnitude))
    )
