"""Numeric column expressions: NaN handling, tolerant casts and exact rounding.

Measures carry at most two decimals, so reports round exactly: each value
becomes whole hundredths (a long), sums are exact, and a mean or share is
rounded half up from the exact ratio with integer arithmetic. Floating sums
would drift at the half-way points and disagree between engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numbers only: casts alone would take 1.5d, 2f and Infinity as well.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL (``NaN > 15`` is true in Spark, so NaN must not survive)."""
    return F.nanvl(c, F.lit(None).cast("double"))


def to_double(text: Column) -> Column:
    """Parse a measure field; anything that is not a decimal number gives NULL."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def to_int(text: Column) -> Column:
    """Parse an integer field; anything that is not an integer gives NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def to_long(text: Column) -> Column:
    """Parse a long integer field; anything that is not an integer gives NULL."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def hundredths(c: Column) -> Column:
    """A value with at most two decimals as exact whole hundredths."""
    return F.round(c * 100).cast("long")


def div_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer, computed exactly.

    ``num`` and ``den`` are integral; ``den`` is positive. Uses decimal
    arithmetic so that no floating rounding can move a half-way case.
    """
    n = F.abs(num).cast("decimal(38,0)") * 2 + den.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)") * 2
    q = ((n - F.pmod(n, d)) / d).cast("long")
    return F.when(num < 0, -q).otherwise(q)


def mean_2dp(sum_hundredths: Column, count: Column) -> Column:
    """Mean of values given as a hundredths sum and a count, rounded half up to 2 dp.

    NULL when the count is 0.
    """
    return F.when(count > 0, div_half_up(sum_hundredths, count) / F.lit(100.0))


def total_2dp(sum_hundredths: Column) -> Column:
    """A hundredths sum as a 2-dp double."""
    return sum_hundredths / F.lit(100.0)


def percentage_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 dp, exactly; NULL when whole is 0."""
    return F.when(whole > 0, div_half_up(part * 10000, whole) / F.lit(100.0))


def percentage(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` unrounded; NULL when whole is 0."""
    return F.try_divide(part * F.lit(100.0), whole)
