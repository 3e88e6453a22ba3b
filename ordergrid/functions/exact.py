"""Exact ratios and half-up rounding on Spark columns.

Reports print percentages rounded to one or two decimals. Doubles round
23/80 * 100 = 28.75 down to 28.7; the business figure is 28.8. These helpers
turn both sides of a ratio into exact integers (counts, or money in cents),
split the scaled numerator by integer division and round the remainder half
away from zero, so the result is exact however many rows are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WHOLE = DecimalType(38, 0)


def _cents(c: Column) -> Column:
    """Counts or money with at most two decimals, as an exact integer of hundredths."""
    return (c.cast(DecimalType(38, 2)) * F.lit(100)).cast(_WHOLE)


def round_ratio(num: Column, den: Column, digits: int, factor: int = 1) -> Column:
    """``round(num * factor / den, digits)`` rounded half away from zero, exactly.

    ``num`` and ``den`` are counts or sums of money (at most two decimals).
    Returns a double; NULL when either side is NULL or ``den`` is zero.
    """
    n = _cents(num) * F.lit(factor * 10**digits).cast(_WHOLE)
    d = _cents(den)
    an, ad = F.abs(n), F.abs(d)
    rem = an % ad
    whole = ((an - rem) / ad).cast(_WHOLE)
    rounded = whole + F.when(rem * 2 >= ad, 1).otherwise(0)
    sign = F.signum(n) * F.signum(d)
    value = (rounded.cast(DecimalType(38, 0)) / F.lit(10**digits)).cast("double") * sign
    return F.when(d != 0, value)


def round_ratio_of_rates(
    num_a: Column, den_a: Column, num_b: Column, den_b: Column, digits: int, factor: int = 1
) -> Column:
    """Exact rounded ``factor * (num_a/den_a - num_b/den_b)`` for integer counts."""
    num = (num_a * den_b - num_b * den_a).cast(_WHOLE)
    den = (den_a * den_b).cast(_WHOLE)
    return F.when((den_a != 0) & (den_b != 0), round_ratio(num, den, digits, factor))


def half_up(c: Column, digits: int) -> Column:
    """Round a decimal half away from zero and hand it out as a double."""
    return F.round(c, digits).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ratio as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(num, den).cast("double")


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round a double half up to ``scale`` decimals, NULL if it does not fit."""
    return c.try_cast(DecimalType(precision, scale))
