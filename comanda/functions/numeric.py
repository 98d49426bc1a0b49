"""Decimal arithmetic helpers.

Money and rates stay in decimal throughout, so rounding is half away from zero
and results match the declared output types exactly.  Ratios are divided at a
wide scale (Spark keeps at least 14 fractional digits for these operand types)
and only then rounded, so there is no visible double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of decimals of up to four places, from their sum and count; NULL without values.

    ``avg`` already rounds its result to a few places, so rounding that again
    can be off in the last one.  This quotient keeps 17.
    """
    count = F.when(count != 0, count).cast(DecimalType(12, 0))
    return F.try_divide(total.cast(DecimalType(22, 4)), count)


def rounded_mean(values: str | Column, scale: int, precision: int) -> Column:
    """Mean of a group's decimals, rounded half away from zero once."""
    return F.round(exact_mean(F.sum(values), F.count(values)), scale).cast(DecimalType(precision, scale))


def percent_of(part: Column, whole: Column, scale: int = 2, precision: int = 20) -> Column:
    """100 * part / whole, rounded half away from zero; NULL when whole is NULL or 0.

    Integer operands are widened to ``decimal(20,0)`` so the quotient is exact
    to 18 places before rounding; decimal operands are used as they are.
    """
    def widen(c: Column) -> Column:
        return c.cast(DecimalType(20, 0))

    ratio = F.try_divide(widen(part), F.when(whole != 0, widen(whole)))
    return F.round(ratio * F.lit(100), scale).cast(DecimalType(precision, scale))


def money_percent_of(part: Column, whole: Column, scale: int = 2, precision: int = 20) -> Column:
    """100 * part / whole for money columns; NULL when whole is NULL or 0."""
    ratio = F.try_divide(part, F.when(whole != 0, whole))
    return F.round(ratio * F.lit(100), scale).cast(DecimalType(precision, scale))


def growth_percent(current: Column, previous: Column, scale: int = 2, precision: int = 20) -> Column:
    """(current - previous) / previous * 100; NULL when previous is NULL or 0."""
    ratio = F.try_divide(current - previous, F.when(previous != 0, previous))
    return F.round(ratio * F.lit(100), scale).cast(DecimalType(precision, scale))
