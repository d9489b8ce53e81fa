"""Exact rounding of ratios of integers.

Means are rounded half away from zero with integer arithmetic on the sum and
the count, so no binary floating-point value ever decides a rounding tie.
These expressions run once per output group, after the aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient of a non-negative numerator by a positive denominator."""
    num = numerator.cast(_WIDE)
    den = denominator.cast(_WIDE)
    return ((num - num % den) / den).cast(_WIDE)


def rounded_units(total: Column, count: Column, places: int) -> Column:
    """``total / count`` in units of the last of ``places`` decimals, rounded half away from zero.

    NULL when ``count`` is zero or NULL. The quotient has to fit a bigint.
    Nearly all totals leave room to work in bigints, which is many times faster
    than in wide decimals; only the others take those.
    """
    factor = 2 * 10**places
    short = F.abs(total.cast("bigint")) * factor + count.cast("bigint")
    short = F.call_function("div", short, count.cast("bigint") * 2)
    wide = floor_div(F.abs(total.cast(_WIDE)) * factor + count.cast(_WIDE), count.cast(_WIDE) * 2).cast("bigint")
    most = 2**62 // factor
    fits = total.between(-most, most) & (count < 2**61)
    return F.when(count > 0, F.when(fits, short).otherwise(wide) * F.when(total < 0, -1).otherwise(1))


def decimal_of(units: Column, places: int) -> Column:
    """The decimal with ``places`` digits after the point that is so many units of the last one."""
    return units.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-places))


def rounded_ratio(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals.

    NULL when ``count`` is zero or NULL. The result is a decimal with exactly
    ``places`` digits after the point (an integral decimal for 0 places).
    """
    return decimal_of(rounded_units(total, count, places), places)
