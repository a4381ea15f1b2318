"""Exact decimal arithmetic for stored two-decimal measures.

Trip amounts and distances carry two decimals. Means and sums of them are
computed on whole numbers (hundredths, seconds, counts) and divided once, so
the result does not depend on summation order or partitioning, and ties are
rounded half away from zero exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def hundredths(value: Column) -> Column:
    """A two-decimal double as a whole number of hundredths (bigint)."""
    return F.round(value * 100).cast("long")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places.

    Both arguments are whole numbers. The quotient is computed with integer
    division, ``sign(n) * ((200|n| + d) div 2d) / 100``, so no floating-point
    step can move a value across a rounding boundary. A null numerator, or a
    null or non-positive denominator, gives null.
    """
    n = numerator.cast(_WHOLE)
    d = denominator.cast(_WHOLE)
    scaled = F.call_function("div", F.abs(n) * 200 + d, d * 2)
    value = (F.signum(n) * scaled / 100).cast("double")
    return F.when(d > 0, value)
