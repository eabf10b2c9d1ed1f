"""Exact aggregate arithmetic on decimals.

Spark's ``avg`` returns a double for integers and keeps only four extra
digits for decimals, so rounding its result can round twice.  These helpers
work on the exact integer sum and count instead and round once, half away
from zero, which is what a reader of a rounded mean expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(num: Column, den: Column, places: int = 2, dtype: str = "decimal(38,2)") -> Column:
    """Round the exact quotient ``num / den`` of two integers, half away from zero.

    ``num`` and ``den`` are integral (``decimal(38,0)`` or ``bigint``); NULL
    when either is NULL or ``den`` is zero.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    scale = 10**places
    # |n / d| * 10^places rounded half up is floor((2 * |n| * 10^places + |d|) / (2 * |d|));
    # integral division on decimals is exact, so nothing is rounded on the way.
    top = (F.abs(n) * F.lit(2 * scale) + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    q = F.call_function("div", top, F.when(bottom != 0, bottom)).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed * F.lit(1).cast(f"decimal(38,{places})") / F.lit(scale)).cast(dtype)


def rounded_mean(c: Column | str, scale: int, places: int = 2, dtype: str = "decimal(38,2)") -> Column:
    """Exact mean of the non-NULL values of a decimal or integer column, rounded once.

    ``scale`` is the number of decimal places of the column (0 for integers).
    NULL when the group has no non-NULL value.
    """
    col = _col(c)
    total = F.sum(col.cast(f"decimal(28,{scale})"))
    unscaled = (total * F.lit(10**scale)).cast("decimal(38,0)")
    count = F.count(col) * F.lit(10**scale)
    return F.when(F.count(col) > 0, round_half_away(unscaled, count, places, dtype))
