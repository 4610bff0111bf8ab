"""Exact money ratios rounded half up.

Spark keeps at most six fractional digits in a decimal division once precision runs out,
so ``round(a / b, 4)`` can round twice (first at the sixth digit, then at the fourth).
``half_up_ratio`` scales both money values to whole numbers, adds half the divisor and
floors, so only one rounding happens, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _whole(c: Column, power: int) -> Column:
    """``c`` (money, two decimals) times 10**power as an exact whole number."""
    return (c.cast("decimal(38,2)") * F.lit(10 ** power).cast(_WHOLE)).cast(_WHOLE)


def half_up_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` places, as DECIMAL(38, digits).

    Both operands are money values (at most two decimals) or integers. NULL when ``den``
    is 0 or NULL.
    """
    n = _whole(num, 2 + digits)
    d = _whole(den, 2)
    # taking the remainder away first leaves a division without a rest, which never rounds
    top, base = F.lit(2) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d)
    q = F.floor((top - F.when(d != 0, F.pmod(top, base))) / F.when(d != 0, base))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast(_WHOLE) / F.lit(10 ** digits)).cast(f"decimal(38,{digits})")
