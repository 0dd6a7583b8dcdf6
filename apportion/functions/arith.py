"""Ratios, rates and rounding with spreadsheet-style results.

Allocation ratios divide by populations and case counts that can be zero.  The
analyses treat ``x / 0`` as positive or negative infinity (so a jurisdiction
with no cases but some supplies ranks first) and ``0 / 0`` as NaN (unranked).
Spark's ANSI division would raise instead, so the zero case has its own
branch; a null operand gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
NAN = float("nan")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str,
          on_zero: str = "ieee") -> Column:
    """Floating division.

    ``on_zero="ieee"`` gives Infinity, -Infinity or NaN by the sign of the
    numerator when the denominator is zero; ``on_zero="null"`` gives null.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    if on_zero == "null":
        zero_branch = F.lit(None).cast("double")
    elif on_zero == "ieee":
        zero_branch = (F.when(n > 0, F.lit(INF)).when(n < 0, F.lit(-INF))
                       .when(n == 0, F.lit(NAN)))
    else:
        raise ValueError(f"unknown on_zero: {on_zero!r}")
    return F.when(d == 0, zero_branch).otherwise(F.try_divide(n, d))


def round_half_away(x: Column | str) -> Column:
    """Round to a whole number, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_col(x), 0)


def rate_per(events: Column | str, population: Column | str,
             per: int = 100_000) -> Column:
    """Events per ``per`` people, rounded half away from zero.

    The multiplication comes first so that, for example, 7 cases in 200,000
    people give exactly 3.5 and round to 4.
    """
    scaled = _col(events).cast("double") * F.lit(float(per))
    return round_half_away(ratio(scaled, population))


def abs_difference(a: Column | str, b: Column | str) -> Column:
    """Unsigned gap between two values; null if either is null."""
    return F.abs(_col(a) - _col(b))
