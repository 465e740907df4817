"""Rounding doubles the way a decimal loader does, as JVM expressions.

Spark's ``round`` and ``bround`` round the shortest decimal text of a double,
so 2.675 becomes 2.68. A loader that rounds the exact binary value gives 2.67,
because the double nearest 2.675 lies just below it. The expressions below
recover the exact rounding error of ``x * 10^n`` with Dekker's split product
and break a tie only when the product is exactly halfway.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2^27 + 1, splits a double into two 26-bit halves


def exact_round_units(x: Column, places: int) -> Column:
    """round(x * 10^places) as a double integer, rounding the exact binary value
    of x, with exact ties to even."""
    s = F.lit(float(10 ** places))
    p = x * s
    t = x * F.lit(_SPLITTER)
    hi = t - (t - x)
    lo = x - hi
    err = (hi * s - p) + lo * s
    fl = F.floor(p).cast("double")
    halfway = (p - fl) == F.lit(0.5)
    return (F.when(halfway & (err > 0), fl + 1)
             .when(halfway & (err < 0), fl)
             .otherwise(F.rint(p)))


def fits_units(units: Column, precision: int) -> Column:
    """True when an integer count of smallest units fits ``precision`` digits."""
    return (~F.isnan(units)) & (F.abs(units) < F.lit(float(10 ** precision)))


def units_to_decimal(units: Column, precision: int, scale: int) -> Column:
    """Integer units (value * 10^scale) as decimal(precision, scale); null if it does not fit."""
    whole = F.when(fits_units(units, precision), units).try_cast("long")
    return (whole.cast(f"decimal({precision + 1},0)") / F.lit(10 ** scale)).try_cast(
        f"decimal({precision},{scale})")


def round_money(x: Column, precision: int = 12) -> Column:
    """Double to decimal(precision, 2), rounding the exact binary value, ties to even."""
    return units_to_decimal(exact_round_units(x, 2), precision, 2)


def round_discount(x: Column, precision: int = 5, scale: int = 2) -> Column:
    """Discount as stored: exact rounding to 4 places, then half away from zero to ``scale``."""
    four = units_to_decimal(exact_round_units(x, 4), 20, 4)
    return F.round(four, scale).try_cast(f"decimal({precision},{scale})")
