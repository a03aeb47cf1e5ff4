"""Exact decimal rounding of doubles, halves to even.

Scores and usage figures are rounded to 4 (or 2) places the way Python's
``round`` does it: on the exact binary value of the double, with exact ties
going to the even digit. Spark's ``round`` and ``bround`` decide on the
shortest decimal text of the double instead, which differs on values such as
2.675. The expression below stays a plain arithmetic column:

* ``t = x * 10^p`` is split error-free into ``t + e`` (Dekker's product,
  with Veltkamp's split of ``x``), so ``x * 10^p`` is known exactly;
* ``rint(t)`` rounds half to even; only when ``t`` is exactly a half does
  the sign of ``e`` decide the direction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2^27 + 1, Veltkamp's splitting constant for doubles


def round_ticks(x: Column, places: int) -> Column:
    """The integer ``round(x * 10^places)`` (halves to even) as a double column."""
    scale = float(10 ** places)
    x = x.cast("double")
    t = x * F.lit(scale)
    c = x * F.lit(_SPLIT)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - t) + lo * F.lit(scale)
    n = F.rint(t)
    half = F.abs(t - n) == F.lit(0.5)
    return (
        F.when(half & (err > 0), F.ceil(t).cast("double"))
        .when(half & (err < 0), F.floor(t).cast("double"))
        .otherwise(n)
    )


def round_half_even(x: Column, places: int) -> Column:
    """``x`` rounded to ``places`` decimals on its exact value, halves to even."""
    return round_ticks(x, places) / F.lit(float(10 ** places)) + F.lit(0.0)


def r4(x: Column) -> Column:
    """Round to 4 places, halves to even."""
    return round_half_even(x, 4)


def r2(x: Column) -> Column:
    """Round to 2 places, halves to even."""
    return round_half_even(x, 2)


def ticks4(x: Column) -> Column:
    """``r4(x)`` as a whole number of 1e-4 units (BIGINT), for exact sums."""
    return round_ticks(x, 4).cast("long")


def bytes_to_ticks4(b: Column) -> Column:
    """``r4(b / 1,048,576)`` of a whole number of bytes, as BIGINT 1e-4 MB units.

    ``b * 10^4 / 2^20 = b * 625 / 65536`` exactly, so the rounding is done in
    integers: quotient by an arithmetic shift, remainder by a mask, and a
    remainder of exactly half goes to the even quotient.
    """
    high, low = F.shiftright(b.cast("long"), 16), b.cast("long").bitwiseAND(F.lit(65535)) * F.lit(625)
    q = high * F.lit(625) + F.shiftright(low, 16)  # in two parts: the whole product may not fit
    r = low.bitwiseAND(F.lit(65535))
    up = (r > F.lit(32768)) | ((r == F.lit(32768)) & (q.bitwiseAND(F.lit(1)) == F.lit(1)))
    return q + up.cast("long")


def from_ticks4(t: Column) -> Column:
    """A BIGINT count of 1e-4 units back to a double."""
    return t.cast("double") / F.lit(10000.0) + F.lit(0.0)
