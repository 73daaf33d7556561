"""Exact decimal arithmetic for money and ratios.

Money is ``decimal(18,2)`` and never a double.  Rounding is half-up, which is
what Spark's ``round`` does on decimals.  Division goes through
``try_divide`` so that a zero denominator yields null instead of failing
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def dec(col: Column, scale: int) -> Column:
    """Cast to ``decimal(18, scale)``."""
    return col.cast(DecimalType(18, scale))


def money(col: Column) -> Column:
    """Cast to ``decimal(18,2)``."""
    return col.cast(MONEY)


def rnd(col: Column, scale: int) -> Column:
    """Round half-up to ``scale`` decimals and cast to ``decimal(18, scale)``."""
    return F.round(col, scale).cast(DecimalType(18, scale))


def nz(col: Column) -> Column:
    """Null as zero."""
    return F.coalesce(col, F.lit(0))


def ratio(num: Column, den: Column, scale: int, scale_by: int | None = None) -> Column:
    """``round(num / den [* scale_by], scale)``; null unless ``den`` is non-zero.

    Operands are pinned to ``decimal(18,2)``-compatible precision first so the
    quotient keeps enough fractional digits for an exact half-up result.
    """
    q = F.try_divide(num.cast(DecimalType(20, 4)), den.cast(DecimalType(20, 4)))
    if scale_by is not None:
        q = q * F.lit(scale_by)
    return F.when(den != 0, rnd(q, scale))


def pos_ratio(num: Column, den: Column, scale: int, scale_by: int | None = None) -> Column:
    """Like :func:`ratio` but null unless ``den`` is positive."""
    return F.when(den > 0, ratio(num, den, scale, scale_by))
