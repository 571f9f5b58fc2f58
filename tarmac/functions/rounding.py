"""Rounding rules and the two-decimal text form of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x) -> Column:
    """Round to an integer with halves going up: 2.5 gives 3, -2.5 gives -2.

    A value outside the integer range gives NULL rather than an overflow error.
    """
    x = _col(x)
    return F.floor(x + F.lit(0.5)).try_cast("int")


def round_half_even_or_zero(x) -> Column:
    """Round halves to even (2.5 gives 2, 3.5 gives 4); a missing value gives 0.

    A value outside the integer range gives NULL rather than an overflow error.
    """
    x = F.coalesce(_col(x), F.lit(0.0))
    return F.bround(x, 0).try_cast("int")


def money2(x) -> Column:
    """A mean rounded for display: ``floor(x * 100 + 0.5) / 100`` as an exact decimal."""
    return (F.floor(_col(x) * F.lit(100) + F.lit(0.5)).cast("decimal(38,0)") / F.lit(100)).cast(
        "decimal(38,2)")


def two_decimals_text(x) -> Column:
    """``money2`` written with exactly two decimals, a minus sign when negative, never ``-0.00``."""
    return money2(x).cast("string")


def zero_padded_value(x, width: int = 5) -> Column:
    """Two-decimal text left-padded with zeros to ``width`` characters, sign included.

    ``3.25`` gives ``03.25``, ``-1.5`` gives ``-1.50``; longer values are never cut.
    """
    v = money2(x)
    body = F.abs(v).cast("string")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    pad = F.greatest(F.lit(0), F.lit(width) - F.length(sign) - F.length(body))
    return F.concat(sign, F.repeat(F.lit("0"), pad), body)
