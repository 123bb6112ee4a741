"""Exact money arithmetic.

Amounts and prices arrive as doubles.  Every money computation reads them as
``DECIMAL(24, 6)`` (exact to six places), computes in decimals and rounds once,
half away from zero, to cents.  Ratios (means, percentages) are rounded with
integer arithmetic on millionths, so no intermediate rounding can move a value
that sits just below half a cent across it.  Results are returned as doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(24, 6)
_INTEGER = DecimalType(38, 0)
_MICROS = 1_000_000


def money(col) -> Column:
    """A money value read exactly as a decimal with six places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_literal(value) -> Column:
    """A decimal literal for thresholds and rates, exact to six places."""
    return F.lit(Decimal(str(value))).cast(MONEY)


def to_cents(dec: Column) -> Column:
    """Round an exact decimal half away from zero to 2 places; return a double."""
    return F.round(dec, 2).cast("double")


def _millionths(dec: Column) -> Column:
    return (dec * F.lit(_MICROS)).cast(_INTEGER)


def ratio_to_cents(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places, exactly.

    Both inputs are decimals with at most six places (or integers).  NULL when
    either is NULL or the denominator is zero.
    """
    n = _millionths(numerator)
    d = _millionths(denominator)
    x = F.abs(n) * F.lit(200) + F.abs(d)
    y = F.abs(d) * F.lit(2)
    # Floor division on non-negative exact integers: (x - x mod y) / y.
    hundredths = ((x - x % y) / y).cast(_INTEGER)
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed.cast(DecimalType(38, 2)) / F.lit(100)).cast("double"))


def mean_to_cents(total: Column, count: Column) -> Column:
    """Mean of money values from their exact sum and count, rounded to cents."""
    return ratio_to_cents(total, count.cast(_INTEGER))
