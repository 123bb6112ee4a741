"""The tax function: gross (tax-inclusive) price from a net price.

It is registered as a SQL function so that SQL queries and DataFrame code use
the same definition; Spark inlines it into a plain decimal expression.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TAX_FUNCTION = "price_with_tax"
DEFAULT_RATE = Decimal("0.21")

_DEFINITION = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(price DOUBLE, rate DECIMAL(9, 6) DEFAULT {rate}) "
    "RETURNS DOUBLE "
    "RETURN CAST(ROUND(CAST(price AS DECIMAL(24, 6)) * (1 + rate), 2) AS DOUBLE)"
)


def register_tax_function(spark: SparkSession, rate=DEFAULT_RATE) -> str:
    """Register ``price_with_tax(price [, rate])`` in the session; return its name.

    The price is read as a decimal to six places, multiplied by ``1 + rate``
    and rounded half away from zero to cents.  NULL gives NULL.
    """
    spark.sql(_DEFINITION.format(name=TAX_FUNCTION, rate=Decimal(str(rate))))
    return TAX_FUNCTION


def price_with_tax(price, rate=DEFAULT_RATE) -> Column:
    """Call the registered tax function on a price column."""
    c = F.col(price) if isinstance(price, str) else price
    return F.call_function(TAX_FUNCTION, c, F.lit(Decimal(str(rate))).cast("decimal(9,6)"))
