"""Basket elements: product ids stored as text.

An element names a product when, after trimming surrounding spaces, it is a
base-10 integer with an optional sign and any number of leading zeros.  Blank
text, junk, decimals such as ``7.0`` and hex such as ``0x1F`` name nothing,
and neither do integers too large for 64 bits.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text after trimming spaces: optional sign, then ASCII digits up to the very end
# (``$`` would also match before a final line break).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def basket_item_id(item: Column) -> Column:
    """The product id an element names, or NULL when it names none."""
    trimmed = F.trim(item)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("long"))
