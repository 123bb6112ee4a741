"""Buyer name helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(name="name", surname="surname") -> Column:
    """Given name, one space, family name; NULL when either part is NULL.

    ``concat`` is used on purpose: ``concat_ws`` would skip a NULL part and
    produce a half name.  White space inside the parts is kept as stored.
    """
    return F.concat(F.col(name), F.lit(" "), F.col(surname))
