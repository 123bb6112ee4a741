"""Calendar-day and clock helpers on UTC ``timestamp_ntz`` values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_date(col="timestamp") -> Column:
    """Calendar date of a UTC timestamp."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_start(day) -> Column:
    """Midnight starting ``day`` as a ``timestamp_ntz`` literal."""
    return F.to_timestamp_ntz(F.lit(as_date(day).isoformat() + " 00:00:00"))


def timestamp_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO text (UTC wall clock)."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(str(value)))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def utc_today() -> dt.date:
    return utc_now().date()


def day_offset(key: Column, seed, max_days: int) -> Column:
    """A whole number of days from 0 to ``max_days``, drawn from a key's hash.

    The first 32 bits of ``md5('<seed>:<key>')`` are scaled onto
    ``max_days + 1`` equally likely values.  The draw depends only on the seed
    and the key, never on partitioning or row order, so reruns agree.  A NULL
    key hashes as empty text.
    """
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.shiftright(h * F.lit(max_days + 1), 32).cast("int")
