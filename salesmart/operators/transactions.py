"""Row-level transaction operators: filters, look-backs, re-dating, de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import (
    as_date,
    day_offset,
    day_start,
    timestamp_literal,
    utc_now,
    utc_today,
)
from salesmart.sources.schemas import REDATED_COLUMNS, TRANSACTION_COLUMNS

BY_DAY_COUNTRY_COLUMNS = [
    "transaction_id",
    "amount",
    "declined",
    "company_name",
    "timestamp",
    "card_id",
    "product_ids",
    "user_id",
    "business_id",
    "country",
]


def is_approved() -> Column:
    """Approved payments: ``declined = 0``.  A NULL flag is not approved."""
    return F.col("declined") == 0


def approved(df: DataFrame) -> DataFrame:
    return df.where(is_approved())


def transactions_by_day_country(
    transactions: DataFrame, companies: DataFrame, day="2022-03-12", country="Germany"
) -> DataFrame:
    """All payment attempts on one calendar day at merchants of one country.

    The day is applied as a half-open timestamp range, which Parquet can use
    for row-group skipping, and the country as an exact match (case and
    spaces matter).  Declined attempts are kept; each copy of a repeated row
    appears once per copy.  The merchant side shrinks to one country before
    the join, so adaptive execution can broadcast it when it is small.
    """
    start = day_start(day)
    end = day_start(as_date(day) + dt.timedelta(days=1))
    tx = transactions.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    merchants = companies.where(F.col("country") == F.lit(country)).select(
        "company_id", "company_name", "country"
    )
    joined = tx.join(merchants, tx["business_id"] == merchants["company_id"], "inner")
    return joined.select(*BY_DAY_COUNTRY_COLUMNS)


def recent_transactions(transactions: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Rows whose calendar day is on or after ``as_of - days`` (inclusive, no upper bound).

    The bound is applied to the raw timestamp (``timestamp >= bound 00:00``),
    which is the same set of rows as comparing calendar dates and is pushed
    down to the scan.  NULL timestamps never pass.
    """
    bound = as_date(as_of if as_of is not None else utc_today()) - dt.timedelta(days=days)
    return transactions.where(F.col("timestamp") >= day_start(bound))


def redate_transactions(
    transactions: DataFrame, now=None, max_days: int = 50, seed=42
) -> DataFrame:
    """Copy of the transactions with each timestamp moved to a recent day.

    The new timestamp is ``now`` minus ``k`` whole 24-hour days, with ``k``
    from 0 to ``max_days`` drawn from a hash of the seed and the transaction
    id.  Equal ids get equal days and the result does not depend on how the
    data is split.  The timestamp becomes the last column.
    """
    stamp = timestamp_literal(now if now is not None else utc_now())
    k = day_offset(F.col("transaction_id"), seed, max_days)
    moved = F.timestamp_add("HOUR", -24 * k, stamp)
    return transactions.select(
        *[c for c in REDATED_COLUMNS if c != "timestamp"], moved.alias("timestamp")
    )


def dedupe_transactions(transactions: DataFrame, derived: Sequence[str] = ()) -> DataFrame:
    """One row per distinct transaction row (double deliveries collapsed).

    All columns are compared, which plans as a hash aggregation without a sort.
    It is partial on the map side, so copies are collapsed before the shuffle.  Rows that
    are already partitioned by some of the columns are not shuffled again.  ``derived``
    names further columns to keep, which must follow from the transaction's own.
    """
    return transactions.select(*TRANSACTION_COLUMNS, *derived).distinct()
