"""Daily approved sales and the reports read from the stored daily totals.

The daily totals hold one row per calendar date, so the reports below run on
a table whose size is bounded by the calendar, not by the transaction volume.
That is what makes the unpartitioned windows of the day-over-day report safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import sale_date
from pyspark.sql.types import DecimalType

from salesmart.functions.money import money, ratio_to_cents, to_cents
from salesmart.operators.transactions import approved


def daily_sales(fact: DataFrame) -> DataFrame:
    """Approved sales per calendar day: ``sale_date, total_sales`` (unrounded).

    Sums are exact on amounts read as decimals; a day whose approved amounts
    are all NULL has a NULL total; approved rows without a timestamp form one
    row with a NULL date.  Partial aggregation runs before the shuffle, so a
    busy day costs one row per map task in the exchange.
    """
    return (
        approved(fact)
        .groupBy(sale_date("timestamp").alias("sale_date"))
        .agg(F.sum(money("amount")).cast("double").alias("total_sales"))
    )


# Stored totals are read back as exact decimals; 22 integer digits leave room
# for a day's sales at any volume.
_TOTAL = DecimalType(28, 6)


def _exact_total():
    return F.col("total_sales").cast(_TOTAL)


def daily_sales_report(daily: DataFrame) -> DataFrame:
    """Stored daily totals rounded to cents, by date (a NULL date first)."""
    return daily.select(
        "sale_date", to_cents(_exact_total()).alias("total_sales")
    ).orderBy(F.asc_nulls_first("sale_date"))


def sales_day_over_day(daily: DataFrame) -> DataFrame:
    """Each sales day against the previous sales day, with percent change.

    "Previous" is the previous stored row in date order, however many days
    back.  The change is computed on exact totals and is NULL on the first row
    and when the previous total is zero or NULL.
    """
    order = Window.orderBy(F.asc_nulls_first("sale_date"))
    prev = F.lag(_exact_total()).over(order)
    cur = _exact_total()
    return (
        daily.select("sale_date", cur.alias("_cur"), prev.alias("_prev"))
        .select(
            "sale_date",
            to_cents(F.col("_cur")).alias("sales"),
            to_cents(F.col("_prev")).alias("previous_sales"),
            ratio_to_cents((F.col("_cur") - F.col("_prev")) * F.lit(100), F.col("_prev")).alias(
                "change_pct"
            ),
        )
        .orderBy(F.asc_nulls_first("sale_date"))
    )


def sales_year_to_date(daily: DataFrame) -> DataFrame:
    """Daily sales with a running total restarting each calendar year.

    A NULL date forms its own year.  Totals are accumulated exactly and rounded
    after summing.
    """
    by_year = (
        Window.partitionBy(F.year("sale_date"))
        .orderBy(F.asc_nulls_first("sale_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "sale_date",
        to_cents(_exact_total()).alias("sales"),
        to_cents(F.sum(_exact_total()).over(by_year)).alias("ytd_sales"),
    ).orderBy(F.asc_nulls_first("sale_date"))


def merchant_daily_sales(fact: DataFrame, companies: DataFrame) -> DataFrame:
    """Approved sales per calendar day and merchant, with the merchant's name and country.

    ``payments`` counts approved rows with an id, ``total_sales`` is the exact
    sum rounded to cents.  Merchants missing from ``companies`` (and a NULL
    merchant) keep their rows with a NULL name and country.  On the fact table
    a merchant's rows of a day are stored together, so the map-side partial
    aggregation already emits about one row per merchant and day per file,
    and only those partial sums are shuffled; the merchant dimension is
    joined after the aggregation, on one row per merchant and day.
    """
    per_merchant = (
        approved(fact)
        .groupBy(sale_date("timestamp").alias("sale_date"), "business_id")
        .agg(F.count("transaction_id").alias("payments"), F.sum(money("amount")).alias("_total"))
    )
    merchants = companies.select(F.col("company_id").alias("business_id"), "company_name", "country")
    return (
        per_merchant.join(merchants, "business_id", "left")
        .select(
            "sale_date",
            "business_id",
            "company_name",
            "country",
            "payments",
            to_cents(F.col("_total")).alias("total_sales"),
        )
        .orderBy(F.asc_nulls_first("sale_date"), F.desc("total_sales"), F.asc_nulls_first("business_id"))
    )


def country_daily_sales(transactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Approved sales per calendar day and merchant country, in lower case and trimmed.

    Sales of unknown merchants and countries count under a NULL country, so the rows of a
    day add up to its total.  Merchants join after the sums by merchant and day.
    """
    per_merchant = (
        approved(transactions)
        .groupBy(sale_date("timestamp").alias("sale_date"), "business_id")
        .agg(F.sum(money("amount")).alias("_total"))
    )
    countries = companies.select(
        F.col("company_id").alias("business_id"), F.lower(F.trim("country")).alias("country")
    )
    totals = per_merchant.join(countries, "business_id", "left").groupBy("sale_date", "country")
    return totals.agg(to_cents(F.sum("_total")).alias("total_sales"))
