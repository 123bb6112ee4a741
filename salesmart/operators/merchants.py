"""Merchants: how many buyers they reach, and payments that do not fit them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import as_date, sale_date
from salesmart.functions.money import money
from salesmart.operators.buyers import has_time
from salesmart.operators.transactions import approved

#: Size of a summary as a power of two: counts are mostly within 0.7 percent.
SUMMARY_SIZE = 14
PERIODS = ("month", "quarter", "year")


def daily_buyer_summaries(transactions: DataFrame) -> DataFrame:
    """A sketch of each merchant's buyers per calendar day: ``business_id, sale_date, buyers``.

    Sketches of several days combine into one that counts a returning buyer once.  Few buyers
    take a few bytes and many at most 16 KB, whatever their number.
    """
    return (
        approved(transactions)
        .where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull() & has_time())
        .groupBy("business_id", sale_date("timestamp").alias("sale_date"))
        .agg(F.hll_sketch_agg("user_id", SUMMARY_SIZE).alias("buyers"))
    )


def buyers_between(summaries: DataFrame, first, last) -> DataFrame:
    """Different buyers of each merchant from ``first`` to ``last``, both included: ``business_id, buyers``."""
    days = summaries.where(F.col("sale_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return days.groupBy("business_id").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))


def merchant_reach(summaries: DataFrame) -> DataFrame:
    """Different buyers per merchant and month, quarter and year, from the daily summaries alone.

    Columns: ``business_id, period, period_start, buyers``.  Months are combined first, and
    quarters and years from them.
    """
    start = {period: F.to_date(F.date_trunc(period, "sale_date")) for period in PERIODS}
    months = summaries.groupBy("business_id", start["month"].alias("sale_date")).agg(
        F.hll_union_agg("buyers").alias("buyers")
    )
    periods = F.array(*(F.struct(F.lit(p).alias("period"), start[p].alias("period_start")) for p in PERIODS))
    return (
        months.select("business_id", F.explode(periods).alias("_p"), "buyers")
        .groupBy("business_id", "_p")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
        .select("business_id", "_p.*", "buyers")
    )


def oversized_payments(transactions: DataFrame, factor: int = 100) -> DataFrame:
    """Approved payments of more than ``factor`` times the median payment of their merchant.

    Columns: ``transaction_id, business_id, amount, merchant_median``.  Medians are exact.
    Amounts are counted per merchant first, so a median is found among a merchant's different
    amounts however many payments it has.  Merchants whose median is not above 0 give no rows.
    """
    payments = (
        approved(transactions)
        .where("business_id IS NOT NULL AND amount IS NOT NULL")
        .select("transaction_id", "business_id", "amount")
        .distinct()
        .withColumn("micros", (money("amount") * 1_000_000).cast("long"))
    )
    medians = (
        payments.groupBy("business_id", "micros")
        .agg(F.count("*").alias("n"))
        .groupBy("business_id")
        .agg(F.percentile("micros", 0.5, F.col("n")).alias("median"))
        .where("median > 0")
    )
    return (
        payments.join(medians, "business_id")
        .where(F.col("micros") > factor * F.col("median"))
        .select("transaction_id", "business_id", "amount", (F.col("median") / 1_000_000).alias("merchant_median"))
    )
