"""Buyers: one cleaned row each, and how many of them come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import timestamp_literal
from salesmart.functions.money import money, to_cents
from salesmart.operators.transactions import approved

#: Stands for a missing time in the source.
NO_TIME = dt.datetime(1970, 1, 1)


def has_time(column: str = "timestamp") -> Column:
    """Whether a payment has a real timestamp."""
    return F.col(column) != timestamp_literal(NO_TIME)


def merge_buyers(users: DataFrame) -> DataFrame:
    """One row per buyer: ``user_id, name, surname, email, source_rows, conflicts``.

    Texts are trimmed, emails lower-cased, and empty texts count as NULL.  If no column
    holds two different values, each takes the value that is there.  Otherwise the rows may
    describe different people, and all values come from one of them: the first by email,
    then name, then surname, with NULL last.  ``conflicts`` counts the differing columns.

    Merging a merged table again changes no name, surname or email.  All of it is one
    aggregation that combines before the shuffle, however often an id is listed.
    """
    texts = ["email", "name", "surname"]
    cleaned = users.select(
        "user_id", *(F.nullif(F.lower(F.trim(c)) if c == "email" else F.trim(c), F.lit("")).alias(c) for c in texts)
    )
    # NULL is smaller than any value, so a flag before each text moves it to the end.
    ranked = F.struct(*(part for c in texts for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))
    merged = cleaned.groupBy("user_id").agg(
        F.count("*").alias("source_rows"),
        F.min(ranked).alias("first"),
        *(F.max(c).alias(c) for c in texts),
        *((F.min(c) != F.max(c)).alias(f"{c}_differs") for c in texts),
    )
    conflicts = sum((F.coalesce(F.col(f"{c}_differs"), F.lit(False)).cast("int") for c in texts), F.lit(0))
    return merged.withColumn("conflicts", conflicts).select(
        "user_id",
        *(F.when(F.col("conflicts") > 0, F.col(f"first.{c}")).otherwise(F.col(c)).alias(c) for c in ("name", "surname", "email")),
        "source_rows",
        "conflicts",
    )


def purchases(transactions: DataFrame) -> DataFrame:
    """Approved payments with a buyer and a time, each once: ``transaction_id, user_id, timestamp, amount``."""
    return (
        approved(transactions)
        .where(F.col("user_id").isNotNull() & has_time())
        .select("transaction_id", "user_id", "timestamp", "amount")
        .distinct()
    )


def buyer_retention(transactions: DataFrame) -> DataFrame:
    """Buyers of each starting month who pay again in later months, and what they spend.

    Columns: ``cohort_month, months_later, cohort_buyers, active_buyers, total_spent``.  A
    buyer belongs to the month of their first approved payment.  Payments are first summed by
    buyer and month, so the window that finds the first month sees few rows per buyer.
    """
    month = F.trunc("timestamp", "month")
    monthly = (
        purchases(transactions)
        .groupBy("user_id", month.alias("month"))
        .agg(F.sum(money("amount")).alias("spent"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = monthly.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count("*").alias("active_buyers"), to_cents(F.sum("spent")).alias("total_spent")
    )
    # Every buyer is active in their first month.  One row per cohort and month is a short table.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_later", everyone.alias("cohort_buyers"), "active_buyers", "total_spent")


def buyer_scores(transactions: DataFrame) -> DataFrame:
    """Every buyer rated from 1 to 5 by how recently, how often and for how much they bought.

    Columns: ``user_id, last_purchase, purchases, total_spent, recency_score,
    frequency_score, spend_score``.  A score is 1 plus the whole part of five times the share
    of buyers with a smaller value, so equal values get equal scores.

    Instead of ranking all buyers in one window, each measure's distinct values are counted.
    Days and purchase numbers have few; amounts have many, so they are counted in ranges
    first and only the values of one range are ranked together.
    """
    buyers = purchases(transactions).groupBy("user_id").agg(
        F.to_date(F.max("timestamp")).alias("last_purchase"),
        F.count("*").alias("purchases"),
        F.coalesce(to_cents(F.sum(money("amount"))), F.lit(0.0)).alias("total_spent"),
    )
    ranges = {
        "last_purchase": F.trunc("last_purchase", "month"),
        "purchases": F.floor(F.col("purchases") / 100),
        "total_spent": F.floor(F.col("total_spent") / 10),
    }
    names = {"last_purchase": "recency_score", "purchases": "frequency_score", "total_spent": "spend_score"}
    scored = buyers
    for measure, score in names.items():
        scored = scored.join(_scores(buyers, measure, ranges[measure], score), measure)
    return scored.select("user_id", *names, *names.values())


def _scores(buyers: DataFrame, measure: str, part: Column, score: str) -> DataFrame:
    """The score of each distinct value of ``measure``; ``part`` is a range of it that rises with it."""
    values = buyers.groupBy(measure).agg(F.count("*").alias("n")).withColumn("part", part)
    parts = values.groupBy("part").agg(F.sum("n").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    smaller_parts = parts.select(
        "part",
        F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("below_part"),
        F.sum("in_part").over(Window.partitionBy()).alias("everyone"),
    )
    inside = Window.partitionBy("part").orderBy(measure).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("below_part") + F.coalesce(F.sum("n").over(inside), F.lit(0))
    return (
        values.join(smaller_parts, "part")
        .select(measure, (1 + F.floor(below * 5 / F.col("everyone"))).cast("int").alias(score))
    )
