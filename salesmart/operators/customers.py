"""Buyer reports: high spenders and each buyer's nth purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import mean_to_cents, money, money_literal, to_cents
from salesmart.functions.people import full_name
from salesmart.operators.transactions import approved


def _contacts(users: DataFrame) -> DataFrame:
    return users.select("user_id", full_name().alias("full_name"), "email")


def vip_customers(fact: DataFrame, users: DataFrame, min_spend=500) -> DataFrame:
    """Spending profile of buyers whose approved spending exceeds ``min_spend``.

    Aggregates first (partial aggregation combines a heavy buyer's rows on the
    map side), filters on the exact sum, and only then joins the small result
    to the buyers.  A buyer listed twice in ``users`` gives two rows.
    """
    spend = (
        approved(fact)
        .groupBy("user_id")
        .agg(
            F.count("transaction_id").alias("purchase_count"),
            F.sum(money("amount")).alias("_total"),
            F.count("amount").alias("_amounts"),
            F.max(money("amount")).alias("_max"),
        )
        .where(F.col("_total") > money_literal(min_spend))
    )
    return (
        spend.join(_contacts(users), "user_id", "inner")
        .select(
            "user_id",
            "full_name",
            "email",
            "purchase_count",
            mean_to_cents(F.col("_total"), F.col("_amounts")).alias("avg_purchase"),
            to_cents(F.col("_max")).alias("max_purchase"),
            to_cents(F.col("_total")).alias("total_spent"),
        )
        .orderBy(F.desc("total_spent"), F.asc("user_id"))
    )


def nth_purchase(fact: DataFrame, users: DataFrame, n: int = 3) -> DataFrame:
    """For buyers with at least ``n`` approved purchases: the nth, and the mean of the first n.

    Purchases are numbered per buyer by timestamp (NULL first), ties by
    transaction id.  The filter on the row number right after the window lets
    Spark keep only the first ``n`` rows of each buyer *before* the shuffle
    (a partial window group limit), so even a buyer holding a large share of
    all rows sends at most ``n`` rows per map task.
    """
    order = Window.partitionBy("user_id").orderBy(
        F.asc_nulls_first("timestamp"), F.asc("transaction_id")
    )
    first_n = (
        approved(fact)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "transaction_id", "timestamp", "amount", F.row_number().over(order).alias("rn"))
        .where(F.col("rn") <= n)
    )
    per_user = (
        first_n.groupBy("user_id")
        .agg(
            F.max("rn").alias("_rows"),
            F.max_by(F.struct("timestamp", "amount"), "rn").alias("_nth"),
            F.sum(money("amount")).alias("_total"),
            F.count("amount").alias("_amounts"),
        )
        .where(F.col("_rows") == n)
    )
    return (
        per_user.join(_contacts(users), "user_id", "inner")
        .select(
            "user_id",
            "full_name",
            "email",
            F.col("_nth.timestamp").alias("purchased_at"),
            F.col("_nth.amount").alias("nth_amount"),
            mean_to_cents(F.col("_total"), F.col("_amounts")).alias("avg_first_n"),
        )
        .orderBy(F.asc_nulls_first("purchased_at"), F.asc("user_id"))
    )
