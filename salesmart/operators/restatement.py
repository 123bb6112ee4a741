"""What late and corrected payments change in the daily sales that were reported before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import sale_date
from salesmart.functions.money import money, to_cents
from salesmart.operators.transactions import is_approved
from salesmart.sources.schemas import FACT_VERSION

_PAYMENT = ["transaction_id", "timestamp", "amount", "declined"]


def _signed(payments: DataFrame, sign: int, *more: str) -> DataFrame:
    """What approved payments add to their day: ``sale_date, payments, filled, sales``."""
    amount = money("amount")
    return payments.where(is_approved()).select(
        sale_date("timestamp").alias("sale_date"),
        F.lit(sign).cast("long").alias("payments"),
        (F.lit(sign) * amount.isNotNull().cast("int")).cast("long").alias("filled"),
        F.coalesce(F.lit(sign) * amount, money(F.lit(0))).alias("sales"),
        *more,
    )


def _added_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("sale_date", *keys).agg(*(F.sum(c).alias(c) for c in ("payments", "filled", "sales")))


def _originals(transactions: DataFrame) -> DataFrame:
    """Each payment once.  Copies are equal, so the columns in use tell them apart as well."""
    return transactions.select(*_PAYMENT).distinct()


def sales_restatement(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Daily approved sales before and after the updates, for days on which they differ.

    Columns: ``sale_date, payments_before, payments_after, sales_before, sales_after,
    sales_change``.  An updated payment takes its old row from its old day and adds its newest
    version to its new one.  Only these signed rows are summed to find what changes, so no
    second pass over the merged payments is needed.  After a merge the report is empty.
    """
    newest = F.max_by(F.struct(*_PAYMENT), FACT_VERSION)
    latest = updates.groupBy("transaction_id").agg(newest.alias("_v")).select("_v.*")
    originals = _originals(transactions)
    replaced = originals.join(latest.select("transaction_id"), "transaction_id", "left_semi")
    changes = _added_up(_signed(replaced, -1).union(_signed(latest, 1))).where("payments != 0 OR sales != 0")
    before = _added_up(_signed(originals, 1))
    old = {c: F.coalesce(F.col(f"before.{c}"), F.lit(0)) for c in ("payments", "sales")}
    return changes.alias("change").join(
        before.alias("before"), F.expr("change.sale_date <=> before.sale_date"), "left"
    ).select(
        F.col("change.sale_date").alias("sale_date"),
        old["payments"].alias("payments_before"),
        (old["payments"] + F.col("change.payments")).alias("payments_after"),
        to_cents(old["sales"]).alias("sales_before"),
        to_cents(old["sales"] + F.col("change.sales")).alias("sales_after"),
        to_cents(F.col("change.sales")).alias("sales_change"),
    )


def _differs(column: str, order) -> Column:
    return ~F.col(column).eqNullSafe(F.lag(column).over(order))


def sales_as_known(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Approved sales per day as they were known on any past day.

    Columns: ``sale_date, known_from, known_to, payments, total_sales``; one row for each
    longest run of days on which the figures of ``sale_date`` stayed the same.  A NULL
    ``known_from`` means from the start, a NULL ``known_to`` until now.  To see what a report
    of some day said, keep the rows whose run holds that day.

    Payments of ``transactions`` are known from the start.  The newest version that was loaded
    by the end of a day counts from that day on.  Each version is turned into what it changes
    on the day it was loaded; running totals of these changes are short, with one row per
    sales day and load day.
    """
    versions = (
        updates.groupBy("transaction_id", F.to_date(FACT_VERSION).alias("loaded_on"))
        .agg(F.max_by(F.struct(*_PAYMENT), FACT_VERSION).alias("version"))
    )
    originals = _originals(transactions)
    replaced = originals.join(versions.select("transaction_id"), "transaction_id", "left_semi").select(
        "transaction_id", F.lit(None).cast("date").alias("loaded_on"), F.struct(*_PAYMENT).alias("version")
    )
    history = Window.partitionBy("transaction_id").orderBy(F.asc_nulls_first("loaded_on"))
    steps = (
        replaced.union(versions).withColumn("replaces", F.lag("version").over(history)).where("loaded_on IS NOT NULL")
    )
    changes = (
        _signed(originals.withColumn("loaded_on", F.lit(None).cast("date")), 1, "loaded_on")
        .union(_signed(steps.select("version.*", "loaded_on"), 1, "loaded_on"))
        .union(_signed(steps.where("replaces IS NOT NULL").select("replaces.*", "loaded_on"), -1, "loaded_on"))
    )
    by_load = Window.partitionBy("sale_date").orderBy(F.asc_nulls_first("loaded_on"))
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = _added_up(changes, "loaded_on").select(
        "sale_date",
        F.col("loaded_on").alias("known_from"),
        F.sum("payments").over(so_far).alias("payments"),
        F.when(F.sum("filled").over(so_far) > 0, to_cents(F.sum("sales").over(so_far))).alias("total_sales"),
    )
    order = Window.partitionBy("sale_date").orderBy(F.asc_nulls_first("known_from"))
    first = F.row_number().over(order) == 1
    runs = (
        known.withColumn("new", first | _differs("payments", order) | _differs("total_sales", order))
        .where("new")
        .withColumn("known_to", F.date_sub(F.lead("known_from").over(order), 1))
    )
    return runs.where("payments > 0").select("sale_date", "known_from", "known_to", "payments", "total_sales")
