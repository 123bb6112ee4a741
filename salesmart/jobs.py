"""Named queries: one callable per report or table job, taking ``(spark, tables_dir)``.

``tables_dir`` holds the source tables (``transactions_clean``,
``transaction_updates``, ``companies_clean``, ``products_clean``,
``users_combined``).  Jobs that store tables write them into the folder
that ``spark.salesmart.target`` names, or else into a fresh one under the session's warehouse root (see :mod:`salesmart.sources.store`) and
return what they stored, read back from storage.

The parameters below are the ones the named queries run with.  Reports that
would otherwise depend on the clock take fixed dates, so that two runs over
the same tables give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import sale_date
from salesmart.functions.tax import DEFAULT_RATE
from salesmart.operators import (
    buyers,
    cards,
    customers,
    merchants,
    products,
    quality,
    restatement,
    sales,
    transactions,
    updates,
)
from salesmart.plans import daily_totals, fact_table, marts, published
from salesmart.sources import (
    read_companies,
    read_products,
    read_transaction_updates,
    read_transactions,
    read_users,
    stream_table,
)
from salesmart.sources.schemas import TRANSACTION_COLUMNS
from salesmart.sources.store import is_complete, path_exists, replace_table, run_folder, small_parts
from salesmart.streaming.card_sessions import read_card_sessions, start_card_sessions_stream
from salesmart.streaming.daily_sales import read_streamed_totals, start_daily_sales_stream
from salesmart.streaming.fact_table import read_streamed_fact_table, start_fact_table_stream
from salesmart.streaming.lines import read_streamed_lines, start_lines_with_tax_stream
from salesmart.streaming.updates import start_updates_stream

# Parameters of the named queries.
DAY = dt.date(2022, 3, 12)
COUNTRY = "Germany"
AS_OF = dt.date(2022, 12, 1)
LOOKBACK_DAYS = 30
NOW = dt.datetime(2023, 1, 20, 12, 0, 0)
SEED = 42
MAX_DAYS = 50
MIN_SPEND = 500
NTH = 3
TOP_K = 5
RATE = DEFAULT_RATE
MAX_SPEED = cards.AIRLINER_SPEED
OVERSIZED_FACTOR = 100


# -- reports on the source tables ------------------------------------------------


def transactions_by_day_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment attempts of one day at merchants of one country."""
    return transactions.transactions_by_day_country(
        read_transactions(spark, tables_dir), read_companies(spark, tables_dir), DAY, COUNTRY
    )


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look-back over the plain transactions table."""
    return transactions.recent_transactions(read_transactions(spark, tables_dir), AS_OF, LOOKBACK_DAYS)


def card_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, approvals and declines of each card over the look-back."""
    return cards.card_activity(read_transactions(spark, tables_dir), AS_OF, LOOKBACK_DAYS)


def country_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved sales per day and merchant country."""
    return sales.country_daily_sales(read_transactions(spark, tables_dir), read_companies(spark, tables_dir))


def vip_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers whose approved spending exceeds the threshold."""
    return customers.vip_customers(
        read_transactions(spark, tables_dir), read_users(spark, tables_dir), MIN_SPEND
    )


def nth_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buyer's nth approved purchase and the mean of the first n."""
    return customers.nth_purchase(read_transactions(spark, tables_dir), read_users(spark, tables_dir), NTH)


def price_with_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax-inclusive price of every catalogue product."""
    return products.products_with_tax(read_products(spark, tables_dir), RATE)


def dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with double deliveries collapsed, stored and read back."""
    folder = run_folder(spark, "dedupe_transactions")
    return replace_table(
        transactions.dedupe_transactions(read_transactions(spark, tables_dir)), f"{folder}/transactions_dedup"
    )


def apply_transaction_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table after merging every pending update, read back from storage."""
    folder = run_folder(spark, "apply_transaction_updates")
    tx = read_transactions(spark, tables_dir)
    fact_path = f"{folder}/fact_transactions"
    fact_table.store_fact_table(tx, fact_path, dedupe=True)
    fact_table.merge_into_fact_table(spark, fact_path, read_transaction_updates(spark, tables_dir))
    return fact_table.read_fact_table(spark, fact_path).select(*TRANSACTION_COLUMNS)


def changed_sale_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose totals the pending updates may change."""
    return updates.changed_sale_dates(
        read_transactions(spark, tables_dir), read_transaction_updates(spark, tables_dir)
    )


def transaction_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rows that the marts drop or treat specially."""
    return quality.transaction_quality_report(
        read_transactions(spark, tables_dir),
        read_companies(spark, tables_dir),
        read_users(spark, tables_dir),
        read_products(spark, tables_dir),
    )


def unmatched_basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket elements naming no product, stored as a quarantine table."""
    folder = run_folder(spark, "unmatched_basket_items")
    items = products.unmatched_basket_items(read_transactions(spark, tables_dir), read_products(spark, tables_dir))
    return replace_table(items, f"{folder}/unmatched_basket_items")


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products most often bought in the same basket with each product."""
    return products.bought_together(read_transactions(spark, tables_dir), read_products(spark, tables_dir), TOP_K)


def impossible_card_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive payments of a card that no airliner can connect."""
    return cards.impossible_card_travel(read_transactions(spark, tables_dir), MAX_SPEED)


def merge_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per buyer, stored as ``buyers`` for reports to join."""
    folder = run_folder(spark, "merge_buyers")
    return replace_table(buyers.merge_buyers(read_users(spark, tables_dir)), f"{folder}/buyers")


def sales_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose approved sales change once the pending updates are merged."""
    return restatement.sales_restatement(
        read_transactions(spark, tables_dir), read_transaction_updates(spark, tables_dir)
    )


def sales_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved sales per day as they were known on any past day."""
    return restatement.sales_as_known(
        read_transactions(spark, tables_dir), read_transaction_updates(spark, tables_dir)
    )


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers of each starting month who come back in later months."""
    return buyers.buyer_retention(read_transactions(spark, tables_dir))


def buyer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of each buyer by last purchase, number of purchases and spending."""
    return buyers.buyer_scores(read_transactions(spark, tables_dir))


def oversized_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved payments far above the median of their merchant."""
    return merchants.oversized_payments(read_transactions(spark, tables_dir), OVERSIZED_FACTOR)


# -- stored tables -----------------------------------------------------------------


def redate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-dated copy of the transactions, stored as ``transactions_recent``."""
    folder = run_folder(spark, "redate_transactions")
    redated = transactions.redate_transactions(read_transactions(spark, tables_dir), NOW, MAX_DAYS, SEED)
    return replace_table(redated, f"{folder}/transactions_recent")


def write_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transactions stored as the day-partitioned fact table, read back."""
    folder = run_folder(spark, "write_fact_table")
    return fact_table.write_fact_table(read_transactions(spark, tables_dir), f"{folder}/fact_transactions_optimized")


def recent_transactions_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look-back read from the fact table with partition pruning."""
    folder = run_folder(spark, "recent_transactions_pruned")
    path = f"{folder}/fact_transactions_optimized"
    fact_table.store_fact_table(read_transactions(spark, tables_dir), path)
    return fact_table.recent_transactions_pruned(spark, path, AS_OF, LOOKBACK_DAYS)


def materialize_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily approved totals of the stored fact table, stored as ``mv_daily_sales`` and read back."""
    folder = run_folder(spark, "materialize_daily_sales")
    fact = fact_table.write_fact_table(read_transactions(spark, tables_dir), f"{folder}/fact_transactions_optimized")
    return daily_totals.materialize_daily_sales(fact, f"{folder}/mv_daily_sales")


def _stored_totals(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Daily totals stored from the fact rows (the transactions), read back from storage."""
    path = f"{run_folder(spark, job)}/mv_daily_sales"
    return daily_totals.materialize_daily_sales(read_transactions(spark, tables_dir), path)


def daily_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily totals in date order, read from the stored totals."""
    return sales.daily_sales_report(_stored_totals(spark, tables_dir, "daily_sales_report"))


def sales_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of the stored daily totals."""
    return sales.sales_day_over_day(_stored_totals(spark, tables_dir, "sales_day_over_day"))


def sales_year_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date running totals of the stored daily totals."""
    return sales.sales_year_to_date(_stored_totals(spark, tables_dir, "sales_year_to_date"))


def merchant_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved sales per day and merchant, read from the stored fact table."""
    path = f"{run_folder(spark, 'merchant_daily_sales')}/fact_transactions_optimized"
    fact = fact_table.write_fact_table(read_transactions(spark, tables_dir), path)
    return sales.merchant_daily_sales(fact, read_companies(spark, tables_dir))


def refresh_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals after late payments reached the fact table, refreshing only their days.

    The fact table and the totals are first stored without part of the payments of the
    last days.  Those payments are then added, and only their days are recomputed.
    """
    folder = run_folder(spark, "refresh_daily_sales")
    fact_path, totals_path = f"{folder}/fact_transactions_optimized", f"{folder}/mv_daily_sales"
    tx = read_transactions(spark, tables_dir)
    day = sale_date("timestamp")
    late = F.coalesce((day >= F.lit(AS_OF)) & (F.col("transaction_id") % 2 == 0), F.lit(False))
    fact = fact_table.write_fact_table(tx.where(~late), fact_path)
    daily_totals.materialize_daily_sales(fact, totals_path)
    fact_table.append_to_fact_table(tx.where(late), fact_path)
    days = [r["d"] for r in tx.where(late).select(day.alias("d")).distinct().collect()]
    return daily_totals.refresh_daily_sales(spark, fact_path, totals_path, days)


def incremental_sales_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge pending updates and bring the stored daily totals up to date."""
    folder = run_folder(spark, "incremental_sales_refresh")
    fact_path, totals_path = f"{folder}/fact_transactions_optimized", f"{folder}/mv_daily_sales"
    tx = read_transactions(spark, tables_dir)
    marts.initial_fact_and_totals(tx, fact_path, totals_path)
    return marts.incremental_sales_refresh(
        spark, read_transaction_updates(spark, tables_dir), fact_path, totals_path
    )


def refresh_sales_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge pending updates into the stored sales tables; one row per table with what changed."""
    root = run_folder(spark, "refresh_sales_marts")
    fact_path, totals_path, lines_path = (f"{root}/{name}" for name in marts.MART_TABLES[1:])
    catalogue = read_products(spark, tables_dir)
    if not is_complete(spark, totals_path):  # else the stored tables are refreshed
        fact = fact_table.write_fact_table(read_transactions(spark, tables_dir), fact_path, dedupe=True)
        in_parts = fact_table.read_fact_table(small_parts(spark), fact_path)
        marts.store_dated_lines(in_parts, catalogue, lines_path, RATE)
        daily_totals.materialize_daily_sales(fact, totals_path)
    return marts.refresh_sales_marts(spark, read_transaction_updates(spark, tables_dir), catalogue, root, RATE)


def transaction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-line table of approved payments, stored as ``dim_transactions_flat``."""
    folder = run_folder(spark, "transaction_lines")
    lines = products.transaction_lines(read_transactions(spark, tables_dir), read_products(spark, tables_dir))
    return replace_table(lines, f"{folder}/dim_transactions_flat")


def transaction_lines_with_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table rebuilt with tax-inclusive unit prices, replacing the plain one."""
    folder = run_folder(spark, "transaction_lines_with_tax")
    path = f"{folder}/dim_transactions_flat"
    tx = read_transactions(spark, tables_dir)
    catalogue = read_products(spark, tables_dir)
    replace_table(products.transaction_lines(tx, catalogue), path)
    return replace_table(products.transaction_lines_with_tax(tx, catalogue, RATE), path)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling product names, from the stored line table."""
    folder = run_folder(spark, "top_products")
    lines = replace_table(
        products.transaction_lines(read_transactions(spark, tables_dir), read_products(spark, tables_dir)),
        f"{folder}/dim_transactions_flat",
    )
    return products.top_products(lines, TOP_K)


def build_sales_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every mart table in order; one row per stored table with its row count."""
    return marts.build_sales_marts(
        read_transactions(spark, tables_dir),
        read_products(spark, tables_dir),
        run_folder(spark, "build_sales_marts"),
        now=NOW,
        seed=SEED,
        rate=RATE,
        max_days=MAX_DAYS,
    )


def publish_sales_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the sales tables and the tax function under catalog names; describe every column."""
    return published.publish_sales_marts(
        read_transactions(spark, tables_dir),
        read_products(spark, tables_dir),
        run_folder(spark, "publish_sales_marts"),
        now=NOW,
        seed=SEED,
        max_days=MAX_DAYS,
        rate=RATE,
    )


def merchant_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different buyers per merchant and month, quarter and year, from stored daily summaries."""
    path = f"{run_folder(spark, 'merchant_reach')}/daily_buyers"
    return merchants.merchant_reach(
        replace_table(merchants.daily_buyer_summaries(read_transactions(spark, tables_dir)), path)
    )


# -- streaming -----------------------------------------------------------------------


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals kept current by a stream over the transactions."""
    folder = run_folder(spark, "stream_daily_sales")
    target = f"{folder}/mv_daily_sales"
    _run(start_daily_sales_stream(stream_table(spark, tables_dir, "transactions_clean"), target, f"{folder}/_checkpoint"))
    return read_streamed_totals(spark, target)


def stream_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table filled by a stream of transactions, read back."""
    folder = run_folder(spark, "stream_fact_table")
    target = f"{folder}/fact_transactions_optimized"
    _run(start_fact_table_stream(stream_table(spark, tables_dir, "transactions_clean"), target, f"{folder}/_checkpoint"))
    return read_streamed_fact_table(spark, target)


def stream_transaction_lines_with_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax-inclusive line table extended by a stream of transactions."""
    folder = run_folder(spark, "stream_transaction_lines_with_tax")
    target = f"{folder}/dim_transactions_flat"
    query = start_lines_with_tax_stream(
        stream_table(spark, tables_dir, "transactions_clean"),
        read_products(spark, tables_dir),
        target,
        f"{folder}/_checkpoint",
        RATE,
    )
    _run(query)
    return read_streamed_lines(spark, target)


def stream_apply_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table kept current by a stream of updates, read back."""
    folder = run_folder(spark, "stream_apply_updates")
    fact_path = f"{folder}/fact_transactions"
    if not path_exists(spark, f"{folder}/_checkpoint"):  # else the stream resumes on its table
        fact_table.store_fact_table(read_transactions(spark, tables_dir), fact_path, dedupe=True)
    query = start_updates_stream(
        spark, stream_table(spark, tables_dir, "transaction_updates"), fact_path, f"{folder}/_checkpoint"
    )
    _run(query)
    return fact_table.read_fact_table(spark, fact_path).select(*TRANSACTION_COLUMNS)


def stream_card_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of payment attempts per card, kept current by a stream of transactions."""
    folder = run_folder(spark, "stream_card_sessions")
    target = f"{folder}/card_sessions"
    _run(start_card_sessions_stream(stream_table(spark, tables_dir, "transactions_clean"), target, f"{folder}/_checkpoint"))
    return read_card_sessions(spark, target)
