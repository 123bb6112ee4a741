"""Jobs that build or bring up to date several stored tables in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import sale_date
from salesmart.functions.tax import DEFAULT_RATE
from salesmart.operators.products import transaction_lines_with_tax
from salesmart.operators.sales import daily_sales
from salesmart.operators.transactions import redate_transactions
from salesmart.plans.daily_totals import materialize_daily_sales, refresh_daily_sales
from salesmart.plans.fact_table import (
    empty_partitions,
    merge_into_fact_table,
    merged_changes,
    merged_days,
    read_fact_days,
    read_fact_table,
    write_fact_table,
)
from salesmart.sources.schemas import FACT_COLUMNS, FACT_DATE
from salesmart.sources.store import read_stored, replace_table, small_parts

#: Products that every executor gets at most (about 130 MB), so that product lines stay with their day.
CATALOGUE_ROWS = 2_000_000

MART_TABLES = [
    "transactions_recent",
    "fact_transactions_optimized",
    "mv_daily_sales",
    "dim_transactions_flat",
]


def build_sales_marts(
    transactions: DataFrame,
    products: DataFrame,
    root: str,
    now=None,
    seed=42,
    rate=DEFAULT_RATE,
    max_days: int = 50,
) -> DataFrame:
    """Build the four mart tables under ``root`` in dependency order.

    1. ``transactions_recent``: the re-dated copy, stored so that the random
       draw is frozen for everything downstream;
    2. ``fact_transactions_optimized``: the day-partitioned fact table;
    3. ``mv_daily_sales``: the daily totals;
    4. ``dim_transactions_flat``: the tax-inclusive product-line table.

    Each table replaces its previous version, and every step depends only on
    its stored input and the parameters, so a rerun after a stop rebuilds the
    same tables.  Returns ``table_name, row_count`` counted from storage.
    """
    spark = transactions.sparkSession
    paths = {name: f"{root.rstrip('/')}/{name}" for name in MART_TABLES}
    recent = replace_table(
        redate_transactions(transactions, now=now, max_days=max_days, seed=seed),
        paths["transactions_recent"],
    )
    fact = write_fact_table(recent, paths["fact_transactions_optimized"])
    materialize_daily_sales(fact, paths["mv_daily_sales"])
    replace_table(transaction_lines_with_tax(fact, products, rate), paths["dim_transactions_flat"])

    counts = None
    for name in MART_TABLES:
        stored = read_stored(spark, paths[name]).agg(F.count(F.lit(1)).alias("row_count"))
        one = stored.select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def incremental_sales_refresh(
    spark: SparkSession, updates: DataFrame, fact_path: str, totals_path: str
) -> DataFrame:
    """Merge pending updates into the fact table, then refresh only the touched days.

    The merge lists the days that it touches and stays unfinished until their totals are
    refreshed, so a rerun after a stop in between still refreshes them.
    """
    merge_into_fact_table(
        spark, fact_path, updates, follow=lambda days: refresh_daily_sales(spark, fact_path, totals_path, days)
    )
    return refresh_daily_sales(spark, fact_path, totals_path, [])


def initial_fact_and_totals(
    transactions: DataFrame, fact_path: str, totals_path: str
) -> DataFrame:
    """Store de-duplicated transactions as the fact table and their daily totals."""
    fact = write_fact_table(transactions, fact_path, dedupe=True)
    materialize_daily_sales(fact, totals_path)
    return fact


def _dated_lines(fact: DataFrame, products: DataFrame, rate) -> DataFrame:
    return transaction_lines_with_tax(fact, products, rate).withColumn(FACT_DATE, sale_date("timestamp"))


def _write_lines(fact: DataFrame, products: DataFrame, path: str, mode: str, rate) -> None:
    """Write the product lines of ``fact`` by day.

    Files of a fact table hold few days each.  Their lines are written without a shuffle,
    unless the catalogue is so large that the join with it has to mix the days.
    """
    keys = [FACT_DATE, "transaction_id"]
    if products.count() <= CATALOGUE_ROWS:
        lines = _dated_lines(fact, F.broadcast(products), rate)
    else:
        lines = _dated_lines(fact, products, rate).repartitionByRange(*keys)
    writer = lines.sortWithinPartitions(*keys).write.mode("overwrite")
    writer.option("partitionOverwriteMode", mode).partitionBy(FACT_DATE).parquet(path)


def store_dated_lines(fact: DataFrame, products: DataFrame, path: str, rate=DEFAULT_RATE) -> None:
    """Replace the tax-inclusive line table at ``path``, with one partition for each day.

    ``fact`` should be read from a stored fact table, best with :func:`small_parts`.
    """
    _write_lines(fact, products, path, "static", rate)


def refresh_dated_lines(
    spark: SparkSession, fact_path: str, products: DataFrame, path: str, days: list, rate=DEFAULT_RATE
) -> None:
    """Rebuild the product lines of the listed days from the fact table; other days stay untouched."""
    fact = read_fact_days(small_parts(spark), fact_path, days)
    lines = _dated_lines(fact, products, rate)
    present = {r[FACT_DATE] for r in lines.select(FACT_DATE).distinct().collect()}
    empty_partitions(spark, path, [day for day in days if day not in present], lines.schema)
    _write_lines(fact, products, path, "dynamic", rate)


def _row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` missing in ``before`` and the reverse, each copy counted: ``added, removed``."""
    signed = before.withColumn("_copies", F.lit(-1)).unionByName(after.withColumn("_copies", F.lit(1)))
    net = signed.groupBy(*before.columns).agg(F.sum("_copies").alias("_net"))
    return net.agg(
        F.coalesce(F.sum(F.greatest("_net", F.lit(0))), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.greatest(-F.col("_net"), F.lit(0))), F.lit(0)).alias("removed"),
    )


def refresh_sales_marts(
    spark: SparkSession, updates: DataFrame, products: DataFrame, root: str, rate=DEFAULT_RATE
) -> DataFrame:
    """Merge pending updates and bring every stored sales table under ``root`` up to date.

    The tables are ``fact_transactions_optimized``, ``mv_daily_sales`` and
    ``dim_transactions_flat`` (see :func:`store_dated_lines`).  Only days with changed
    payments are rewritten.  After a stop, a rerun repeats the unfinished merge with all that
    depends on it, and then takes the new updates.

    Returns ``table_name, row_count, rows_added, rows_removed``; a changed row counts once in
    each.  The changes follow from the payments that the merge replaced, so no table is
    compared as a whole, and a rerun after a stop reports those of the stopped run as well.
    """
    fact_path, totals_path, lines_path = (f"{root.rstrip('/')}/{name}" for name in MART_TABLES[1:])
    changed = {name: [0, 0] for name in MART_TABLES[1:]}

    def follow(days: list) -> None:
        refresh_daily_sales(spark, fact_path, totals_path, days)
        refresh_dated_lines(spark, fact_path, products, lines_path, days, rate)
        left, entered = merged_changes(spark, fact_path)
        compared = [
            _row_changes(left.select(*FACT_COLUMNS), entered.select(*FACT_COLUMNS)),
            _row_changes(*(daily_sales(rows) for rows in merged_days(spark, fact_path))),
            _row_changes(*(transaction_lines_with_tax(rows, products, rate) for rows in (left, entered))),
        ]
        for name, rows in zip(changed, compared):
            added, removed = rows.first()
            changed[name] = [changed[name][0] + added, changed[name][1] + removed]

    merge_into_fact_table(spark, fact_path, updates, follow=follow)
    counts = [
        read_fact_table(spark, fact_path).count(),
        refresh_daily_sales(spark, fact_path, totals_path, []).count(),
        spark.read.schema(f"transaction_id long, {FACT_DATE} date").parquet(lines_path).count(),
    ]
    return spark.createDataFrame(
        [(name, count, *changed[name]) for name, count in zip(changed, counts)],
        "table_name string, row_count long, rows_added long, rows_removed long",
    )
