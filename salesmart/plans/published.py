"""Stored tables and the tax function under catalog names, for SQL of other jobs."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.tax import DEFAULT_RATE
from salesmart.operators.products import TAXED_LINE_COLUMNS, transaction_lines_with_tax
from salesmart.operators.transactions import redate_transactions
from salesmart.plans.daily_totals import materialize_daily_sales
from salesmart.plans.fact_table import write_fact_table
from salesmart.sources.schemas import DAILY_SALES, FACT_COLUMNS, FACT_DATE, FACT_STORED, REDATED_COLUMNS
from salesmart.sources.store import replace_table

TAX_FUNCTION = "calculate_tax"

#: Columns of each published table, in order; stored helper columns are left out.
PUBLISHED_COLUMNS = {
    "transactions_recent": REDATED_COLUMNS,
    "fact_transactions_optimized": FACT_COLUMNS,
    "mv_daily_sales": DAILY_SALES.names,
    "dim_transactions_flat": TAXED_LINE_COLUMNS,
}


def _quoted(*names: str | None) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names if name)


def publish_table(
    spark: SparkSession, path: str, name: str, schema, partitioned_by: str | None = None, database: str | None = None
) -> None:
    """Let SQL read the Parquet table at ``path`` as ``name``, instead of what the name stood for.

    The catalog only points to the folder, so replacing an entry removes no file.  A name that
    belongs to a view or to a table whose files the catalog owns is an error, as replacing that
    would delete data of somebody else.
    """
    full = _quoted(database, name)
    if spark.catalog.tableExists(full):
        kind = spark.catalog.getTable(full).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{full} is already a {kind.lower()} table or view")
        spark.sql(f"DROP TABLE {full}")
    columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in schema)
    days = f"PARTITIONED BY ({_quoted(partitioned_by)})" if partitioned_by else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet {days} LOCATION '{location}'")
    if partitioned_by:
        spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")


def publish_tax_function(spark: SparkSession, rate=DEFAULT_RATE, database: str | None = None) -> str:
    """Store ``calculate_tax(price)``, the price with tax, in the catalog; return its full name.

    Unlike the session's own tax function it stays when the session ends, if the catalog is a
    lasting one.  The rate is part of the definition.
    """
    full = _quoted(database, TAX_FUNCTION)
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {full}(price DOUBLE) RETURNS DOUBLE "
        f"RETURN CAST(ROUND(CAST(price AS DECIMAL(24, 6)) * (1 + {Decimal(str(rate))}), 2) AS DOUBLE)"
    )
    return full


def describe_columns(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Rows of each published table and how many have a value, per column, read by name.

    Columns: ``table_name, column_name, position, row_count, filled_count``.  One pass over
    each table counts all of its columns.
    """

    def described(name: str, columns: list[str]) -> DataFrame:
        counts = spark.table(_quoted(database, name)).agg(
            F.count("*").alias("row_count"), F.array(*(F.count(c) for c in columns)).alias("filled")
        )
        names = F.array(*map(F.lit, columns))
        return counts.select(F.posexplode("filled").alias("place", "filled_count"), "row_count").select(
            F.lit(name).alias("table_name"),
            names[F.col("place")].alias("column_name"),
            (F.col("place") + 1).alias("position"),
            "row_count",
            "filled_count",
        )

    return reduce(DataFrame.union, (described(*table) for table in PUBLISHED_COLUMNS.items()))


def publish_sales_marts(
    transactions: DataFrame,
    products: DataFrame,
    root: str,
    *,
    database: str | None = None,
    now=None,
    seed=42,
    max_days: int = 50,
    rate=DEFAULT_RATE,
) -> DataFrame:
    """Build the sales tables under ``root``, publish them and the tax function, describe all columns.

    Only ``transactions_recent`` has moved dates; the other tables keep the original times.
    Each table is stored before its name points to it.  The fact table keeps its day
    partitions, so SQL that filters on ``txn_date`` reads only those days.  A rerun replaces
    tables and function, and gives the same description.
    """
    spark = transactions.sparkSession
    paths = {name: f"{root.rstrip('/')}/{name}" for name in PUBLISHED_COLUMNS}
    recent = replace_table(
        redate_transactions(transactions, now=now, max_days=max_days, seed=seed), paths["transactions_recent"]
    )
    fact = write_fact_table(transactions, paths["fact_transactions_optimized"])
    totals = materialize_daily_sales(fact, paths["mv_daily_sales"])
    lines = replace_table(transaction_lines_with_tax(fact, products, rate), paths["dim_transactions_flat"])
    schemas = {
        "transactions_recent": recent.schema,
        "fact_transactions_optimized": FACT_STORED,
        "mv_daily_sales": totals.schema,
        "dim_transactions_flat": lines.schema,
    }
    for name, schema in schemas.items():
        days = FACT_DATE if schema is FACT_STORED else None
        publish_table(spark, paths[name], name, schema, days, database)
    publish_tax_function(spark, rate, database)
    return describe_columns(spark, database)
