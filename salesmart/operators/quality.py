"""Data-quality counts for the rows the sales marts drop or treat specially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.basket import basket_item_id
from salesmart.operators.products import unmatched_elements
from salesmart.sources.schemas import TRANSACTION_COLUMNS

CHECKS = [
    "all_rows",
    "repeated_rows",
    "null_timestamp",
    "null_amount",
    "flag_not_0_or_1",
    "unknown_business",
    "unknown_user",
    "no_basket",
    "unmatched_item",
]

_ROW_FLAGS = ["null_timestamp", "null_amount", "flag_not_0_or_1", "no_basket"]

# Bits of grouping_id() for the grouping sets below (1 = column not grouped),
# over the column order (transaction_id, _h, business_id, user_id).
_BY_ROW_COPY = 0b0011
_BY_BUSINESS = 0b1101
_BY_USER = 0b1110
_ALL = 0b1111


def _row_fingerprint():
    """A 64-bit hash of a whole row that tells NULL apart from any value."""
    cols = [F.col(c) for c in TRANSACTION_COLUMNS]
    nulls = F.array(*[c.isNull() for c in cols])
    return F.xxhash64(*cols, nulls)


def _flags():
    return [
        F.col("timestamp").isNull().alias("null_timestamp"),
        F.col("amount").isNull().alias("null_amount"),
        (F.col("declined").isNull() | ~F.col("declined").isin(0, 1)).alias("flag_not_0_or_1"),
        (F.col("product_ids").isNull() | (F.size("product_ids") == 0)).alias("no_basket"),
    ]


def transaction_quality_report(
    transactions: DataFrame, companies: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """One row per check with the number of transaction rows failing it.

    The row-level checks take a single pass over the table, in one chain:

    1. one aggregation with four grouping sets counts rows per (id, whole-row
       hash), per merchant, per buyer and overall (partial aggregation
       collapses each set on the map side before the shuffle);
    2. a second aggregation folds the per-copy counts into one "extra
       copies" figure, leaving one row per merchant and per buyer;
    3. those small per-key counts are joined to the distinct dimension keys;
    4. one conditional aggregate turns them into the counts.

    * ``repeated_rows`` -- rows minus distinct rows.  Copies share an id, so
      rows are compared within each id through a NULL-aware whole-row hash.
    * ``unknown_business`` / ``unknown_user`` -- NULL keys or keys missing
      from the dimension.
    * ``unmatched_item`` -- a second pass reading only the baskets: rows are
      tagged before the basket is expanded, and only the tags of elements
      that name no product reach the final distinct count.
    """
    tx = transactions.select(
        "transaction_id", _row_fingerprint().alias("_h"), "business_id", "user_id", *_flags()
    )
    keys = ["transaction_id", "_h", "business_id", "user_id"]
    grouped = tx.groupingSets(
        [["transaction_id", "_h"], ["business_id"], ["user_id"], []], *keys
    ).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f)).alias(f) for f in _ROW_FLAGS],
    )
    per_key = grouped.groupBy("_set", "business_id", "user_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.col("_rows") - 1).alias("_extra"),
        *[F.sum(f).alias(f) for f in _ROW_FLAGS],
    )
    merchants = companies.select(F.col("company_id").alias("business_id")).distinct()
    buyers = users.select("user_id").distinct()
    labelled = per_key.join(
        merchants.withColumn("_known_business", F.lit(True)), "business_id", "left"
    ).join(buyers.withColumn("_known_user", F.lit(True)), "user_id", "left")

    def rows_of(set_id, value=F.col("_rows"), also=F.lit(True)):
        return F.sum(F.when((F.col("_set") == set_id) & also, value))

    totals = labelled.agg(
        rows_of(_ALL).alias("all_rows"),
        rows_of(_BY_ROW_COPY, F.col("_extra")).alias("repeated_rows"),
        *[rows_of(_ALL, F.col(f)).alias(f) for f in _ROW_FLAGS],
        rows_of(_BY_BUSINESS, also=F.col("_known_business").isNull()).alias("unknown_business"),
        rows_of(_BY_USER, also=F.col("_known_user").isNull()).alias("unknown_user"),
    )
    row_checks = [c for c in CHECKS if c != "unmatched_item"]
    counts = totals.selectExpr(
        f"stack({len(row_checks)}, " + ", ".join(f"'{c}', {c}" for c in row_checks) + ") AS (check_name, row_count)"
    )

    items = (
        transactions.select(F.monotonically_increasing_id().alias("_row"), "product_ids")
        .select("_row", F.explode("product_ids").alias("_item"))
        .select("_row", basket_item_id(F.col("_item")).alias("_item_id"))
    )
    unmatched = unmatched_elements(items, products).agg(F.count_distinct("_row").alias("row_count"))

    report = counts.unionByName(unmatched.select(F.lit("unmatched_item").alias("check_name"), "row_count"))
    return report.select(
        "check_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
