"""Declared schemas of the source tables and column orders of derived tables.

Sources are read with these schemas rather than inferred ones, so that a file
with an extra or re-typed column fails loudly instead of silently changing a
report.  Timestamps are ``timestamp_ntz`` holding UTC wall-clock time, which
makes calendar days independent of the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The ten transaction columns in source order.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "card_id",
    "business_id",
    "timestamp",
    "amount",
    "declined",
    "product_ids",
    "user_id",
    "lat",
    "longitude",
]

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("card_id", StringType()),
        StructField("business_id", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("amount", DoubleType()),
        StructField("declined", LongType()),
        StructField("product_ids", ArrayType(StringType())),
        StructField("user_id", LongType()),
        StructField("lat", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

TRANSACTION_UPDATES = StructType(
    TRANSACTIONS.fields + [StructField("loaded_at", TimestampNTZType())]
)

COMPANIES = StructType(
    [
        StructField("company_id", LongType()),
        StructField("company_name", StringType()),
        StructField("country", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("name", StringType()),
        StructField("price", DoubleType()),
    ]
)

USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("name", StringType()),
        StructField("surname", StringType()),
        StructField("email", StringType()),
    ]
)

SOURCE_SCHEMAS = {
    "transactions_clean": TRANSACTIONS,
    "transaction_updates": TRANSACTION_UPDATES,
    "companies_clean": COMPANIES,
    "products_clean": PRODUCTS,
    "users_combined": USERS,
}

# Column order of the stored fact table.
FACT_COLUMNS = [
    "transaction_id",
    "business_id",
    "card_id",
    "user_id",
    "product_ids",
    "amount",
    "timestamp",
    "declined",
    "lat",
    "longitude",
]

# Physical helper columns of the fact table: the day partition, the load that
# wrote a streamed partition, and the version time of a merged correction.
FACT_DATE = "txn_date"
FACT_LOAD = "load_id"
FACT_VERSION = "loaded_at"

FACT_STORED = StructType(
    [TRANSACTIONS[c] for c in FACT_COLUMNS]
    + [StructField(FACT_VERSION, TimestampNTZType()), StructField(FACT_DATE, DateType())]
)

# Column order of the re-dated copy: the timestamp moves to the end.
REDATED_COLUMNS = [c for c in TRANSACTION_COLUMNS if c != "timestamp"] + ["timestamp"]

DAILY_SALES = StructType(
    [StructField("sale_date", DateType()), StructField("total_sales", DoubleType())]
)
