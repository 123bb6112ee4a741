"""Readers for the source tables.

A *tables directory* holds one Parquet table per name, stored either as a
single ``<name>.parquet`` file or as a ``<name>.parquet`` folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.schemas import SOURCE_SCHEMAS

#: Input of one write task; Parquet input grows several times in memory.
TASK_BYTES = 256 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transactions_clean")


def read_transaction_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "transaction_updates")


def read_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "companies_clean")


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products_clean")


def read_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "users_combined")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a source table as a stream of appended Parquet files.

    The file stream source needs a folder: a table stored as one file is
    streamed from its parent folder with a file-name filter.  Files of any age
    are read: by default Spark skips those much older than the newest one seen,
    and a late delivery would be lost.  Without ``max_files_per_trigger`` a batch takes
    as many files as the session's shuffle partitions can hold, so that a large backlog
    arrives in several batches instead of overfilling one.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        reader = reader.option("maxBytesPerTrigger", tasks * TASK_BYTES)
    path = table_path(tables_dir, name)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
