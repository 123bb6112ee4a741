"""Helpers that several text operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.sources.store import cut_lineage
from salesmart.sources.tables import table_path

#: A word: a run of characters other than space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"

#: Average rows of a bucket in which rows of a group are numbered together.
BUCKET_ROWS = 10_000

#: Rows that are sent to every executor at most; larger tables are joined by a shuffle.
BROADCAST_ROWS = 100_000


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder it was loaded from.

    This serves sessions whose workers start in another folder.  On a cluster the package
    is shipped with the job, and a folder that a machine does not have does no harm.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` stored and marked for broadcast if it has at most ``rows`` (slim) rows.

    Above that the join shuffles both sides and adaptive execution splits hot keys.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored


def running_totals(
    df: DataFrame, group: str, bucket: str, order: list[str], amount: Column, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before each row of its ``group``.

    Rows are ordered by (``bucket``, ``order``).  Only rows of one bucket are sorted
    together, and only one total per bucket is summed over the group, so a group with
    a large share of all rows is spread over as many tasks as it has buckets.
    ``df`` is read twice and must be stored; ``group`` and ``bucket`` must not be null.
    """
    totals = df.groupBy(group, bucket).agg(F.sum(amount).alias("_bucket_total"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col(group).alias("_group"),
        F.col(bucket).alias("_bucket"),
        F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_before"),
    )
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("_inside", F.sum(amount).over(inside) - amount)
        .join(before, (F.col(group) == F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_inside", "_group", "_bucket", "_before")
    )
