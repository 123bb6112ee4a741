"""The day-partitioned fact table: build, pruned reads and merges of corrections.

Layout: ``<path>/txn_date=<day>/part-*.parquet`` with NULL timestamps under
Spark's default partition name.  Rows are range-partitioned on
``(txn_date, business_id, transaction_id)`` and sorted the same way inside
each task, so each merchant's rows of a day sit together in few files with
tight min/max statistics; a merchant holding a large share of a day is split
across several files by the trailing id key instead of landing in one task.
A nullable ``loaded_at`` column records the version time of merged
corrections (NULL for rows of the initial load); readers drop it.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from salesmart.functions.dates import as_date, sale_date, utc_today
from salesmart.operators.transactions import dedupe_transactions
from salesmart.operators.updates import latest_versions
from salesmart.sources.schemas import (
    FACT_COLUMNS,
    FACT_DATE,
    FACT_LOAD,
    FACT_STORED,
    FACT_VERSION,
    TRANSACTION_COLUMNS,
)
from salesmart.sources.store import cut_lineage, is_complete, path_exists
from salesmart.sources.tables import TASK_BYTES

_CLUSTER_KEYS = [FACT_DATE, "business_id", "transaction_id"]


def input_bytes(rows: DataFrame) -> int:
    """Bytes of the files that ``rows`` is computed from; 0 if it reads none."""
    spark = rows.sparkSession
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    jvm = spark.sparkContext._jvm
    paths = {file.rsplit("/", 1)[0] if "/part-" in file else file for file in rows.inputFiles()}
    found = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name)) for name in paths]
    return sum(path.getFileSystem(hadoop).getContentSummary(path).getLength() for path in found)


def _ranges(rows: DataFrame, partitions: int | None, task_bytes: int) -> DataFrame:
    """Range-partition rows on (day, merchant, id).

    Without ``partitions`` the number of write tasks follows the data.  A build
    whose input exceeds ``task_bytes`` per shuffle partition gets one task for each
    ``task_bytes``.  A smaller one starts at the session's shuffle parallelism, and
    adaptive execution merges neighbouring ranges, so a small merge or micro-batch
    does not schedule thousands of tasks.
    """
    if partitions is None:
        needed = math.ceil(input_bytes(rows) / task_bytes)
        usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitions = needed if needed > usual else None
    return rows.repartitionByRange(partitions, *_CLUSTER_KEYS) if partitions else rows.repartitionByRange(*_CLUSTER_KEYS)


def clustered_for_write(
    rows: DataFrame, partitions: int | None = None, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Range-partition (see :func:`_ranges`) and sort rows on (day, merchant, id) for writing."""
    return _ranges(rows, partitions, task_bytes).sortWithinPartitions(*_CLUSTER_KEYS)


def _fact_rows(transactions: DataFrame) -> DataFrame:
    version = F.col(FACT_VERSION) if FACT_VERSION in transactions.columns else F.lit(None).cast(TimestampNTZType())
    return transactions.select(
        *FACT_COLUMNS, version.alias(FACT_VERSION), sale_date("timestamp").alias(FACT_DATE)
    )


def scan_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with the ``loaded_at`` and ``txn_date`` helper columns."""
    return spark.read.schema(FACT_STORED).parquet(path)


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """The fact table as its ten public columns."""
    return scan_fact_table(spark, path).select(*FACT_COLUMNS)


def store_fact_table(
    transactions: DataFrame, path: str, partitions: int | None = None, dedupe: bool = False
) -> None:
    """Replace the fact table at ``path`` with ``transactions``.

    No row is filtered: repeated and declined rows are stored as they are.  With
    ``dedupe`` double deliveries are collapsed first; copies share a day, merchant and id,
    so they meet in the shuffle of the write and need none of their own.
    ``partitions`` fixes the number of write tasks; by default adaptive
    execution sizes them from the data.
    """
    rows = _fact_rows(transactions)
    if dedupe:  # a task keeps its rows twice, to compare and to sort them
        single = dedupe_transactions(_ranges(rows, partitions, TASK_BYTES // 2), [FACT_VERSION, FACT_DATE])
        rows = single.select(*FACT_STORED.names).sortWithinPartitions(*_CLUSTER_KEYS)
    else:
        rows = clustered_for_write(rows, partitions)
    rows.write.mode("overwrite").partitionBy(FACT_DATE).parquet(path)


def write_fact_table(
    transactions: DataFrame, path: str, partitions: int | None = None, dedupe: bool = False
) -> DataFrame:
    """Replace the fact table at ``path`` (see :func:`store_fact_table`); return it read back."""
    store_fact_table(transactions, path, partitions, dedupe)
    return read_fact_table(transactions.sparkSession, path)


def _date_filter(col: Column, dates: list) -> Column:
    """``col`` is one of ``dates``; a ``None`` entry matches the NULL date."""
    real = [as_date(d) for d in dates if d is not None]
    cond = col.isin(real) if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | col.isNull()
    return cond


def only_days(scan: DataFrame, dates: list) -> DataFrame:
    """Rows of the listed days of a fact-table scan; prunes partitions at planning time."""
    return scan.where(_date_filter(F.col(FACT_DATE), dates))


def read_fact_days(spark: SparkSession, path: str, dates: list) -> DataFrame:
    """Fact rows of the listed days only."""
    return only_days(scan_fact_table(spark, path), dates)


def recent_transactions_pruned(
    spark: SparkSession, path: str, as_of=None, days: int = 30
) -> DataFrame:
    """The look-back read from the fact table, scanning only qualifying day partitions.

    The bound is a literal on the partition column, so the scan lists and
    reads only days on or after it; the NULL-timestamp partition is skipped.
    """
    bound = as_date(as_of if as_of is not None else utc_today()) - dt.timedelta(days=days)
    return (
        scan_fact_table(spark, path)
        .where(F.col(FACT_DATE) >= F.lit(bound))
        .select(*FACT_COLUMNS)
    )


def empty_partitions(spark: SparkSession, path: str, dates: list, schema: StructType = FACT_STORED) -> None:
    """Replace the listed day partitions with nothing, through Spark's static overwrite."""
    if not dates:
        return
    view = f"fact_{uuid.uuid4().hex}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING parquet OPTIONS (path '{path}')")
    nothing = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
        if field.name != FACT_DATE
    )
    try:
        for day in dates:
            spec = "NULL" if day is None else f"DATE'{as_date(day).isoformat()}'"
            spark.sql(
                f"INSERT OVERWRITE TABLE {view} PARTITION ({FACT_DATE} = {spec}) "
                f"SELECT {nothing} WHERE false"
            )
    finally:
        spark.catalog.dropTempView(view)


def append_to_fact_table(transactions: DataFrame, path: str, partitions: int | None = None) -> None:
    """Add rows to the stored fact table; the files already there stay as they are.

    What is added is often a small part of the files it is read from, so their size says
    nothing: without ``partitions`` adaptive execution sizes the write tasks.
    """
    rows = clustered_for_write(_fact_rows(transactions), partitions, task_bytes=math.inf)
    rows.write.mode("append").partitionBy(FACT_DATE).parquet(path)


# A merge is staged inside the table's folder; Spark's readers skip names that begin with "_".
# Of the staged rows, "change" is 1 for those that enter the table, -1 for those that leave it.
_CHANGE = "change"
# In a table that a stream fills, rows keep their load, and merged versions go to MERGED_LOAD.
_STAGED = StructType(
    [*FACT_STORED.fields, StructField(FACT_LOAD, IntegerType()), StructField(_CHANGE, IntegerType())]
)
MERGED_LOAD = -1


def _staged_rows(path: str) -> str:
    return f"{path.rstrip('/')}/_merge/rows"


def _staged_days(path: str) -> str:
    return f"{path.rstrip('/')}/_merge/days"


def _write_staged_days(spark: SparkSession, path: str, days: list) -> None:
    listed = spark.createDataFrame([(day,) for day in days], f"{FACT_DATE} date")
    listed.coalesce(1).write.mode("overwrite").parquet(_staged_days(path))


def was_merged(spark: SparkSession, path: str) -> bool:
    """True if updates were ever merged into the table."""
    return path_exists(spark, _staged_days(path))


def merged_days(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the days of an unfinished merge, before and after it."""
    staged = spark.read.schema(_STAGED).parquet(_staged_rows(path))
    return staged.where(F.col(_CHANGE) <= 0).drop(_CHANGE), staged.where(F.col(_CHANGE) >= 0).drop(_CHANGE)


def merged_changes(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Rows that leave and rows that enter the table in an unfinished merge."""
    staged = spark.read.schema(_STAGED).parquet(_staged_rows(path))
    return staged.where(F.col(_CHANGE) < 0).drop(_CHANGE), staged.where(F.col(_CHANGE) > 0).drop(_CHANGE)


def has_loads(spark: SparkSession, path: str) -> bool:
    """True for a table that a stream fills, with a partition for each day and load."""
    return FACT_LOAD in scan_fact_table(spark, path).columns


def replace_days_by_load(rows: DataFrame, path: str, days: list) -> None:
    """Replace each listed day, with all its loads, by the rows of that day.

    ``rows`` must be stored elsewhere.  Each day is one overwrite, which also clears loads and
    days that are left without rows.
    """
    spark = rows.sparkSession
    view = f"fact_{uuid.uuid4().hex}"
    columns = ", ".join([*FACT_COLUMNS, FACT_VERSION, FACT_LOAD])
    keys = [FACT_LOAD, "business_id", "transaction_id"]
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING parquet OPTIONS (path '{path}')")
    try:
        for day in days:
            spec = "NULL" if day is None else f"DATE'{as_date(day).isoformat()}'"
            of_day = only_days(rows, [day]).repartitionByRange(*keys).sortWithinPartitions(*keys)
            of_day.createOrReplaceTempView(f"{view}_rows")
            spark.sql(
                f"INSERT OVERWRITE TABLE {view} PARTITION ({FACT_DATE} = {spec}, {FACT_LOAD}) "
                f"SELECT {columns} FROM {view}_rows"
            )
    finally:
        spark.catalog.dropTempView(view)
        spark.catalog.dropTempView(f"{view}_rows")


def finish_merge(
    spark: SparkSession,
    path: str,
    follow: Callable[[list], None] | None = None,
) -> list:
    """Put a completely staged merge in place; return its days, or none if nothing is staged.

    The staged rows are the whole new content of the listed days.  Each staged file holds a
    range of days and merchants, so they are copied without a shuffle.  ``follow(days)`` brings
    tables up to date that depend on this one.  Only then is the merge finished: a stop at
    any point, even with a day's folder missing, is made good by running this again.
    """
    if not is_complete(spark, _staged_days(path)):
        return []
    # One row per calendar day at most: a bounded list.
    days = [r[FACT_DATE] for r in spark.read.schema(f"{FACT_DATE} date").parquet(_staged_days(path)).collect()]
    if not days:
        return []
    _, rows = merged_days(spark, path)
    if has_loads(spark, path):
        replace_days_by_load(rows, path, days)
    else:
        present = {r[FACT_DATE] for r in rows.select(FACT_DATE).distinct().collect()}
        empty_partitions(spark, path, [d for d in days if d not in present])
        (
            rows.drop(FACT_LOAD)
            .sortWithinPartitions(*_CLUSTER_KEYS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(FACT_DATE)
            .parquet(path)
        )
    if follow:
        follow(days)
    _write_staged_days(spark, path, [])
    return days


def merge_into_fact_table(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    partitions: int | None = None,
    follow: Callable[[list], None] | None = None,
) -> list:
    """Upsert corrected and late payments into the stored fact table.

    Each id keeps the version with the greatest ``loaded_at`` among its stored rows
    (an original row counts as oldest) and the updates; a stored newer version is never
    overwritten by an older one.  If an id has rows of several versions, only the newest
    stay.  Only day partitions that lose or gain a row are rewritten.  Their new rows are
    staged first, and a merge that was stopped after that is finished by the next one.
    Re-applying the same updates finds nothing to change and writes nothing.

    Tables that depend on this one are brought up to date by ``follow(days)``, which runs
    once for each merge (see :func:`finish_merge`); merge such a table always with it.

    A table that a stream fills can be merged into as well, while that stream is stopped.

    Ids rise with arrival, so the stored table is only searched between the lowest and
    the highest updated id, which skips the files of older payments.

    Returns the rewritten days (``None`` for the NULL-timestamp partition), including
    those of an earlier merge that was finished.
    """
    finished = finish_merge(spark, path, follow)
    winners = cut_lineage(latest_versions(updates))
    low, high = winners.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    if low is None:
        return finished
    stored = scan_fact_table(spark, path)
    current = (
        stored.where(F.col("transaction_id").between(low, high))
        .select("transaction_id", FACT_VERSION, FACT_DATE, "business_id")
        .join(winners.select("transaction_id"), "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            F.max(FACT_VERSION).alias("_newest"),
            (F.max(F.col(FACT_VERSION).isNull()).cast("int") + F.count_distinct(FACT_VERSION)).alias("_versions"),
            F.collect_set(F.struct(FACT_DATE, "business_id")).alias("_places"),
        )
    )
    decided = winners.join(current, "transaction_id", "left").withColumn(
        "_wins", F.col("_newest").isNull() | (F.col("_newest") < F.col(FACT_VERSION))
    )
    changes = cut_lineage(decided.where(F.col("_wins") | (F.col("_versions") > 1)))
    touched = (
        changes.select(F.explode("_places").alias("_place"))
        .select(F.col(f"_place.{FACT_DATE}").alias("d"))
        .unionByName(changes.where("_wins").select(sale_date("timestamp").alias("d")))
        .distinct()
    )
    # One row per calendar day at most: a bounded list.
    days = [r["d"] for r in touched.collect()]
    if not days:
        return finished

    # Of a changed id nothing stored stays, or its newest version if that beats the update.
    # A mark with the id, day and merchant of its stored rows says so.  It meets them in the
    # shuffle that puts the days in order, so they are shuffled once, however many ids change.
    marks = changes.select(
        "transaction_id",
        F.explode("_places").alias("_place"),
        F.when(~F.col("_wins"), F.col("_newest")).alias(FACT_VERSION),
    ).select("transaction_id", "_place.*", FACT_VERSION)
    streamed = FACT_LOAD in stored.columns
    load = F.col(FACT_LOAD) if streamed else F.lit(None).cast("int").alias(FACT_LOAD)
    old = only_days(stored, days).select(*FACT_STORED.names, load, F.lit(0).alias(_CHANGE))
    fresh = _fact_rows(changes.where("_wins").select(*TRANSACTION_COLUMNS, FACT_VERSION))
    fresh = fresh.withColumn(FACT_LOAD, F.lit(MERGED_LOAD if streamed else None).cast("int"))
    rows = old.unionByName(fresh.withColumn(_CHANGE, F.lit(1))).unionByName(marks, allowMissingColumns=True)

    is_mark, place = F.col(_CHANGE).isNull(), Window.partitionBy(*_CLUSTER_KEYS)
    stays = F.coalesce(F.col(FACT_VERSION) == F.col("_stays"), F.lit(False))
    staged = (
        clustered_for_write(rows, partitions)
        .withColumn("_marked", F.max(is_mark).over(place))
        .withColumn("_stays", F.max(F.when(is_mark, F.col(FACT_VERSION))).over(place))
        .where(~is_mark)
        .withColumn(_CHANGE, F.when((F.col(_CHANGE) == 0) & F.col("_marked") & ~stays, -1).otherwise(F.col(_CHANGE)))
        .drop("_marked", "_stays")
    )
    staged.write.mode("overwrite").parquet(_staged_rows(path))
    _write_staged_days(spark, path, days)
    finish_merge(spark, path, follow)
    return list({*finished, *days})
