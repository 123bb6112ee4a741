"""Appending streamed transactions to a day-partitioned fact table, exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from salesmart.functions.dates import as_date, sale_date
from salesmart.plans.fact_table import MERGED_LOAD, clustered_for_write, was_merged
from salesmart.sources.schemas import FACT_COLUMNS, FACT_DATE, FACT_LOAD, FACT_STORED
from salesmart.sources.store import cut_lineage

STREAMED_FACT = StructType(FACT_STORED.fields + [StructField(FACT_LOAD, IntegerType())])


def start_fact_table_stream(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add each micro-batch to the fact table under ``txn_date=<day>/load_id=<batch>``.

    A batch is clustered like a full build (range-partitioned and sorted on
    day, merchant, id) and written with dynamic partition overwrite of its own
    ``(day, load_id)`` partitions.  If a batch is replayed after a stop, it
    rewrites exactly the partitions it wrote before, so every row lands once.

    Updates can be merged into the table while the stream is stopped.  A payment whose
    correction is already stored is left out when it arrives later or again.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *FACT_COLUMNS,
            F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
            sale_date("timestamp").alias(FACT_DATE),
            F.lit(batch_id).cast("int").alias(FACT_LOAD),
        )
        if was_merged(batch.sparkSession, target):
            low, high = rows.agg(F.min("transaction_id"), F.max("transaction_id")).first()
            corrected = (
                batch.sparkSession.read.schema(STREAMED_FACT)
                .parquet(target)
                .where((F.col(FACT_LOAD) == MERGED_LOAD) & F.col("loaded_at").isNotNull())
                .where(F.col("transaction_id").between(low, high))
            )
            rows = rows.join(corrected.select("transaction_id"), "transaction_id", "left_anti")
        (
            clustered_for_write(rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(FACT_DATE, FACT_LOAD)
            .parquet(target)
        )

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_streamed_fact_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(STREAMED_FACT).parquet(target).select(*FACT_COLUMNS)


COMPACTED_LOAD = -1


def compact_streamed_days(spark: SparkSession, target: str, days: list, last_committed: int) -> None:
    """Rewrite the committed loads of each listed day as one load, leaving fewer, larger files.

    A stream adds one ``load_id`` folder per day and micro-batch.  For each
    day, the rows of loads up to ``last_committed`` (the last batch id the
    stream committed, e.g. ``query.lastProgress["batchId"]``) move to load
    ``-1``, re-clustered by merchant; later loads keep their own folders, so a
    batch replayed after a stop still replaces exactly what it wrote.  The
    day's rows are checkpointed before Spark overwrites the day folder, and
    a rerun with the same arguments leaves the same rows.  Run it while the
    stream writing ``target`` is stopped: the overwrite of a day would
    otherwise race a batch being added to that day.  Each day is one
    overwrite, so this is meant for the recent days a stream keeps adding
    to (a ``None`` day stands for the NULL-timestamp partition).
    """
    table = spark.read.schema(STREAMED_FACT).parquet(target)
    view = f"streamed_fact_{uuid.uuid4().hex}"
    rows_view = f"{view}_rows"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} USING parquet OPTIONS (path '{target}')")
    columns = ", ".join(FACT_COLUMNS + ["loaded_at", FACT_LOAD])
    try:
        for day in days:
            same_day = F.col(FACT_DATE).isNull() if day is None else F.col(FACT_DATE) == F.lit(as_date(day))
            spec = "NULL" if day is None else f"DATE'{as_date(day).isoformat()}'"
            rows = table.where(same_day).withColumn(
                FACT_LOAD,
                F.when(F.col(FACT_LOAD) <= last_committed, F.lit(COMPACTED_LOAD)).otherwise(F.col(FACT_LOAD)),
            )
            # Ranges of (load, merchant, id) split a large day over several tasks.
            keys = [FACT_LOAD, "business_id", "transaction_id"]
            ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
            cut_lineage(ordered).createOrReplaceTempView(rows_view)
            spark.sql(
                f"INSERT OVERWRITE TABLE {view} PARTITION ({FACT_DATE} = {spec}, {FACT_LOAD}) "
                f"SELECT {columns} FROM {rows_view}"
            )
    finally:
        spark.catalog.dropTempView(view)
        spark.catalog.dropTempView(rows_view)
