"""Sessions of payment attempts per card, kept current while payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import timestamp_literal
from salesmart.sources.schemas import FACT_LOAD

SESSION_GAP = "30 minutes"
_SLICE = ["card_id", "slice"]
_FIGURES = "session_start timestamp_ntz, session_end timestamp_ntz, payments long, declines long"
_SLICES = f"card_id string, slice timestamp_ntz, {_FIGURES}, {FACT_LOAD} int"
_SEEN = f"transaction_id long, {FACT_LOAD} int, month date"


def _slices(payments: DataFrame, gap: str) -> DataFrame:
    """Payments of a card within one slice of the clock, which is as long as the gap.

    They always belong to the same session.  A card with very many payments is summed up
    before the shuffle, and leaves no more rows than the calendar has slices.
    """
    return payments.groupBy("card_id", F.window("timestamp", gap)["start"].alias("slice")).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("declined") == 1).alias("declines"),
    )


def start_card_sessions_stream(
    stream: DataFrame, target: str, checkpoint: str, gap: str = SESSION_GAP, trigger: dict | None = None
) -> StreamingQuery:
    """Add arriving payments to the stored card sessions at ``target``.

    Every batch adds what it changes in ``slices/load_id=<batch>``, and the ids of its payments
    in ``seen/load_id=<batch>``.  A repeated row has the same time, so only the ids of the
    batch's months are searched for payments that came before; no state grows in memory, and
    late payments of any age count.  A batch that runs again after a stop replaces its own
    folders and looks only at earlier ones, so nothing is lost or counted twice.

    Payments without a card or a time (1970-01-01 00:00:00 stands for none) are left out.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = F.col("card_id").isNotNull() & (F.col("timestamp") != timestamp_literal("1970-01-01 00:00:00"))
        payments = (
            batch.where(known)
            .select("transaction_id", "card_id", "timestamp", "declined")
            .dropDuplicates(["transaction_id"])
            .withColumn("month", F.trunc("timestamp", "month"))
        )
        seen = f"{target}/seen"
        if batch_id > 0:
            # One row per calendar month at most: a bounded list.
            months = [r.month for r in payments.select("month").distinct().collect()]
            earlier = spark.read.schema(_SEEN).parquet(seen)
            earlier = earlier.where((F.col(FACT_LOAD) < batch_id) & F.col("month").isin(months))
            payments = payments.join(earlier.select("transaction_id"), "transaction_id", "left_anti")
        _slices(payments, gap).write.mode("overwrite").parquet(f"{target}/slices/{FACT_LOAD}={batch_id}")
        ids = payments.select("transaction_id", "month").repartitionByRange("month", "transaction_id")
        ids.write.mode("overwrite").partitionBy("month").parquet(f"{seen}/{FACT_LOAD}={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_card_sessions(spark: SparkSession, target: str, gap: str = SESSION_GAP) -> DataFrame:
    """The sessions at ``target``: ``card_id, session_start, session_end, payments, declines``.

    A payment more than ``gap`` after the card's payment before it starts a new session.
    ``gap`` is the one that the stream runs with.
    """
    slices = (
        spark.read.schema(_SLICES)
        .parquet(f"{target}/slices")
        .groupBy(*_SLICE)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("payments").alias("payments"),
            F.sum("declines").alias("declines"),
        )
    )
    in_order = Window.partitionBy("card_id").orderBy("slice")
    starts = F.col("session_start") > F.lag("session_end").over(in_order) + F.expr(f"INTERVAL {gap}")
    return (
        slices.withColumn("_starts", F.coalesce(starts, F.lit(False)).cast("long"))
        .withColumn("_session", F.sum("_starts").over(in_order))
        .groupBy("card_id", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("payments").alias("payments"),
            F.sum("declines").alias("declines"),
        )
        .drop("_session")
    )
