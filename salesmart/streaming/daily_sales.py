"""Running daily approved sales over a stream of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import sale_date
from salesmart.functions.money import money
from salesmart.operators.transactions import approved
from salesmart.sources.schemas import DAILY_SALES


def running_daily_totals(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of approved sales per calendar day.

    No watermark: a late row of any age is added to its own day.  The state
    holds one exact decimal sum per calendar day, so it is bounded by the
    calendar rather than by the volume of the stream.
    """
    return (
        approved(stream)
        .groupBy(sale_date("timestamp").alias("sale_date"))
        .agg(F.sum(money("amount")).alias("_total"))
        .select("sale_date", F.col("_total").cast("double").alias("total_sales"))
    )


def start_daily_sales_stream(
    stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the stored daily totals at ``target`` current while rows arrive.

    Each micro-batch emits the complete totals (one row per day) from the
    checkpointed state and replaces the stored table with them.  A replayed
    batch after a restart emits the same totals again, so the table never
    double counts or loses a row.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(target)

    writer = (
        running_daily_totals(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_streamed_totals(spark, target: str) -> DataFrame:
    return spark.read.schema(DAILY_SALES).parquet(target)
