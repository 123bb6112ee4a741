"""Applying late and corrected payments to the fact table as they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans.fact_table import merge_into_fact_table


def start_updates_stream(
    spark: SparkSession,
    updates: DataFrame,
    fact_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of updates into the stored fact table.

    The merge keeps, per payment, the version with the greatest ``loaded_at``
    seen so far, so a batch carrying an older version than one already
    applied changes nothing, and a batch replayed after a restart is a no-op.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        merge_into_fact_table(batch.sparkSession, fact_path, batch)

    writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
