"""Extending the tax-inclusive product-line table as transactions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.tax import DEFAULT_RATE
from salesmart.operators.products import TAXED_LINE_COLUMNS, transaction_lines_with_tax


def start_lines_with_tax_stream(
    stream: DataFrame,
    products: DataFrame,
    target: str,
    checkpoint: str,
    rate=DEFAULT_RATE,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append the lines of each arriving approved payment to the line table.

    The basket expansion and the stream-static join with the catalogue are
    the same plan as the batch table.  The Parquet file sink records every
    committed batch in its own log, which makes the appends exactly once
    across restarts; readers of ``target`` see only committed files.
    """
    lines = transaction_lines_with_tax(stream, products, rate)
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_streamed_lines(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*TAXED_LINE_COLUMNS)
