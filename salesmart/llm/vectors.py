"""Embedding columns as numpy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor infinite nor NaN entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """An Arrow list column, whose rows all have ``width`` entries, as one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def scaled(vectors: pa.Array, width: int, factor: int, limit: int) -> np.ndarray:
    """``floor(factor * entry)`` of each entry in double precision, as 64-bit integers.

    Larger numbers than ``limit`` would overflow later sums and are an error.
    """
    numbers = np.floor(matrix(vectors, width).astype(np.float64) * factor)
    if np.abs(numbers).max(initial=0) > limit:
        raise ValueError(f"vector entries beyond {limit / factor:g} are not supported")
    return numbers.astype(np.int64)


def column_totals(rows: DataFrame, totals_of) -> list[int]:
    """Exact totals over all rows of what ``totals_of`` gives for each Arrow batch.

    It returns a fixed number of integers per batch.  Each task adds up its own, so a task
    hands on that many rows; an empty table gives an empty list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            if batch.num_rows:
                own = np.asarray(totals_of(batch)).astype(object)
                totals = own if totals is None else totals + own
        if totals is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(totals)), pa.int32()), pa.array(totals.tolist(), pa.decimal128(38, 0))],
                names=["place", "total"],
            )

    partial = rows.mapInArrow(run, "place int, total decimal(38, 0)")
    summed = partial.groupBy("place").agg(F.sum("total").cast("decimal(38, 0)").alias("total"))
    return [int(row.total) for row in summed.orderBy("place").collect()]
