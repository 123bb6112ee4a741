"""K-means over whole numbers with a distance matrix that is kept up to date.

Vectors become integers, so every sum is exact and a rerun gives the same clusters on any
number of machines.  The distance of a vector ``x`` to a centroid ``c`` is
``x.x - 2 x.c + c.c``.  The products ``x.c`` with all centroids are stored with the vector.
When a centroid moves, only its components that changed are multiplied and added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.vectors import column_totals, complete, matrix, scaled
from salesmart.sources.store import replace_table, run_folder

#: Largest whole number of a component: squares of differences over many dimensions fit 64 bits.
LARGEST = 1 << 26
STATE = "vec_id long, x array<int>, products array<long>, cluster int, distance long"


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def _moved(old: np.ndarray, new: np.ndarray):
    """Task function: update the products by the components that changed, then assign again."""
    changes = [(j, at, (new[j] - old[j])[at]) for j in range(len(new)) if len(at := np.flatnonzero(new[j] != old[j]))]
    lengths = (new * new).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), new.shape[1]).astype(np.int64)
            products = matrix(batch.column("products"), len(new)).copy()
            for j, at, change in changes:
                products[:, j] += x[:, at] @ change
            apart = lengths - 2 * products
            cluster = apart.argmin(axis=1)  # the first of equals
            distance = apart[np.arange(len(x)), cluster] + (x * x).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("x"),
                    _lists(products, pa.int64()),
                    pa.array(cluster, pa.int32()),
                    pa.array(distance, pa.int64()),
                ],
                names=["vec_id", "x", "products", "cluster", "distance"],
            )

    return run


def _cluster_sums(clusters: int, dimensions: int):
    """Per cluster: number of vectors, then the sum of each component."""

    def totals(batch: pa.RecordBatch) -> np.ndarray:
        x = matrix(batch.column("x"), dimensions).astype(np.int64)
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        np.add.at(sums, batch.column("cluster").to_numpy(), np.insert(x, 0, 1, axis=1))
        return sums.ravel()

    return totals


def _integers(dimensions: int, factor: int, clusters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(batch.column("vector"), dimensions, factor, LARGEST)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    _lists(x, pa.int32()),
                    _lists(np.zeros((len(x), clusters), np.int64), pa.int64()),
                    pa.array(np.zeros(len(x)), pa.int32()),
                    pa.array(np.zeros(len(x)), pa.int64()),
                ],
                names=["vec_id", "x", "products", "cluster", "distance"],
            )

    return run


def cluster_vectors(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimensions: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    factor: int = 256,
    seed: int = 2,
) -> DataFrame:
    """The cluster of every vector, after ``rounds`` updates of the centroids.

    Columns: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.
    Components count as ``floor(factor * component)``.  The first centroids are the vectors
    whose ids have the smallest hashes; of equally near centroids the first wins, and a
    centroid without vectors stays.  Distances are squared; the inertia is their sum.

    Vectors with another number of components, or with a null, NaN or infinite one, get no
    row.  Repeated rows count and are returned each time.  A null id is kept but never gives
    a first centroid.  With fewer usable ids than ``clusters`` there are fewer centroids,
    and without any the result is empty.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vector = F.col(vector_column)
    kept = embeddings.where(complete(vector) & (F.size(vector) == dimensions)).select(
        F.col(id_column).cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector")
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id IS NOT NULL").orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(np.array([row.vector for row in first]).reshape(-1, dimensions) * factor).astype(np.int64)
    count = len(centroids)
    if not count:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    folder = run_folder(spark, "vector_clusters")
    state = kept.mapInArrow(_integers(dimensions, factor, count), STATE)
    before = np.zeros_like(centroids)  # all products with it are 0
    for turn in range(rounds + 1):
        # The state is read from one folder and written to the other, so two versions exist at most.
        state = replace_table(state.mapInArrow(_moved(before, centroids), STATE), f"{folder}/state-{turn % 2}")
        before = centroids
        if turn < rounds:
            sums = np.array(column_totals(state, _cluster_sums(count, dimensions)), object).reshape(count, -1)
            centroids = np.array(
                [[s // own[0] for s in own[1:]] if own[0] else old for own, old in zip(sums, before.tolist())], np.int64
            )
    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [
        (j, inertia.get(j, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for j, c in enumerate(centroids.tolist())
    ]
    table = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid, so its size does not depend on the data.
    return state.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
