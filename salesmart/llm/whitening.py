"""Whitened principal components of embeddings, from exact covariances.

Covariances come from variances alone: the covariance of two dimensions is half of what
the variance of their sum exceeds their two variances by.  So tasks only add up squares,
of every dimension and of every sum of two.  Entries become whole numbers first and are
centred on the whole number next to their mean before they are squared.  The part of the
mean that is left is taken into account exactly, so no digit is lost for any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.vectors import column_totals, complete, scaled
from salesmart.sources.store import cut_lineage

#: Largest whole number of an entry: sums of squares of a block of rows fit 64 bits.
LARGEST = 1 << 25
BLOCK_ROWS = 1 << 8
RESULT = (
    "vec_id long, component int, n long, deviation decimal(38, 0), "
    "whitened double, explained double, identity_error double"
)


def _pairs(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Both dimensions of each pair, each dimension with itself included."""
    return np.triu_indices(dimensions)


def _squares(x: np.ndarray) -> np.ndarray:
    """Sum of squares of each dimension and, for two different ones, of their sum."""
    total = 0
    for at in range(0, len(x), BLOCK_ROWS):
        columns = np.ascontiguousarray(x[at : at + BLOCK_ROWS].T)
        own = [np.einsum("ij,ij->i", s, s) for s in (columns[i:] + columns[i] for i in range(len(columns)))]
        total = np.concatenate(own).astype(object) + total
    first, second = _pairs(x.shape[1])
    return np.where(first == second, total // 4, total)  # a dimension was added to itself


def covariance(squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """Covariances, each rounded once, from the exact totals of :func:`_squares`.

    ``rest`` is what the sum of each dimension keeps after centring on a whole number.
    """
    first, second = (ends.tolist() for ends in _pairs(len(rest)))
    # n * n times each variance, of one dimension or of the sum of two
    spread = {
        (i, j): n * total - (rest[i] + (rest[j] if i != j else 0)) ** 2
        for i, j, total in zip(first, second, squares)
    }
    out = np.empty((len(rest), len(rest)))
    for (i, j), both in spread.items():
        twice = 2 * both if i == j else both - spread[i, i] - spread[j, j]
        out[i, j] = out[j, i] = twice / (2 * n * n)
    return out


def _projected(centre: np.ndarray, rest: list[int], n: int, axes: np.ndarray, factor: int):
    """Task function: exact squared deviation and whitened components of each vector."""
    rests = np.array(rest, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = scaled(batch.column("vector"), len(centre), factor, LARGEST) - centre
            # The sum of (n x - rest)^2, multiplied out so that only a few numbers per row are long ones.
            squares = (x * x).sum(axis=1).astype(object)
            crossed = sum((x[:, i].astype(object) * r for i, r in enumerate(rests) if r), np.zeros(len(x), object))
            deviation = n * n * squares - 2 * n * crossed + int((rests * rests).sum())
            whitened = (x - np.array([r / n for r in rest])) @ axes
            offsets = pa.array(np.arange(0, whitened.size + 1, axes.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array(deviation.tolist(), pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel())),
                ],
                names=["vec_id", "deviation", "whitened"],
            )

    return run


def _identity_error(projected: DataFrame, components: int) -> float:
    """Largest entry by which the covariance of the whitened values misses the identity."""
    values = [F.col("whitened")[i] for i in range(components)]
    means = projected.agg(*(F.avg(v) for v in values)).first()
    centred = [v - F.lit(m) for v, m in zip(values, means)]
    pairs = list(combinations_with_replacement(range(components), 2))
    found = projected.agg(*(F.avg(centred[i] * centred[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found))


def whiten(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 8,
    factor: int = 1024,
) -> DataFrame:
    """The first ``components`` whitened components of every vector, one row for each.

    Columns: ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    Entries count as ``floor(factor * entry)``.  ``n`` is the number of vectors, and
    ``deviation`` is ``n * n`` times the squared distance of a vector from the mean.
    ``whitened`` has mean 0 and variance 1; ``explained`` is the component's share of the
    variance, and ``identity_error`` measures how far the covariance of the whitened values
    is from the identity.

    Vectors with a null, NaN or infinite entry get no row, nor do those of another length
    than most (the shortest of equally frequent lengths).  Repeated rows count and are
    returned each time.  Components without variance are left out, so equal vectors, a
    single one or none give an empty result.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    vector = F.col(vector_column)
    usable = embeddings.where(complete(vector) & (F.size(vector) > 0)).select(
        F.col(id_column).cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector")
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not lengths:
        return spark.createDataFrame([], RESULT)
    width, n = lengths["length"], lengths["count"]
    usable = usable.where(F.size("vector") == width)

    def numbers(batch: pa.RecordBatch) -> np.ndarray:
        return scaled(batch.column("vector"), width, factor, LARGEST)

    sums = column_totals(usable.select("vector"), lambda batch: numbers(batch).sum(axis=0))
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * c for s, c in zip(sums, centre.tolist())]
    squares = column_totals(usable.select("vector"), lambda batch: _squares(numbers(batch) - centre))
    values, vectors = np.linalg.eigh(covariance(squares, rest, n))
    values, vectors = values[::-1], vectors[:, ::-1]
    found = int((values[:components] > values[0] * width * np.finfo(float).eps).sum())
    if not found:
        return spark.createDataFrame([], RESULT)
    axes = vectors[:, :found] / np.sqrt(values[:found])
    projected = cut_lineage(
        usable.mapInArrow(
            _projected(centre, rest, n, axes, factor), "vec_id long, deviation decimal(38, 0), whitened array<double>"
        )
    )
    shares = F.array(*(F.lit(float(v / values.sum())) for v in values[:found]))
    return projected.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(_identity_error(projected, found)).alias("identity_error"),
    )
