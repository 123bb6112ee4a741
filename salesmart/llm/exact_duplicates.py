"""Groups of identical texts, found by composable fingerprints and confirmed by comparison.

The fingerprint of a text is a polynomial in its two-byte units, modulo two primes.
Fingerprints compose: the one of ``a + b`` is that of ``a`` shifted by the length of
``b`` plus that of ``b``.  A huge text is therefore hashed as independent chunks,
all in one matrix product, whose results are combined.

Only fingerprints are grouped.  Texts move once, for groups of two rows or more:
each is compared chunk by chunk with the text that its group keeps.  Large groups are
split into cells that each get a copy of the kept text, so no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.store import cut_lineage

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1812433253)
#: Units in a chunk: sums of 2**15 products of 16 and 31 bits stay below 2**62.
CHUNK_UNITS = 1 << 15
COMPARED_BYTES = 1 << 16
#: Members of a group that are compared in one task at most.
CELL_ROWS = 5000


def _descending_powers(base: int, prime: int) -> np.ndarray:
    powers = [1]
    for _ in range(CHUNK_UNITS - 1):
        powers.append(powers[-1] * base % prime)
    return np.array(powers[::-1], np.uint64)


POWERS = tuple(_descending_powers(b, p) for b, p in zip(BASES, PRIMES))


def combine(left: tuple[int, int], right: tuple[int, int], right_units: int) -> tuple[int, int]:
    """Fingerprint of two adjacent pieces from theirs; ``right`` has ``right_units`` units."""
    return tuple(
        (a * pow(base, right_units, prime) + b) % prime
        for a, b, base, prime in zip(left, right, BASES, PRIMES)
    )


def fingerprint(data: np.ndarray) -> tuple[int, int]:
    """Fingerprint of the bytes ``data``; an odd last byte is followed by a zero."""
    if len(data) % 2:
        data = np.append(data, np.uint8(0))
    units = np.frombuffer(data.tobytes(), "<u2").astype(np.uint64)
    whole = len(units) // CHUNK_UNITS * CHUNK_UNITS
    total = (0, 0)
    if whole:
        chunks = units[:whole].reshape(-1, CHUNK_UNITS)
        for hashes in zip(*((chunks @ powers).tolist() for powers in POWERS)):
            total = combine(total, hashes, CHUNK_UNITS)
    rest = units[whole:]
    if len(rest):
        total = combine(total, tuple(int(rest @ p[-len(rest) :]) for p in POWERS), len(rest))
    return total


def text_slices(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Bytes of an Arrow string column without nulls, and where each text starts and ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8), offsets.tolist()


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = text_slices(batch.column("text"))
        pieces = [data[a:b] for a, b in zip(at, at[1:])]
        prints = [fingerprint(x) for x in pieces]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "text_hash": batch.column("text_hash"),
                "n_bytes": pa.array([len(x) for x in pieces], pa.int64()),
                "print": pa.array([a << 31 | b for a, b in prints], pa.int64()),
                "text_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in pieces], pa.string()),
            }
        )


def same_text(left: memoryview, right: memoryview) -> bool:
    """Chunkwise comparison that stops at the first chunk that differs."""
    return len(left) == len(right) and all(
        left[i : i + COMPARED_BYTES] == right[i : i + COMPARED_BYTES]
        for i in range(0, len(left), COMPARED_BYTES)
    )


def _differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text is not that of the kept row, which comes first in its cell."""
    cell, kept = None, memoryview(b"")
    for batch in batches:
        data, at = text_slices(batch.column("text"))
        keys = zip(*(batch.column(c).to_pylist() for c in ("print", "n_bytes", "cell")))
        differ = []
        for row, (key, start, end) in enumerate(zip(keys, at, at[1:])):
            text = memoryview(data[start:end])
            if key != cell:
                cell, kept = key, memoryview(text.tobytes())
            elif not same_text(text, kept):
                differ.append(row)
        yield batch.select(["doc_id", "text_hash"]).take(pa.array(differ, pa.int64()))


def exact_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The group of identical texts of every document, one row per input row.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.  The row with the
    largest id stays.  A null text counts as empty, and empty texts are equal to one
    another.  Repeated rows count in ``group_size``; rows that share the kept id are all
    marked ``kept``.  Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    prints = cut_lineage(
        texts.mapInArrow(
            _fingerprints, "doc_id long, text_hash long, n_bytes long, print long, text_sha256 string"
        )
    )
    same_print = ["print", "n_bytes"]
    groups = prints.groupBy(*same_print).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("rows"))
    cells = F.ceil(F.col("rows") / CELL_ROWS)
    own_cell = F.array(F.pmod(F.xxhash64("doc_id"), cells))
    is_kept = F.col("doc_id") == F.col("keep_id")
    candidates = (
        prints.select("doc_id", "text_hash", *same_print)
        .join(groups.where("rows > 1"), same_print)
        .select(
            "doc_id",
            "text_hash",
            *same_print,
            is_kept.alias("first"),
            F.when(is_kept, F.sequence(F.lit(0), cells - 1)).otherwise(own_cell).alias("cells"),
        )
        .dropDuplicates(["doc_id", "text_hash"])
    )
    differing = (
        texts.join(candidates, ["doc_id", "text_hash"])
        .withColumn("cell", F.explode("cells"))
        .drop("cells")
        .repartition(*same_print, "cell")
        .sortWithinPartitions(*same_print, "cell", F.desc("first"))
        .mapInArrow(_differing, "doc_id long, text_hash long")
        .distinct()
        .withColumn("differs", F.lit(True))
    )
    # Texts that share a fingerprint by chance are told apart by their digest.
    confirmed = prints.join(differing, ["doc_id", "text_hash"], "left").withColumn(
        "other", F.when(F.col("differs"), F.col("text_sha256")).otherwise("")
    )
    confirmed = cut_lineage(confirmed.drop("differs", "text_hash"))
    same_text_key = [*same_print, "other"]
    final = confirmed.groupBy(*same_text_key).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return confirmed.join(final, same_text_key).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
