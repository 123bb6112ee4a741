"""Removal of passages that an earlier document already has.

A passage counts when it has at least a window of consecutive words in common with a
document of a smaller id.  Windows are found in three steps:

1. Every window is dealt to an *anchor*: of its short word sequences, the one with the
   smallest hash.  Equal windows have equal anchors, and neighbouring windows mostly share
   theirs, so a document has few anchors.  Anchors of a single document are dropped.
2. The passages around an anchor that several documents have go to one shard, each distinct
   passage once.  A shard builds a compressed suffix index of its passages and searches it
   for them; that gives, for each window, the first document that has it.
3. Documents look up their passages and lose the words of windows with an earlier document.

Anchors with very many different passages around them would make a shard too large.  Their
windows are compared by hash, one by one, in as many tasks as there are windows for.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from salesmart.llm.common import small_side
from salesmart.llm.exact_duplicates import text_slices
from salesmart.llm.shingles import mixed
from salesmart.llm.suffix_index import END, NO_OWNER, PassageIndex
from salesmart.llm.tokenizing import slices
from salesmart.sources.store import cut_lineage, replace_table, run_folder

SPACE = re.compile(rb"[\x20\x09-\x0D]")
ANCHOR_WORDS = 8
#: Different passages around one anchor that go to a shard at most.
SHARD_PASSAGES = 10_000
#: Size of the passages after which a shard is searched.
SHARD_BYTES = 1 << 22
WORD_BYTES = 8

_PLACES = np.random.default_rng(22).integers(1, 1 << 63, ANCHOR_WORDS, np.uint64) | np.uint64(1)
#: A short hash is enough, as it only tells texts with the same id apart.
_KEY = ["doc_id", "text_hash"]


def _hashed(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word; none is END."""
    return np.maximum(np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), np.uint64(END + 1))


def _words(text: bytes) -> list[bytes]:
    return [word for part in slices(text, SPACE) for word in part.split()]


def word_hashes(text: bytes) -> np.ndarray:
    return np.concatenate([_hashed(part.split()) for part in slices(text, SPACE)])


def anchored_passages(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, number of windows, anchor hash."""
    size = min(ANCHOR_WORDS, window)
    count = len(words) - size + 1
    hashes = mixed(sum(words[i : i + count] * _PLACES[i] for i in range(size)))
    choices, least, covered = window - size + 1, np.arange(count), 1

    def smaller(apart: int) -> np.ndarray:
        left, right = least[: len(least) - apart], least[apart:]
        return np.where(hashes[left] <= hashes[right], left, right)

    while 2 * covered <= choices:
        least, covered = smaller(covered), 2 * covered
    if covered < choices:
        least = smaller(choices - covered)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return first, np.diff(np.append(first, len(least))), hashes[least[first]]


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    data, at = text_slices(batch.column("text"))
    return (data[start:end].tobytes() for start, end in zip(at, at[1:]))


def _signed(hashes) -> pa.Array:
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, counts, anchors, passages = [], [np.empty(0, int)], [np.empty(0, int)], [], []
            for row, text in enumerate(_texts(batch)):
                words = word_hashes(text)
                if len(words) < window:
                    continue
                first, windows, hashes = anchored_passages(words, window)
                data, ends = memoryview(words.tobytes()), first + windows + window - 1
                rows += [row] * len(first)
                starts.append(first)
                counts.append(windows)
                anchors += hashes.tolist()
                passages += [
                    xxh3_64_intdigest(data[a:b])
                    for a, b in zip((first * WORD_BYTES).tolist(), (ends * WORD_BYTES).tolist())
                ]
            own = batch.select(_KEY).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    *own.columns,
                    pa.array(np.concatenate(starts), pa.int32()),
                    pa.array(np.concatenate(counts), pa.int32()),
                    _signed(anchors),
                    _signed(passages),
                ],
                names=[*_KEY, "start", "windows", "anchor", "passage"],
            )

    return run


def _requested(batch: pa.RecordBatch, window: int) -> Iterator[tuple[int, dict, list[bytes]]]:
    """Each requested passage of a batch of texts: row of the text, request, words."""
    for row, (text, requests) in enumerate(zip(_texts(batch), batch.column("requests").to_pylist())):
        words = _words(text)
        for wanted in requests:
            yield row, wanted, words[wanted["start"] : wanted["start"] + wanted["windows"] + window - 1]


def _passage_texts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, wanted, b" ".join(words)) for row, wanted, words in _requested(batch, window)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([wanted["anchor"] for _, wanted, _ in found], pa.int64()),
                    pa.array([wanted["passage"] for _, wanted, _ in found], pa.int64()),
                    batch.column("doc_id").take(pa.array([row for row, _, _ in found], pa.int64())),
                    pa.array([text for _, _, text in found], pa.binary()),
                ],
                names=["anchor", "passage", "doc_id", "text"],
            )

    return run


def _window_hashes(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hashes = [], [], []
            for row, wanted, words in _requested(batch, window):
                data = memoryview(_hashed(words).tobytes())
                rows += [row] * wanted["windows"]
                starts += range(wanted["start"], wanted["start"] + wanted["windows"])
                hashes += [
                    xxh3_64_intdigest(data[i * WORD_BYTES : (i + window) * WORD_BYTES]) for i in range(wanted["windows"])
                ]
            own = batch.select(_KEY).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(starts, pa.int32()), _signed(hashes)], names=[*_KEY, "start", "window"]
            )

    return run


def _search_shard(passages: list[tuple[int, int, int, bytes]], window: int) -> pa.RecordBatch:
    """Runs of windows of each passage with the same first document."""
    parts = [np.append(word_hashes(text), np.uint64(END)) for *_, text in passages]
    lengths, words = np.array([len(part) for part in parts]), np.concatenate(parts)
    owner = np.repeat(np.arange(len(passages)), lengths)
    documents = np.array([doc_id for _, _, doc_id, _ in passages], np.int64)
    ends = np.cumsum(lengths) - 1
    earliest = PassageIndex(words, documents[owner], window).earliest_owners(words, ends)
    new = np.append(True, (earliest[1:] != earliest[:-1]) | (owner[1:] != owner[:-1]))
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(words)))
    found = earliest[first] != NO_OWNER
    first, counts = first[found], counts[found]
    keys = np.array([(anchor, passage) for anchor, passage, _, _ in passages], np.int64)[owner[first]]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys[:, 0]),
            pa.array(keys[:, 1]),
            pa.array((first - (ends - lengths + 1)[owner[first]]).astype(np.int32)),
            pa.array(counts.astype(np.int32)),
            pa.array(earliest[first]),
        ],
        names=["anchor", "passage", "skipped", "found", "earliest"],
    )


def _search(window: int):
    """Task function over passages sorted by anchor: all passages of an anchor share a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "passage", "doc_id", "text"))):
                if size >= SHARD_BYTES and row[0] != shard[-1][0]:
                    yield _search_shard(shard, window)
                    shard, size = [], 0
                shard.append(row)
                size += len(row[3])
        if shard:
            yield _search_shard(shard, window)

    return run


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, repeated in zip(_texts(batch), batch.column("repeated").to_pylist()):
            words = _words(text)
            keep = np.ones(len(words), bool)
            for passage in repeated or ():
                keep[passage["start"] : passage["end"]] = False
            texts.append(b" ".join(compress(words, keep.tolist()) if repeated else words))
            totals.append(len(words))
            removed.append(len(words) - int(keep.sum()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(totals, pa.int64()),
                pa.array(removed, pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _ask(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Texts of ``passages``, each with the list of what is wanted from it."""
    wanted = F.struct("start", "windows", "anchor", "passage")
    return texts.join(passages.groupBy(*_KEY).agg(F.collect_list(wanted).alias("requests")), _KEY)


def remove_repeated_passages(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", window: int = 50
) -> DataFrame:
    """Every document without the passages that a document with a smaller id has as well.

    Columns: ``doc_id, n_words, n_removed, kept_text``.  Words are separated by white space
    and compared as they are.  A word goes if a window of ``window`` consecutive words around
    it also occurs in a document with a smaller id, whether or not it is removed there; the
    other words are joined by single spaces.

    A null text counts as empty.  Texts shorter than a window stay whole, as do those with a
    null id, which come before or after no other.  Rows with the same id are not compared
    with each other; repeated rows give repeated results, and an empty table an empty one.
    Other columns are ignored.
    """
    spark, text = documents.sparkSession, F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.hash(text).alias("text_hash")
    )
    known = texts.where("doc_id IS NOT NULL")
    # Read twice: finding the anchors again costs less than storing those of all documents.
    anchored = known.mapInArrow(
        _anchors(window), "doc_id long, text_hash int, start int, windows int, anchor long, passage long"
    )
    ends = anchored.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    several = small_side(ends.where("first < last").select("anchor"))
    # The largest table in between; as Parquet it takes a third of a checkpoint.
    shared = replace_table(anchored.join(several, "anchor"), f"{run_folder(spark, 'repeated_passages')}/shared")
    distinct = cut_lineage(shared.groupBy("anchor", "passage").agg(F.min("doc_id").alias("first")))
    crowded = small_side(distinct.groupBy("anchor").count().where(F.col("count") > SHARD_PASSAGES).select("anchor"))

    sources = (
        shared.join(distinct.join(crowded, "anchor", "left_anti"), ["anchor", "passage"])
        .where("doc_id = first")
        .dropDuplicates(["anchor", "passage"])
    )
    searched = (
        _ask(known, sources)
        .mapInArrow(_passage_texts(window), "anchor long, passage long, doc_id long, text binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_search(window), "anchor long, passage long, skipped int, found int, earliest long")
    )
    start = F.col("start") + F.col("skipped")
    repeated = (
        shared.join(small_side(searched), ["anchor", "passage"])
        .where("earliest < doc_id")
        .select(*_KEY, start.alias("start"), (start + F.col("found") + window - 1).alias("end"))
    )
    if not crowded.isEmpty():
        windows = cut_lineage(
            _ask(known, shared.join(crowded, "anchor", "left_semi")).mapInArrow(
                _window_hashes(window), "doc_id long, text_hash int, start int, window long"
            )
        )
        firsts = windows.groupBy("window").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last"))
        again = windows.join(small_side(firsts.where("earliest < last").drop("last")), "window").where("earliest < doc_id")
        repeated = repeated.union(again.select(*_KEY, "start", (F.col("start") + window).alias("end")))
    by_text = repeated.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "end")).alias("repeated"))
    return texts.join(by_text, _KEY, "left").mapInArrow(
        _kept_words, "doc_id long, n_words long, n_removed long, kept_text string"
    )
