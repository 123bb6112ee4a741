"""Documents packed into fixed-length training sequences by minimum bin slack.

Only the number of pieces of each length matters for a plan, and there are no more
lengths than tokens in a sequence.  The plan is therefore made from that small histogram,
whatever the size of the corpus.  It repeats one step: take the longest piece left, find
with a bitset which sums the other lengths can reach, fill the sequence as full as
possible, and use this combination as often as the histogram allows.

Each piece then looks up its sequence by its length and its number among the pieces of
that length.  Frequent lengths are numbered in many buckets, not in one task.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import BUCKET_ROWS, running_totals
from salesmart.llm.exact_duplicates import text_slices
from salesmart.llm.tokenizing import (
    KEPT_LENGTH,
    broadcast_tokenizer,
    parts_together,
    tokenizer_of,
)
from salesmart.sources.store import cut_lineage

SPACE = re.compile(rb"[\x20\x09-\x0D]")
ID_BYTES = 4
END = (0).to_bytes(ID_BYTES, "little")
#: Bytes of texts whose words are looked up together.
TOGETHER = 6_000_000
#: New words that the library gets as one text.  It takes more time per word for longer texts.
ENCODED_TOGETHER = 200
#: Words whose ids a worker keeps at most.
KEPT_WORDS = 750_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest_combination(counts: Counter[int], capacity: int) -> Counter[int]:
    """The longest piece and others that leave the least room in a sequence.

    ``reached`` has bit ``s`` set if some of the lengths seen so far add up to ``s``.
    Copies of a length enter in powers of two.  The search ends at a full sequence.
    """
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reached >> room & 1:
            taken = min(copies, left)
            steps.append((length, taken, reached))
            reached |= reached << length * taken & mask
            left, copies = left - taken, copies * 2
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, Counter({longest: 1})
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            used[length] += taken
            total -= length * taken
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter[int]]]:
    """How often each combination of lengths is used, until no piece is left."""
    counts, plan = Counter({n: c for n, c in counts.items() if c}), []
    while counts:
        used = fullest_combination(counts, capacity)
        times = min(counts[n] // c for n, c in used.items())
        for n, c in used.items():
            counts[n] -= times * c
            if not counts[n]:
                del counts[n]
        plan.append((times, used))
    return plan


def lookup_table(plan: list[tuple[int, Counter[int]]]) -> np.ndarray:
    """The plan by piece: rows of (length, first rank, first sequence, pieces in each, offset)."""
    rows, ranks, sequence = [], Counter(), 0
    for times, used in plan:
        offset = 0
        for length, copies in sorted(used.items(), reverse=True):
            rows.append((length, ranks[length], sequence, copies, offset))
            ranks[length] += times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def ids_of_words(definition: str, words: list[str]) -> list[bytes]:
    """Token ids of each word.

    The library gets the words as one text, which takes it half the time that they take one
    by one.  Where a token starts in the text tells its word.
    """
    found = tokenizer_of(definition).encode(" ".join(words), add_special_tokens=False)
    ends = np.cumsum([len(word) + 1 for word in words])
    at = np.searchsorted(np.array([start for start, _ in found.offsets], np.int64), ends) * ID_BYTES
    ids = array("I", found.ids).tobytes()
    return [ids[start:end] for start, end in pairwise([0, *at.tolist()])]


class KeptIds:
    """Token ids of the words met often or lately, in Arrow arrays.

    A word takes some 45 bytes there, a third of what it takes as Python objects.
    """

    def __init__(self):
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.used = np.empty(0, np.float32)

    def of(self, words: pa.Array, results_of) -> pa.Array:
        """The ids of each of ``words``.  ``results_of`` gives those of a list of different unknown ones."""
        # Kept words come first, so their numbers are their places; unknown words follow.
        numbered = pa.concat_arrays([self.words, words]).dictionary_encode()
        numbers, different = numbered.indices[len(self.words) :], numbered.dictionary
        unknown, new = different[len(self.words) :], []
        for first in range(0, len(unknown), ENCODED_TOGETHER):
            new += results_of(unknown[first : first + ENCODED_TOGETHER].to_pylist())
        known = pa.concat_arrays([self.ids, pa.array(new, pa.large_binary())])
        met = np.zeros(len(different), np.float32)
        met[numbers.to_numpy()] = 1
        met[: len(self.used)] += self.used
        self._keep(different, known, met)
        return known.take(numbers)

    def _keep(self, words: pa.Array, ids: pa.Array, used: np.ndarray) -> None:
        """Keep ``words`` but very long ones; if they are too many, those used most, and of these the newest.

        Uses count a tenth less after each such choice, so words of earlier texts make room in time.
        """
        kept = pc.binary_length(words).to_numpy() <= KEPT_LENGTH
        if len(words) > KEPT_WORDS:
            kept[np.argsort(used, kind="stable")[: -KEPT_WORDS * 3 // 4]] = False
            used = used * np.float32(0.9)
        if not kept.all():
            words, ids, used = words.filter(pa.array(kept)), ids.filter(pa.array(kept)), used[kept]
        self.words, self.ids, self.used = words, ids, used


_kept_ids: dict[str, KeptIds] = {}


def kept_ids(definition: str) -> KeptIds:
    """What this worker knows of words with one tokenizer; it outlives a task."""
    return _kept_ids.setdefault(definition, KeptIds())


def ids_of_texts(
    texts: Iterable[bytes], results_of, kept: KeptIds | None = None
) -> Iterator[tuple[int, bytes]]:
    """Token ids of ``texts``, as (number of the text, ids of a part of it) in order.

    ``results_of`` gives the ids of each word of a list.  It sees only words that are not
    in ``kept``; Arrow splits the texts, numbers their words and strings the ids together.
    """
    kept = kept or KeptIds()
    for group in parts_together(texts, SPACE, TOGETHER):
        words = pc.ascii_split_whitespace(pa.array([part for _, part in group], pa.large_string()))
        ids = kept.of(words.values, results_of)
        _, starts, data = ids.buffers()
        at = np.frombuffer(starts, np.int64)[words.offsets.to_numpy()].tolist()
        strung = memoryview(data or b"")
        for (number, _), start, end in zip(group, at, at[1:]):
            yield number, strung[start:end]


def _tokenized_pieces(definition, capacity: int):
    """Task function: each document's ids in pieces of at most ``capacity``.

    These tokenizers drop white space, so a text has the ids of its words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = capacity * ID_BYTES

        def encoded(words: list[str]) -> list[bytes]:
            return ids_of_words(definition.value, words)

        kept = kept_ids(definition.value)
        for batch in batches:
            data, at = text_slices(batch.column("text"))
            texts = (data[start:end].tobytes() for start, end in zip(at, at[1:]))
            doc_ids, rows = batch.column("doc_id").to_pylist(), []
            for row, parts in groupby(ids_of_texts(texts, encoded, kept), itemgetter(0)):
                ids, doc_id = b"".join([found for _, found in parts]) + END, doc_ids[row]
                for piece, first in enumerate(range(0, len(ids), step)):
                    own = ids[first : first + step]
                    rows.append((doc_id, piece, first // ID_BYTES, len(own) // ID_BYTES, zlib.crc32(own)))
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )
            # Workers outlive their tasks, and Arrow would keep what it needed for these texts.
            pa.default_memory_pool().release_unused()

    return run


def _placed(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_at, rank_at, sequence, copies, offset = table.value.T
        # Lengths and ranks as one sortable number; ranks stay below 2**45.
        firsts = length_at << 45 | rank_at
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(firsts, length << 45 | rank, "right") - 1
            turn, place = np.divmod(rank - rank_at[row], copies[row])
            own = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(sequence[row] + turn), pa.array(offset[row] + place * length)],
                names=[*own.schema.names, "sequence_id", "offset"],
            )

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_tokens: int = 2048,
) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  A document
    is its token ids and an end id of 0.  Only documents longer than a sequence are cut.
    The tokenizer must drop white space and start a new token after it.

    A null or empty text is a piece with the end id alone; repeated rows are packed
    separately; an empty table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    definition = broadcast_tokenizer(spark, tokenizer_path)
    pieces = cut_lineage(texts.mapInArrow(_tokenized_pieces(definition, sequence_tokens), PIECES))
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = spark.sparkContext.broadcast(lookup_table(plan_sequences(counts, sequence_tokens)))
    buckets = 1 + sum(counts.values()) // BUCKET_ROWS
    ranked = running_totals(
        pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))),
        "length",
        "bucket",
        ["doc_id", "piece"],
        F.lit(1).cast("long"),
        "rank",
    )
    return ranked.mapInArrow(_placed(table), f"{PIECES}, sequence_id long, offset long")
