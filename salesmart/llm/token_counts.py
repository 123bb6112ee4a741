"""Token counts of whole texts by a two-tier lookup, without a shuffle of words.

Texts are cut before each run of white space, where a byte-level tokenizer always
starts a new token.  The token counts of the corpus's most frequent pieces are a small
table that every executor gets.  Any other piece is encoded once by each worker that
meets it and kept there.

Frequent pieces are found in a pass over all texts.  Each task counts in bounded memory
and reports only its most frequent pieces, so what is shuffled is a short list per task.
Very long pieces, as in text without spaces, are encoded where they are and never stored.
The table decides how much is looked up, never the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tokenizing import KEPT_LENGTH, broadcast_tokenizer, encode, kept_results, looked_up, slices

#: White space as in Unicode's White_Space property, which split patterns call \s.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


def _count_pieces(reported: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for part in slices(text.as_py(), BOUNDARY):
                    counts.update([piece for piece in PIECE.findall(part) if len(piece) <= KEPT_LENGTH])
                if len(counts) > 64 * reported:
                    counts = Counter(dict(counts.most_common(16 * reported)))
        pieces, numbers = zip(*top) if (top := counts.most_common(reported)) else ((), ())
        yield pa.RecordBatch.from_pydict(
            {"piece": pa.array(pieces, pa.string()), "n": pa.array(numbers, pa.int64())}
        )

    return run


def frequent_pieces(texts: DataFrame, size: int, reported: int) -> list[str]:
    """The ``size`` most frequent pieces by the counts that tasks report."""
    counted = texts.mapInArrow(_count_pieces(reported), "piece string, n long")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [row.piece for row in top.select("piece").collect()]


def _count_tokens(definition, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        kept = kept_results("lengths", definition.value, lambda new: map(len, encode(definition.value, new)))

        def results(pieces: set[str]) -> dict[str, int]:
            found = {piece: common[piece] for piece in pieces if piece in common}
            return found | kept.of(pieces.difference(found))

        for batch in batches:
            texts = batch.column("text")
            sizes, counts = [text.as_buffer().size for text in texts], [0] * len(texts)
            for row, lengths in looked_up((text.as_py() for text in texts), BOUNDARY, PIECE.findall, results):
                counts[row] += sum(lengths)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pa.array(sizes, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                }
            )

    return run


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = 1024,
    table_size: int = 50_000,
    reported: int = 5_000,
) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    The tokenizer must be byte-level with a split pattern that starts a new token at white
    space that follows other text, as GPT-2's does.  ``over_limit`` marks more than
    ``max_tokens`` tokens.  A null text counts as empty and has no tokens; repeated rows
    give repeated results; an empty table gives an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    definition = broadcast_tokenizer(spark, tokenizer_path)
    pieces = frequent_pieces(texts.select("text"), table_size, reported)
    lengths = dict(zip(pieces, map(len, encode(definition.value, pieces)))) if pieces else {}
    frequent = spark.sparkContext.broadcast(lengths)
    counted = texts.mapInArrow(
        _count_tokens(definition, frequent), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
