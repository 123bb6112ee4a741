"""Lines that a site repeats over many of its documents, removed from them.

For each host, the documents that hold a line are divided by all documents of the host.
Lines above the ratio are boilerplate.  The ratio bounds how many there can be: no more
than the average number of lines per document divided by the ratio.  A host's boilerplate
is thus a short list that joins its documents, and texts are cleaned inside their rows.

Everything is built-in column functions.  Only line hashes are grouped, after partial
counts in each task, so neither a line nor a host that is everywhere burdens one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import WORD, small_side


def line_hashes(text: Column) -> Column:
    """Hashes of the distinct lines of ``text`` that hold a word; surrounding space is ignored."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(F.trim(line))))


def boilerplate_lines(
    documents: DataFrame, host: str, text: str, max_ratio: float, min_documents: int
) -> DataFrame:
    """``site, boilerplate``: the hashes of each host's boilerplate lines, where it has any."""
    totals = documents.groupBy(F.col(host).alias("site")).agg(F.count("*").alias("documents"))
    counted = (
        documents.select(F.col(host).alias("line_site"), F.explode(line_hashes(F.col(text))).alias("line"))
        .groupBy("line_site", "line")
        .agg(F.count("*").alias("holders"))
        .where(F.col("holders") >= min_documents)
    )
    return (
        counted.join(small_side(totals), F.col("line_site").eqNullSafe(F.col("site")))
        .where(F.col("holders") > max_ratio * F.col("documents"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def remove_boilerplate(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    max_ratio: float = 0.05,
    min_documents: int = 5,
) -> DataFrame:
    """Texts without their host's boilerplate lines: ``doc_id, text, n_lines, n_dropped``.

    A line is dropped if more than ``max_ratio`` of the host's documents hold it, and at
    least ``min_documents`` do.  The other lines keep their order and form; lines without
    a word always stay.  A null text stays null and has no lines; null hosts form one host;
    repeated rows are separate documents; an empty table gives an empty result.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(host_column).alias("host")
    )
    sites = small_side(boilerplate_lines(rows, "host", "text", max_ratio, min_documents), 10_000)
    lines = F.split("text", "\n")
    dropped = F.coalesce("boilerplate", F.array().cast("array<bigint>"))
    kept = F.filter(
        lines, lambda line: ~(line.rlike(WORD) & F.array_contains(dropped, F.xxhash64(F.trim(line))))
    )
    return (
        rows.join(sites, F.col("host").eqNullSafe(F.col("site")), "left")
        .withColumn("kept_lines", kept)
        .select(
            "doc_id",
            F.array_join("kept_lines", "\n").alias("text"),
            F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size(lines) - F.size("kept_lines"), F.lit(0)).alias("n_dropped"),
        )
    )
