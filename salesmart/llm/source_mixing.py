"""Mixing of sources to target weights with a low-discrepancy schedule.

The mix is a schedule of slots.  Slot ``k`` has the point ``frac(k * phi)``, and the
source whose share of the unit interval holds that point fills the slot.  Golden
ratio points are spread so evenly that every stretch of the schedule holds each
source in nearly its target share.  The documents of a source, in shuffled order,
form one long line of words that is cut into blocks of equal length.  The ``r``-th
slot of a source takes its block ``r`` modulo the number of blocks, so a source that
is larger than its target is sampled and a smaller one is repeated evenly.

Everything is built-in column functions.  After the words are counted, only sizes
are shuffled, and a source with a large share of all documents or slots is numbered
in many buckets instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import BUCKET_ROWS, WORD, running_totals, small_side
from salesmart.sources.store import cut_lineage

#: floor(2**31 / golden ratio), odd: multiples modulo 2**31 are golden-ratio points.
GOLDEN_STEP, POINTS = 1327217885, 1 << 31


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """Target words of each source: ``source, source_no, source_size, target``.

    Sources in code point order (null last) have the given weights in turn and share
    the words of all sources.  A target stops at ``max_repeats`` times its source, and
    the excess goes to the others by weight.  With the sources sorted by the level at
    which they reach that limit, the common level follows from running sums.  The
    unpartitioned windows see one row per source.
    """
    everyone = Window.orderBy(F.col("source").asc_nulls_last())
    named = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(everyone) - 1)
        .withColumn(
            "weight",
            F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")),
        )
        .withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
    )
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    return (
        named.withColumn("level", level)
        .withColumn("level", F.max("level").over(whole))
        .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


def slot_schedule(sources: DataFrame) -> DataFrame:
    """The schedule: ``slot, source_no, rank``, where ``rank`` counts a source's slots.

    ``sources`` has ``source_no`` and the wanted number of ``slots`` (a double) and is
    stored.  Each source is listed in the cells of a grid that its interval touches, so
    that points find their source by an equality join.
    """
    spark = sources.sparkSession
    total, count = sources.agg(F.sum("slots"), F.count("*")).first()
    total = total or 0.0
    cells = 1 << max(4, (4 * count).bit_length())
    after = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    high = F.sum("slots").over(after)
    intervals = (
        sources.where("slots > 0")
        .withColumn("high", high / F.lit(total or 1.0) * POINTS)
        .withColumn("low", F.lag("high", 1, 0.0).over(Window.orderBy("source_no")))
        .withColumn("last", F.lead("high").over(Window.orderBy("source_no")).isNull())
        .withColumn("high", F.when(F.col("last"), POINTS).otherwise(F.col("high")))
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    F.floor(F.col("low") * cells / POINTS),
                    F.least(F.floor(F.col("high") * cells / POINTS), F.lit(cells - 1)),
                )
            ),
        )
        .select("source_no", "low", "high", "cell")
    )
    slots = spark.range(round(total)).select(
        F.col("id").alias("slot"), (((F.col("id") + 1) % POINTS) * GOLDEN_STEP % POINTS).alias("point")
    )
    filled = (
        slots.withColumn("cell", F.floor(F.col("point") * F.lit(cells) / POINTS))
        .join(small_side(intervals), "cell")
        .where("point >= low AND point < high")
        .select("slot", "source_no", F.floor(F.col("slot") / 65536).alias("bucket"))
    )
    return running_totals(cut_lineage(filled), "source_no", "bucket", ["slot"], F.lit(1), "rank").drop("bucket")


def mix_sources(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 2048,
    min_blocks: int = 1024,
    seed: int = 17,
) -> DataFrame:
    """How much of each document the mix takes, one row per input row.

    Columns: ``doc_id, size, source_size, target, taken, copies``.  ``taken`` counts the
    words that the source's slots take from the document, repeats included; ``copies``
    says how often its first word is taken, which is how often a mix of whole documents
    holds it.  Blocks have ``block_words`` words, or fewer where a source would have
    under ``min_blocks`` blocks.

    A null or empty text has size 0 and is never taken; documents without a source form
    a source; repeated rows are separate documents; an empty table gives an empty
    result.  The order depends on ``seed`` and the ids alone, so reruns agree.
    """
    sizes = cut_lineage(
        documents.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).alias("source"),
            F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.ceil(F.col("source_size") / min_blocks)))
    sources = cut_lineage(
        source_targets(sizes, weights, max_repeats)
        .withColumn("block_size", block.cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_size")))
        .withColumn("slots", F.col("target") / F.col("block_size"))
    )
    buckets = 1 + sizes.count() // BUCKET_ROWS
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    named = sizes.join(
        small_side(sources).withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))
    ).select(
        "doc_id",
        "size",
        "source_no",
        "source_size",
        "target",
        "block_size",
        shuffled.alias("place"),
        F.pmod(shuffled, F.lit(buckets)).alias("bucket"),
    )
    placed = running_totals(
        cut_lineage(named), "source_no", "bucket", ["place", "doc_id", "size"], F.col("size"), "start"
    )
    first = F.floor(F.col("start") / F.col("block_size"))
    last = F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / F.col("block_size"))
    parts = (
        placed.withColumn("first", first)
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn(
            "words",
            F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_size"))
            - F.greatest("start", F.col("block") * F.col("block_size")),
        )
    )
    takes = (
        slot_schedule(sources)
        .join(small_side(sources.select("source_no", "blocks")), "source_no")
        .where(F.col("rank") < F.col("blocks") * max_repeats)
        .groupBy("source_no", (F.col("rank") % F.col("blocks")).alias("block"))
        .agg(F.count("*").alias("takes"))
    )
    takes_here = F.coalesce("takes", F.lit(0))
    # Rows that hold words differ in where they start; equal rows without words are counted.
    rows = F.when(F.col("size") > 0, 1).otherwise(F.col("parts")).cast("int")
    return (
        parts.join(takes, ["source_no", "block"], "left")
        .groupBy("source_no", "start", "doc_id", "size", "source_size", "target")
        .agg(
            F.count("*").alias("parts"),
            F.sum(takes_here * F.col("words")).alias("taken"),
            F.max(F.when(F.col("block") == F.col("first"), takes_here).otherwise(0)).alias("copies"),
        )
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            F.when(F.col("size") > 0, F.col("copies")).otherwise(0).alias("copies"),
            F.explode(F.array_repeat(F.lit(0), rows)).alias("row"),
        )
        .drop("row")
    )
