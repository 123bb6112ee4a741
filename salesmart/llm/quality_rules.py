"""Quality rules for documents, with verdicts on whole hosts.

A document fails by itself if it is too short or mostly repeats itself.  The
failures are then summed by host.  A host with few documents says little, so its
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to
the hosts; documents of a host whose shrunk rate stays too high are rejected too.

Everything is built-in column functions.  The statistics of a document are
computed inside its row, so texts are never shuffled; what is shuffled is one
partial count per host and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import WORD, let, small_side
from salesmart.sources.store import cut_lineage

SYMBOLS = "[#*$%&|<>]+"


#: Distinct repeated windows up to which a window is looked up in a plain list.
FEW_REPEATS = 64
#: Documents that the common failure rate is worth at most against those of a host.
MOST_WEIGHT = 1000.0


def _neighbours_equal(sorted_items: Column, key=lambda x: x) -> Column:
    """The items of a sorted array that equal the item before or after them."""
    return F.filter(
        sorted_items,
        lambda x, i: F.coalesce(key(x) == key(F.get(sorted_items, i - 1)), F.lit(False))
        | F.coalesce(key(x) == key(F.get(sorted_items, i + 1)), F.lit(False)),
    )


def _repeated_window_words(words: Column) -> Column:
    """Words inside windows of three words that occur at least twice in ``words``.

    Windows are compared by 64-bit hashes.  Most texts repeat no window, which a hash
    set shows.  Otherwise the places of repeated windows are found by lookup in the
    list of repeated hashes, or by sorting (hash, place) pairs where that list is long.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(places: Column) -> Column:
        second, third = F.transform(places, lambda p: p + 1), F.transform(places, lambda p: p + 2)
        return F.size(F.array_union(F.array_union(places, second), third))

    def by_lookup(hashes: Column, repeated: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return F.filter(numbered, lambda i: i.isNotNull())

    def by_sorting(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        same = let(F.sort_array(pairs), lambda x: _neighbours_equal(x, lambda pair: pair["h"]))
        return F.transform(same, lambda pair: pair["at"])

    def places(hashes: Column) -> Column:
        repeated = F.array_distinct(let(F.sort_array(hashes), lambda x: _neighbours_equal(x)))
        return let(
            repeated,
            lambda r: F.when(F.size(r) <= FEW_REPEATS, by_lookup(hashes, r)).otherwise(by_sorting(hashes)),
        )

    def count(hashes: Column) -> Column:
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, let(places(hashes), covered)).otherwise(0)

    return F.when(F.size(words) >= 4, let(windows, count)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Struct of word and repetition counts of ``text``; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_window_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def prior_of_rates(hosts: int, documents: float, squares: float, failures: int, spread: float) -> tuple[float, float]:
    """Mean and weight in documents of the beta distribution of the hosts' failure rates.

    ``squares`` is the sum of the squared numbers of documents, and ``spread`` that of
    failures * failures / documents.
    """
    mean = (failures or 0) / (documents or 1)
    chance = mean * (1 - mean)
    room = chance * (documents - squares / documents - (hosts - 1)) if hosts else 0
    if room <= 0:  # a single host, one document each, or all alike
        return mean, MOST_WEIGHT
    alike = (spread - documents * mean * mean - chance * (hosts - 1)) / room
    return mean, min(MOST_WEIGHT, max(1.0, 1 / alike - 1)) if alike > 0 else MOST_WEIGHT


def host_verdicts(rated: DataFrame, host: str, failed: str, max_failure_rate: float) -> DataFrame:
    """One row per host (null is a host): documents, failures, shrunk rate and ``host_kept``.

    The prior is fitted by the moments of a beta-binomial: its mean is the common failure
    rate, and its weight grows the less hosts differ beyond what chance does to hosts with so
    few documents.  Where they do not differ at all, it is worth ``MOST_WEIGHT`` documents.
    """
    hosts = cut_lineage(
        rated.groupBy(F.col(host).alias("host")).agg(
            F.count("*").alias("host_documents"), F.sum(F.col(failed).cast("long")).alias("host_failures")
        )
    )
    n, failures = F.col("host_documents").cast("double"), F.col("host_failures")
    totals = hosts.agg(
        F.count("*").alias("hosts"),
        F.sum(n).alias("documents"),
        F.sum(n * n).alias("squares"),
        F.sum(failures).alias("failures"),
        F.sum(failures * failures / n).alias("spread"),
    ).first()
    mean, weight = prior_of_rates(**totals.asDict())
    shrunk = (F.col("host_failures") + F.lit(mean * weight)) / (F.col("host_documents") + F.lit(weight))
    return hosts.withColumn("host_failure_rate", shrunk).withColumn("host_kept", shrunk <= max_failure_rate)


def rate_documents(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_failure_rate: float = 0.8,
) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    ``base_failed`` marks fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of the words in repeated windows of three words.
    ``kept`` needs a document that did not fail and a host that is kept.  A null
    text has no words and fails; null hosts form one host; repeated rows are rated
    alike; an empty table gives an empty result.  Other input columns are ignored.
    """
    stats = text_statistics(F.col(text_column))
    rated = documents.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), stats.alias("stats")
    ).select("doc_id", "host", "stats.*")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    rated = cut_lineage(rated.withColumn("base_failed", failed))
    verdicts = small_side(host_verdicts(rated, "host", "base_failed", max_failure_rate)).withColumnRenamed(
        "host", "rated_host"
    )
    return rated.join(verdicts, F.col("host").eqNullSafe(F.col("rated_host")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"),
        "host_failure_rate",
    )
