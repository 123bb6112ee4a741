"""Documents and lines that are known licence texts, found by the digest of a normal form.

The normal form drops what differs between copies of the same licence: case, punctuation,
white space, copyright lines and spelling variants.  The digests of known texts are a fixed
small table that joins documents and their lines by hash, so one pass finds any number of
licences and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import WORD
from salesmart.llm.license_texts import known_texts

#: Spellings that licence matching treats as the same, once words are parted by single spaces.
SPELLINGS = (
    (r"licence", "license"),
    (r"sub license", "sublicense"),
    (r"non infringement", "noninfringement"),
    (r"merchantibility", "merchantability"),
    (r"organisation", "organization"),
    (r"copyright owner", "copyright holder"),
    (r"https ", "http "),
)
#: What follows "copyright", or the list item "(c)", where a sentence of a licence goes on in a new line.
_SENTENCE = (
    r"able|-like|s?\W+(?:notices?|holders?|owners?|ownership|laws?|lines?|disclaimers?|permission|interests?|licen[sc]es?"
    r"|statements?|doctrines?|protection|patents?|and|or|on|of|in|for|to|is|are|if|as|resulting|including|also|more|those|then"
    r"|the\W+(?:software|library|program))\b(?!.*[0-9]{4})|\W+treaty|ed\b(?!.*[0-9]{4})|\W*$(?!\n.*[0-9]{4})"
)
_ITEM = (
    r"\s*(?:you|your|under|representations|the|an?|any|all|each|no|not|such|this|that|it|its|if|in|to|for|by|on|of|and|or"
    r"|where|when|must|may|use|include|cause|prohibiting|requiring)\b(?!.*[0-9]{4})"
)
COPYRIGHT_LINE = (
    rf"(?m)^[\s*#/;-]*(?:copyright(?!{_SENTENCE})|\(c\)(?!{_ITEM})|©).*$|^\s*all rights reserved\W*$"
)


def text_digest(text: Column) -> Column:
    """SHA-256 of the normal form of ``text``."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for pattern, word in SPELLINGS:
        text = F.regexp_replace(text, pattern, word)
    return F.sha2(F.trim(text), 256)


def scan_licenses(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    more_texts: DataFrame | None = None,
) -> DataFrame:
    """Licences of every document, one row per input row: ``doc_id, license, notices``.

    ``license`` is the SPDX id of the licence whose text the whole document is, or null.
    ``notices`` lists the ids whose text or notice is a line of the document, sorted.
    ``more_texts (license, text)`` adds licences and notices to the known ones.
    Null and empty texts have neither; rows that share an id share their notices; an empty
    table gives an empty result; other columns are ignored.
    """
    known = documents.sparkSession.createDataFrame(known_texts(), "license string, text string")
    if more_texts is not None:
        known = known.union(more_texts.select("license", "text"))
    known = known.select("license", text_digest(F.col("text")).alias("digest"))
    known = known.where(F.col("digest") != F.sha2(F.lit(""), 256)).dropDuplicates(["digest"])
    known = F.broadcast(known)  # a fixed table of a few hundred rows
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    notices = (
        texts.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        .where(F.col("line").rlike(WORD))
        .select("doc_id", text_digest(F.col("line")).alias("digest"))
        .join(known, "digest")
        .groupBy(F.col("doc_id").alias("noticed"))
        .agg(F.sort_array(F.collect_set("license")).alias("notices"))
    )
    return (
        texts.select("doc_id", text_digest(F.col("text")).alias("digest"))
        .join(known, "digest", "left")
        .join(notices, F.col("doc_id").eqNullSafe(F.col("noticed")), "left")
        .select("doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
