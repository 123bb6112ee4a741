"""From raw documents to packed training sequences, in five stages.

A stage takes the session, the documents that the stage before it left, and the folder of
source tables.  All stages but the last return documents with the columns they came with.
``run`` applies the stages to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_text_table
from salesmart.llm.exact_duplicates import exact_duplicates
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.packing import pack_documents
from salesmart.llm.quality_rules import rate_documents
from salesmart.llm.queries import tokenizer_path
from salesmart.llm.source_mixing import mix_sources
from salesmart.sources.store import replace_table, run_folder


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that is never null and tells texts apart that share an id, and its name."""
    name = "document_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def _select(docs: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose key is (``left_semi``) or is not (``left_anti``) in the one column of ``keys``."""
    return docs.join(keys.toDF(key).distinct(), key, how).select(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, by themselves or with their source."""
    keyed, key = _keyed(docs)
    rejected = rate_documents(keyed, id_column=key).where("NOT kept").select("doc_id")
    return _select(keyed, key, rejected, "left_anti").drop(key)


def drop_identical_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts; rows repeated as a whole are kept once."""
    keyed, key = _keyed(docs)
    groups = exact_duplicates(keyed, id_column=key)
    once = _select(keyed, key, groups.where("NOT kept").select("doc_id"), "left_anti")
    repeated = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        several = _select(once, key, repeated, "left_semi").dropDuplicates([key])
        once = _select(once, key, repeated, "left_anti").union(several)
    return once.drop(key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    keyed, key = _keyed(docs)
    rejected = near_duplicates(keyed, id_column=key).where("NOT kept").select("doc_id")
    return _select(keyed, key, rejected, "left_anti").drop(key)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source has its target share of words."""
    keyed, key = _keyed(docs)
    mix = mix_sources(keyed, id_column=key).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int"))
    copies = f"{key}_copies"
    repeated = keyed.join(mix.toDF(key, copies), key)
    turns = F.explode(F.array_repeat(F.lit(0), F.col(copies))).alias(copies)
    return repeated.select(*docs.columns, turns).drop(copies)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact duplicates", drop_identical_documents),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage reads it."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_text_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = replace_table(stage(spark, docs, tables_dir), f"{folder}/{number}-{name.replace(' ', '-')}")
    return docs
