"""The text operators applied to their whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.clustering import cluster_vectors
from salesmart.llm.common import read_text_table
from salesmart.llm.exact_duplicates import exact_duplicates
from salesmart.llm.license_scan import scan_licenses
from salesmart.llm.near_duplicates import near_duplicates
from salesmart.llm.packing import pack_documents
from salesmart.llm.personal_data import scan_personal_data
from salesmart.llm.quality_rules import rate_documents
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.site_boilerplate import remove_boilerplate
from salesmart.llm.source_mixing import mix_sources
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.warc_archive import archive_pages, read_archived_pages
from salesmart.llm.whitening import whiten
from salesmart.sources.store import run_folder


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_text_table(spark, tables_dir, "documents")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources takes from each document."""
    mix = mix_sources(documents(spark, tables_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and which are longer than a context of 1024."""
    return count_tokens(documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicates of each document, and which document stays."""
    return near_duplicates(documents(spark, tables_dir), min_percent=85)


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of identical texts of each document, and which document stays."""
    return exact_duplicates(documents(spark, tables_dir))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for each document."""
    return rate_documents(documents(spark, tables_dir))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices found in each document."""
    return scan_licenses(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in each document."""
    return scan_personal_data(documents(spark, tables_dir))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all pages, read back from the WARC files of this run."""
    folder = run_folder(spark, "page_archives")
    return read_archived_pages(archive_pages(read_text_table(spark, tables_dir, "pages"), folder), folder)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    return remove_boilerplate(documents(spark, tables_dir))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of each document without passages of 50 words that an earlier one has."""
    kept = remove_repeated_passages(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight whitened components of each embedding; a deviation that exceeds 64 bits is null."""
    whitened = whiten(read_text_table(spark, tables_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding among 40, and its squared distance to the centroid."""
    return cluster_vectors(read_text_table(spark, tables_dir, "embeddings"))
