"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return the ``documents`` schema and drop any extra columns. See each stage's
operator for how it handles nulls, empty or long texts, ties, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.boilerplate import drop_boilerplate_lines
from gridtally.llm.near_duplicates import drop_near_duplicates
from gridtally.llm.packing import pack_documents
from gridtally.llm.quality import drop_low_quality
from gridtally.llm.repeated_strings import remove_repeated_strings
from gridtally.llm.tables import read_corpus_table
from gridtally.llm.tokenizing import get_tokenizer_path
from gridtally.sources.scratch import materialise_as_parquet

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the calibrated per-language thresholds."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS), labels, stratum="lang")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across a source, and drop documents that become blank."""
    stripped = drop_boilerplate_lines(docs.select(*DOCUMENT_COLUMNS), site="source")
    return _refresh_edited_docs(stripped, "n_dropped")


def deduplicate_by_jaccard(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, min_percent=80
    )


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 100-byte substrings, and drop documents that become blank."""
    deduplicated = remove_repeated_strings(
        docs.select(*DOCUMENT_COLUMNS), min_bytes=100
    )
    return _refresh_edited_docs(deduplicated, "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into 1,024-token sequences."""
    return pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), sequence_length=1024
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", deduplicate_by_jaccard),
    ("suffix_array_dedup", deduplicate_substrings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


def _refresh_edited_docs(docs: DataFrame, removed_count_col: str) -> DataFrame:
    """Recompute ``n_chars`` for edited documents, and drop those that became blank."""
    is_edited = F.col(removed_count_col) > 0
    n_chars = F.when(is_edited, F.length("text")).otherwise(F.col("n_chars"))
    remaining = docs.where(~is_edited | F.col("text").rlike(r"\S"))
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
