"""Corpus table schemas. Each table is a ``<name>.parquet`` file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        f"{corpus_dir}/{name}.parquet"
    )
