"""Table-level queries for each operator, taking a Spark session and the tables directory.

Where a query can be expressed in SQL, an adjacent constant holds the DuckDB equivalent for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.llm.boilerplate import drop_boilerplate_lines
from gridtally.llm.byte_pairs import count_tokens
from gridtally.llm.exact_duplicates import mark_exact_duplicates
from gridtally.llm.near_duplicates import ShingleJoin
from gridtally.llm.packing import pack_documents
from gridtally.llm.quality import (
    QUALITY_METRICS,
    apply_cutoffs,
    fit_cutoffs,
    add_quality_metrics,
)
from gridtally.llm.repeated_strings import remove_repeated_strings
from gridtally.llm.repeated_units import remove_repeated_units
from gridtally.llm.sentence_pieces import encode_pieces
from gridtally.llm.tables import read_corpus_table
from gridtally.llm.text import extract_visible_text
from gridtally.llm.tokenizing import get_tokenizer_path
from gridtally.llm.urls import apply_url_rules, url_host
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import materialise_as_parquet

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
TOKEN_LIMIT = 2048
PASSAGE_WORDS = 50

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def evaluate_document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's quality metrics and apply the cutoffs fitted for its language."""
    metrics = add_quality_metrics(read_corpus_table(spark, tables, "documents"))
    metrics = materialise_as_parquet(
        metrics.select("doc_id", "lang", *QUALITY_METRICS, "base_failed"), "measures"
    )
    cutoffs = fit_cutoffs(metrics, read_corpus_table(spark, tables, "labels"))
    return apply_cutoffs(metrics, cutoffs).drop("lang")


def find_near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents connected by at least 90% Jaccard similarity on three-word shingles."""
    return ShingleJoin(
        _read_texts(spark, tables), shingle_words=3, min_percent=90
    ).groups()


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ')
                                    FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 90 * (x.n + y.n - common.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS group_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def report_repeated_string_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removal counts and output hash."""
    return remove_repeated_strings(_read_texts(spark, tables), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def evaluate_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL and return the verdict and matching rule."""
    rules = from_rows(spark, URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_corpus_table(spark, tables, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(site, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS part
    FROM pages),
urls AS (SELECT page_id, {_ASCII_LOWER_SQL.format("part.h")} AS host, part.p AS path FROM parts)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""


def report_packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and report each piece's position and checksum."""
    pieces = pack_documents(
        _read_texts(spark, tables), get_tokenizer_path("byte_bpe_50k.json")
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def find_exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` with the same text, ignoring ASCII case."""
    return mark_exact_duplicates(_read_texts(spark, tables), keep="largest").drop(
        "text"
    )


EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_ASCII_LOWER_SQL.format("coalesce(text, '')")} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def encode_with_sentencepiece(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that the round trip is lossless."""
    return encode_pieces(
        _read_texts(spark, tables), get_tokenizer_path("piece_bpe_32k.model")
    ).drop("text")


def report_repeated_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate lines and passages, returning each document's remaining text and removed spans.

    A duplicate span is removed if it has at least `PASSAGE_WORDS` words or covers the whole text.
    """
    return remove_repeated_units(
        _read_texts(spark, tables), unit="line", passage_words=PASSAGE_WORDS
    )


def extract_page_content(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's visible text and drop boilerplate lines common across its host."""
    pages = read_corpus_table(spark, tables, "pages").select(
        "page_id",
        F.nullif(url_host(F.col("url")), F.lit("")).alias("host"),
        extract_visible_text(F.col("html")).alias("text"),
    )
    return drop_boilerplate_lines(
        materialise_as_parquet(pages, "page-texts"), site="host"
    )


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed `TOKEN_LIMIT`."""
    token_counts = count_tokens(
        _read_texts(spark, tables), get_tokenizer_path("word_bpe_49k.json")
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _read_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents").select("doc_id", "text")
