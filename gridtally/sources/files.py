"""Readers for raw CSV and text files.

A path is a file, directory or glob pattern on any Hadoop-compatible file system. Where rows have
a ``file_id``, it is the source file path, unless the input uses partition directories such as
``file_id=7/``. Such a directory may contain one large file split into several parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.sources import schemas
from gridtally.sources.tables import BYTES_PER_BATCH, build_file_stream_reader

# A line is blank if it has no character above U+0020, so control characters count as blank.
NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Fields may be double-quoted, with embedded quotes escaped by a backslash.
_CSV_OPTIONS = {"quote": '"', "escape": "\\", "columnNameOfCorruptRecord": "bad_line"}
_FIELD_PATTERN = r'(?>"(?:[^"\\]++|\\.)*+"(?=,|\z)|[^,]*+)'
# Spark's CSV parser has a fixed column limit. Lines long enough to exceed it have their extra
# fields removed before parsing, as those fields would be ignored anyway.
_PARSER_MAX_COLUMNS = 20_480
# The parser treats this Unicode noncharacter as a line terminator.
_PARSER_LINE_END = "\uffff"


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless transaction CSV files as five string columns, skipping blank lines.

    Short records are padded with nulls, and any extra fields are ignored.
    """
    return read_checked_transactions(spark, path).drop("malformed")


def read_checked_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_transactions`, but flag lines without exactly five fields as ``malformed``."""
    return _parse_transactions(spark.read.text(path))


def stream_transactions(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream transaction CSV files from a directory and its subdirectories."""
    reader = build_file_stream_reader(spark, "value string", bytes_per_batch)
    return _parse_transactions(reader.text(path, recursiveFileLookup=True)).drop(
        "malformed"
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read point CSV files as ``file_id`` and the float columns ``x`` and ``y``.

    The first non-blank line of each file is its header. Fields are read by position regardless of
    the header, and a missing or non-numeric field becomes null without affecting the other.
    Numbers follow Java's parsing rules, so ``12.5f`` and ``0x1p3`` are valid.
    """
    lines = read_line_blocks(spark, path).where(F.col("line").rlike(NON_BLANK_PATTERN))
    blocks = lines.groupBy("path", "block_start").agg(F.min("serial").alias("serial"))
    headers = blocks.groupBy("path").agg(
        F.min_by("serial", "block_start").alias("serial")
    )
    # Safe to broadcast: one number per file is much smaller than Spark's own file listing.
    records = lines.join(F.broadcast(headers.drop("path")), "serial", "left_anti")
    line = F.replace("line", F.lit(_PARSER_LINE_END), F.lit("?"))
    return records.select(
        "file_id", _parse_csv_fields(line, schemas.POINTS, n_fields=2)
    ).drop("_")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as ``file_id`` and ``line``, including blank lines."""
    lines = spark.read.text(path)
    return lines.select(_file_id(lines), F.col("value").alias("line"))


def read_line_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but add the metadata columns needed to restore line order.

    Each task reads the block of file ``path`` starting at byte offset ``block_start``. Lines within
    a block get consecutive ``serial`` numbers.
    """
    lines = spark.read.text(path)
    return lines.select(
        _file_id(lines),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("serial"),
    )


def _parse_transactions(lines: DataFrame) -> DataFrame:
    # Lines never contain a line feed, so it is a safe placeholder for the parser's line terminator.
    replacement = F.lit(_PARSER_LINE_END), F.lit("\n")
    columns = schemas.TRANSACTION_COLUMNS
    schema = f"{schemas.TRANSACTIONS}, bad_line string"
    fields = _parse_csv_fields(F.replace("value", *replacement), schema, len(columns))
    records = lines.where(F.col("value").rlike(NON_BLANK_PATTERN)).select(fields)
    restored_columns = (
        F.replace(name, *reversed(replacement)).alias(name) for name in columns
    )
    return records.select(*restored_columns, F.isnotnull("bad_line").alias("malformed"))


def _parse_csv_fields(line: Column, schema: str, n_fields: int) -> Column:
    """Expand a CSV line into columns, using a generator expression so it is parsed only once."""
    truncated = F.regexp_extract(
        line, rf"(?s)\A(?:{_FIELD_PATTERN},){{{n_fields}}}|.*", 0
    )
    csv = F.when(F.octet_length(line) + 2 < _PARSER_MAX_COLUMNS, line).otherwise(
        truncated
    )
    options = _CSV_OPTIONS | {"maxColumns": str(_PARSER_MAX_COLUMNS)}
    # Prepend an empty field so the parser does not treat a leading U+FEFF as a byte-order mark.
    return F.inline(
        F.array(F.from_csv(F.concat(F.lit(","), csv), f"_ string, {schema}", options))
    )


def _file_id(df: DataFrame) -> Column:
    source_column = "file_id" if "file_id" in df.columns else "_metadata.file_path"
    return F.col(source_column).alias("file_id")
