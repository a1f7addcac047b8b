"""Filter, split and deduplicate the ``line`` column of a table of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.functions.text import split_comma_fields, is_longer_than
from gridtally.operators.skew import join_summary
from gridtally.sources.scratch import checkpoint_dataframe

# Line filter defaults: the maximum length of a short line, the placeholder line to drop, and the
# number of leading fields in a record.
SHORT_LINE_LENGTH = 20
PLACEHOLDER = "some_value"
NUM_LEADING_FIELDS = 3


def add_line_numbers(blocks: DataFrame) -> DataFrame:
    """Convert `read_line_blocks` output to ``file_id``, 1-based ``line_no`` and ``line``.

    Only the per-block line counts are sorted, so a large file is never sorted or read by a single
    task. The parts of a multi-part file are ordered by path.
    """
    # Checkpoint because a rescan could split the files differently if the executor count changes.
    lines = checkpoint_dataframe(
        blocks.withColumn("block", F.xxhash64("path", "block_start"))
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("path", "block_start")
    block_offsets = (
        lines.groupBy("file_id", "path", "block_start", "block")
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("n_lines").over(cumulative_window) - F.col("last_serial")
        )
        .select("block", "n_lines", "shift")
    )
    lines_with_offsets = join_summary(lines, block_offsets, "block", "n_lines")
    return lines_with_offsets.selectExpr("file_id", "serial + shift AS line_no", "line")


def filter_longer_than(lines: DataFrame, length: int = SHORT_LINE_LENGTH) -> DataFrame:
    """Keep lines longer than ``length`` UTF-16 code units."""
    return lines.where(is_longer_than("line", length))


def exclude_value(lines: DataFrame, value: str = PLACEHOLDER) -> DataFrame:
    """Drop lines equal to ``value``."""
    return lines.where(F.col("line") != value)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct values of ``line``."""
    return lines.select("line").distinct()


def split_fields(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its comma-separated ``fields`` and their count, ``n_fields``."""
    parsed = lines.withColumn("fields", split_comma_fields("line")).drop("line")
    return parsed.withColumn("n_fields", F.size("fields"))


def flatten_fields(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per ``field``, with its 0-based ``position``."""
    fields = F.posexplode(split_comma_fields("line")).alias("position", "field")
    return lines.select("*", fields).drop("line")


def extract_leading_fields(lines: DataFrame, n: int = NUM_LEADING_FIELDS) -> DataFrame:
    """Replace ``line`` with its first ``n`` fields, as ``f0``, ``f1``, ... and as ``joined``.

    Missing fields are null. ``joined`` contains only the fields present, separated by commas.
    """
    columns = {f"f{position}": F.get("fields", position) for position in range(n)}
    columns["joined"] = F.array_join(F.slice("fields", 1, n), ",")
    return split_fields(lines).withColumns(columns).drop("fields", "n_fields")


def count_field_frequencies(lines: DataFrame) -> DataFrame:
    """Count ``occurrences``, ``n_lines`` and ``n_files`` for each non-empty field value.

    Sorting a line's fields makes duplicates adjacent, so a field adds to ``n_lines`` only when it
    differs from the previous one. This avoids shuffling line IDs for a distinct count.
    """
    return (
        lines.select("file_id", F.sort_array(split_comma_fields("line")).alias("field"))
        .withColumn("previous", F.expr("concat(array(''), field)"))
        .select("file_id", F.inline(F.arrays_zip("field", "previous")))
        .where("field != ''")
        .groupBy("field", "file_id")
        .agg(
            F.count("*").alias("occurrences"),
            F.expr("count_if(field != previous) AS n_lines"),
        )
        .groupBy("field")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_files"),
        )
    )


def summarise_files(
    lines: DataFrame,
    length: int = SHORT_LINE_LENGTH,
    placeholder: str = PLACEHOLDER,
    min_fields: int = NUM_LEADING_FIELDS,
) -> DataFrame:
    """Compute line and field counts per ``file_id``, each over the file's unfiltered lines.

    ``n_long`` counts lines longer than ``length``, ``n_kept`` those other than the placeholder and
    ``n_short`` those with fewer than ``min_fields`` fields. Duplicates are aggregated first, so
    each distinct line in a file is split only once.
    """
    return (
        lines.groupBy("file_id", "line")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "is_long": is_longer_than("line", length),
                "is_kept": F.col("line") != placeholder,
                "width": F.size(split_comma_fields("line")),
            }
        )
        .groupBy("file_id")
        .agg(
            F.expr("sum(copies) AS n_lines"),
            F.expr("sum(if(is_long, copies, 0)) AS n_long"),
            F.expr("sum(if(is_kept, copies, 0)) AS n_kept"),
            F.expr("count(*) AS n_distinct"),
            F.expr("sum(width * copies) AS n_fields"),
            F.expr(f"sum(if(width < {min_fields}, copies, 0)) AS n_short"),
        )
    )
