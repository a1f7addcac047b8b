"""Queries over the raw text lines in ``txn_file_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import lines
from gridtally.operators.ranking import top_n
from gridtally.plans import duckdb_views as views
from gridtally.sources.tables import read_table

_SPLIT_CTE = views.split_lines()


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_file_lines")


def lines_longer_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lines longer than 20 characters."""
    return lines.filter_longer_than(_lines(spark, tables_dir))


LINES_LONGER_THAN_SQL = (
    f"WITH {_SPLIT_CTE} SELECT file_id, line_no, line FROM split WHERE units > 20"
)


def lines_excluding_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter out lines equal to the placeholder value."""
    return lines.exclude_value(_lines(spark, tables_dir))


LINES_EXCLUDING_VALUE_SQL = "SELECT * FROM txn_file_lines WHERE line != 'some_value'"


def lines_split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each line on commas into an array of fields."""
    return lines.split_fields(_lines(spark, tables_dir))


LINES_SPLIT_FIELDS_SQL = f"""
WITH {_SPLIT_CTE} SELECT file_id, line_no, fields, len(fields)::INT AS n_fields FROM split"""


def lines_flatten_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode each line into one row per field."""
    return lines.flatten_fields(_lines(spark, tables_dir))


LINES_FLATTEN_FIELDS_SQL = f"""
WITH {_SPLIT_CTE}
SELECT file_id, line_no, unnest(range(len(fields)))::INT AS position, unnest(fields) AS field
FROM split"""


def lines_leading_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each line's first three fields, both as columns and as a comma-separated string."""
    return lines.extract_leading_fields(_lines(spark, tables_dir))


LINES_LEADING_FIELDS_SQL = f"""
WITH {_SPLIT_CTE}
SELECT file_id, line_no, fields[1] AS f0, fields[2] AS f1, fields[3] AS f2,
       concat_ws(',', f0, f1, f2) AS joined
FROM split"""


def lines_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct lines across all files."""
    return lines.distinct_lines(_lines(spark, tables_dir))


LINES_DISTINCT_SQL = "SELECT DISTINCT line FROM txn_file_lines"


def lines_head(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` lines, ordered by file ID and line number, as a preview."""
    first_lines = top_n(
        _lines(spark, tables_dir), n, ["file_id", "line_no"], "position"
    )
    return first_lines.select("position", "file_id", "line_no", "line")


LINES_HEAD_SQL = """
SELECT row_number() OVER (ORDER BY file_id, line_no)::INT AS position, *
FROM txn_file_lines QUALIFY position <= 10"""


def lines_field_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences, lines and files per field value, for lines over 20 characters."""
    return lines.count_field_frequencies(lines_longer_than(spark, tables_dir))


LINES_FIELD_FREQUENCIES_SQL = f"""
WITH {_SPLIT_CTE}
SELECT field, count(*) AS occurrences, count(DISTINCT (file_id, line_no)) AS n_lines,
       count(DISTINCT file_id) AS n_files
FROM (SELECT file_id, line_no, unnest(fields) AS field FROM split WHERE units > 20)
WHERE field != '' GROUP BY field"""
