"""Line report with per-file statistics on filtering, splitting and deduplicating text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.lines import PLACEHOLDER, SHORT_LINE_LENGTH, summarise_files
from gridtally.sources.files import read_lines


def run_line_report(
    spark: SparkSession,
    location: str,
    length_threshold: int = SHORT_LINE_LENGTH,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Run `summarise_files` on the UTF-8 text files at ``location``."""
    return summarise_files(read_lines(spark, location), length_threshold, placeholder)
