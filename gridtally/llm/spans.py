"""Merge and remove spans: half-open UTF-8 byte ranges ``[start, end)`` within a text."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.frames import (
    AliasedTable,
    Columns,
    to_byte_strings,
    join_documents,
    apply_arrow_udf,
)
from gridtally.sources.scratch import materialise_as_parquet


def merge_spans(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array for each document."""
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > max_previous_end)
        .withColumn("run", run_id)
        .groupBy(*key_cols, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def remove_spans(docs: AliasedTable, spans: DataFrame) -> DataFrame:
    """Remove the given spans from each document's text.

    ``spans`` must have one row per document key, with sorted, non-overlapping ranges.
    Returns the rows of ``docs`` with ``spans``, ``n_bytes``, ``n_removed``, ``kept_bytes`` and
    ``text``. ``text`` is the remaining text, excluding any character split by a span boundary.
    """
    df = join_documents(docs.keyed(), materialise_as_parquet(spans, "spans"), "left")
    # Only send texts with spans to remove to the Python UDF.
    has_spans = F.isnotnull("spans")
    udf_inputs = F.when(has_spans, docs.text), F.col("spans.start"), F.col("spans.end")
    df = df.select(
        "*",
        apply_arrow_udf(
            _remove_byte_ranges, "kept_bytes binary, text string", *udf_inputs
        ),
    )
    original_bytes = F.coalesce(docs.text, F.lit("")).cast("binary")
    return df.withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "n_bytes": F.octet_length(original_bytes).cast("long"),
            "n_removed": F.coalesce(_total_length(F.col("spans")), F.lit(0)),
            "kept_bytes": F.when(has_spans, F.col("kept_bytes")).otherwise(
                original_bytes
            ),
            "text": F.when(has_spans, F.col("text")).otherwise(docs.text),
        }
    )


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _remove_byte_ranges(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> Columns:
    kept_bytes, kept_texts = [], []
    for text, span_starts, span_ends in zip(
        to_byte_strings(texts), starts.to_pylist(), ends.to_pylist()
    ):
        segments = [
            text[lo:hi]
            for lo, hi in zip(
                [0, *(span_ends or ())], [*(span_starts or ()), len(text)]
            )
        ]
        kept_bytes.append(b"".join(segments))
        kept_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    return {"kept_bytes": kept_bytes, "text": kept_texts}
