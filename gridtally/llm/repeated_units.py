"""Corpus-wide deduplication of lines, paragraphs and passages."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import Literal

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.frames import (
    DOCUMENT_KEY,
    AliasedTable,
    Columns,
    to_byte_strings,
    join_documents,
    map_slices,
)
from gridtally.llm.passages import ANCHOR_BYTES, hash_passages, hash_pieces
from gridtally.llm.spans import remove_spans
from gridtally.operators.skew import join_lookup, join_summary, estimate_hot_keys
from gridtally.sources.scratch import materialise_as_parquet

# A line ends with a line feed; a paragraph ends with a line feed plus the blank lines after it.
_SEPARATORS = {
    "line": re.compile(rb"\n"),
    "paragraph": re.compile(rb"\n(?:[ \t\r]*\n)+"),
}

_UNITS_SCHEMA = (
    "digest binary, rank bigint, tag bigint, start int, end int, doc_id bigint, "
    "words_before int, n_words int, text_words int"
)


def remove_repeated_units(
    docs: DataFrame,
    unit: Literal["line", "paragraph"] = "line",
    min_chars: int = 1,
    passage_words: int | None = None,
) -> DataFrame:
    """Keep each unit's first occurrence and remove duplicates along with their trailing separator.

    Units are compared by 128-bit digest after NFC normalisation, lower-casing and collapsing
    whitespace. Blank units and those shorter than ``min_chars`` after normalisation are skipped.
    Occurrences are ordered by ``doc_id``, then by offset within the document.

    Every row is returned with the remaining ``text``, ``n_bytes``, ``n_removed`` (in bytes) and
    ``spans``. A span gives a removed unit's ``start`` and ``end`` in the original UTF-8 bytes, and
    the ``first_doc_id`` and ``first_start`` of the retained occurrence.

    Set ``passage_words`` to remove copied passages while keeping common short phrases. Every
    sliding window of that many words is then also a unit, regardless of line breaks. Duplicates
    that overlap or have no word between them are merged into one span, which is removed if it has
    at least that many words or covers every word of its text. The span references the first
    occurrence of its leading unit, preferring a window on ties.

    Null and empty texts are unchanged, and long texts are processed in full. Null ids sort last.
    Different texts with the same id have an arbitrary but deterministic order, while rows with the
    same id and text count as one document and get the same result. Empty input produces empty
    output.
    """
    if unit not in _SEPARATORS:
        raise ValueError(f"unit must be one of {tuple(_SEPARATORS)}")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    table = AliasedTable(docs)
    texts = table.keyed().select(
        *DOCUMENT_KEY, table.doc_id.alias("id"), table.text.alias("text")
    )
    hash_units = partial(
        _hash_units, separator=_SEPARATORS[unit], min_chars=max(min_chars, 1)
    )
    units = materialise_as_parquet(
        map_slices(texts, hash_units, _UNITS_SCHEMA), "units"
    )
    duplicate_digests = _find_first_occurrences(units).where("n_units > 1")
    duplicates = join_summary(units, duplicate_digests, "digest", "n_units").where(
        _is_repeat_occurrence()
    )
    if passage_words:
        passages = _find_repeated_passages(texts, passage_words).withColumn(
            "is_passage", F.lit(True)
        )
        duplicates = duplicates.drop("digest", "n_units").unionByName(
            passages, allowMissingColumns=True
        )
        duplicates = _merge_and_filter_repeats(duplicates, passage_words)

    span = F.struct(
        "start",
        "end",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
    )
    spans = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    return table.restore(
        remove_spans(table, spans), "text", "n_bytes", "n_removed", "spans"
    )


def _occurrence_key() -> Column:
    return F.struct(*DOCUMENT_KEY, "start", "doc_id")


def _find_first_occurrences(units: DataFrame) -> DataFrame:
    first = F.min(_occurrence_key()).alias("first")
    n_units = F.count("*").alias("n_units")
    return units.groupBy("digest").agg(first, n_units)


def _is_repeat_occurrence() -> Column:
    return _occurrence_key() != F.col("first")


def _find_repeated_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return units covering exactly the ``width``-word windows that have an earlier occurrence.

    One row per window would shuffle many times the corpus size, so whole pieces are compared first.
    Distinct pieces can share a window only if they share an anchor, and only the first occurrences
    of those pieces are compared window by window.
    """
    pieces = _compare_by_anchor(
        map_slices(texts, partial(hash_pieces, width=width), _UNITS_SCHEMA)
    )
    pieces = materialise_as_parquet(
        pieces.where(_is_repeat_occurrence() | F.col("has_variants")), "pieces"
    )

    variants_by_doc = pieces.where(~_is_repeat_occurrence()).groupBy(*DOCUMENT_KEY)
    starts = materialise_as_parquet(
        variants_by_doc.agg(F.collect_set("start").alias("starts")), "alike-pieces"
    )
    texts_with_starts = join_documents(texts, starts).select(*texts.columns, "starts")
    windows = _compare_by_anchor(
        map_slices(
            texts_with_starts, partial(hash_passages, width=width), _UNITS_SCHEMA
        )
    )
    windows = materialise_as_parquet(
        windows.where(_is_repeat_occurrence()).drop("has_variants"), "windows"
    )

    # A piece's leading window may occur before the first occurrence of the whole piece.
    origins = windows.select(
        F.to_json(_occurrence_key()).alias("opening"), F.col("first").alias("origin")
    )
    duplicate_pieces = pieces.where(_is_repeat_occurrence()).withColumn(
        "opening", F.to_json("first")
    )
    duplicate_pieces = join_lookup(
        duplicate_pieces,
        materialise_as_parquet(origins.distinct(), "origins"),
        "opening",
        "left",
    )
    duplicate_pieces = duplicate_pieces.withColumn(
        "first", F.coalesce("origin", "first")
    )
    return windows.unionByName(duplicate_pieces.select(*windows.columns))


def _compare_by_anchor(units: DataFrame) -> DataFrame:
    """Add the ``first`` occurrence of each unit's digest and flag anchors that may have others.

    A single shuffle by anchor computes both. Hot anchors that are too large for one task use an
    aggregation and join instead.
    """
    anchor = F.substring("digest", 1, ANCHOR_BYTES)
    units = materialise_as_parquet(units, "anchored-units").withColumn("anchor", anchor)
    hot_anchors = estimate_hot_keys(units, "anchor")
    is_hot = F.col("anchor").isin(hot_anchors)

    anchor_window = Window.partitionBy("anchor").orderBy("digest")
    full_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated_units = (
        units.where(~is_hot)
        .withColumn(
            "has_variants",
            F.first("digest").over(full_window) != F.last("digest").over(full_window),
        )
        .withColumn(
            "first",
            F.min(_occurrence_key()).over(Window.partitionBy("anchor", "digest")),
        )
    )
    if hot_anchors:
        hot_units = units.where(is_hot).withColumn("has_variants", F.lit(True))
        hot_units = join_summary(
            hot_units, _find_first_occurrences(hot_units), "digest", "n_units"
        )
        annotated_units = annotated_units.unionByName(hot_units.drop("n_units"))
    return annotated_units.drop("anchor", "digest")


def _merge_and_filter_repeats(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge duplicate spans that overlap or have no word between them.

    Return only the spans that have at least ``min_words`` words or cover a whole text.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        "start", F.desc("is_passage")
    )
    end_word = F.col("words_before") + F.col("n_words")
    prev_max_end = F.max(end_word).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(F.col("opens"), F.struct("start", "first"))
    return (
        duplicates.distinct()
        .withColumn(
            "opens", F.col("words_before") > F.coalesce(prev_max_end, F.lit(-1))
        )
        .withColumn("opening", F.last(span_start, ignorenulls=True).over(doc_window))
        .groupBy(*DOCUMENT_KEY, "text_words", "opening")
        .agg(
            F.max("end").alias("end"),
            (F.max(end_word) - F.min("words_before")).alias("n_words"),
        )
        .where(F.col("n_words") >= F.least(F.lit(min_words), "text_words"))
        .select(*DOCUMENT_KEY, "opening.*", "end")
    )


def _hash_units(
    ranks: pa.Array,
    tags: pa.Array,
    ids: pa.Array,
    texts: pa.Array,
    separator: re.Pattern,
    min_chars: int,
) -> Columns:
    units, text_words = [], []
    for row_idx, text in enumerate(to_byte_strings(texts)):
        words_before = 0
        for start, end in _iter_unit_bounds(text, separator):
            words = _normalise_and_split(text[start:end])
            if len(normalised := " ".join(words)) >= min_chars:
                digest = xxhash.xxh3_128_digest(normalised.encode())
                units.append((row_idx, digest, start, end, words_before, len(words)))
            words_before += len(words)
        text_words.append(words_before)
    row_indices, *columns = zip(*units) if units else [()] * 6
    row_indices = pa.array(row_indices, pa.int64())
    doc_columns = {
        "rank": ranks,
        "tag": tags,
        "doc_id": ids,
        "text_words": pa.array(text_words),
    }
    unit_columns = dict(
        zip(["digest", "start", "end", "words_before", "n_words"], columns)
    )
    return unit_columns | {
        name: column.take(row_indices) for name, column in doc_columns.items()
    }


def _iter_unit_bounds(text: bytes, separator: re.Pattern) -> Iterator[tuple[int, int]]:
    ends = [match.end() for match in separator.finditer(text)]
    return zip([0, *ends], [*ends, len(text)])


def _normalise_and_split(unit: bytes) -> list[str]:
    return unicodedata.normalize("NFC", unit.decode(errors="replace")).lower().split()
