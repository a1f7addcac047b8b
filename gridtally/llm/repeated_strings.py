"""Corpus-wide deduplication of long substrings using run-length indexes.

1. Split texts into pieces by anchor. Keep only pieces whose anchor occurs more than once, since
   no others can contain a duplicate window.
2. Partition the pieces into small shards by anchor, co-locating all copies of a window. Each shard
   indexes the earliest piece per anchor and streams the later pieces against that index. A window
   is a duplicate if its matching statistic is at least the window length.
3. The unmatched windows may still have duplicates among the later pieces. Split them again with
   longer anchors and repeat until no two pieces share an anchor.

A hot anchor with too many pieces for one shard is salted across several, in which case step 3 needs
another shuffle. Hashes only select candidates: every removal is verified by an exact byte match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.anchors import Anchoring
from gridtally.llm.arrays import RaggedArray, is_run_start, ranges, find_runs
from gridtally.llm.frames import (
    DOCUMENT_KEY,
    AliasedTable,
    Columns,
    join_documents,
    per_group,
    map_slices,
)
from gridtally.llm.run_index import RunLengthIndex
from gridtally.llm.sharing import Records, find_records_with_shared_key
from gridtally.llm.spans import remove_spans, merge_spans
from gridtally.operators.skew import join_stored_summary
from gridtally.sources.scratch import materialise_as_parquet

SHARD_BYTES = 2 * 2**20
# Approximate maximum pieces per anchor in one shard. Anchors with more are salted.
PIECES_PER_ANCHOR = 2_000

_SEGMENTS_SCHEMA = "rank bigint, tag bigint, start int, bytes binary"


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Occurrences may overlap but never span documents, and all are matched on the original input.

    Every row is returned with ``spans`` (the removed ranges as ``start`` and ``end`` offsets in the
    original bytes), ``n_bytes``, ``n_removed`` and ``kept_bytes``. Its ``text`` is replaced by the
    kept bytes, excluding any partially removed character.

    Null, empty and short texts are unchanged, and long texts are processed in full. Null ids sort
    last. Different texts with the same id have an arbitrary but deterministic order, while rows
    with the same id and text count as one document and get the same result. Empty input produces
    empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    table = AliasedTable(docs)
    texts = table.keyed().select(*DOCUMENT_KEY, table.text.alias("bytes"))
    anchoring = Anchoring.coarsest(min_bytes)
    segments = materialise_as_parquet(
        _find_segments_with_shared_anchors(texts, anchoring), "stretches"
    )

    round_results = []
    while not (round_results and segments.isEmpty()):
        round_results.append(
            materialise_as_parquet(_match_in_shards(segments, anchoring), "matches")
        )
        segments = round_results[-1].where("bytes IS NOT NULL").drop("end")
        anchoring = anchoring.finer()

    duplicates = reduce(DataFrame.union, round_results).where("end IS NOT NULL")
    deduplicated = remove_spans(table, merge_spans(duplicates, DOCUMENT_KEY))
    return table.restore(
        deduplicated, "text", "spans", "n_bytes", "n_removed", "kept_bytes"
    )


class _Segments(NamedTuple):
    """A batch of document segments, each with its document key, start offset and bytes."""

    rank: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    bytes: RaggedArray

    @classmethod
    def of(
        cls, rank: pa.Array, tag: pa.Array, start: pa.Array, data: pa.Array
    ) -> _Segments:
        return cls(
            rank.to_numpy(),
            tag.to_numpy(),
            start.to_numpy(),
            RaggedArray.of_bytes(data),
        )

    def parts(
        self, segment_idx: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> _Segments:
        data = RaggedArray.of_ranges(
            self.bytes.values, self.bytes.starts[segment_idx] + start, length
        )
        return _Segments(
            self.rank[segment_idx],
            self.tag[segment_idx],
            self.start[segment_idx] + start,
            data,
        )

    def pieces(self, anchoring: Anchoring) -> _AnchoredSegments:
        splits = anchoring.cut(self.bytes)
        segments = self.parts(
            splits.owner, splits.start, splits.n_windows + anchoring.window - 1
        )
        return _AnchoredSegments(
            segments,
            splits.key.view(np.int64),
            splits.periodic,
            np.zeros_like(splits.periodic),
        )

    def columns(self) -> dict:
        return self._asdict() | {"bytes": self.bytes.to_binary()}


class _AnchoredSegments(NamedTuple):
    """Segments with one anchor each. ``spread`` flags anchors that are salted across shards."""

    stretches: _Segments
    key: np.ndarray
    periodic: np.ndarray
    spread: np.ndarray


def _find_segments_with_shared_anchors(
    texts: DataFrame, anchoring: Anchoring
) -> DataFrame:
    """Return the segments whose anchors occur more than once.

    The join key back to the texts is ``tag``, since any number of texts may share an id.
    """

    def build_anchor_records(tags: pa.Array, data: pa.Array) -> Records:
        splits = anchoring.cut(RaggedArray.of_bytes(data))
        # A periodic piece repeats its own anchor, so add an empty record to mark the key as shared.
        periodic_idx = np.flatnonzero(splits.periodic)
        piece_idx = np.append(np.arange(len(splits.key)), periodic_idx)
        return {
            "key": splits.key[piece_idx],
            "tag": tags.to_numpy()[splits.owner[piece_idx]],
            "start": splits.start[piece_idx],
            "n_windows": np.append(splits.n_windows, np.zeros_like(periodic_idx)),
        }

    def extract_segments(
        ranks: pa.Array, tags: pa.Array, data: pa.Array, spans: pa.Array
    ) -> Columns:
        docs = _Segments.of(ranks, tags, pa.repeat(0, len(ranks)), data)
        doc_idx = np.repeat(np.arange(len(spans)), spans.value_lengths())
        start, end = (bound.to_numpy() for bound in spans.flatten().flatten())
        # On a tag collision, texts also receive each other's spans, which may be out of bounds.
        end = np.minimum(end + anchoring.window - 1, docs.bytes.lengths[doc_idx])
        return docs.parts(doc_idx, start, np.maximum(end - start, 0)).columns()

    count_type = "smallint" if anchoring.window < 2**14 else "int"
    shared_anchors = find_records_with_shared_key(
        texts.select("tag", "bytes"),
        build_anchor_records,
        f"tag bigint, start int, n_windows {count_type}",
        _estimate_piece_count(texts, anchoring),
    )
    window_starts = shared_anchors.withColumn(
        "end", F.col("start") + F.col("n_windows")
    )
    candidate_spans = materialise_as_parquet(
        merge_spans(window_starts, ["tag"]), "shared-windows"
    )
    texts_with_spans = join_documents(texts, candidate_spans).select(
        *DOCUMENT_KEY, "bytes", "spans"
    )
    segments = map_slices(texts_with_spans, extract_segments, _SEGMENTS_SCHEMA)
    # Deduplicate so that identical input rows do not match each other.
    return segments.distinct()


def _estimate_piece_count(segments: DataFrame, anchoring: Anchoring) -> float:
    n_windows = F.greatest(F.octet_length("bytes") - anchoring.window + 1, F.lit(0))
    n_segments, total_windows = segments.agg(F.count("*"), F.sum(n_windows)).first()
    return anchoring.expected_pieces(n_segments, total_windows or 0)


def _match_in_shards(segments: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return duplicate spans (non-null ``end``) and unresolved segments (non-null ``bytes``)."""

    def extract_anchor_keys(data: pa.Array) -> Columns:
        return {"key": anchoring.cut(RaggedArray.of_bytes(data)).key.view(np.int64)}

    def split_into_pieces(*columns: pa.Array) -> Columns:
        pieces = _Segments.of(*columns).pieces(anchoring)
        return pieces.stretches.columns() | {
            "key": pieces.key,
            "periodic": pieces.periodic,
        }

    anchor_counts = (
        map_slices(segments.select("bytes"), extract_anchor_keys, "key bigint")
        .groupBy("key")
        .count()
    )
    hot_anchors = materialise_as_parquet(
        anchor_counts.where(F.col("count") > PIECES_PER_ANCHOR), "crowded-anchors"
    )
    piece_bytes = anchoring.window + anchoring.choices // 2
    slice_bytes = SHARD_BYTES * (anchoring.choices + 1) // (2 * piece_bytes)
    schema = f"{_SEGMENTS_SCHEMA}, key bigint, periodic boolean"
    pieces = map_slices(segments, split_into_pieces, schema, max(slice_bytes, 1))
    pieces = join_stored_summary(pieces, hot_anchors, "key", "count", "left")

    n_shards = 1 + int(
        _estimate_piece_count(segments, anchoring) * piece_bytes / SHARD_BYTES
    )
    salt = F.pmod(
        F.xxhash64(*DOCUMENT_KEY, "start"), F.ceil(F.col("count") / PIECES_PER_ANCHOR)
    )
    shard = F.pmod(F.xxhash64("key", salt), F.lit(n_shards))
    sharded_pieces = pieces.withColumns(
        {"shard": shard, "spread": F.isnotnull("count")}
    ).drop("count")
    match_fn = partial(_match_shard, anchoring=anchoring)
    return per_group(sharded_pieces, "shard", match_fn, f"{_SEGMENTS_SCHEMA}, end int")


def _match_shard(shard: pa.RecordBatch, anchoring: Anchoring) -> Iterator[Columns]:
    anchor_columns = (
        shard[name].to_numpy(zero_copy_only=False)
        for name in ("key", "periodic", "spread")
    )
    pieces = _AnchoredSegments(
        _Segments.of(*shard.select(_Segments._fields).columns), *anchor_columns
    )
    while len(pieces.key):
        segments = pieces.stretches
        piece_idx, start, length, is_duplicate = _match_with_earliest(
            pieces, anchoring.window
        )
        yield {
            "rank": segments.rank[piece_idx[is_duplicate]],
            "tag": segments.tag[piece_idx[is_duplicate]],
            "start": (segments.start[piece_idx] + start)[is_duplicate],
            "end": (segments.start[piece_idx] + start + length)[is_duplicate],
            "bytes": pa.nulls(is_duplicate.sum()),
        }
        needs_shuffle = ~is_duplicate & pieces.spread[piece_idx]
        retry_locally = ~is_duplicate & ~pieces.spread[piece_idx]
        deferred_segments = segments.parts(
            piece_idx[needs_shuffle], start[needs_shuffle], length[needs_shuffle]
        )
        yield deferred_segments.columns() | {"end": pa.nulls(needs_shuffle.sum())}
        anchoring = anchoring.finer()
        pieces = segments.parts(
            piece_idx[retry_locally], start[retry_locally], length[retry_locally]
        ).pieces(anchoring)


def _match_with_earliest(
    pieces: _AnchoredSegments, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return runs of duplicate or unresolved windows as (piece index, start, length, is_duplicate).

    Windows in an anchor's earliest piece are first occurrences and are omitted, unless the piece
    is periodic or another shard may hold an earlier one.
    """
    rank, tag, start, data = pieces.stretches
    order = np.lexsort((start, tag, rank, pieces.key))
    is_first = is_run_start(pieces.key[order])
    has_next = np.append(~is_first[1:], False)
    index = RunLengthIndex(data.take(order[is_first & has_next]))
    later_pieces = data.take(order[~is_first]).to_binary().dictionary_encode()
    statistics = index.matching_statistics(
        RaggedArray.of_bytes(later_pieces.dictionary)
    )

    n_windows = data.lengths[order] - window_size + 1
    n_windows[is_first & ~(pieces.periodic | pieces.spread)[order]] = 0
    statistic_starts = statistics.starts[later_pieces.indices.to_numpy()]
    is_duplicate = np.repeat(~is_first, n_windows)
    is_duplicate[is_duplicate] = (
        statistics.values[ranges(statistic_starts, n_windows[~is_first])] >= window_size
    )
    piece_idx = np.repeat(order, n_windows)
    window_starts = ranges(0, n_windows)
    run_starts, run_lengths = find_runs(piece_idx, is_duplicate)
    return (
        piece_idx[run_starts],
        window_starts[run_starts],
        run_lengths + window_size - 1,
        is_duplicate[run_starts],
    )
