"""Packing tokenised documents into training sequences with little padding and few splits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.arrays import RaggedArray, ranges
from gridtally.llm.byte_pairs import BytePairModel
from gridtally.llm.cutting_stock import plan_patterns
from gridtally.llm.frames import AliasedTable, Columns, map_slices
from gridtally.llm.tokenizing import TOKENIZER_SLICE_BYTES
from gridtally.operators.ranking import with_global_row_number
from gridtally.operators.skew import broadcast_if_fits
from gridtally.sources.generated import from_rows
from gridtally.sources.scratch import materialise_as_parquet

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENTS_PER_BLOCK = 256
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = (
    "length bigint, from_position bigint, to_position bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece a sequence and offset.

    Each document is terminated with ``end_id`` and split only at multiples of ``sequence_length``.
    Packing patterns are planned from the histogram of piece lengths, and pieces of the same length
    fill the slots for that length in ``doc_id`` order.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``ids`` as little-endian uint32, ``sequence_id`` (consecutive from 0) and
    ``offset``.

    A null or empty text produces only ``end_id``. Every row is a separate document, even if its id
    is null or duplicated, and ties are broken arbitrarily. Other input columns are dropped. Empty
    input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    pieces = _tokenize_and_split(
        AliasedTable(docs), tokenizer_path, sequence_length, end_id
    )
    pieces = materialise_as_parquet(
        pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces"
    )
    # Safe to collect: there are at most `sequence_length` distinct lengths, with a few slots each.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = from_rows(
        docs.sparkSession, _generate_slots(histogram, sequence_length), _SLOTS_SCHEMA
    )

    sort_keys = ["length", "doc_id", "start", "piece"]
    ranked = with_global_row_number(pieces.select(*sort_keys), sort_keys, "position")
    placements = (
        ranked.join(F.broadcast(slots), "length")
        .where("position >= from_position AND position < to_position")
        .selectExpr(
            "piece",
            "first_sequence + (position - from_position) div per_sequence AS sequence_id",
            "first_offset + (position - from_position) % per_sequence * length AS offset",
        )
    )
    return _assign_placements(pieces, placements, sequence_length)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces by ``sequence_id`` into padded ``ids``, with piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    padded = F.call_function(
        "rpad", token_ids, F.lit(sequence_length * _TOKEN_ID_DTYPE.itemsize), padding
    )
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded.alias("ids"), lengths)


def _tokenize_and_split(
    docs: AliasedTable, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    model = BytePairModel(tokenizer_path)

    def split_documents(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        tokens = model.encode(RaggedArray.of_bytes(texts))
        token_ids = np.insert(
            tokens.values.astype(_TOKEN_ID_DTYPE), tokens.offsets[1:], end_id
        )
        doc_tokens = tokens.lengths + 1
        n_pieces = -(-doc_tokens // max_length)
        doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
        starts = ranges(0, n_pieces) * max_length
        lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
        return {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": RaggedArray.of_lengths(token_ids, lengths).to_binary(),
        }

    texts = docs.rows.select(docs.doc_id, F.make_valid_utf8(docs.text))
    return map_slices(texts, split_documents, _PIECES_SCHEMA, TOKENIZER_SLICE_BYTES)


def _assign_placements(
    pieces: DataFrame, placements: DataFrame, sequence_length: int
) -> DataFrame:
    """Join each piece to its ``sequence_id`` and ``offset``.

    Piece ids are consecutive within a partition, so placements can be packed into arrays at eight
    bytes per piece. The token ids avoid a shuffle as long as those arrays fit in a broadcast.
    """
    block = F.expr(f"piece div {_PLACEMENTS_PER_BLOCK} AS block")
    entry = F.struct(
        "piece", F.expr(f"sequence_id * {sequence_length} + offset AS place")
    )
    blocks = placements.groupBy(block).agg(
        F.sort_array(F.collect_list(entry))["place"].alias("places")
    )
    blocks = broadcast_if_fits(materialise_as_parquet(blocks, "places"))
    joined = pieces.select("*", block).join(blocks, "block")
    placement_expr = f"places[int(piece % {_PLACEMENTS_PER_BLOCK})]"
    return joined.selectExpr(
        "* EXCEPT (block, piece, places)",
        f"{placement_expr} div {sequence_length} AS sequence_id",
        f"{placement_expr} % {sequence_length} AS offset",
    )


def _generate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a slot for each length in each pattern, with its range of 1-based piece positions."""
    lengths = sorted(histogram)
    next_position = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=1))
    )
    sequence_id = 0
    for n_sequences, pattern in plan_patterns(histogram, capacity):
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            position = next_position[length]
            next_position[length] += n_sequences * per_sequence
            yield length, position, next_position[
                length
            ], per_sequence, sequence_id, offset
            offset += length * per_sequence
        sequence_id += n_sequences
