"""Hashing of passages, the fixed-width sliding windows of words in a text.

A passage's anchor is its minimizer: the smallest hash among its sub-windows of a third of its
width. Adjacent passages usually share an anchor position, and each such run forms a piece.
Identical passages have the same anchor wherever they occur, so all copies of a long span are split
into the same pieces.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from gridtally.llm.arrays import (
    MISSING,
    HASH_MULTIPLIER,
    RaggedArray,
    mixed,
    is_run_start,
    ranges,
    find_runs,
)
from gridtally.llm.frames import Columns, to_byte_strings
from gridtally.llm.words import find_word_bounds, hash_words

# Size of the anchor that prefixes every digest.
ANCHOR_BYTES = 8

_NON_ASCII_WHITESPACE = re.compile(r"[^\S\x20\x09-\x0D]")
_POSITION_MASK = np.uint64(2**32 - 1)


def hash_pieces(
    ranks: pa.Array, tags: pa.Array, ids: pa.Array, texts: pa.Array, width: int
) -> Columns:
    """Return one digest row per piece, covering every passage of ``width`` words exactly once."""
    passages = _Passages(texts, width)
    run_starts, run_lengths = passages.pieces
    return passages.units(
        run_starts,
        run_lengths,
        np.zeros_like(run_starts),
        rank=ranks,
        tag=tags,
        doc_id=ids,
    )


def hash_passages(
    ranks: pa.Array,
    tags: pa.Array,
    ids: pa.Array,
    texts: pa.Array,
    pieces: pa.Array,
    width: int,
) -> Columns:
    """Return one digest row per passage in ``pieces``, given as ``start`` offsets for each text."""
    passages = _Passages(texts, width)
    byte_offsets = (
        passages.text_starts[pieces.value_parent_indices()]
        + pieces.flatten().to_numpy()
    )
    run_starts, run_lengths = passages.pieces
    is_selected = np.isin(
        passages.word_starts[passages.words[run_starts]], byte_offsets
    )
    run_starts = run_starts[is_selected]
    run_lengths = run_lengths[is_selected]
    indices = ranges(run_starts, run_lengths)
    group_ids = np.repeat(run_starts, run_lengths)
    return passages.units(
        indices, np.ones_like(indices), group_ids, rank=ranks, tag=tags, doc_id=ids
    )


class _Passages:
    """All passages in a batch of texts, in order, with their text index, first word and pieces."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        cleaned = list(map(_normalise_whitespace, to_byte_strings(texts)))
        normalised = (
            unicodedata.normalize("NFC", text.decode(errors="replace"))
            for text in cleaned
        )
        # Normalisation can change word lengths, but preserves word count and order.
        self._hashed = hash_words(
            _to_ragged_array([text.lower().encode() for text in normalised])
        )
        original = _to_ragged_array(cleaned)
        self.text_starts = original.starts
        self.word_starts, self._word_ends = find_word_bounds(original)

        passage_counts = np.maximum(self._hashed.lengths - width + 1, 0)
        self.words = ranges(self._hashed.starts, passage_counts)
        self._owners = np.repeat(np.arange(len(passage_counts)), passage_counts)
        self._hashes = _rolling_reduce(self._hashed.values, width, _combine_hashes)[
            self.words
        ]
        self._width = width

        anchor_width = max(1, width // 3)
        candidates = _rolling_reduce(self._hashed.values, anchor_width, _combine_hashes)
        packed_keys = candidates & ~_POSITION_MASK | np.arange(
            len(candidates), dtype=np.uint64
        )
        positions = (
            _rolling_reduce(packed_keys, width - anchor_width + 1, np.minimum)[
                self.words
            ]
            & _POSITION_MASK
        )
        self._anchors = candidates[positions]
        self.pieces = find_runs(positions)

    def units(
        self,
        run_starts: np.ndarray,
        run_lengths: np.ndarray,
        group_ids: np.ndarray,
        **doc_columns: pa.Array,
    ) -> Columns:
        """Return one digest row per run of passages, with its document's ``doc_columns`` values.

        Adjacent runs in a group that each occur earlier in the same text are known duplicates. They
        are merged into one row with the first run's digest, so periodic text produces few rows.
        """
        run_hashes = RaggedArray.of_ranges(self._hashes, run_starts, run_lengths)
        terms = mixed(run_hashes.values + ranges(0, run_lengths).view(np.uint64))
        digests = np.column_stack(
            [self._anchors[run_starts], np.add.reduceat(terms, run_hashes.starts)]
        )
        doc_indices, start_words = self._owners[run_starts], self.words[run_starts]
        end_words = start_words + run_lengths + self._width - 1

        order = np.argsort(digests[:, 1], kind="stable")
        is_first = np.empty(len(run_starts), bool)
        is_first[order] = is_run_start(*digests[order].T, doc_indices[order])
        span_starts, span_lengths = find_runs(
            group_ids, np.where(is_first, run_starts, MISSING)
        )
        digests, doc_indices, start_words = (
            digests[span_starts],
            doc_indices[span_starts],
            start_words[span_starts],
        )
        end_words = end_words[span_starts + span_lengths - 1]
        return {
            name: column.take(doc_indices) for name, column in doc_columns.items()
        } | {
            "digest": RaggedArray.of_lengths(
                digests.ravel(), np.full(len(span_starts), 2)
            ).to_binary(),
            "start": self.word_starts[start_words] - self.text_starts[doc_indices],
            "end": self._word_ends[end_words - 1] - self.text_starts[doc_indices],
            "words_before": start_words - self._hashed.starts[doc_indices],
            "n_words": end_words - start_words,
            "text_words": self._hashed.lengths[doc_indices],
        }


def _normalise_whitespace(text: bytes) -> bytes:
    """Replace non-ASCII whitespace with one space per byte, preserving byte offsets."""
    decoded = text.decode(errors="surrogateescape")
    cleaned = _NON_ASCII_WHITESPACE.sub(
        lambda match: " " * len(match[0].encode()), decoded
    )
    return cleaned.encode(errors="surrogateescape")


def _to_ragged_array(texts: list[bytes]) -> RaggedArray:
    return RaggedArray.of_bytes(pa.array(texts, pa.large_binary()))


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each window of ``width`` values by combining two smaller ones, which may overlap."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * HASH_MULTIPLIER + right)
