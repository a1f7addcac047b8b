"""Content-defined chunking that gives identical byte windows the same key at any position.

A window's anchor is its minimizer: the minimum hash over its substrings of a fixed, shorter length.
Adjacent windows usually share an anchor, and each such run is grouped into a piece.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gridtally.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    mixed,
    is_run_start,
    ranges,
)

# Number of windows hashed per chunk, sized to keep the working set in the CPU cache.
_CHUNK_SIZE = 2**15
_BYTE_HASHES = mixed(np.arange(1, 257))


class Anchoring(NamedTuple):
    """Minimizer scheme with windows of ``window`` bytes and anchors of ``anchor`` bytes."""

    window: int
    anchor: int

    @classmethod
    def coarsest(cls, window: int) -> Anchoring:
        """Choose anchors short enough to yield few pieces, yet unlikely to match by chance."""
        return cls(window, max(1, window // 3))

    def finer(self) -> Anchoring:
        """Return a scheme with longer, more selective anchors, up to the full window length."""
        return Anchoring(self.window, self.window - (self.window - self.anchor) // 4)

    @property
    def choices(self) -> int:
        """Number of candidate anchor substrings per window."""
        return self.window - self.anchor + 1

    def expected_pieces(self, n_texts: int, n_windows: int) -> float:
        """Estimate the number of pieces that `cut` produces."""
        return n_texts + 2 * n_windows / (self.choices + 1)

    def cut(self, texts: RaggedArray) -> AnchoredPieces:
        """Split the texts into pieces that cover every window exactly once."""
        n_windows = max(len(texts.values) - self.window + 1, 0)
        chunks = [
            self._cut_chunk(texts, offset)
            for offset in range(0, n_windows or 1, _CHUNK_SIZE)
        ]
        run_starts, anchors, periodic = map(np.concatenate, zip(*chunks))
        text_ids = np.searchsorted(texts.offsets, run_starts, "right") - 1
        remaining_windows = texts.offsets[text_ids + 1] - self.window + 1 - run_starts
        run_lengths = np.clip(
            remaining_windows, 0, np.diff(run_starts, append=n_windows)
        )

        # Periodic text can keep the same anchor indefinitely, so split long runs.
        max_windows = 2 * self.choices - 1
        n_parts = -(-run_lengths // max_windows)
        run_ids = np.repeat(np.arange(len(run_lengths)), n_parts)
        run_offsets = ranges(0, n_parts) * max_windows
        return AnchoredPieces(
            owner=text_ids[run_ids],
            start=(run_starts - texts.offsets[text_ids])[run_ids] + run_offsets,
            n_windows=np.minimum(run_lengths[run_ids] - run_offsets, max_windows),
            key=mixed(anchors[run_ids]),
            periodic=periodic[run_ids] & (max_windows > 1),
        )

    def _cut_chunk(
        self, texts: RaggedArray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, anchor and periodic flag of each run in a chunk.

        A run consists of consecutive windows that share an anchor and start in the same text.
        """
        data = texts.values[offset : offset + _CHUNK_SIZE + self.window - 1]
        hashes = _sliding_reduce(_BYTE_HASHES.take(data), self.anchor, _concat_hashes)
        anchors = _sliding_reduce(
            hashes, self.choices, lambda left, right, _: np.minimum(left, right)
        )
        is_start = is_run_start(anchors)
        boundaries = slice(
            *np.searchsorted(texts.offsets, [offset, offset + len(is_start)])
        )
        is_start[texts.offsets[boundaries] - offset] = True
        run_starts = np.flatnonzero(is_start)
        # If the minimum is unchanged after the anchor slides out, it must recur in the window.
        recurring = np.flatnonzero(
            (hashes[: len(anchors)] == anchors)[:-1] & ~is_start[1:]
        )
        periodic = np.zeros(len(run_starts), bool)
        periodic[np.searchsorted(run_starts, recurring, "right") - 1] = True
        return offset + run_starts, anchors[run_starts], periodic


class AnchoredPieces(NamedTuple):
    """Pieces of ``n_windows`` windows, starting at byte ``start`` of the text at index ``owner``.

    Only ``periodic`` pieces can contain duplicate windows.
    """

    owner: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray
    periodic: np.ndarray


def _concat_hashes(
    left: np.ndarray, right: np.ndarray, right_length: int
) -> np.ndarray:
    return left * np.uint64(pow(int(HASH_MULTIPLIER), right_length, 2**64)) + right


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the span covered."""
    result, span = values, 1
    for bit in f"{width:b}"[1:]:
        result = combine(result[:-span], result[span:], span)
        span = 2 * span
        if bit == "1":
            result = combine(result[:-1], values[span:], 1)
            span = span + 1
    return result
