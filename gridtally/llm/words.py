"""Compute 64-bit hashes of words and word n-grams. Words are split on ASCII whitespace."""

from __future__ import annotations

import numpy as np

from gridtally.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    mixed,
    lengths_to_offsets,
    ranges,
)


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Return the word hashes of each text, in order."""
    starts, ends = find_word_bounds(texts)
    hashes = _hash_ranges(texts.values, starts, ends - starts)
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def find_word_bounds(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the flat buffer."""
    data = texts.values
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return starts, ends


def hash_word_windows(words: RaggedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the sliding window of ``width`` words starting at each word.

    Returns the hashes and a mask of complete windows. Windows are truncated at the end of a text.
    """
    n_remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    hashes = words.values.copy()
    for offset in range(1, width):
        hashes *= HASH_MULTIPLIER
        hashes[:-offset] += words.values[offset:] * (n_remaining[:-offset] > offset)
    return mixed(hashes), n_remaining >= width


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range by summing its 8-byte chunks, each mixed with its distance from the end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = ranges(0, n_chunks) << 3
    remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
    chunks = chunk_view[np.repeat(starts, n_chunks) + chunk_offsets]
    chunks <<= (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    chunk_hashes = mixed(mixed(chunks) + remaining_bytes.view(np.uint64))
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])
