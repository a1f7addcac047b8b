"""Shared tokenizer utilities: file lookup and cached encoding of distinct words."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtally.llm.arrays import MISSING, RaggedArray

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Tokenizers have a higher per-slice overhead, so they process a whole Arrow batch at a time.
TOKENIZER_SLICE_BYTES = 5 * 2**20
# A task stops caching new words once the cached words and token IDs reach this size.
REMEMBERED_BYTES = 16 * 2**20


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``."""
    if TOKENIZER_FOLDER_VARIABLE not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {filename}"
        )
    return os.path.join(os.environ[TOKENIZER_FOLDER_VARIABLE], filename)


class WordwiseEncoder:
    """Encodes UTF-8 texts using a function that maps words to 32-bit token IDs.

    A word includes its leading whitespace. Tokens must not span the boundary between a
    non-whitespace character and a following space or line feed.
    """

    def __init__(self, encode_words: Callable[[RaggedArray], RaggedArray]) -> None:
        self._encode_words = encode_words
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: RaggedArray) -> RaggedArray:
        starts = _find_word_starts(texts)
        words = RaggedArray(texts.values, starts).to_binary().dictionary_encode()
        ids = RaggedArray.of_bytes(
            self._ids_of(words.dictionary).take(words.indices), np.int32
        )
        return ids.joined(np.searchsorted(starts, texts.offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        indices = np.array(pc.index_in(words, self._known_words).fill_null(MISSING))
        new_words = words.filter(indices == MISSING)
        indices[indices == MISSING] = len(self._known_words) + np.arange(len(new_words))
        new_ids = self._encode_words(RaggedArray.of_bytes(new_words)).to_binary()
        all_ids = pa.concat_arrays([self._known_ids, new_ids])
        # Frequent words tend to appear early, so cache the first words seen and never evict.
        if self._known_words.nbytes + self._known_ids.nbytes < REMEMBERED_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                all_ids,
            )
        return all_ids.take(indices)


def decode_code_points(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the code points of UTF-8 texts and their byte offsets in the flat buffer."""
    code_points = np.frombuffer(
        texts.values.tobytes().decode().encode("utf-32-le"), "<i4"
    )
    byte_offsets = np.append(
        np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
    )
    return (
        RaggedArray(code_points, np.searchsorted(byte_offsets, texts.offsets)),
        byte_offsets,
    )


def _find_word_starts(texts: RaggedArray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or line feeds known not to follow whitespace."""
    data = texts.values
    is_start = np.append((data == ord(" ")) | (data == ord("\n")), False)
    is_start[1:] &= data > ord(" ")
    # Non-ASCII whitespace is either two bytes with lead byte C2, or three with lead byte E1 to E3.
    is_start[2:] &= data[:-1] != 0xC2
    is_start[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start)
