"""Whole-array building blocks for the steps that run in NumPy inside a task."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

MISSING = -1

# An odd number whose bits look random: 2^64 over the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The multipliers of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray:
    """Sequences of any lengths, end to end: number i is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> RaggedArray:
        """Cut the values into sequences of these lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array, kind: type = np.uint8) -> RaggedArray:
        """The bytes of text or binary values, read as numbers of ``kind``. A null is empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            kind
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_ranges(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Copy out stretches of the values, which may overlap."""
        return cls.of_lengths(values[ranges(starts, lengths)], lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        """Where each sequence begins among the values."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """How many values each sequence has."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the number of its sequence."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The sequences that an index or a mask picks."""
        return RaggedArray.of_bytes(
            self.to_binary().take(np.arange(len(self))[rows]), self.values.dtype
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """All sequences, each with only the values that the mask keeps."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def joined(self, offsets: np.ndarray) -> RaggedArray:
        """Join the sequences from each offset up to the next into one."""
        return RaggedArray(self.values, self.offsets[offsets])

    def to_binary(self) -> pa.Array:
        """The bytes of each sequence as one value."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Each sequence as one list."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


class SortedKeyIndex:
    """Distinct 64-bit keys in sorted order, with a directory that takes a probe near its key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        keys = keys.astype(np.uint64) * HASH_MULTIPLIER
        order = np.argsort(keys)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._values = np.append(values[order], MISSING).astype(np.int32)
        bits = len(keys).bit_length() + 2
        self._shift = np.uint64(64 - bits)
        lowest_keys = np.arange(2**bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._keys, lowest_keys).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or `MISSING`."""
        wanted = keys.ravel().astype(np.uint64, copy=False) * HASH_MULTIPLIER
        slots = self._directory[(wanted >> self._shift).view(np.int64)].astype(np.intp)
        short = np.flatnonzero(self._keys[slots] < wanted)
        while len(short):
            slots[short] += 1
            short = short[self._keys[slots[short]] < wanted[short]]
        found = np.where(self._keys[slots] == wanted, self._values[slots], MISSING)
        return found.reshape(keys.shape)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Zero and the running totals."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of each range, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any column."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Cut items into consecutive slices whose sizes exceed the budget by less than one item."""
    starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // budget)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, so that each bit of the result depends on all of theirs."""
    bits = numbers.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    bits ^= bits >> np.uint64(31)
    return bits
