"""A run-length Burrows-Wheeler transform (BWT) index of one corpus shard.

The suffix array is sampled only at the start and end of each run (Gagie, Navarro and Prezza,
2020). Matching statistics are computed in a single streaming pass (Boucher et al., 2021).
"""

from __future__ import annotations

import numpy as np

from gridtally.llm.arrays import RaggedArray, lengths_to_offsets, find_runs

# Byte values are offset by two to reserve symbols for the terminator and the separator.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_WORD_SYMBOLS = 7
_SYMBOL_PLACE_VALUES = 1 << _SYMBOL_BITS * np.arange(_WORD_SYMBOLS)


class RunLengthIndex:
    """An index of byte strings in which matches never cross string boundaries."""

    def __init__(self, strings: RaggedArray) -> None:
        symbols = strings.values.astype(np.int16) + _FIRST_BYTE
        symbols = np.append(
            np.insert(symbols, strings.offsets[1:], _SEPARATOR), np.int16(_END)
        )
        self._size = len(symbols)
        self._words = _pack_symbols(symbols)
        suffix_array = _build_suffix_array(self._words)
        bwt = symbols[suffix_array - 1]

        # Store runs sorted by symbol, which is also the order of their LF-mapping targets.
        starts, lengths = find_runs(bwt)
        symbol_order = np.argsort(bwt[starts], kind="stable")
        starts = starts[symbol_order]
        lengths = lengths[symbol_order]
        self._keys = bwt[starts].astype(np.int64) * self._size + starts
        self._targets = lengths_to_offsets(lengths)
        self._first_samples = suffix_array[starts]
        self._last_samples = suffix_array[starts + lengths - 1]

    @property
    def n_runs(self) -> int:
        """The number of runs of equal symbols in the BWT."""
        return len(self._keys)

    def matching_statistics(self, patterns: RaggedArray) -> RaggedArray:
        """Return the length of the longest indexed match starting at each byte of each pattern.

        All patterns are scanned backwards in lockstep. Each tracks the BWT row whose suffix gives
        its current longest match, along with that suffix's text position and the match length.
        """
        statistics = np.zeros(len(patterns.values), np.int32)
        longest_first = np.argsort(-patterns.lengths)
        cursors = patterns.offsets[1:][longest_first]
        rows, match_lengths = np.zeros((2, len(patterns)), np.int64)
        positions = np.full(len(patterns), self._size - 1)
        for n_active in len(patterns) - np.cumsum(np.bincount(patterns.lengths))[:-1]:
            cursors = cursors[:n_active] - 1
            positions = positions[:n_active]
            match_lengths = match_lengths[:n_active]
            symbols = patterns.values[cursors].astype(np.int64) + _FIRST_BYTE
            search_keys = symbols * self._size + rows[:n_active]
            run_idx = self._run_at_or_above(search_keys)
            rows = self._targets[run_idx] + search_keys - self._keys[run_idx]
            mismatches = np.flatnonzero(rows >= self._targets[run_idx + 1])
            if len(mismatches):
                rows[mismatches], positions[mismatches], match_lengths[mismatches] = (
                    self._jump(
                        run_idx[mismatches],
                        symbols[mismatches],
                        positions[mismatches],
                        match_lengths[mismatches],
                    )
                )
            positions = np.where(positions, positions, self._size) - 1
            match_lengths += 1
            statistics[cursors] = match_lengths
        return RaggedArray(statistics, patterns.offsets)

    def _run_at_or_above(self, keys: np.ndarray) -> np.ndarray:
        """For each search key, return the index of the last run whose key does not exceed it.

        Searching in sorted order keeps the upper levels of the binary search in the CPU cache.
        """
        order = np.argsort(keys)
        run_idx = np.empty_like(order)
        run_idx[order] = np.searchsorted(self._keys, keys[order], "right") - 1
        return run_idx

    def _jump(
        self,
        prev_run: np.ndarray,
        symbols: np.ndarray,
        positions: np.ndarray,
        match_lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Resolve mismatches using the symbol's previous or next run, whichever matches longer.

        Returns the LF-mapped row of that run's nearest boundary, the boundary's suffix array
        sample, and the retained match length, which is -1 if no run has the symbol.
        """
        next_run = np.minimum(prev_run + 1, self.n_runs - 1)
        samples = np.append(self._last_samples[prev_run], self._first_samples[next_run])
        lcp = self._common_length(
            np.tile(positions, 2), samples, np.tile(match_lengths, 2)
        )
        lcp[
            self._keys[np.append(prev_run, next_run)] // self._size
            != np.tile(symbols, 2)
        ] = -1
        lcp = lcp.reshape(2, -1)
        samples = samples.reshape(2, -1)
        use_next = lcp[1] > lcp[0]
        rows = np.where(
            use_next, self._targets[next_run], self._targets[prev_run + 1] - 1
        )
        return rows, np.where(use_next, samples[1], samples[0]), lcp.max(axis=0)

    def _common_length(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix length at positions ``a`` and ``b``, up to ``limit``."""
        lcp = _common_prefix_length(self._words[a] ^ self._words[b])
        long_matches = np.flatnonzero((lcp == _WORD_SYMBOLS) & (limit > _WORD_SYMBOLS))
        if len(long_matches):
            offsets = np.arange(
                0, limit[long_matches].max() + _WORD_SYMBOLS, _WORD_SYMBOLS
            )
            diff_bits = self._words.take(a[long_matches, None] + offsets, mode="clip")
            diff_bits ^= self._words.take(b[long_matches, None] + offsets, mode="clip")
            diff_bits[:, -1] |= 1
            first_diff = (diff_bits != 0).argmax(axis=1)
            lcp[long_matches] = offsets[first_diff] + _common_prefix_length(
                diff_bits[np.arange(len(long_matches)), first_diff]
            )
        return np.minimum(lcp, limit)


def _pack_symbols(symbols: np.ndarray) -> np.ndarray:
    """Pack `_WORD_SYMBOLS` symbols from each position into an integer that preserves sort order."""
    words = symbols.astype(np.int64)
    for offset in range(1, _WORD_SYMBOLS):
        words <<= _SYMBOL_BITS
        words[:-offset] |= symbols[offset:]
    return words


def _common_prefix_length(diff_bits: np.ndarray) -> np.ndarray:
    return _WORD_SYMBOLS - np.searchsorted(_SYMBOL_PLACE_VALUES, diff_bits, "right")


def _build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting only the tied suffixes in each round."""
    size = len(words)
    suffix_array = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    tied = np.arange(size)
    keys = words
    prefix_length = _WORD_SYMBOLS
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = positions = suffix_array[tied][order]
        starts, lengths = find_runs(keys[order])
        ranks[positions] = np.repeat(tied[starts], lengths)
        still_tied = np.repeat(lengths > 1, lengths)
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = (
            ranks[positions].astype(np.int64) * size + ranks[positions + prefix_length]
        )
        prefix_length *= 2
    return suffix_array
