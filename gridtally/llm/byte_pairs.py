"""Vectorised byte-pair encoding (BPE) of pre-tokens, and token counting."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridtally.llm.arrays import (
    MISSING,
    RaggedArray,
    SortedKeyIndex,
    find_runs,
    slice_by_size,
)
from gridtally.llm.frames import AliasedTable, Columns, to_byte_strings, apply_arrow_udf
from gridtally.llm.pre_tokens import PreTokenSplitter
from gridtally.llm.tokenizing import TOKENIZER_SLICE_BYTES, WordwiseEncoder

# Number of symbols per merge batch, sized to keep the working set in the CPU cache.
_SYMBOLS_PER_BATCH = 2**16
# Viewed as unsigned, a missing rank sorts after every valid rank.
_NO_RANK = np.int32(MISSING).view(np.uint32)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, using a tokenizer JSON file.

    No BOS or EOS token is added, and a special token's literal string counts as that token.
    Null texts are treated as empty. Rows are counted independently with no shuffle, so IDs and
    duplicate rows do not affect the counts. Empty input yields empty output.
    """
    model = BytePairModel(tokenizer_path)

    def count_batch_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": model.encode(RaggedArray.of_bytes(texts)).lengths}

    aliased = AliasedTable(docs)
    text = F.make_valid_utf8(aliased.text)
    n_tokens = apply_arrow_udf(
        count_batch_tokens, "n_tokens bigint", text, slice_bytes=TOKENIZER_SLICE_BYTES
    )
    n_bytes = F.coalesce(F.octet_length(aliased.text), F.lit(0)).cast("long")
    return aliased.restore(
        aliased.rows.select("*", n_tokens), "n_tokens", n_bytes=n_bytes
    )


class BytePairModel:
    """Byte-level BPE tokenizer from a ``tokenizers`` JSON file. Executors do not need the file."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        _validate_tokenizer_config(model, added_tokens)
        self._normalizer = tokenizer.normalizer
        self._split = PreTokenSplitter(
            tokenizer.pre_tokenizer, config["pre_tokenizer"] or {}
        )
        self._encode_plain = WordwiseEncoder(self._encode_words)
        self._specials = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array([vocabulary[symbol] for symbol in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocabulary[symbol + suffix] for symbol in alphabet]
        )
        merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b])
            for a, b in model["merges"]
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        self._ranks = SortedKeyIndex(left << 32 | right, np.arange(len(merges)))

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Encode each UTF-8 text as token IDs."""
        starts, ends, special_ids = self._find_specials(texts)
        if not len(starts):
            return self._encode_plain(texts)
        boundaries = np.unique(np.concatenate([texts.offsets, starts, ends]))
        parts = RaggedArray(texts.values, boundaries)
        is_special = np.isin(boundaries[:-1], starts)
        plain_ids = self._encode_plain(
            parts.where(np.repeat(~is_special, parts.lengths))
        )
        ids = np.insert(plain_ids.values, plain_ids.starts[is_special], special_ids)
        parts = RaggedArray.of_lengths(ids, plain_ids.lengths + is_special)
        return parts.joined(np.searchsorted(boundaries, texts.offsets))

    def _find_specials(self, texts: RaggedArray) -> np.ndarray:
        """Return the start offsets, end offsets and IDs of special tokens in the texts."""
        longest_first = sorted(self._specials, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        data = texts.values.tobytes()
        offsets = texts.offsets.tolist()
        matches = [
            (*match.span(), self._specials[match[0]])
            for start, end in zip(offsets, offsets[1:])
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        if self._normalizer is not None:
            strings = map(bytes.decode, to_byte_strings(words.to_binary()))
            normalized = list(map(self._normalizer.normalize_str, strings))
            words = RaggedArray.of_bytes(pa.array(normalized, pa.large_string()))
        pre_tokens, word_offsets = self._split(words)
        symbols = self._byte_ids.take(pre_tokens.values)
        last_positions = pre_tokens.offsets[1:] - 1
        symbols[last_positions] = self._last_byte_ids[pre_tokens.values[last_positions]]
        offsets = pre_tokens.offsets
        lengths = pre_tokens.lengths
        for batch in slice_by_size(lengths, _SYMBOLS_PER_BATCH):
            self._merge(
                symbols[offsets[batch.start] : offsets[batch.stop]], lengths[batch]
            )
        return RaggedArray(symbols, offsets[word_offsets]).where(symbols != MISSING)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Apply BPE merges to each sequence in place, marking consumed symbols as `MISSING`.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair and drops
        finished sequences. The iteration count is the most distinct merges in any one sequence.
        """
        positions = np.arange(len(symbols))
        seq_ids = np.repeat(np.arange(len(lengths)), lengths)
        ranks = self._pair_ranks(symbols, positions, seq_ids, positions)
        while len(positions):
            starts, lengths = find_runs(seq_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_RANK
            left = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge alternate pairs from the left.
            run_start = np.maximum.accumulate(
                np.where(np.diff(left, prepend=-2) > 1, left, 0)
            )
            left = left[(left - run_start) & 1 == 0]

            symbols[positions[left]] = self._merged[ranks[left]]
            symbols[positions[left + 1]] = MISSING
            is_active[left + 1] = False
            is_stale = np.zeros(len(positions), bool)
            is_stale[left] = is_stale[left - 1] = True
            remaining = np.flatnonzero(is_active)
            positions = positions[remaining]
            seq_ids = seq_ids[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(is_stale[remaining])
            ranks[changed] = self._pair_ranks(symbols, positions, seq_ids, changed)

    def _pair_ranks(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        seq_ids: np.ndarray,
        left: np.ndarray,
    ) -> np.ndarray:
        right = np.minimum(left + 1, len(positions) - 1)
        pairs = (
            symbols[positions[left]].astype(np.int64) << 32 | symbols[positions[right]]
        )
        ranks = self._ranks.find(pairs.view(np.uint64))
        ranks[(left == right) | (seq_ids[left] != seq_ids[right])] = MISSING
        return ranks.view(np.uint32)


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if printable, otherwise to the next one above Latin-1."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _validate_tokenizer_config(model: dict, added_tokens: list[dict]) -> None:
    unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, unsupported)):
        raise ValueError(
            f"only BPE models without {', '.join(unsupported)} are supported"
        )
    for token in added_tokens:
        if any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))):
            raise ValueError(f"unsupported added token: {token}")
