"""SentencePiece encoding (using batched Viterbi search) and decoding.

For a unigram model, the best path maximises the sum of piece scores. A BPE model's scores are merge
priorities and are not additive, but its encoding is the unique path on which no merge would cross
the boundary between adjacent pieces. A BPE transition therefore scores zero if the new piece stays
separate from the previous one, and negative infinity otherwise. For both model types, the ids match
those produced by the ``sentencepiece`` library.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gridtally.llm.arrays import (
    MISSING,
    HASH_MULTIPLIER,
    RaggedArray,
    SortedKeyIndex,
    find_runs,
)
from gridtally.llm.frames import AliasedTable, Columns, to_byte_strings, apply_arrow_udf
from gridtally.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    WordwiseEncoder,
    decode_code_points,
)

# Longer words would be searched slowly in batches of one, so they fall back to the library.
MAX_BATCHED_WORD_LENGTH = 512

_SPACE_MARK = "▁"
# A private-use character that does not appear in any piece.
_SENTINEL_CHAR = "\U0010fffd"
_UNDECODABLE = re.compile("[\udc80-\udcff]")
_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each text in full, adding ``ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    No BOS or EOS token is added. A null text is treated as empty and has no ids. Encoding is lossy
    only if the model normalises the text or the text contains the space marker U+2581. Rows are
    encoded independently, so document ids and duplicate rows have no effect. Empty input produces
    empty output.
    """
    model = SentencePieceModel(model_path)

    def encode_and_check(column: pa.Array) -> Columns:
        texts = to_byte_strings(column)
        ids = model.encode(texts)
        lossless = [
            text == decoded.encode() for text, decoded in zip(texts, model.decode(ids))
        ]
        return {"ids": ids.to_lists(), "n_tokens": ids.lengths, "lossless": lossless}

    table = AliasedTable(docs)
    schema = "ids array<int>, n_tokens bigint, lossless boolean"
    text = F.make_valid_utf8(table.text)
    encoded = apply_arrow_udf(
        encode_and_check, schema, text, slice_bytes=TOKENIZER_SLICE_BYTES
    )
    return table.restore(table.rows.select("*", encoded), "ids", "n_tokens", "lossless")


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null list decodes to an empty text. Null and out-of-vocabulary ids decode as the unknown
    piece, and each invalid UTF-8 byte as U+FFFD.
    """
    model = SentencePieceModel(model_path)

    def decode(id_lists: pa.Array) -> Columns:
        ids = id_lists.flatten().fill_null(MISSING).to_numpy()
        return {
            "text": model.decode(
                RaggedArray.of_lengths(ids, id_lists.value_lengths().fill_null(0))
            )
        }

    table = AliasedTable(df)
    decoded = apply_arrow_udf(decode, "text string", table["ids"].cast("array<bigint>"))
    return table.restore(table.rows.select("*", decoded), "text")


class SentencePieceModel:
    """A unigram or BPE model with byte fallback. Executors do not need access to the model file."""

    def __init__(self, path: str) -> None:
        self._library = processor = SentencePieceProcessor(model_file=path)
        self._encode_normalised = WordwiseEncoder(self._encode_words)
        self._unknown = processor.unk_id()
        self._adds_space = processor.normalize("a") != "a"
        ids = list(range(len(processor)))
        self._byte_ids = np.flatnonzero(processor.is_byte(ids)).astype(np.int32)
        self._is_control = np.array(processor.is_control(ids))
        self._is_text = ~(
            self._is_control | processor.is_byte(ids) | processor.is_unknown(ids)
        )
        pieces = [
            piece.replace(_SPACE_MARK, " ") if is_text else ""
            for piece, is_text in zip(processor.id_to_piece(ids), self._is_text)
        ]
        bigrams = {a + b for piece in pieces for a, b in pairwise(piece)}
        if len(self._byte_ids) != 256 or any(
            a > " " and b in " \n" for a, b in bigrams
        ):
            raise ValueError(
                "the model needs byte fallback, and no piece may span two words"
            )
        self._neighbours = SortedKeyIndex(
            _hashes(list(bigrams)), np.arange(len(bigrams))
        )

        surfaces = [piece.encode() for piece in pieces]
        surfaces[self._unknown] = processor.decode([self._unknown]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = RaggedArray.of_bytes(pa.array(surfaces))

        # Out-of-vocabulary characters map to the unknown piece, scored well below any text piece.
        self._lengths = np.array([len(piece) or 1 for piece in pieces])
        self._scores = np.array(processor.get_score(ids))
        self._scores[self._unknown] = self._scores[self._is_text].min() - 10
        self._keys = SortedKeyIndex(
            _hashes(pieces)[self._is_text], np.flatnonzero(self._is_text)
        )
        # BPE merge priorities are integers, whereas unigram log probabilities are not.
        is_bpe = (self._scores % 1 == 0).all()
        self._merges = _MergeTrees(pieces, self._scores, self._keys) if is_bpe else None

    def encode(self, texts: list[bytes]) -> RaggedArray:
        """Encode each UTF-8 text as token ids."""
        escaped = (self._library.normalize(text.decode()) for text in texts)
        normalised = [text.replace(_SPACE_MARK, " ") for text in escaped]
        return self._encode_normalised(
            RaggedArray.of_bytes(pa.array(normalised, pa.large_string()))
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each sequence of token ids to text."""
        is_valid = (ids.values >= 0) & (ids.values < len(self._lengths))
        ids = RaggedArray(np.where(is_valid, ids.values, self._unknown), ids.offsets)
        ids = ids.where(~self._is_control[ids.values])
        texts = to_byte_strings(
            self._surfaces.take(ids.values).joined(ids.offsets).to_binary()
        )
        first_ids = np.append(ids.values, self._unknown)[ids.starts]
        return [
            _decode_utf8(text.removeprefix(b" ") if strip_space else text)
            for text, strip_space in zip(
                texts, self._is_text[first_ids] & self._adds_space
            )
        ]

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode each word, using byte fallback for out-of-vocabulary characters."""
        code_points, byte_offsets = decode_code_points(words)
        ids_by_end = self._ending_pieces(code_points)
        ids = np.full(len(words.values), MISSING, np.int32)
        ids[byte_offsets[:-1]] = ids_by_end
        is_unknown = np.repeat(ids_by_end == self._unknown, np.diff(byte_offsets))
        ids[is_unknown] = self._byte_ids[words.values[is_unknown]]
        return RaggedArray(ids, words.offsets).where(ids != MISSING)

    def _ending_pieces(self, words: RaggedArray) -> np.ndarray:
        """Return the id of the piece ending at each character, or `MISSING` if there is none.

        Words are first split at character bigrams that occur in no piece, which keeps them short
        in scripts without spaces. Words of equal length are then searched as one batch.
        """
        char_codes = _hash_digits(words.values)
        is_boundary = np.ones(len(char_codes) + 1, bool)
        bigram_hashes = char_codes[:-1] * HASH_MULTIPLIER + char_codes[1:]
        is_boundary[1:-1] = self._neighbours.find(bigram_hashes) == MISSING
        is_boundary[words.offsets] = True
        words = RaggedArray(words.values, np.flatnonzero(is_boundary))

        ids_by_end = np.full(len(char_codes), MISSING, np.int32)
        length_order = np.argsort(words.lengths)
        starts = words.starts[length_order]
        lengths = words.lengths[length_order]
        for batch_start, n_words in zip(*find_runs(lengths)):
            positions = (
                starts[batch_start : batch_start + n_words]
                + np.arange(lengths[batch_start])[:, None]
            )
            if len(positions) <= MAX_BATCHED_WORD_LENGTH:
                ids_by_end[positions] = self._viterbi(char_codes[positions])
                continue
            for word_positions in positions.T:
                ids = self._encode_alone(
                    "".join(map(chr, words.values[word_positions]))
                )
                ids_by_end[word_positions[np.cumsum(self._lengths[ids]) - 1]] = ids
        return ids_by_end

    def _encode_alone(self, word: str) -> list[int]:
        """Encode one word with the library, using sentinels so no space is added or trimmed."""
        ids = self._library.encode(_SENTINEL_CHAR + word + _SENTINEL_CHAR)
        return ids[
            len(self._library.encode(_SENTINEL_CHAR)) : -len(_SENTINEL_CHAR.encode())
        ]

    def _viterbi(self, char_codes: np.ndarray) -> np.ndarray:
        """Run Viterbi on equal-length words, one per column. Piece ids serve as backpointers."""
        length, n_words = char_codes.shape
        word_idx = np.arange(n_words)
        max_piece_length = self._lengths.max()
        hashes = np.zeros((length, n_words), np.uint64)
        best_scores = np.zeros((length + 1, n_words))
        last_pieces = np.full((length + 1, n_words), self._unknown, np.int32)
        for end in range(1, length + 1):
            starts = slice(max(end - max_piece_length, 0), end)
            hashes[starts] = hashes[starts] * HASH_MULTIPLIER + char_codes[end - 1]
            pieces = self._keys.find(hashes[starts])
            pieces[-1, pieces[-1] == MISSING] = self._unknown
            path_scores = best_scores[starts] + self._step_scores(
                last_pieces[starts], pieces
            )
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_pieces[end] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )

        ids_by_end = np.full((length, n_words), MISSING, np.int32)
        ends = np.full(n_words, length)
        while len(word_idx):
            ids_by_end[ends - 1, word_idx] = pieces = last_pieces[ends, word_idx]
            ends = ends - self._lengths[pieces]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return ids_by_end

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        scores = np.full(pieces.size, -np.inf)
        valid_idx = np.flatnonzero(pieces != MISSING)
        if self._merges is None:
            scores[valid_idx] = self._scores[pieces.take(valid_idx)]
        else:
            scores[
                valid_idx[
                    self._merges.stay_apart(
                        prev_pieces.take(valid_idx), pieces.take(valid_idx)
                    )
                ]
            ] = 0
        return scores.reshape(pieces.shape)


class _MergeTrees:
    """BPE merge trees, storing each piece's two children and the rank of its final merge."""

    def __init__(
        self, pieces: list[str], scores: np.ndarray, keys: SortedKeyIndex
    ) -> None:
        self._keys = keys
        self._hashes = _hashes(pieces)
        self._shifts = HASH_MULTIPLIER ** np.array(list(map(len, pieces)), np.uint64)
        self._is_text = np.array(list(map(bool, pieces)))
        # Append a sentinel rank for lookups of a `MISSING` piece.
        self._ranks = np.append(
            np.unique(-scores, return_inverse=True)[1], _NO_MERGE_RANK
        )
        self._made_at = np.full(len(pieces), -1)
        self._possible = np.ones(len(pieces), bool)
        self._left, self._right = np.zeros((2, len(pieces)), np.int32)
        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        ranks = {
            piece: int(self._ranks[piece_id]) for piece, piece_id in piece_to_id.items()
        }
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                continue
            if parts := _find_last_merge(piece, ranks):
                self._left[piece_id], self._right[piece_id] = map(
                    piece_to_id.get, parts
                )
                self._made_at[piece_id] = ranks[piece]
            else:
                self._possible[piece_id] = False

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair's concatenated text encodes back to the same two pieces.

        Merges are undone in reverse order. At no step may the two symbols at the boundary form a
        piece that would have been merged earlier. On equal ranks, the leftmost merge comes first.
        """
        is_separate = self._possible[right]
        pair_idx = np.flatnonzero(
            is_separate & self._is_text[left] & self._is_text[right]
        )
        left = left[pair_idx]
        right = right[pair_idx]
        rank_limit = _NO_MERGE_RANK
        while len(pair_idx):
            merged_ids = self._keys.find(
                self._hashes[left] * self._shifts[right] + self._hashes[right]
            )
            would_merge = self._ranks[merged_ids] < rank_limit
            is_separate[pair_idx[would_merge]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active_idx = np.flatnonzero(
                ~would_merge & ((left_rank >= 0) | (right_rank >= 0))
            )
            pair_idx = pair_idx[active_idx]
            left = left[active_idx]
            right = right[active_idx]
            left_rank = left_rank[active_idx]
            right_rank = right_rank[active_idx]
            undo_right = right_rank >= left_rank
            rank_limit = np.where(undo_right, right_rank + 1, left_rank)
            left = np.where(undo_right, left, self._right[left])
            right = np.where(undo_right, self._left[right], right)
        return is_separate


def _find_last_merge(piece: str, ranks: dict[str, int]) -> list[str] | None:
    """Return the two parts of a piece's final merge, or None if BPE cannot produce the piece."""
    parts, prev_rank = list(piece), 0
    while True:
        rank, position = min(
            (ranks.get(a + b, _NO_MERGE_RANK), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank == _NO_MERGE_RANK:
            return None
        if rank < prev_rank:
            raise ValueError(
                f"the merges of {piece!r} are not in the order of their priorities"
            )
        if len(parts) == 2:
            return parts
        parts[position : position + 2], prev_rank = [
            parts[position] + parts[position + 1]
        ], rank


def _hash_digits(code_points: np.ndarray) -> np.ndarray:
    """Offset each code point by one so that a leading NUL changes the hash."""
    return (code_points + 1).astype(np.uint64)


def _hashes(strings: list[str]) -> np.ndarray:
    """Compute polynomial hashes in base `HASH_MULTIPLIER`, which are cheap to extend or combine."""
    code_points, _ = decode_code_points(
        RaggedArray.of_bytes(pa.array(strings, pa.large_string()))
    )
    digits = _hash_digits(code_points.values)
    string_idx = code_points.owners
    exponents = code_points.offsets[1:][string_idx] - np.arange(len(digits)) - 1
    hashes = np.zeros(len(strings), np.uint64)
    np.add.at(
        hashes, string_idx, digits * HASH_MULTIPLIER ** exponents.astype(np.uint64)
    )
    return hashes


def _decode_utf8(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return _UNDECODABLE.sub("�", text.decode(errors="surrogateescape"))
