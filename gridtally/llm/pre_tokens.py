"""Vectorised splitting of texts into the pre-tokens of a byte-level tokenizer."""

from __future__ import annotations

import numpy as np
from tokenizers.pre_tokenizers import PreTokenizer

from gridtally.llm.arrays import RaggedArray, is_run_start
from gridtally.llm.tokenizing import decode_code_points

# Pattern used by tokenizers that drop whitespace and split digits individually. The byte-level
# default instead keeps whitespace, attaches a trailing space to the next token, and groups digits.
_NON_WHITESPACE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _SPACE, _OTHER = range(5)


class PreTokenSplitter:
    """Reproduces the splits of a ``tokenizers`` pre-tokenizer with the given JSON settings."""

    def __init__(self, pre_tokenizer: PreTokenizer, settings: dict) -> None:
        self._library = pre_tokenizer
        self._keeps_spaces = _keeps_spaces(settings)
        self._classes = np.zeros(0, np.int8)

    def __call__(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the bytes of all pre-tokens, and each text's offset into the pre-tokens."""
        characters, byte_offsets = decode_code_points(texts)
        code_points = characters.values
        char_classes = self._classify(characters.values)
        is_interior = np.ones(len(code_points) + 1, bool)
        is_interior[characters.offsets] = False
        is_boundary = np.append(is_run_start(char_classes), True) | ~is_interior
        if self._keeps_spaces:
            last_spaces = np.flatnonzero(
                (char_classes == _SPACE) & is_boundary[1:] & is_interior[1:]
            )
            is_boundary[last_spaces] = True
            is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        else:
            is_boundary[:-1] |= char_classes == _NUMBER

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction, 1):
                matches = matches[is_interior[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(contraction)] = (
                False,
                True,
            )

        starts = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(
            (char_classes[starts[:-1]] != _SPACE) | self._keeps_spaces
        )
        pre_tokens = RaggedArray(texts.values, byte_offsets[starts]).take(token_indices)
        return pre_tokens, np.searchsorted(starts[token_indices], characters.offsets)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Unicode versions disagree on what counts as a letter, so each code point is classified once
        by the ``tokenizers`` library and the result is cached.
        """
        n_missing = code_points.max(initial=0) + 1 - len(self._classes)
        self._classes = np.pad(self._classes, (0, max(n_missing, 0)))
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNSEEN]
        ):
            self._classes[code_point] = self._class_of(chr(code_point))
        return self._classes.take(code_points)

    def _class_of(self, character: str) -> int:
        for prefix, char_class in (("a", _LETTER), ("!", _OTHER)):
            if self._library.pre_tokenize_str(prefix + character)[0][1] == (0, 2):
                return char_class
        return _SPACE if character.isspace() else _NUMBER


def _keeps_spaces(settings: dict) -> bool:
    match settings.get("pretokenizers", [settings]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _NON_WHITESPACE_TOKEN_PATTERN
        ):
            return False
    raise ValueError(f"unsupported pre-tokenizer: {settings}")
