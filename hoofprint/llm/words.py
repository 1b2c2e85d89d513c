"""Tokenise batches of text into hashed words, ignoring case and punctuation."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoofprint.llm.batches import lengths_to_offsets

# Character classes. Those up to and including IDEOGRAPH are word characters.
SMALL, CAPITAL, DIGIT, IDEOGRAPH, SPACE, LINE_END, STOP, SYMBOL = range(1, 9)
# Punctuation found in ordinary prose.
PUNCTUATION_CHARS = ".,;:?'\"()-‘’“”«»¿、。，"
# Unicode name prefixes of scripts written without spaces. Each of their characters is treated as a word.
UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")

_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The words of a batch of texts, as flat arrays.

    Positions are code point offsets into the concatenated texts, each of which is followed by a newline.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray
    sorts: np.ndarray
    text_offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned values, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS):
            return IDEOGRAPH
        return CAPITAL if category == "Lu" else SMALL
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return LINE_END if character == "\n" else SPACE
    return STOP if character in PUNCTUATION_CHARS else SYMBOL


class WordHasher:
    """Split text into words (runs of letters, marks and digits) and hash them.

    Lookup tables are populated lazily, so new instances are lightweight.
    """

    def __init__(self):
        self._sorts = self._values = self._powers = self._inverse_powers = np.empty(
            0, np.uint64
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        if not len(self._sorts):
            self._sorts = np.zeros(sys.maxunicode + 1, np.uint8)
            self._values = np.zeros(sys.maxunicode + 1, np.uint64)
        char_classes = self._sorts[code_points]
        if char_classes.all():
            return char_classes
        unclassified = np.flatnonzero(np.bincount(code_points[char_classes == 0]))
        self._sorts[unclassified] = [
            _classify_character(chr(code_point)) for code_point in unclassified
        ]
        lowercased = np.array(
            [ord(chr(code_point).lower()[0]) for code_point in unclassified], np.uint64
        )
        self._values[unclassified] = mix64(lowercased) * (
            self._sorts[unclassified] <= IDEOGRAPH
        )
        return self._sorts[code_points]

    def _hash(self, code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a polynomial hash of each word. Characters between words contribute zero."""
        if len(self._powers) < len(code_points):
            self._powers, self._inverse_powers = (
                np.cumprod(
                    np.full(
                        len(code_points), pow(_HASH_BASE, exponent, 2**64), np.uint64
                    )
                )
                for exponent in (1, -1)
            )
        terms = self._values[code_points]
        terms *= self._powers[: len(code_points)]
        return mix64(np.add.reduceat(terms, starts) * self._inverse_powers[starts])

    def __call__(self, texts: pa.Array) -> Words:
        strings = texts.to_pylist()
        text_offsets = lengths_to_offsets([len(text) + 1 for text in strings])
        code_points = np.frombuffer(
            "\n".join([*strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        char_classes = self._classify(code_points)

        in_word = char_classes <= IDEOGRAPH
        is_joinable = char_classes < IDEOGRAPH
        continues_word = np.concatenate(
            [[False], is_joinable[1:] & is_joinable[:-1], [False]]
        )
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(starts, text_offsets)
        return Words(
            self._hash(code_points, starts),
            starts,
            ends,
            word_offsets,
            char_classes,
            text_offsets,
        )
