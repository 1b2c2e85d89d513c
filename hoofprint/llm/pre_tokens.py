"""Vectorized pre-tokenization of text batches by the split pattern, without creating a Python string per pre-token.

Each boundary depends only on a few neighboring characters. A pre-token starts wherever the character class changes,
with two exceptions: the last whitespace character before a word is split from its run, and prefixes the word if it
is a space; and an apostrophe that starts a pre-token is grouped with a following contraction suffix.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from hoofprint.llm.batches import flatten_bytes, lists_of, lengths_to_offsets

# The split pattern that the vocabularies were trained with, followed by its contractions and character classes.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CHAR_CLASS_PATTERN = r"(\s)|(\p{L})|(\p{N})|(.)"
WHITESPACE = 1


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return the index of the `CHAR_CLASS_PATTERN` capture group that matches each code point."""
    table = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    table[code_points] = 1
    unique_code_points = np.flatnonzero(table)
    classify = regex.compile(CHAR_CLASS_PATTERN).match
    table[unique_code_points] = [
        classify(chr(code_point)).lastindex for code_point in unique_code_points
    ]
    return table[code_points]


def _find_boundaries(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the code point offset of each pre-token in the concatenated texts, plus the final end offset."""
    classes = _classify_code_points(code_points)
    is_start = np.zeros(len(code_points) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]
    is_start[text_offsets] = False

    before_word = np.flatnonzero((classes == WHITESPACE) & is_start[1:])
    is_start[before_word], is_start[before_word + 1] = True, code_points[
        before_word
    ] != ord(" ")
    is_start[text_offsets] = True

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    remaining_chars = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in CONTRACTIONS:
        match_starts = apostrophes[remaining_chars >= len(contraction)]
        for offset, character in enumerate(contraction):
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(character)
            ]
        is_start[match_starts + 1], is_start[match_starts + len(contraction)] = (
            False,
            True,
        )
    return np.flatnonzero(is_start)


def pre_tokenise(texts: pa.Array) -> pa.ListArray:
    """Split non-null texts into matches of `PATTERN`, returned as zero-copy views of the input bytes."""
    data, _ = flatten_bytes(texts)
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    boundaries = _find_boundaries(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4"), text_offsets
    )

    char_byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    byte_offsets = pa.py_buffer(char_byte_offsets[boundaries].astype(np.int32))
    pre_tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1, byte_offsets, pa.py_buffer(data)
    )
    return lists_of(pre_tokens, np.searchsorted(boundaries, text_offsets))
