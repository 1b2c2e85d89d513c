"""Arrow wrappers for pretrained tokenizers: encode texts as token ids and look up the bytes of each id."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from hoofprint.llm.batches import flatten_bytes, lists_of, lengths_to_offsets

Encode = Callable[[list[str]], list[list[int]]]

# Maximum size in bytes of each task's cache of words and their token ids.
CACHE_BYTES = 1 << 25
# The libraries' per-text overhead exceeds the cost of encoding a word, so words are concatenated in runs of this size.
WORDS_PER_RUN = 64
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# The last UTF-8 byte of every character that a tokenizer may treat as whitespace.
_SPACES = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    SPACE_MARK,
]
_IS_SPACE_LAST_BYTE = np.isin(np.arange(256), [space.encode()[-1] for space in _SPACES])


@dataclass(frozen=True)
class TokenizerFile:
    """A serialisable tokenizer that each task initialises with `start`. Texts must begin with a space or line feed.

    `wordwise` is true if no token crosses a word boundary, so words can be encoded independently.
    """

    start: Callable[[], Encode]
    token_bytes: pa.Array
    wordwise: bool

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Load a byte-level `.json` file or a SentencePiece `.model`. `directory` defaults to `TOKENIZER_DIR`."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        return (
            _load_byte_level(path.read_text("utf-8"))
            if path.suffix == ".json"
            else _load_sentence_piece(path.read_bytes())
        )


def _create_byte_level_encoder(tokenizer_json: str) -> Encode:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_byte_level(tokenizer_json: str) -> TokenizerFile:
    """Load a byte-level tokenizer, which stores printable bytes as is and other bytes as code points from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    code_point_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError(
            "Only a byte-level tokenizer says which bytes its tokens stand for."
        )
    id_to_bytes = {
        token_id: token.translate(code_point_to_byte).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    token_bytes = pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )
    wordwise = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    return TokenizerFile(
        partial(_create_byte_level_encoder, tokenizer_json), token_bytes, wordwise
    )


def _create_sentence_piece_encoder(model: bytes) -> Encode:
    """Create an encoder that compensates for the space SentencePiece prepends to every text.

    Before a line feed, that space becomes a separate token, which is dropped.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(texts: list[str]) -> list[list[int]]:
        encoded = (
            processor.encode([text.removeprefix(" ") for text in texts], num_threads=1)
            if texts
            else []
        )
        return [ids if text[0] == " " else ids[1:] for text, ids in zip(texts, encoded)]

    return encode


def _load_sentence_piece(model: bytes) -> TokenizerFile:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        )
    ]
    wordwise = not any(re.search(rb"(?s)[^ ] |.\n", piece) for piece in pieces)
    return TokenizerFile(
        partial(_create_sentence_piece_encoder, model),
        pa.array(pieces, pa.binary()),
        wordwise,
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-empty texts before each space or line feed after a word. Return the words and per-text offsets."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    ) & ~_IS_SPACE_LAST_BYTE[data[:-1]]
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _encode_words(
    encode: Encode, token_bytes: pa.Array, words: pa.Array
) -> pa.ListArray:
    """Return each word's token ids by encoding runs of words and splitting the ids at word boundaries.

    A word that may end in whitespace ends its run. If the tokens do not round-trip, each word is encoded separately.
    """
    data, offsets = flatten_bytes(words)
    is_run_end = _IS_SPACE_LAST_BYTE[data[offsets[1:] - 1]] | (
        np.arange(len(words))[::-1] % WORDS_PER_RUN == 0
    )
    run_offsets = np.concatenate([[0], offsets[1:][is_run_end]])
    ids = pa.array(
        encode(_split_at_offsets(data, run_offsets).to_pylist()), _TOKEN_IDS_TYPE
    ).flatten()
    decoded, token_offsets = flatten_bytes(token_bytes.take(ids))
    if not np.array_equal(decoded, data):
        return pa.array(encode(words.to_pylist()), _TOKEN_IDS_TYPE)
    return lists_of(ids, np.searchsorted(token_offsets, offsets))


class Encoders:
    """Per-task encoders for a set of tokenizers. If all are `wordwise`, token ids are cached by word."""

    def __init__(self, *files: TokenizerFile):
        self._encoders = [(file.start(), file.token_bytes) for file in files]
        self._wordwise = all(file.wordwise for file in files)
        self._known = [
            pa.array([], pa.large_string()),
            *(pa.array([], _TOKEN_IDS_TYPE) for _ in files),
        ]

    def _encoded(self, words: pa.Array) -> list[pa.Array]:
        return [words, *(_encode_words(*encoder, words) for encoder in self._encoders)]

    def __call__(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the token ids of `texts` for each tokenizer. Every text must begin with a space."""
        if not self._wordwise:
            return [
                pa.array(encode(texts.to_pylist()), _TOKEN_IDS_TYPE)
                for encode, _ in self._encoders
            ]
        words, word_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._known[0])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._known[0]) + np.arange(
            np.count_nonzero(is_miss)
        )
        cache = list(
            map(
                pa.concat_arrays,
                zip(
                    self._known, self._encoded(dict_encoded.dictionary.filter(is_miss))
                ),
            )
        )
        if sum(column.nbytes for column in cache) <= CACHE_BYTES:
            self._known = cache

        def gather_by_text(ids: pa.ListArray) -> pa.ListArray:
            ids_by_word = ids.take(cache_indices).take(dict_encoded.indices)
            return lists_of(
                ids_by_word.flatten(),
                lengths_to_offsets(ids_by_word.value_lengths().to_numpy())[
                    word_offsets
                ],
            )

        return [gather_by_text(ids) for ids in cache[1:]]
