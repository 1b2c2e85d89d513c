import base64
import os
import random
import sys
import unicodedata
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hoofprint.llm.byte_bpe import ChunkingConfig, decode, encode
from hoofprint.llm.pre_tokens import PATTERN, pre_tokenise
from hoofprint.llm.vocabulary import Vocabulary
from tests.llm.corpora import count_values, documents, generate_text

ENGLISH = "byte_bpe_50k.tiktoken"
MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"
load_vocabulary = cache(Vocabulary.load)


@cache
def library_encoder(vocab_file: str = ENGLISH):
    lines = Path(os.environ["TOKENIZER_DIR"], vocab_file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        vocab_file, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_text(text: str, vocab_file: str = ENGLISH) -> list[int]:
    return (
        load_vocabulary(vocab_file)
        .encode_pieces(pre_tokenise(pa.array([text])).flatten())
        .flatten()
        .to_pylist()
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.text() | st.text("'srevlmdt  \n\xa01.é😀") | st.text("'l "), max_size=6
    ),
    st.integers(0, 2),
)
def test_batch_pre_tokenisation_matches_regex(texts, offset):
    pieces = pre_tokenise(pa.array(texts, pa.string())[offset:])
    assert pieces.to_pylist() == [
        regex.findall(PATTERN, text) for text in texts[offset:]
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.text() | st.text("aeht", max_size=300) | st.text("-=. \n"),
    st.sampled_from([ENGLISH, MULTILINGUAL]),
)
def test_bpe_merges_match_tiktoken(text, vocab_file):
    assigned_text = "".join(char for char in text if unicodedata.category(char) != "Cn")
    assert encode_text(assigned_text, vocab_file) == library_encoder(vocab_file)(
        assigned_text
    )


def test_splitting_matches_tiktoken_for_all_assigned_characters():
    assigned_chars = (
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    )
    text = "".join(f"  {char}'s" for char in assigned_chars)
    assert encode_text(text) == library_encoder()(text)


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(stride=23, overlap=11),
        ChunkingConfig(stride=5, overlap=5),
    ],
)
def test_chunked_encoding_matches_single_pass_encoding(spark, chunking):
    rng = random.Random(10)
    fragments = [
        *"sa1.'\n\t\xa0語😀",
        " ",
        " ",
        "  ",
        "'ll",
        "'re",
        "ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(200)]
    texts += [
        None,
        generate_text(1, 12_000),
        f"{generate_text(2, 6000)} {'ha' * 20_000}{' ' * 700}{generate_text(3, 50)}",
    ]
    rows = [
        *enumerate(texts),
        (150, texts[150]),
        (None, texts[151]),
        (None, texts[152]),
    ]

    encoded_df = encode(
        documents(spark, rows), load_vocabulary(ENGLISH), chunking
    ).selectExpr("*", "token_ids AS ids")
    actual = Counter(
        (row.doc_id, tuple(row.ids), row.decoded)
        for row in decode(encoded_df, load_vocabulary(ENGLISH)).collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library_encoder()(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize("remembered_bytes", [0, 2000])
def test_token_ids_are_independent_of_task_cache_size(
    spark, monkeypatch, remembered_bytes
):
    monkeypatch.setattr("hoofprint.llm.byte_bpe.REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr("hoofprint.llm.batches.SLICE_SIZE", 500)
    texts = [generate_text(seed % 20, 60) for seed in range(90)]
    encoded_df = encode(documents(spark, [*enumerate(texts)]), load_vocabulary(ENGLISH))
    assert dict(encoded_df.collect()) == dict(enumerate(map(library_encoder(), texts)))


def test_decode_returns_raw_bytes_or_null(spark):
    partial_char_ids = library_encoder()("語")[:1]
    id_lists = [partial_char_ids, [], None, [1, None], [1, 50_256], [-1]]
    df = spark.createDataFrame(
        enumerate(id_lists), "n int, token_ids array<int>"
    ).selectExpr("*", "'old' AS decoded")
    expected = ["語".encode()[:2], b"", None, None, None, None]
    assert count_values(decode(df, load_vocabulary(ENGLISH))) == Counter(
        enumerate(expected)
    )
