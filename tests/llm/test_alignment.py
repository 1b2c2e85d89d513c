import os
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hoofprint.llm.alignment import (
    align,
    aligned_groups,
    count_token_pairs,
    with_link_statistics,
)
from hoofprint.llm.tokenizer_files import Encoders, TokenizerFile
from hoofprint.llm.vocabulary import Vocabulary
from tests.llm.corpora import count_values, documents, generate_text

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　▁\0'.à語😀",
    "  ",
    "the",
    "ing",
    "'s",
    "42",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@cache
def files() -> list[TokenizerFile]:
    return [TokenizerFile.load(name) for name in TOKENIZER_FILES]


@cache
def libraries():
    a_path, b_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in TOKENIZER_FILES
    )
    a = tokenizers.Tokenizer.from_file(a_path)
    b = sentencepiece.SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    return (
        a,
        b,
        Vocabulary.load()
        .decode(pa.array([[token_id] for token_id in range(50_256)]))
        .to_pylist(),
    )


def reference_alignment(
    text: str | None,
) -> tuple[list[int], list[int], str, list[tuple[int, int]]]:
    """Return both tokenizers' token IDs, the aligned groups, and the ID pairs of tokens with overlapping byte spans."""
    a, b, a_vocab = libraries()
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b.encode(text or "")
    a_bytes = [a_vocab[token_id] for token_id in a_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], "", []
    a_index, b_index = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    boundaries = sorted(
        set(accumulate(map(len, a_bytes), initial=0))
        & set(accumulate(map(len, b_bytes), initial=0))
    )
    groups = (
        "|".join(
            ",".join(map(str, ids[index[start] : index[end - 1] + 1]))
            for ids, index in ((a_ids, a_index), (b_ids, b_index))
        )
        for start, end in pairwise(boundaries)
    )
    return (
        a_ids,
        b_ids,
        ";".join(groups),
        [(a_ids[i], b_ids[j]) for i, j in set(zip(a_index, b_index))],
    )


def reference_statistics(
    links: list[list[tuple[int, int]]],
) -> tuple[dict, list[tuple[int, int, int]]]:
    """Return (document count, is best) per token pair and (links, best links, sum of pair counts) per document."""
    counts = Counter(pair for pairs in links for pair in set(pairs))
    max_counts = defaultdict(int)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    stats = {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }
    return stats, [
        (len(pairs), sum(stats[pair][1] for pair in pairs), sum(map(counts.get, pairs)))
        for pairs in links
    ]


@cache
def encoders() -> Encoders:
    return Encoders(*files())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(texts):
    a, b, _ = libraries()
    a_ids, b_ids = encoders()(pa.array([f" {text}" for text in texts]))
    assert a_ids.to_pylist() == [
        a.encode(f" {text}", add_special_tokens=False).ids for text in texts
    ]
    assert b_ids.to_pylist() == b.encode(texts)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [generate_text(i, i) for i in range(1, 60)] + ["Copied text."] * 70
    texts += [
        None,
        "",
        " ",
        "  a  b ",
        "mark ▁ here",
        "語😀\n\n<s><|endoftext|>",
        generate_text(7, 200_000),
        "z" * 30_000,
    ]
    return [*enumerate(texts), (None, texts[3]), (5, texts[5])]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    return [reference_alignment(text) for _, text in rows]


@pytest.mark.parametrize("wordwise", [True, False])
def test_groups_and_links_match_byte_level_reference(spark, rows, expected, wordwise):
    a, b = files()
    assert a.wordwise and b.wordwise
    actual = align(documents(spark, rows), a, replace(b, wordwise=wordwise)).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    for row, (a_ids, b_ids, groups, links) in zip(actual, expected):
        assert (row.a_ids, row.b_ids, row.groups, row.n_groups) == (
            a_ids,
            b_ids,
            groups,
            groups.count("|"),
        )
        assert {
            divmod(pair, 1 << 32): count
            for pair, count in zip(row.pairs, row.occurrences)
        } == Counter(links)
    assert sum(not row.a_ids for row in actual) == 3


@pytest.mark.parametrize("common_pairs", [1 << 20, 300, 1])
def test_link_statistics_are_independent_of_broadcast_size(
    spark, rows, expected, common_pairs, monkeypatch
):
    monkeypatch.setattr("hoofprint.llm.alignment.PARTIAL_PAIRS", common_pairs)
    pair_stats, doc_stats = reference_statistics([links for *_, links in expected])
    aligned_df = align(documents(spark, rows), *files()).select(
        "doc_id", "pairs", "occurrences"
    )
    assert {
        (row.a_id, row.b_id): (row.documents, row.best)
        for row in count_token_pairs(aligned_df).collect()
    } == pair_stats
    actual = count_values(with_link_statistics(aligned_df, common_pairs))
    assert actual == Counter(
        (doc_id, *stats) for (doc_id, _), stats in zip(rows, doc_stats)
    )


def test_batch_without_tokens_yields_zero_counts(spark):
    aligned_df = align(documents(spark, [(1, None), (2, "▁")]), *files())
    assert count_values(
        with_link_statistics(aligned_df), "groups", "n_groups", "n_links", "count_sum"
    ) == {("", 0, 0, 0): 2}


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.load("word_bpe_49k.json")


def test_aligned_groups_cover_each_text_with_ids_from_both_tokenizers(spark):
    texts = [
        generate_text(1, 40),
        None,
        "語😀\n\n<s>",
        "",
        "mark ▁ here",
        "  a  b ",
        generate_text(2, 3000),
    ]
    docs = documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    groups_by_doc = defaultdict(list)
    for row in aligned_groups(docs, *files()).collect():
        groups_by_doc[row.doc_id].append(row)
    assert [(row.group_no, row.content) for row in groups_by_doc.pop(None)] == [
        (1, b" twice")
    ] * 2
    assert sorted(groups_by_doc) == [0, 2, 5, 6]
    for doc_id, groups in groups_by_doc.items():
        prefixed_bytes = f" {texts[doc_id]}".encode()
        serialized_groups = (
            "|".join(",".join(map(str, ids)) for ids in (row.a_ids, row.b_ids))
            for row in groups
        )
        assert ";".join(serialized_groups) == reference_alignment(texts[doc_id])[2]
        assert [row.group_no for row in groups] == list(range(1, len(groups) + 1))
        assert b"".join(row.content for row in groups) == prefixed_bytes
        assert all(row.content == prefixed_bytes[row.start : row.end] for row in groups)
    for tokenless_df in (docs.filter("doc_id IN (1, 3)"), docs.limit(0)):
        assert not aligned_groups(tokenless_df, *files()).collect()
