"""All passwords and keys here are fake test data, mostly produced by a seeded random generator."""

import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoofprint.llm.secret_scan import (
    PLAIN_KINDS,
    find_secrets,
    redact_secrets,
    secret_scanner,
    sliding_window_stats,
)
from tests.llm.corpora import (
    assert_documents_intact,
    count_values,
    documents,
    generate_text,
)

SCANNER = secret_scanner()
LETTERS_AND_DIGITS = string.ascii_letters + string.digits


def generate_fake_key(
    seed: int, alphabet: str = LETTERS_AND_DIGITS, length: int = 40
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], PLAIN_KINDS.index(span[0])))


FRAGMENTS = [
    *"=: '\"g1Aİ😀",
    "Token",
    "to\u212aen",
    "API_key",
    "passwd=",
    "abc",
    "AKIA",
    "QQQQQQQQ",
    "0a1b2c3d4e5f",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_plain_spans_match_reference_patterns(text):
    assert [span[:3] for span in SCANNER(text) if span.plain] == plain_secrets(text)


@given(st.text("abAB01+", max_size=40), st.integers(2, 12))
def test_sliding_window_stats_match_full_recomputation(candidate, size):
    def compute_stats(window: str) -> tuple:
        char_classes = window.translate(str.maketrans("bB1", "aA0"))
        entropy = -sum(
            count / size * math.log2(count / size) for count in Counter(window).values()
        )
        return pytest.approx(entropy, abs=1e-9), sum(
            a != b and "+" not in a + b for a, b in zip(char_classes, char_classes[1:])
        )

    windows = (
        candidate[start : start + size] for start in range(len(candidate) - size + 1)
    )
    assert list(sliding_window_stats(candidate, size)) == list(
        map(compute_stats, windows)
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        LETTERS_AND_DIGITS + "+/",
        string.ascii_lowercase + string.digits,
        LETTERS_AND_DIGITS[26:],
        "0123456789ABCDEF",
    ],
)
def test_detects_full_span_of_nearly_all_random_keys(alphabet):
    detected = [
        [span[1:] for span in SCANNER(f"use {generate_fake_key(seed, alphabet)}.")]
        for seed in range(300)
    ]
    assert detected.count([(4, 44, False)]) >= 290


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean /usr/share/doc/python3/changelog",
        "MAXIMUM_NUMBER_OF_OPEN_FILES_2024 the-quick-brown-fox-jumps-over",
        "request-6f1c9b7e-3a52-4d08-b9e4-7c2d5a81f036",
        f"integrity=sha384-{generate_fake_key(1)} src=data:image/png;base64,{generate_fake_key(2)} {generate_fake_key(3)}EXAMPLE",
        generate_text(1, 3000),
    ],
    ids=range(5),
)
def test_ignores_words_and_allowlisted_strings(text):
    assert SCANNER(text) == []


@pytest.mark.parametrize(
    "allowed",
    [
        "https://h.org/example/",
        "6f1c9b7e-3a52-4d08-b9e4-7c2d5a81f036/",
        "my_placeholder_",
        "CHANGEME-",
    ],
)
def test_detects_key_adjacent_to_allowlisted_token(allowed):
    key = generate_fake_key(4, length=33)
    for text in (allowed + key, f"{key}/{allowed}"):
        (span,) = SCANNER(text)
        assert key in text[span.start : span.end]


def test_allowlist_suppresses_only_extended_spans():
    key = generate_fake_key(4)
    digest = generate_fake_key(5, "0123456789abcdef")
    assert [span.kind for span in SCANNER(f"{key} {digest}")] == [
        "entropy_base64",
        "hex",
    ]
    assert [
        span.kind for span in secret_scanner(allowed=[key, digest])(f"{key} {digest}")
    ] == ["hex"]


def test_scans_and_redacts_edge_case_rows(spark):
    long_prefix = "z" * 200_000 + " "
    duplicate_row = (1, "é Password = 'hunter22'")
    docs = documents(
        spark,
        [
            duplicate_row,
            duplicate_row,
            (None, "token: short"),
            (2, None),
            (3, ""),
            (4, long_prefix + generate_fake_key(4)),
        ],
    )
    actual = sorted(
        (row.doc_id or 0, list(map(tuple, row.spans)))
        for row in find_secrets(docs).collect()
    )
    long_doc_span = ("entropy_base64", len(long_prefix), len(long_prefix) + 40, False)
    assert actual == [
        (0, []),
        *[(1, [("assign", 2, 22, True)])] * 2,
        (2, []),
        (3, []),
        (4, [long_doc_span]),
    ]

    redacted_df = redact_secrets(docs)
    assert count_values(redacted_df, "doc_id", "text")[1, "é [ASSIGN]'"] == 2
    assert_documents_intact(redacted_df, docs)
