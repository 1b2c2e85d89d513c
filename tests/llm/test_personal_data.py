"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoofprint.llm.personal_data import (
    PII_KINDS,
    find_personal_data,
    personal_data_scanner,
    redact_personal_data,
)
from tests.llm.corpora import (
    assert_documents_intact,
    count_values,
    documents,
    generate_text,
)

SCANNER = personal_data_scanner()


def passes_luhn_check(number: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + pos % 2)) for pos, digit in enumerate(reversed(number))
    )
    return sum(map(int, doubled)) % 10 == 0


def plain_identifiers(text: str) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(get_digits(value)) <= 19
            and passes_luhn_check(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(get_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


FRAGMENTS = [
    *"aZ@.-+ (é😀0",
    "b.c",
    "@x.y",
    "1.2",
    ".255",
    ".256",
    ".007",
    "+1 555",
    "4111 1111",
    "11111111",
    " at ",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    assert [span[:3] for span in SCANNER(text) if span.plain] == plain_identifiers(text)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann [at] mail (dot) example {DOT} org"),
        ("email", "ann dot lee at example dot com"),
        ("email", "ann AT example.com"),
        ("email", "ann @ example.com"),
        ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "аnn@exаmple.cоm"),
        ("email", "an\u200bn@exam\u00adple.com"),
        ("email", "a\u0336n\u0336n\u0336@example.com"),
        ("email", "ann  [at]  example  [dot]  com"),
        ("email", "ann_at_example_dot_com"),
        ("email", "ann-lee-at-my-example-dot-org"),
        ("email", "ann @ example . com"),
        ("email", "&#97;nn&#64;example&#x2E;co&#109;"),
        ("email", "ann%40example.com"),
        ("email", "ann at example punkt de"),
        ("email", "ann arobase example point fr"),
        ("email", "ann arroba example punto es"),
        ("ip", "192 . 0 . 2 . 17"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "١٩٢.٠.٢.٧"),
        ("card", "Four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟒𝟏𝟏𝟏–1111–1111–1111"),
        ("phone", "plus one five five five zero one zero zero one nine nine"),
        ("phone", "plus one triple five oh one double oh one double-nine"),
        ("phone", "+vier neun 30 fünf fünf fünf 0199"),
    ],
)
def test_obfuscated_pii_maps_to_original_character_offsets(kind, disguised):
    prefix = "😀 seven\u200b eight [at] sea: "
    assert SCANNER(f"{prefix}{disguised}; two more") == [
        (kind, len(prefix), len(prefix) + len(disguised), False)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com, or meet at one dot of the map.",
        "We laughed at the dot com years. LOOK AT THIS.NOW",
        "One, two, three, four. Version 1.2.3 of 300.1.1.1 cost 4111 1111 1111 1112.",
        "See /look-at-the-dot-com-years, a polka-dot-dress, value_at_risk and 5%40 &#1114112; &#0;.",
        "It was at some point de facto law. Le point de vue, el punto es claro . Come at noon . De nada.",
        generate_text(1, 3000),
    ],
    ids=range(6),
)
def test_no_false_positives_in_ordinary_text(text):
    assert SCANNER(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "7",
        "1.",
        " ",
        "a.",
        "@a",
        "+1 ",
        " at a",
        "one ",
        "-at",
        "&#",
        "1 . ",
        "oh ",
    ],
)
def test_scan_time_is_linear_on_adversarial_input(unit):
    start_time = time.process_time()
    SCANNER(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_text = "word " * 300_000
    duplicate = (1, "a@b.org, c [at] d.org")
    docs = documents(
        spark,
        [
            duplicate,
            duplicate,
            (None, "+1 192.168.100.200"),
            (2, None),
            (3, ""),
            (4, long_text + "10.0.0.1"),
        ],
    )
    actual = sorted(
        (row.doc_id or 0, list(map(tuple, row.spans)))
        for row in find_personal_data(docs).collect()
    )
    assert actual == [
        (0, [("phone", 0, 18, True), ("ip", 3, 18, True)]),
        *[(1, [("email", 0, 7, True), ("email", 9, 21, False)])] * 2,
        (2, []),
        (3, []),
        (4, [("ip", len(long_text), len(long_text) + 8, True)]),
    ]

    redacted_df = redact_personal_data(docs)
    expected = {
        (1, "[EMAIL], [EMAIL]"): 2,
        (None, "[PHONE]"): 1,
        (2, None): 1,
        (3, ""): 1,
        (4, long_text + "[IP]"): 1,
    }
    assert count_values(redacted_df, "doc_id", "text") == expected
    assert_documents_intact(redacted_df, docs)
