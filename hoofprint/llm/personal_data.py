"""Detect PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms.

A chain of transducers normalizes the text: escapes and homoglyphs become ASCII, invisible characters are removed,
digit words become digits, and "at" and "dot" become symbols. Each step records its length-changing edits. The same
detectors then run on the normalized text, and their spans are mapped back through the chain to source offsets.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from html import unescape
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoofprint.llm.spans import Scanner, Span, combine_spans, find_spans, redact

PII_KINDS = ("email", "ip", "card", "phone")

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Spoken English number forms, as in "double oh seven".
SPOKEN_ZERO = "oh"
REPEAT_WORDS = {"double": 2, "triple": 3}
# Common top-level domains.
TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "eu",
    "uk",
    "de",
    "fr",
    "es",
)
# Cyrillic and Greek letters, dashes and periods that Unicode normalization does not fold, with their ASCII look-alikes.
HOMOGLYPHS = (
    ("асеһіјорѕху", "acehijopsxy"),
    ("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY"),
    ("αικνορ", "aikvop"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    ("‐‑‒–—−", "------"),
    ("。｡", ".."),
)

_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Anchor matches to the start of a digit run to keep the search linear on long runs.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")


def _find_emails(content: str) -> Iterator[Span]:
    """Find emails by scanning outwards from the @. Trying a local part at every letter is quadratic on long words."""
    prev_end = 0
    for domain in _DOMAIN.finditer(content):
        start = domain.start()
        while start > prev_end and content[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, prev_end)


def _is_ip(found: str) -> bool:
    return all(map(_OCTET.fullmatch, found.split(".")))


def _is_card(found: str) -> bool:
    reversed_digits = [int(digit) for digit in reversed(found) if digit in digits]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


def find_identifiers(content: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass validation."""
    yield from _find_emails(content)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(content)
            if is_valid(match[0])
        )


class Alignment:
    """Maps character offsets in a rewritten text back to the source text."""

    def __init__(self):
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        self._growth = 0

    def note(self, source_start: int, source_end: int, length: int) -> None:
        """Record that the next source span became `length` characters. Equal-length replacements map one to one."""
        if length != source_end - source_start:
            self._starts.append(source_start + self._growth)
            self._edits.append(
                (source_start + self._growth + length, source_start, source_end)
            )
            self._growth += length - (source_end - source_start)

    def _source(self, position: int) -> tuple[int, int]:
        edit_count = bisect_right(self._starts, position)
        end, source_start, source_end = (
            self._edits[edit_count - 1] if edit_count else (0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1

    def traced(self, span: Span) -> Span:
        return Span(
            span.kind,
            self._source(span.start)[0],
            self._source(span.end - 1)[1],
            plain=False,
        )


class Transducer(NamedTuple):
    """Rewrites every match of a pattern."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def __call__(self, content: str) -> tuple[str, Alignment]:
        alignment = Alignment()

        def rewrite_and_record(match: re.Match) -> str:
            rewritten = self.rewrite(match)
            alignment.note(*match.span(), len(rewritten))
            return rewritten

        return self.pattern.sub(rewrite_and_record, content), alignment


def _regex_transducer(pattern: str, replacement: str) -> Transducer:
    return Transducer(re.compile(pattern), lambda _: replacement)


def _lowercase_ascii(content: str) -> tuple[str, Alignment]:
    return content.encode().lower().decode(), Alignment()


def _homoglyph_transducer() -> Transducer:
    """Map homoglyphs, digits of any script, and full-width, circled and mathematical forms to one ASCII character."""
    table = {
        ord(glyph): ascii_char
        for glyphs, ascii_chars in HOMOGLYPHS
        for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
    }
    for character in map(chr, range(0x80, 0x20000)):
        normalized = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    return Transducer(
        re.compile(r"[^\x00-\x7f\xc0-\xff][^\x00-\x7f]*"),
        lambda match: match[0].translate(table),
    )


def _digit_word_transducer() -> Transducer:
    """Convert digit words to digits, removing separators between consecutive words so they form one number."""
    word_to_digit = {
        word: str(digit)
        for words in DIGIT_WORDS
        for digit, word in enumerate(words.split())
    }
    word_to_digit[SPOKEN_ZERO] = "0"
    word_pattern = rf"(?:({'|'.join(REPEAT_WORDS)})[ -])?({'|'.join(word_to_digit)})\b"
    pattern = re.compile(rf"\b{word_pattern}(?:[ ,-]{{1,3}}(?={word_pattern}))?")
    return Transducer(
        pattern, lambda match: REPEAT_WORDS.get(match[1], 1) * word_to_digit[match[2]]
    )


def _build_transducers() -> list[Callable[[str], tuple[str, Alignment]]]:
    """Build the normalization chain. Obfuscations that resemble ordinary prose need more context to match.

    A bare "at" matches only when uppercase within lowercase text, or before an obfuscated dot. A space-padded period
    or a bare "point" matches only between a domain's first label and one of the `TOP_LEVEL_DOMAINS`; the period also
    matches between digits.
    """

    def bracketed_pattern(words: str) -> str:
        return rf" {{0,3}}+[\[({{<] ?(?:{words}) ?[\])}}>] {{0,3}}"

    dot_pattern = (
        "(?: dot |_dot_|-dot-|" + bracketed_pattern(r"dot|punkt|point|punto|\.") + ")"
    )
    tld_pattern = rf"(?:{'|'.join(TOP_LEVEL_DOMAINS)})\b"
    return [
        Transducer(
            re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period);"),
            lambda match: unescape(match[0]),
        ),
        _regex_transducer("%40", "@"),
        _homoglyph_transducer(),
        _regex_transducer(r"[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]", ""),
        _regex_transducer(r" AT (?<=[a-z0-9] AT )(?=[a-z0-9])", "@"),
        _lowercase_ascii,
        _digit_word_transducer(),
        _regex_transducer(r"plus(?<!\wplus) ?(?=[0-9])", "+"),
        _regex_transducer(bracketed_pattern("at|arobase|arroba|@"), "@"),
        _regex_transducer(r" (?:@|arobase|arroba) (?=[a-z])", "@"),
        _regex_transducer(
            r"([_-])at\1(?!(?:the|an?)\1)(?=[a-z0-9.-]{1,63}\1dot\1[a-z])", "@"
        ),
        _regex_transducer(
            rf" at (?!the |an? |[0-9]+\b)(?=(?:[a-z0-9-]++\.)*+[a-z0-9-]++(?:{dot_pattern}[a-z]| punkt {tld_pattern}))",
            "@",
        ),
        _regex_transducer(dot_pattern, "."),
        Transducer(
            re.compile(rf"(@[a-z0-9-]++) (?:\.|punkt|point|punto) (?={tld_pattern})"),
            lambda match: f"{match[1]}.",
        ),
        _regex_transducer(r" \. (?<=[0-9] \. )(?=[0-9])", "."),
    ]


def _scan(
    transducers: list[Callable[[str], tuple[str, Alignment]]], content: str
) -> list[Span]:
    normalized, alignments = content, []
    for transducer in transducers:
        normalized, alignment = transducer(normalized)
        alignments.append(alignment)
    deobfuscated_spans = find_identifiers(normalized)
    for alignment in reversed(alignments):
        deobfuscated_spans = map(alignment.traced, deobfuscated_spans)
    return combine_spans(find_identifiers(content), deobfuscated_spans, PII_KINDS)


def personal_data_scanner() -> Scanner:
    return partial(_scan, _build_transducers())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each document's PII `spans`, sorted by start offset and then in `PII_KINDS` order.

    IP addresses need octets up to 255, cards 14 to 19 digits that pass the Luhn check, and phone numbers a plus sign
    and 10 to 15 digits. Unobfuscated spans are always listed, even where kinds overlap; an obfuscated span is added
    unless another span covers it. Null and empty texts have no spans. Runtime is linear in the text length.
    """
    return find_spans(docs, personal_data_scanner())


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as `[EMAIL]`."""
    return redact(docs, personal_data_scanner())
