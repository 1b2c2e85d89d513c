"""Detect passwords, keys and tokens using patterns for known formats and entropy for unknown ones.

A candidate is a run of characters from one class. Its Shannon entropy is computed over a sliding window, with
character counts updated incrementally. Transitions between digits, uppercase and lowercase letters are also counted,
because they are far more frequent in random keys than in long words, identifiers and paths.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from hoofprint.llm.spans import Scanner, Span, combine_spans, find_spans, redact


class CharacterClass(NamedTuple):
    """A rule that flags a run of `characters` if any `window` meets both the entropy and transition thresholds."""

    kind: str
    characters: str
    window: int
    min_bits: float
    min_switches: int


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.0, min_switches=5),
    CharacterClass("entropy_upper", "0-9A-Z", window=20, min_bits=3.5, min_switches=4),
    CharacterClass("entropy_lower", "0-9a-z", window=20, min_bits=3.5, min_switches=5),
    CharacterClass(
        "entropy_base64", "0-9A-Za-z+/_-", window=20, min_bits=3.8, min_switches=10
    ),
)

# Common false positives: UUIDs, integrity hashes, data URLs, placeholders and alphabet sequences.
ALLOWLIST_PATTERNS = (
    r"(?i)\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b",
    r"\b(?:md5|sha1|sha256|sha384|sha512)[-:](?:[0-9a-f]{32,128}\b|[0-9A-Za-z+/]{1,86})",
    r";base64,[0-9A-Za-z+/]+",
    r"(?i)example|placeholder|changeme|x{8}",
    r"(?i)abcdefghij|0123456789",
)
# Number of characters before a candidate to include when matching the allowlist.
CONTEXT_CHARS = 32

PLAIN_KINDS = ("assign", "access", "hex")
_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f][0-9a-f]{23,}")
_TOKEN = re.compile(r"[0-9A-Za-z]+|.")


def _find_known_formats(content: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(content.encode().lower().decode()):
        if len(match[1]) >= 6:
            yield Span("assign", *match.span())
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _HEX)):
        yield from (Span(kind, *match.span()) for match in pattern.finditer(content))


def _is_char_type_transition(pair: str) -> bool:
    """Return whether two characters are alphanumeric and differ in type (digit, uppercase or lowercase)."""
    return pair.isalnum() and (pair[0].isdigit(), pair[0].isupper()) != (
        pair[-1].isdigit(),
        pair[-1].isupper(),
    )


def sliding_window_stats(candidate: str, window: int) -> Iterator[tuple[float, int]]:
    """Yield each window's entropy (bits per character) and transition count, in constant time per window.

    The entropy is log2(window) - sum(count * log2(count)) / window, and each step updates two terms of the sum.
    """
    terms = [0.0, *(count * math.log2(count) for count in range(1, window + 1))]
    counts, total, transitions = Counter(), 0.0, 0
    for position, incoming in enumerate(candidate):
        if (outgoing_position := position - window) >= 0:
            outgoing = candidate[outgoing_position]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
            transitions -= _is_char_type_transition(
                candidate[outgoing_position : outgoing_position + 2]
            )
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        transitions += _is_char_type_transition(
            candidate[max(position - 1, 0) : position + 1]
        )
        if outgoing_position >= -1:
            yield math.log2(window) - total / window, transitions


def _looks_random(candidate: str, rule: CharacterClass) -> bool:
    window_stats = sliding_window_stats(candidate, rule.window)
    return any(
        entropy >= rule.min_bits and transitions >= rule.min_switches
        for entropy, transitions in window_stats
    )


def _mask_allowlisted(
    content: str, run: re.Match, allowed: Sequence[re.Pattern]
) -> str:
    """Return the run's text with allowlisted tokens replaced by spaces."""
    start, end = run.span()
    mask = bytearray(end - start)
    for match in (
        match
        for pattern in allowed
        for match in pattern.finditer(content, max(start - CONTEXT_CHARS, 0), end)
    ):
        mask_start, mask_end = (max(offset - start, 0) for offset in match.span())
        mask[mask_start:mask_end] = b"\1" * (mask_end - mask_start)
    if 1 not in mask:
        return run[0]
    return _TOKEN.sub(
        lambda token: (
            " " * len(token[0]) if 1 in mask[slice(*token.span())] else token[0]
        ),
        run[0],
    )


def _scan(
    candidate_pattern: re.Pattern,
    runs: dict[CharacterClass, re.Pattern],
    allowed: Sequence[re.Pattern],
    content: str,
) -> list[Span]:
    masked_runs = (
        (run.start(), _mask_allowlisted(content, run, allowed))
        for run in candidate_pattern.finditer(content)
    )
    high_entropy_spans = (
        Span(rule.kind, start + candidate.start(), start + candidate.end(), plain=False)
        for start, masked_run in masked_runs
        for rule, pattern in runs.items()
        for candidate in pattern.finditer(masked_run)
        if _looks_random(candidate[0], rule)
    )
    return combine_spans(
        _find_known_formats(content),
        high_entropy_spans,
        [*PLAIN_KINDS, *(rule.kind for rule in runs)],
    )


def secret_scanner(
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Scanner:
    """Build a secret scanner that uses the regular expressions in `allowed` as its allowlist.

    An allowlist match masks only the tokens (alphanumeric runs) it overlaps, so the rest of a path is still scanned.
    """

    def compile_run_pattern(characters: str, min_length: int) -> re.Pattern:
        return re.compile(rf"(?<![{characters}])[{characters}]{{{min_length},}}")

    runs = {rule: compile_run_pattern(rule.characters, rule.window) for rule in classes}
    ascii_characters = "".join(map(chr, range(128)))
    candidate_chars = {
        char
        for rule in classes
        for char in re.findall(f"[{rule.characters}]", ascii_characters)
    }
    candidate_pattern = compile_run_pattern(
        re.escape("".join(sorted(candidate_chars))),
        min(rule.window for rule in classes),
    )
    return partial(
        _scan, candidate_pattern, runs, [re.compile(pattern) for pattern in allowed]
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return each document's secret `spans`, sorted by start offset and then by kind.

    Plain spans are always reported: assignments of six or more characters to a name such as `password`, access
    keys, and runs of 24 or more lowercase hex digits. A high-entropy string from one of the ASCII `classes` is
    reported unless it is allowlisted or covered by another span. Null and empty texts have no spans. Runtime is
    linear in the text length.
    """
    return find_spans(docs, secret_scanner(classes, allowed))


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Replace each span detected by `find_secrets` with a placeholder such as `[ASSIGN]`."""
    return redact(docs, secret_scanner(classes, allowed))
