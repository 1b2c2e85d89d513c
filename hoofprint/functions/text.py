"""String trimming, matching and cleaning expressions."""

import re
from collections.abc import Iterable

from hoofprint.functions.sql import Expr, literal

# Unicode whitespace. Spark's trim() removes only U+0020, but the sources also pad with NBSP.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
SPACE = r"\p{IsWhite_Space}"

# Artefacts in source names: unwanted characters, U+0080 as a literal escape sequence, and empty parentheses.
JUNK_CHARACTERS = "[,\"'\x80]"
JUNK_ESCAPE = r"\x80"
EMPTY_PARENTHESES = rf"\({SPACE}*\)+"
PLAIN_NAME = "[A-Za-z]++(?: [A-Za-z]++)*+"


def strip(text: Expr, characters: str) -> Expr:
    return f"btrim({text}, {literal(characters)})"


def trim(text: Expr) -> Expr:
    return strip(text, WHITE_SPACE)


def null_if_empty(text: Expr) -> Expr:
    return f"nullif({text}, '')"


def trim_to_null(text: Expr) -> Expr:
    """Trim whitespace, returning null if the result is empty."""
    return null_if_empty(trim(text))


def replace(text: Expr, old: str, new: str = "") -> Expr:
    return f"replace({text}, {literal(old)}, {literal(new)})"


def regexp_replace(text: Expr, pattern: str, replacement: str = "") -> Expr:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def substring_before(text: Expr, separator: str) -> Expr:
    """Return the substring before the first `separator`, or the whole string if it is not found."""
    return f"substring_index({text}, {literal(separator)}, 1)"


def anchored(pattern: str) -> str:
    r"""Anchor `pattern` to match the whole string. Uses `\z` because Java's `$` allows a trailing line break."""
    return rf"^(?:{pattern})\z"


def matches(text: Expr, pattern: str) -> Expr:
    return f"regexp_like({text}, {literal(pattern)})"


def first_match(text: Expr, pattern: str, group: int = 0) -> Expr:
    """Return the first match or one of its capture groups, or null if there is no match.

    Avoids regexp_substr(), which expands to a check plus a copy of the search; nested calls multiply the copies.
    """
    return f"get(regexp_extract_all({text}, {literal(pattern)}, {group}), 0)"


def regexp_extract(text: Expr, pattern: str, group: int = 1) -> Expr:
    """Return a capture group of the first match, or an empty string if the group or pattern did not match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def contains_any(text: Expr, substrings: Iterable[str]) -> Expr:
    return matches(text, "|".join(map(re.escape, substrings)))


def collapse_whitespace(text: Expr) -> Expr:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return f"trim({regexp_replace(text, SPACE + '+', ' ')})"


def clean(text: Expr) -> Expr:
    """Remove source artefacts from a name, preserving case and accents."""
    return collapse_whitespace(
        regexp_replace(
            replace(regexp_replace(text, JUNK_CHARACTERS), JUNK_ESCAPE),
            EMPTY_PARENTHESES,
        )
    )


def clean_name(name: Expr) -> Expr:
    """Clean a name, returning null if the result is empty. Most names are clean and take a single-regex fast path."""
    return f"if({matches(name, anchored(PLAIN_NAME))}, {name}, {null_if_empty(clean(name))})"


def clean_or_empty(name: Expr) -> Expr:
    return f"coalesce({clean_name(name)}, '')"


def title_case(text: Expr) -> Expr:
    """Uppercase each letter not preceded by a letter and lowercase the rest ('2nd' -> '2Nd').

    initcap() treats only spaces as word boundaries, so a temporary space is inserted after each non-letter.
    """
    spaced = regexp_replace(text, r"(\P{L})", "$1 ")
    return regexp_replace(f"initcap({spaced})", r"(\P{L}) ", "$1")
