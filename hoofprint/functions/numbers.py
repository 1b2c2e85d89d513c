"""Strict parsing and exact formatting of numbers.

Spark's casts accept strings such as '5f', 'inf' and 'NaN', so input is validated with a regex before casting.
"""

import re

from hoofprint.functions.sql import Expr
from hoofprint.functions.text import SPACE, anchored, first_match, replace

WHOLE_NUMBER = "[0-9]{1,9}"
IDENTIFIER = "[0-9]{1,18}"
NUMBER = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Fraction characters used in distances and margins, mapped to their decimal suffixes.
FRACTIONS = {"¼": ".25", "½": ".5", "¾": ".75"}
FRACTION = f"[{''.join(FRACTIONS)}]"


def _extract_padded_match(text: Expr, pattern: str, wrapping: str = "") -> Expr:
    """Extract a full match of `pattern`, ignoring padding. A single regex search is cheaper than trimming first."""
    wrapping_pattern = f"[{re.escape(wrapping)}]*" if wrapping else ""
    return first_match(
        text,
        anchored(f"{SPACE}*+{wrapping_pattern}({pattern}){wrapping_pattern}{SPACE}*"),
        1,
    )


def whole_number(text: Expr, wrapping: str = "") -> Expr:
    """Parse an int, ignoring surrounding whitespace and `wrapping` characters. Return null if invalid."""
    return f"int({_extract_padded_match(text, WHOLE_NUMBER, wrapping)})"


def number_text(text: Expr) -> Expr:
    """Return the trimmed string if it consists of digits and at most one decimal point, otherwise null."""
    return _extract_padded_match(text, NUMBER)


def number(text: Expr) -> Expr:
    return f"double({number_text(text)})"


def identifier(text: Expr) -> Expr:
    """Parse a digits-only string as a bigint, returning null if invalid."""
    return f"bigint({first_match(text, anchored(IDENTIFIER))})"


def parse_number_or_zero(digits: Expr) -> Expr:
    """Cast an already validated numeric string to double, treating an empty string as 0."""
    return f"try_cast(concat('0', {digits}) AS double)"


def parse_mixed_number(digits: Expr) -> Expr:
    """Parse like `parse_number_or_zero`, allowing a trailing fraction as in '1½'."""
    for fraction, decimal_suffix in FRACTIONS.items():
        digits = replace(digits, fraction, decimal_suffix)
    return parse_number_or_zero(digits)


def format_two_decimals(value: Expr) -> Expr:
    """Format to two decimal places, rounding half to even on the double's exact value."""
    return f"format_number({value}, '0.00')"


def round_hundredths(value: Expr) -> Expr:
    """Round as `format_two_decimals` does. bround() differs: it treats 2.675 as a tie, though the double is not."""
    return f"try_cast({format_two_decimals(value)} AS double)"


def format_plain_decimal(value: Expr) -> Expr:
    """Format a number without scientific notation or trailing zeros."""
    return f"format_number({value}, '0.###############')"
