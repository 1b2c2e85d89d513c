"""Parsers for runner line fields: position, margins, names, weight, odds, prize and comment."""

from hoofprint.functions.numbers import (
    FRACTION,
    NUMBER,
    parse_number_or_zero,
    parse_mixed_number,
    number_text,
    round_hundredths,
)
from hoofprint.functions.sql import Expr, literal, literals, lookup
from hoofprint.functions.text import (
    SPACE,
    anchored,
    substring_before,
    regexp_extract,
    trim_to_null,
    clean_name,
    first_match,
    matches,
    null_if_empty,
    replace,
    strip,
    regexp_replace,
    title_case,
    trim,
)

# Codes used in place of a finishing position or margin.
VOID = "VOI"
DISQUALIFIED = "DSQ"
DEAD_HEAT = "dht"

# Named margins, in lengths.
NAMED_MARGINS = {
    "lgnk": 0.4,
    "nk": 0.3,
    "snk": 0.2,
    "hd": 0.2,
    "shd": 0.1,
    "sht-hd": 0.1,
    "nse": 0.05,
    DEAD_HEAT: 0.0,
    "dist": 30.0,
}

# Formats in the odds field. The F, J and C suffixes mean favourite, joint favourite and co-favourite.
NO_ODDS = "No Odds"
EVENS = ("evens", "evs")
FAVOURITE_MARK = "[FJC]"
FRACTIONAL_ODDS = anchored(f"({NUMBER})/({NUMBER})")

# The sources omit the country for GB-bred horses and use a placeholder for an unknown damsire.
DEFAULT_COUNTRY_SUFFIX = "(GB)"
UNKNOWN_DAMSIRE = "Damsire Unregistered"

# Replacements, applied in order, that normalise a comment to a single line without commas.
COMMENT_REPLACEMENTS = {"  ": "", ",": " -", "\n": " ", "\r": ""}


def is_void(pos: Expr) -> Expr:
    """Check for the void code. This runs on every archive line, so a cheap substring check precedes the trim."""
    return f"(contains({pos}, {literal(VOID)}) AND {trim(pos)} <=> {literal(VOID)})"


def finish_status(pos: Expr, place: Expr) -> Expr:
    return f"""CASE WHEN {place} IS NOT NULL THEN 'finished'
                    WHEN {pos} = {literal(DISQUALIFIED)} THEN 'disqualified'
                    ELSE 'non_finisher' END"""


def lengths(margin: Expr) -> Expr:
    """Parse a margin into lengths ('1¼' -> 1.25, 'nk' -> 0.3): 0 if empty (the winner), null if invalid."""
    is_numeric = matches(margin, anchored(f"[0-9]*{FRACTION}?"))
    return f"if({is_numeric}, {parse_mixed_number(margin)}, {lookup(margin, NAMED_MARGINS)})"


def adjusted_margin(btn: Expr, ovr_btn: Expr) -> Expr:
    """Return the lengths behind the winner, including the small margin that published totals omit."""
    return f"if({ovr_btn} > 1 AND {btn} < 0.25D, {btn} + {ovr_btn}, {ovr_btn})"


def race_clock(seconds: Expr) -> Expr:
    """Format seconds as a race time, e.g. 73 as '1:13.00'."""
    return f"concat(string(floor({seconds} / 60)), ':', format_number({seconds} % 60, '00.00'))"


def starting_price(sp: Expr) -> Expr:
    return trim_to_null(replace(sp, NO_ODDS))


def is_favourite(sp: Expr) -> Expr:
    return matches(sp, FAVOURITE_MARK + r"\z")


def decimal_odds(sp: Expr) -> Expr:
    """Convert a `starting_price` to decimal odds rounded to two places ('11/4F' -> 3.75), or null if invalid."""
    odds = regexp_replace(sp, FAVOURITE_MARK)
    numerator, denominator = (
        parse_number_or_zero(regexp_extract(odds, FRACTIONAL_ODDS, group))
        for group in (1, 2)
    )
    from_fraction = round_hundredths(f"try_divide({numerator}, {denominator}) + 1")
    return (
        f"coalesce({from_fraction}, if(lower({odds}) IN ({literals(EVENS)}), 2D, NULL))"
    )


def prize_text(prize: Expr, pos: Expr) -> Expr:
    """Extract the prize amount, e.g. '4187.20' from '£4,187.20'. Return null for a disqualified runner."""
    return f"if({pos} = {literal(DISQUALIFIED)}, NULL, {number_text(regexp_replace(prize, '[,£]'))})"


def prize_money(prize: Expr, pos: Expr) -> Expr:
    return f"double({prize_text(prize, pos)})"


def horse_name(name: Expr, country: Expr) -> Expr:
    """Format a name as 'Name (IRE)', since horse names are unique only within their country of breeding."""
    return f"concat({clean_name(name)}, ' ', coalesce({trim_to_null(country)}, {literal(DEFAULT_COUNTRY_SUFFIX)}))"


def sire_name(sire: Expr) -> Expr:
    return horse_name(
        f"rtrim({substring_before(sire, '(')})", first_match(sire, r"(?s)\(.*\)")
    )


def dam_name(dam: Expr, country: Expr) -> Expr:
    return horse_name(strip(trim(dam), "()"), country)


def damsire_name(damsire: Expr) -> Expr:
    return (
        f"nullif({clean_name(strip(trim(damsire), '()'))}, {literal(UNKNOWN_DAMSIRE)})"
    )


def match_name(horse: Expr) -> Expr:
    """Normalise a horse name for matching exchange records: clean it, lowercase it and drop the country suffix."""
    return null_if_empty(f"lower(trim({substring_before(clean_name(horse), '(')}))")


def owner_name(slug: Expr) -> Expr:
    return null_if_empty(title_case(replace(trim(slug), "-", " ")))


def sex(colour_sex: Expr) -> Expr:
    """Extract the sex code, e.g. 'G' from 'b g' or 'g'."""
    word = f"[^{SPACE}]+"
    return f"upper({first_match(colour_sex, anchored(f'{SPACE}*(?:{word}{SPACE}+)?({word}){SPACE}*'), 1)})"


def one_line_comment(comment: Expr) -> Expr:
    text = trim_to_null(comment)
    for old, new in COMMENT_REPLACEMENTS.items():
        text = replace(text, old, new)
    return text
