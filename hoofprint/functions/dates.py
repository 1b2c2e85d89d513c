"""Date and time expressions, all independent of the session time zone."""

from hoofprint.functions.sql import Expr
from hoofprint.functions.text import (
    anchored,
    substring_before,
    first_match,
    replace,
    regexp_replace,
)

YEAR = "(?!0000)[0-9]{4}"
ISO_DATE = YEAR + "-[0-9]{2}-[0-9]{2}"
SLASHED_DATE = YEAR + "/[0-9]{1,2}/[0-9]{1,2}"
DAY_FIRST_TIME = "([0-9]{1,2})-([0-9]{1,2})-(" + YEAR + ") ([0-9]{1,2}:[0-9]{1,2})"

# A jumps season runs from 1 May to 30 April and is named after the year it starts in.
JUMPS_SEASON_FIRST_MONTH = 5


def iso_date(text: Expr) -> Expr:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return f"try_cast({first_match(text, anchored(ISO_DATE))} AS date)"


def parse_slashed_date(text: Expr) -> Expr:
    """Parse a year/month/day date with optional zero padding, returning null if invalid."""
    return f"try_cast({replace(first_match(text, anchored(SLASHED_DATE)), '/', '-')} AS date)"


def date_text(date_time: Expr) -> Expr:
    """Extract the date substring from an ISO datetime."""
    return substring_before(date_time, "T")


def clock_text(date_time: Expr) -> Expr:
    """Extract the HH:MM substring from an ISO datetime, preserving the course's local time."""
    return first_match(date_time, "^[^T]*T([0-9]{2}:[0-9]{2})", 1)


def parse_day_first_timestamp(text: Expr) -> Expr:
    """Parse 'day-month-year hour:minute' as a timestamp_ntz, returning null if invalid."""
    reordered = regexp_replace(
        first_match(text, anchored(DAY_FIRST_TIME)), DAY_FIRST_TIME, "$3-$2-$1 $4"
    )
    return f"try_cast({reordered} AS timestamp_ntz)"


def format_time_of_day(timestamp: Expr) -> Expr:
    return f"concat(lpad(string(hour({timestamp})), 2, '0'), ':', lpad(string(minute({timestamp})), 2, '0'))"


def minute_of_day(time_text: Expr) -> Expr:
    return f"(int(left({time_text}, 2)) * 60 + int(right({time_text}, 2)))"


def season(race_date: Expr, race_code: Expr) -> Expr:
    """Return the start year of the season containing `race_date`."""
    return f"(year({race_date}) - if({race_code} = 'jumps' AND month({race_date}) < {JUMPS_SEASON_FIRST_MONTH}, 1, 0))"


def season_start(year: Expr, race_code: Expr) -> Expr:
    return f"make_date({year}, if({race_code} = 'jumps', {JUMPS_SEASON_FIRST_MONTH}, 1), 1)"
