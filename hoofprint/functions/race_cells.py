"""Parsers for race header fields: venue, distance, class, name, type, going and time."""

from hoofprint.functions.numbers import (
    FRACTION,
    NUMBER,
    parse_number_or_zero,
    parse_mixed_number,
    round_hundredths,
    whole_number,
)
from hoofprint.functions.sql import Expr, case_when, literal, literals, lookup
from hoofprint.functions.text import (
    SPACE,
    anchored,
    substring_before,
    regexp_extract,
    clean,
    contains_any,
    first_match,
    matches,
    null_if_empty,
    replace,
    strip,
    regexp_replace,
    trim,
)

# Units of length. Outside the imperial regions a "furlong" is 200 metres.
METRES_PER_MILE = 1609.34
METRES_PER_FURLONG = 201.168
METRES_PER_YARD = 0.914
YARDS_PER_METRE = 1.0936
METRIC_FURLONG = 200
IMPERIAL_REGIONS = ("GB", "IRE", "USA", "CAN")

SHORT_DISTANCE = anchored(f"(?=.)(?:([0-9]+)m)?(?:([0-9]+{FRACTION}?|{FRACTION})f)?")
FULL_DISTANCE = anchored("(?=[0-9]+[mf])(?:([0-9]+)m)?(?:([0-9]+)f)?(?:([0-9]+)yds)?")

# Class and grade markers in race titles. A marker includes the delimiter on each side.
CLASS_MARKER = f"[({SPACE}][Cc]lass ([0-9]|[A-Ha-h])[){SPACE}]"
PATTERN_MARKER = f"[({SPACE}]((?:[Gg]roup|[Gg]rade) (?:[0-9]|[A-Ca-c]|I*))[){SPACE}]"
LISTED_FRAGMENTS = ("listed race", "(listed")
LISTED_MARKERS = ("Listed Race", "(Listed)")
PREMIER_HANDICAP = "(premier handicap)"

# Overrides for titles that the source truncates mid-marker: identifying substrings mapped to a race pattern or name.
KnownTitles = dict[tuple[str, ...], str]
PATTERN_BY_TITLE = {("Forte Mile", "(Group"): "Group 2"}
NAME_BY_TITLE = {("Forte Mile Guaranteed Minimum Value £60000 (Group",): "Sandown Mile"}

# Legacy class letters mapped to the numbers that replaced them.
CLASS_BY_LETTER = {
    "a": "1",
    "b": "2",
    "c": "3",
    "d": "4",
    "e": "5",
    "f": "6",
    "g": "6",
    "h": "7",
}

# Race type rules in order of precedence: distance, obstacles, then keywords in the name.
SHORTEST_JUMPS_FURLONGS = 12
TYPE_BY_OBSTACLE = {"Hurdle": ("hurdle",), "Chase": ("fence",)}
TYPE_BY_NAME = {
    "Hurdle": (" hurdle", "(hurdle)"),
    "Chase": (
        " chase",
        "(chase)",
        "steeplechase",
        "steeple-chase",
        "steeplchase",
        "steepl-chase",
    ),
    "NH Flat": (
        "national hunt flat",
        "nh flat race",
        "mares flat race",
        "kepak flat race",
        "i.n.h. flat race",
        "bumper",
        "nhf",
    ),
}
CODE_BY_TYPE = {"Flat": "flat", "Hurdle": "jumps", "Chase": "jumps", "NH Flat": "jumps"}

# Sex restrictions and their keywords in race names; the first match takes precedence.
SEX_RESTRICTIONS = {
    "C & F": ("colts & fillies",),
    "F & M": ("fillies & mares", "filles & mares"),
    "C & G": ("colts & geldings", "colts/geldings", "(c & g)"),
    "M & G": ("(mares & geldings)",),
    "F": ("fillies",),
    "M": ("mares",),
}

# The going descriptions used on each surface.
GOINGS_BY_SURFACE = {
    "AW": ("Slow", "Standard", "Standard To Fast", "Standard To Slow"),
    "Dirt": ("Fast", "Muddy", "Sloppy"),
    "Turf": (
        "Firm",
        "Good",
        "Good To Firm",
        "Good To Soft",
        "Good To Yielding",
        "Hard",
        "Heavy",
        "Holding",
        "Soft",
        "Soft To Heavy",
        "Very Soft",
        "Yielding",
        "Yielding To Soft",
    ),
}

# Lengths per second at the finish, reduced by one if the going matches TESTING_GOING but not QUICK_GOING.
LENGTHS_PER_SECOND = {"flat": 6, "jumps": 5}
QUICK_GOING = {
    "flat": ("good", "firm", "standard", "fast", "hard", "slow", "sloppy"),
    "jumps": ("firm", "standard", "hard", "fast", "good"),
}
TESTING_GOING = {
    "flat": ("soft", "heavy", "yielding", "holding"),
    "jumps": ("soft", "heavy", "yielding", "slow", "holding"),
}

# Placeholders used when the winning time appears only in the parentheses that follow.
ZERO_TIMES = ("0.00s", "0.0.00s")
DURATION = anchored(f"(?:({NUMBER})m{SPACE}+)?({NUMBER})s")


def furlongs(distance: Expr) -> Expr:
    """Parse a distance into furlongs ('2m½f' -> 16.5), returning null if invalid."""
    compact = regexp_replace(distance, SPACE)
    miles_part, furlongs_part = (
        regexp_extract(compact, SHORT_DISTANCE, group) for group in (1, 2)
    )
    return f"if({matches(compact, SHORT_DISTANCE)}, 8 * {parse_number_or_zero(miles_part)} + {parse_mixed_number(furlongs_part)}, NULL)"


def measured_metres(full_distance: Expr) -> Expr:
    """'(1m2f100yds)' in whole metres; 0 if the text is no distance."""
    text = strip(f"lower({trim(full_distance)})", "()")
    units = enumerate((METRES_PER_MILE, METRES_PER_FURLONG, METRES_PER_YARD), start=1)
    total = " + ".join(
        f"{parse_number_or_zero(regexp_extract(text, FULL_DISTANCE, group))} * {literal(unit)}"
        for group, unit in units
    )
    return f"coalesce(rint({total}), 0)"


def metres(measured: Expr, dist_f: Expr) -> Expr:
    """Return the measured race distance in whole metres, falling back to the advertised distance."""
    advertised = f"rint({dist_f} * {literal(METRES_PER_FURLONG)})"
    return f"if({measured} > 0 AND {dist_f} IS NOT NULL, {measured}, {advertised})"


def yards(dist_m: Expr) -> Expr:
    return f"try_cast(rint({dist_m} * {literal(YARDS_PER_METRE)}) AS int)"


def official_metres(dist_m: Expr, dist_f: Expr, region: Expr) -> Expr:
    is_imperial = f"{region} IN ({literals(IMPERIAL_REGIONS)})"
    return f"try_cast(if({is_imperial}, {dist_m}, {dist_f} * {METRIC_FURLONG}) AS int)"


def _lookup_known_title(title: Expr, known_titles: KnownTitles) -> Expr:
    """Return the value of the first entry whose substrings all occur in `title`, or null if none matches."""
    cases = [
        (" AND ".join(contains_any(title, [part]) for part in parts), value)
        for parts, value in known_titles.items()
    ]
    return case_when(cases) if cases else "NULL"


def pattern(title: Expr, known_titles: KnownTitles = PATTERN_BY_TITLE) -> Expr:
    """Extract 'Group 1', 'Grade B' or 'Listed' from a trimmed raw title. A complete marker overrides `known_titles`."""
    from_marker = f"initcap(trim({first_match(title, PATTERN_MARKER, 1)}))"
    fallback_cases = [(contains_any(f"lower({title})", LISTED_FRAGMENTS), "Listed")]
    return f"coalesce({from_marker}, {_lookup_known_title(title, known_titles)}, {case_when(fallback_cases)})"


def race_class(class_text: Expr, title: Expr, race_pattern: Expr) -> Expr:
    """Return the class stated on the page, falling back to one derived from the title or race pattern."""
    stated_class = null_if_empty(strip(trim(class_text), "()"))
    class_code = f"lower({first_match(title, CLASS_MARKER, 1)})"
    from_marker = (
        f"concat('Class ', nvl({lookup(class_code, CLASS_BY_LETTER)}, {class_code}))"
    )
    fallback_cases = [
        (contains_any(title, [PREMIER_HANDICAP]), "Class 2"),
        (f"{race_pattern} IS NOT NULL", "Class 1"),
    ]
    return f"coalesce({stated_class}, {from_marker}, {case_when(fallback_cases)})"


def race_name(
    title: Expr, gap: str = "", known_titles: KnownTitles = NAME_BY_TITLE
) -> Expr:
    """Remove the first marker type found in a trimmed title, checking class, then pattern, then listed markers.

    A marker's surrounding spaces are removed with it, so adjacent words are joined unless `gap` is a space.
    A title in `known_titles` is replaced by its canonical name instead.
    """
    marker = f"coalesce({first_match(title, CLASS_MARKER)}, {first_match(title, PATTERN_MARKER)})"
    without_listed = title
    for listed_marker in LISTED_MARKERS:
        without_listed = replace(without_listed, listed_marker)
    without_marker = f"replace({title}, {marker}, {literal(gap)})"
    return null_if_empty(
        clean(
            f"coalesce({_lookup_known_title(title, known_titles)}, {without_marker}, {without_listed})"
        )
    )


def _build_keyword_cases(
    text: Expr, keywords_by_label: dict[str, tuple[str, ...]]
) -> list[tuple[Expr, str]]:
    return [
        (contains_any(f"lower({text})", keywords), label)
        for label, keywords in keywords_by_label.items()
    ]


def race_type(dist_f: Expr, obstacles: Expr, name: Expr) -> Expr:
    """Classify a race as Flat, Hurdle, Chase or NH Flat, returning null if the distance is null."""
    type_from_keywords = case_when(
        _build_keyword_cases(obstacles, TYPE_BY_OBSTACLE)
        + _build_keyword_cases(name, TYPE_BY_NAME),
        "Flat",
    )
    return f"CASE {dist_f} < {SHORTEST_JUMPS_FURLONGS} WHEN true THEN 'Flat' WHEN false THEN {type_from_keywords} END"


def race_code(type_of_race: Expr) -> Expr:
    return lookup(type_of_race, CODE_BY_TYPE)


def sex_restriction(name: Expr) -> Expr:
    return case_when(_build_keyword_cases(name, SEX_RESTRICTIONS))


def _last_band(bands: Expr, condition: Expr) -> Expr:
    return trim(
        f"try_element_at(filter(split({strip(trim(bands), '()')}, ','), band -> {condition}), -1)"
    )


def age_band(bands: Expr) -> Expr:
    """Extract the age band, e.g. '3yo+' from '(0-85, 3yo+)'."""
    return _last_band(bands, "contains(band, 'yo')")


def rating_band(bands: Expr) -> Expr:
    """Extract the rating band, e.g. '0-85' from '(0-85, 3yo+)'."""
    return _last_band(bands, "contains(band, '-') AND NOT contains(band, 'yo')")


def surface(going: Expr) -> Expr:
    return case_when(
        (f"{going} IN ({literals(goings)})", name)
        for name, goings in GOINGS_BY_SURFACE.items()
    )


def lengths_per_second(code: Expr, going: Expr) -> Expr:
    """Return the scale for converting a margin in lengths to seconds."""
    going_lower = f"lower({going})"
    branches = []
    for name, scale in LENGTHS_PER_SECOND.items():
        is_slow_going = f"{contains_any(going_lower, TESTING_GOING[name])} AND NOT {contains_any(going_lower, QUICK_GOING[name])}"
        branches.append(
            f"WHEN {literal(name)} THEN if({is_slow_going}, {scale - 1}, {scale})"
        )
    return f"CASE {code} {' '.join(branches)} END"


def stated_runners(ran_text: Expr) -> Expr:
    """Parse the runner count, e.g. 9 from '9 ran'."""
    return whole_number(replace(ran_text, "ran"))


def winning_time_text(winning_time: Expr) -> Expr:
    """Extract the time, e.g. '1m 12.50s' from '1m 12.50s (slow by 1.20s)' or '0.00s (fast by 1m 12.50s)'."""
    leading_time = trim(substring_before(winning_time, "("))
    bracketed_time = strip(
        replace(f"lower(split_part({trim(winning_time)}, '(', 2))", "fast by"), " )"
    )
    return f"if({leading_time} IN ({literals(ZERO_TIMES)}), {bracketed_time}, {leading_time})"


def duration_seconds(text: Expr) -> Expr:
    """Parse a duration into seconds ('1m 12.50s' -> 72.5), returning null if invalid."""
    minutes, seconds = (
        parse_number_or_zero(regexp_extract(text, DURATION, group)) for group in (1, 2)
    )
    return f"if({matches(text, DURATION)}, {round_hundredths(f'60 * {minutes} + {seconds}')}, NULL)"
