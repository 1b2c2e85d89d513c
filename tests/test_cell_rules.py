"""Tests for scalar parsing rules against hand-calculated examples. Malformed inputs are synthetic."""

import pytest

from hoofprint.functions import dates, numbers, race_cells, runner_cells, text
from hoofprint.functions.sql import literal
from tests.builders import make_df


def evaluate_rule(spark, rule, inputs):
    """Map each input to the result of `rule`. An input is a single argument or a tuple of arguments."""
    arg_tuples = [value if isinstance(value, tuple) else (value,) for value in inputs]
    expressions = [
        rule(*("string(NULL)" if value is None else literal(value) for value in args))
        for args in arg_tuples
    ]
    return dict(zip(inputs, spark.sql(f"SELECT {', '.join(expressions)}").first()))


EXAMPLES = {
    text.trim: {"\xa0\t a b\N{IDEOGRAPHIC SPACE}\n": "a b", "": "", None: None},
    text.clean: {
        ' "O\'Neil,"\xa0 Jnr ( ))\x80\\x80 ': "ONeil Jnr",
        "Zoë (FR)": "Zoë (FR)",
        "\\x,80": "",
        None: None,
    },
    text.title_case: {"2nd vENTURE": "2Nd Venture", "o'brien  été": "O'Brien  Été"},
    numbers.whole_number: {
        " 007\xa0": 7,
        "9" * 9: 10**9 - 1,
        "1" * 10: None,
        "-1": None,
        "1.0": None,
        "٣": None,
    },
    numbers.number: {
        "7": 7.0,
        ".5": 0.5,
        "7.": 7.0,
        "5f": None,
        "NaN": None,
        "inf": None,
        "1,204.50": None,
        ".": None,
    },
    numbers.identifier: {"9" * 18: 10**18 - 1, "9" * 19: None, "12\n": None},
    numbers.round_hundredths: {1.125: 1.12, 2.375: 2.38, 2.675: 2.67, 0.005: 0.01},
    dates.clock_text: {
        "2024-05-03T14:35:00+01:00": "14:35",
        "TBC": None,
        "TBC T14:35": None,
        "": None,
    },
    race_cells.furlongs: {
        "1m2f": 10,
        "2m½f": 16.5,
        "2m": 16,
        " 1m 5¾f": 13.75,
        "TBC": None,
        "f": None,
        "": None,
    },
    race_cells.measured_metres: {
        "(1m2f)": 2012,
        "5F": 1006,
        "(1m2f100yds)": 2103,
        "(12f)": 2414,
        "(9yds)": 0,
        None: 0,
    },
    race_cells.pattern: {
        "Cup (Group 1)": "Group 1",
        "Cup grade II Trial": "Grade Ii",
        "Cup (Listed Race)": "Listed",
        "Group 1 Cup": None,
        "Long Mile Guaranteed (Group": None,
        "Forte Mile (Listed Race) (Group": "Group 2",
        "Forte Mile (Group 3)": "Group 3",
        "forte mile (Group": None,
        "Forte Mile": None,
    },
    race_cells.race_class: {
        ("(Class 5)", "Cup (Class D)", None): "Class 5",
        ("()", "Cup (Class D)", None): "Class 4",
        (None, "Cup (class g)", "Listed"): "Class 6",
        (None, "Cup (premier handicap)", "Listed"): "Class 2",
        (None, "Cup (Premier Handicap)", "Listed"): "Class 1",
        (None, None, None): None,
    },
    race_cells.race_name: {
        "Foo Class 4 Bar": "FooBar",
        "Cup (Group 2) (Class 1)": "Cup (Group 2)",
        "Mares' Cup (Listed Race)": "Mares Cup",
        "(Listed)": None,
        "Long Mile Guaranteed (Group": "Long Mile Guaranteed (Group",
        "The Forte Mile Guaranteed Minimum Value £60000 (Group 2)": "Sandown Mile",
        "Forte Mile (Group 2)": "Forte Mile",
    },
    race_cells.race_type: {
        (5.0, "8 hurdles", "A Hurdle"): "Flat",
        (16.0, "12 Fences", "A Hurdle"): "Chase",
        (12.0, None, "Sales Bumper"): "NH Flat",
        (16.0, None, "Hire Purchase Stakes"): "Flat",
        (16.0, None, None): "Flat",
    },
    race_cells.sex_restriction: {
        "Colts & Fillies": "C & F",
        "Filles & Mares": "F & M",
        "Mares": "M",
        "Open": None,
    },
    race_cells.age_band: {"(0-85, 3yo+)": "3yo+", "(2-3yo, 4yo)": "4yo", "()": None},
    race_cells.rating_band: {"(3yo+, 0-85)": "0-85", "(2-3yo)": None},
    race_cells.surface: {
        "Good To Soft": "Turf",
        "Standard To Slow": "AW",
        "Muddy": "Dirt",
        "good": None,
    },
    race_cells.lengths_per_second: {
        ("flat", "Soft"): 5,
        ("flat", "Good To Soft"): 6,
        ("jumps", "HEAVY"): 4,
        ("jumps", "Standard To Slow"): 5,
        ("jumps", None): 5,
        (None, "Soft"): None,
    },
    race_cells.winning_time_text: {
        "1m 2s (slow by 1s)": "1m 2s",
        "0.0.00s (Fast By 59.1s)": "59.1s",
        "0.00s": "",
    },
    race_cells.duration_seconds: {
        "1m 12.50s": 72.5,
        "59.1s": 59.1,
        "standard time": None,
        "": None,
    },
    runner_cells.lengths: {
        "1¼": 1.25,
        "½": 0.5,
        "": 0,
        "lgnk": 0.4,
        "sht-hd": 0.1,
        "dist": 30,
        "?": None,
        None: None,
    },
    runner_cells.adjusted_margin: {(0.2, 4.0): 4.2, (0.2, 1.0): 1, (0.25, 4.0): 4},
    runner_cells.race_clock: {73.0: "1:13.00", 59.996: "0:60.00", 605.125: "10:05.12"},
    runner_cells.decimal_odds: {
        "11/4F": 3.75,
        "1/8": 1.12,
        "11/8": 2.38,
        "EvensJ": 2,
        "5/0": None,
        "&": None,
    },
    runner_cells.prize_money: {
        ("£4,187.20", "1"): 4187.2,
        ("£90", "DSQ"): None,
        ("£90", None): 90,
    },
    runner_cells.horse_name: {
        ("Tin Hat", " "): "Tin Hat (GB)",
        ("Ox", " (IRE)"): "Ox (IRE)",
        ("'", "(FR)"): None,
    },
    runner_cells.sire_name: {
        "Big (USA)": "Big (USA)",
        "Big": "Big (GB)",
        "(USA)": None,
    },
    runner_cells.damsire_name: {" (Grey) ": "Grey", "(Damsire Unregistered)": None},
    runner_cells.sex: {" b/br\xa0g ": "G", "f": "F", "a b c": None, "": None},
    runner_cells.one_line_comment: {
        " Led,  ran   on\r\nwell ": "Led -ran on well",
        " ": None,
    },
}


@pytest.mark.parametrize("rule", EXAMPLES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_values(spark, rule):
    assert evaluate_rule(spark, rule, list(EXAMPLES[rule])) == EXAMPLES[rule]


def test_race_name_replaces_class_marker_with_separator(spark):
    actual = evaluate_rule(
        spark, lambda title: race_cells.race_name(title, gap=" "), ["Foo Class 4 Bar"]
    )
    assert actual == {"Foo Class 4 Bar": "Foo Bar"}


def test_timestamp_in_session_dst_gap_is_preserved(spark):
    expected = {
        "31-3-2024 1:30": "01:30",
        "30-02-2024 14:30": None,
        "1-1-2024 24:00": None,
        "1-1-24 9:05": None,
    }
    assert (
        evaluate_rule(
            spark,
            lambda cell: dates.format_time_of_day(
                dates.parse_day_first_timestamp(cell)
            ),
            list(expected),
        )
        == expected
    )


def test_decimal_odds_match_python_rounding_for_small_fractions(spark):
    expected = {
        f"{a}/{b}": round(a / b + 1, 2) for a in range(120) for b in range(1, 120)
    }
    prices_df = make_df(spark, "sp string", [(sp,) for sp in expected])
    assert (
        dict(prices_df.selectExpr("sp", runner_cells.decimal_odds("sp")).collect())
        == expected
    )
