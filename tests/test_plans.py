"""Tests for requests, worklists and course dictionaries."""

import json
from datetime import date

import pytest

from hoofprint.errors import InvalidDictionary
from hoofprint.sources.dictionaries import read_dictionaries
from hoofprint.sources.tables import SCHEMAS
from tests.builders import COURSES, make_df, make_result_path

BAD_DATES = ["2023/02/29", "1986/12/31", "2025/01/01", "2024-05-01", " 2024/5/1"]
BAD_DATE_RANGES = ["2024/5/2-2024/5/1", "2024/5/1-", "2024/5/1-2024/5/2-2024/5/3"]
BAD_YEARS = ["2020-2019", "1986", "2025", "20x0", " 2020", "2019-2020-2021", "9" * 12]
REQUESTS = [
    (
        {"date_arg": "2024/5/1-2024/05/31", "region_arg": ""},
        "region/all/all/2024_05_01_2024_05_31",
    ),
    (
        {"year_arg": "2019-2019", "course_arg": "7", "type_arg": "jumps"},
        "course/7/jumps/2019",
    ),
    (
        {"date_file": "\r\n 2024-03-02 \r\n2020/1/1\n", "region_arg": "gb"},
        "region/gb/all/2024_03_02_2020_01_01",
    ),
    ({"type_arg": "Flat", "region_arg": "gb", "course_arg": "7"}, "bad_type"),
    ({"region_arg": "gb", "course_arg": "404"}, "scope_conflict"),
    ({"course_arg": "all"}, "bad_course"),
    ({"region_arg": "GB"}, "bad_region"),
    ({"date_arg": "x", "year_arg": "x"}, "mode_conflict"),
    ({"date_arg": "", "date_file": ""}, "no_mode"),
    *(({"date_arg": text}, "bad_date") for text in BAD_DATES + BAD_DATE_RANGES),
    *(
        ({"date_file": text}, "bad_date")
        for text in (" \n", "2024/5/1\n2024/5/2-2024/5/3")
    ),
    *(({"year_arg": text}, "bad_year") for text in BAD_YEARS),
    ({"year_arg": "1987-2024"}, "type_required"),
]


@pytest.fixture
def courses(spark):
    return make_df(spark, SCHEMAS["courses"], COURSES)


def write_dictionaries(directory, courses_by_region):
    (directory / "courses.json").write_text(json.dumps(courses_by_region, indent=2))
    (directory / "regions.json").write_text(
        json.dumps({"all": "All", "gb": "Britain", "zel": "São Zelmar"})
    )
    return str(directory)


@pytest.mark.parametrize(
    "courses_by_region",
    [
        {"all": {}, "gb": {"1": "A"}},
        {"all": {"1": "A"}},
        {"all": {"1": "A"}, "gb": {"1": "B"}},
        {"all": {"1": "A"}, "gb": {"1": "A"}, "zel": {"1": "A"}},
    ],
)
def test_inconsistent_dictionaries_are_rejected(spark, tmp_path, courses_by_region):
    with pytest.raises(InvalidDictionary):
        read_dictionaries(spark, write_dictionaries(tmp_path, courses_by_region))
