"""Tests for type coercion of JSON feed values. All feeds are synthetic, with deliberate type mismatches."""

import json

import pytest
from hoofprint.session import RECOMMENDED_CONFIG
from hoofprint.sources.feed_json import with_parsed_json
from tests import builders
from tests.builders import DAY, make_fetch, make_df, write_tables
from tests.comparison import collect_records

SCHEMA = "struct<n: int, id: bigint, x: double, on: boolean, s: string, by: map<string, struct<ns: array<int>>>>"


def read(spark, *bodies: str) -> list[dict]:
    return collect_records(
        with_parsed_json(
            make_df(spark, "at int, body string", enumerate(bodies)), "body", SCHEMA
        ),
        "at",
    )


def test_equivalent_numeric_formats_parse_to_same_value(spark):
    literals = ["9", '"9"', "9.0", '" 9.00 "', "9e0", '"+9"']
    records = read(
        spark,
        *(
            f'{{"n": {literal}, "id": {literal}, "x": {literal}, "on": "true", "s": 4}}'
            for literal in literals
        ),
    )
    expected = {"n": 9, "id": 9, "x": 9.0, "on": True, "s": "4", "by": None}
    assert [(row["json"], row["rejects"]) for row in records] == [(expected, [])] * len(
        literals
    )
    (bigint_row,) = read(
        spark, '{"id": 900719925474099301.0, "n": "", "x": null, "on": 0}'
    )
    assert (
        bigint_row["json"]["id"],
        bigint_row["json"]["on"],
        bigint_row["rejects"],
    ) == (900719925474099301, False, [])


def test_invalid_value_is_nulled_and_reported_without_affecting_other_fields(spark):
    invalid_values = ["9.5", '"5f"', "true", "4000000000", "[9]", '{"a":9}', '"NaN"']
    for value, row in zip(
        invalid_values,
        read(spark, *(f'{{"n": {value}, "id": 7}}' for value in invalid_values)),
        strict=True,
    ):
        assert (row["json"]["n"], row["json"]["id"]) == (None, 7)
        assert row["rejects"] == [
            {"path": "$.n", "expected": "integer", "value": value}
        ]


def test_nested_type_mismatches_preserve_sibling_values_and_order(spark):
    body = '{"by": {"z": {"ns": [1, {}, "3"]}, "m": 5, "a": {"ns": "x"}}}'
    nested_row, duplicate_key_row, malformed_row = read(
        spark, body, '{"n": "9", "id": 1, "id": 2}', '{"n": "'
    )
    assert nested_row["json"]["by"] == [
        ("z", {"ns": [1, None, 3]}),
        ("m", None),
        ("a", {"ns": None}),
    ]
    types_by_path = {
        reject["path"]: reject["expected"] for reject in nested_row["rejects"]
    }
    assert types_by_path == {
        "$.by.z.ns[1]": "integer",
        "$.by.m": "struct",
        "$.by.a.ns": "array",
    }
    assert (
        duplicate_key_row["json"]["id"],
        [reject["path"] for reject in duplicate_key_row["rejects"]],
    ) == (2, ["$"])
    assert (malformed_row["json"], malformed_row["rejects"]) == (None, [])


def test_recommended_config_coerces_quoted_numbers_despite_duplicate_keys(spark):
    session = spark.newSession()
    config_key = "spark.sql.variant.allowDuplicateKeys"
    session.conf.set(config_key, RECOMMENDED_CONFIG[config_key])
    duplicate_field, duplicate_entry, duplicate_map = read(
        session,
        '{"n": "9", "id": 1, "id": "2", "x": "far"}',
        '{"by": {"z": {"ns": [1]}, "a": {"ns": ["2"]}, "z": {"ns": ["3"]}}}',
        '{"by": {"old": {"ns": [1]}}, "by": {"new": {"ns": ["2"]}}}',
    )
    assert (duplicate_field["json"]["n"], duplicate_field["json"]["id"]) == (9, 2)
    assert duplicate_field["rejects"] == [
        {"path": "$.x", "expected": "double", "value": '"far"'}
    ]
    assert (duplicate_entry["json"]["by"], duplicate_entry["rejects"]) == (
        [("z", {"ns": [3]}), ("a", {"ns": [2]})],
        [],
    )
    assert (duplicate_map["json"]["by"], duplicate_map["rejects"]) == (
        [("new", {"ns": [2]})],
        [],
    )


@pytest.fixture(scope="module")
def drifted(tmp_path_factory) -> str:
    races = [
        {"raceId": 5.0, "numberOfRunners": "9", "isHandicap": "maybe"},
        {"raceId": "TBC"},
    ]
    page = builders.make_card_page(5, DAY, "Quillmere", "14:00")
    page["body"] = page["body"].replace(
        '"startTime"', '"distanceYards": 1760.0, "distanceFurlongs": "1m", "startTime"'
    )
    jockeys = [
        {"id": 3.0, "overall": {"winsRuns": "1-4", "strikeRate": "25", "profit": "n/a"}}
    ]
    stats = {"horses": [{"id": "7", "going": {"winsRuns": "2-3"}}], "jockeys": jockeys}
    meetings = [{"venueUid": "5", "venueCountryCode": "GB", "races": races}]
    return write_tables(
        tmp_path_factory.mktemp("drifted"),
        meeting_feeds=[
            make_fetch(1, f"/api/meetings/?date={DAY}", {"meetings": meetings})
        ],
        card_pages=[page],
        card_runners=[
            builders.make_runners_feed(
                2, 5, {"horseUid": "7", "jockeyUid": 3, "draw": "wide"}, {"horseUid": 8}
            )
        ],
        card_stats=[
            make_fetch(3, f"/api/stats/?raceId=5&date={DAY}", {"stats": stats})
        ],
        horse_profiles=[
            builders.make_profile_page(
                4, 7, {"profile": {"horseUid": "7", "horseSex": "mare", "medical": 0}}
            )
        ],
    )


def test_plan_parses_variant_once_and_avoids_building_paths_per_value(spark):
    parsed_df = with_parsed_json(
        make_df(spark, "body string", [("{}",)]), "body", SCHEMA
    )
    plan = parsed_df._jdf.queryExecution().analyzed().toString()
    assert "try_variant_get" in plan and "concat($, lambda" not in plan
    assert plan.count("try_parse_json") == 1


def test_quoted_numbers_are_coerced_correctly_at_type_boundaries(spark):
    values = ["999999999", "-2147483648", "2147483648", "999999999999999999", "007"]
    records = read(
        spark,
        *(f'{{"n": "{value}", "id": "{value}", "x": "{value}"}}' for value in values),
    )
    for value, row in zip(map(int, values), records, strict=True):
        fits_int32 = -(2**31) <= value < 2**31
        assert [row["json"][name] for name in ("n", "id", "x")] == [
            value if fits_int32 else None,
            value,
            float(value),
        ]
        assert [reject["path"] for reject in row["rejects"]] == (
            [] if fits_int32 else ["$.n"]
        )
