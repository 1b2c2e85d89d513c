"""Builders for small test source tables. All names, pages and feeds are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hoofprint.sources.origin import Origin
from hoofprint.sources.tables import SCHEMAS

HOST = Origin().host
DAY = date(2024, 5, 3)
NOON = datetime(2024, 5, 3, 12)

COURSES = [
    {
        "course_id": "255",
        "course": "Quillmere",
        "region_code": "gb",
        "region_name": "British Circuit",
    },
    {
        "course_id": "7",
        "course": "King's Heath (AW)",
        "region_code": "gb",
        "region_name": "British Circuit",
    },
    {
        "course_id": "8",
        "course": "Bellwick Park",
        "region_code": "ire",
        "region_name": "Irish Circuit",
    },
    {
        "course_id": "9",
        "course": "Wattle Park",
        "region_code": "aus",
        "region_name": "Southern Circuit",
    },
]

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become null."""
    fields = {
        name.strip("`"): ARROW_TYPES[data_type]
        for name, data_type in (field.split() for field in schema.split(","))
    }
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows],
        pa.schema(fields),
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in ({"courses": COURSES} | tables).items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def header(capture_id: int, race_id: int, **overrides) -> dict:
    defaults = {
        "race_date": DAY,
        "course_id": "255",
        "landed_at": NOON,
        "race_time": f"{DAY}T14:35",
        "distance": "1m",
    }
    return {"capture_id": capture_id, "race_id": race_id} | defaults | overrides


def line(capture_id: int, line_no: int, **overrides) -> dict:
    return {
        "capture_id": capture_id,
        "line_no": line_no,
        "pos": str(line_no),
        "colour_sex": "b g",
    } | overrides


def price(line_id: int, name: str | None, **overrides) -> dict:
    defaults = {
        "file_name": "ukwin03052024.csv",
        "landed_at": NOON,
        "event_dt": "03-05-2024 14:35",
        "bsp": "2.5",
    }
    return {"line_id": line_id, "selection_name": name} | defaults | overrides


def make_fetch(
    fetch_id: int, path: str, body: str | dict | None, status: int = 200
) -> dict:
    text = json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
    return {
        "fetch_id": fetch_id,
        "url": HOST + path,
        "fetched_at": NOON,
        "http_status": status,
        "body": text,
    }


def make_result_path(race_id: int, course_id: str = "255") -> str:
    return f"/results/{course_id}/somewhere/{DAY}/{race_id}"


def make_daily_index(*paths: str) -> dict:
    links = "".join(
        f'<li><a href="{path}" data-test-selector="link-listCourseNameLink">Result</a>'
        for path in paths
    )
    return make_fetch(
        1, f"/results/{DAY}", f"<html><body><ul>{links}</ul></body></html>"
    )


def make_runner_rows(
    pos: str,
    horse: str,
    margins: Iterable[str] = ("",),
    rating: str = "–",
    comment: str = "",
) -> str:
    spans = "".join(f"<span>{margin}</span>" for margin in margins)
    return f"""
    <tr class="rp-horseTable__mainRow">
      <td><span data-test-selector="text-horsePosition"> {pos} <sup class="rp-horseTable__pos__draw">&nbsp;(4)</sup>
          </span><span class="rp-horseTable__pos__length"> {spans}</span>
      <td><a data-test-selector="link-silk" href="/profile/owner/31/oak-2nd-venture">
            <img class="rp-horseTable__silk" src="https://silks.example/svg/31.svg"></a>
          <span class="rp-horseTable__saddleClothNo">3.</span>
          <a href="/profile/horse/9000000001/x" data-test-selector="link-horseName"> {escape(horse)} </a>
          <span class="rp-horseTable__horse__country">(IRE)</span><span class="rp-horseTable__horse__price">1/8F</span>
          <a href="/profile/jockey/11/x" data-test-selector="link-jockeyName"> Ann O&#39;Rider <i></i></a>
          <a href="/profile/trainer/21/x" data-test-selector="link-trainerName"> Bo Yard, Jnr </a>
      <td data-test-selector="horse-age">4
      <td class="narrow rp-horseTable__wgt"><span data-ending="st">9</span><span data-ending="lb">7</span>
          <span class="rp-horseTable__headGear">tp<i></i><sup> 1 </sup></span>
      <td data-ending="OR">{rating}<td data-ending="TS">{rating}<td data-ending="RPR">{rating}
    <tr data-test-selector="block-pedigreeInfoFullResults">
      <td> b g <a href="/profile/horse/41/p">Big Sire (USA)</a> - <a href="/profile/horse/42/p">Old Dam
           <span>(FR)</span></a> <a href="/profile/horse/43/p">(Grey Damsire)</a>
    <tr class="rp-horseTable__commentRow ng-cloak"><td>{escape(comment)}"""


def make_result_page(
    fetch_id: int,
    race_id: int,
    *runners: str,
    distance: str = "1m2½f",
    time: str = "2m 10.00s",
) -> dict:
    body = f"""<!DOCTYPE html><html><head><script>var row = '<tr class="rp-horseTable__mainRow">';</script></head><body>
    <main data-analytics-coursename="Quillmere" data-analytics-race-date-time="{DAY}T14:35:00+01:00">
      <!-- <span class="rp-raceTimeCourseName_condition">Unknown</span> -->
      <h2 class="rp-raceTimeCourseName__title">Spring <b>Mares'</b> Hurdle (Grade 2)</h2>
      <span class="rp-raceTimeCourseName_distanceDetail">Old, "rail" out</span>
      <span class="rp-raceTimeCourseName_ratingBandAndAgesAllowed">(0-85, 3yo+)</span>
      <span data-test-selector="block-distanceInd">{distance}</span>
      <span class="rp-raceTimeCourseName_condition">Soft</span>
      <div data-test-selector="text-prizeMoney">Prizes <span>1:</span> &pound;4,187.20 <span>2:</span> £900 </div>
      <table><tbody>{"".join(runners)}</tbody></table>
      <div class="rp-raceInfo"><ul><li><span class="rp-raceInfo__value">{time}</span>
        <span class="rp-raceInfo__value">110%</span><li><span class="rp-raceInfo__value">£6</span></ul></div>
    </main></body></html>"""
    return make_fetch(fetch_id, make_result_path(race_id), body)


def make_meetings_feed(
    fetch_id: int, day: date, races_by_region: dict[str | None, list[int]]
) -> dict:
    meetings = [
        {
            "venueUid": 7,
            "venueCountryCode": region,
            "races": [{"raceId": str(race), "raceClass": 4} for race in races],
        }
        for region, races in races_by_region.items()
    ]
    return make_fetch(fetch_id, f"/api/meetings/?date={day}", {"meetings": meetings})


def make_card_page(race_id: int, day: date, course: str, off_time: str | None) -> dict:
    race = {
        "startTime": off_time,
        "courseStyleName": course,
        "prizes": [{"position_no": 1, "prize_sterling": 90.5}],
    }
    course_info = {"shape": "oval", "bends": [1, {"x": None}]}
    state = {
        "meetings": {
            "byDate": {
                str(day): {
                    "races": {"byRaceId": {str(race_id): {"displayDistance": "6f"}}}
                }
            }
        },
        "racePage": {"data": {"race": race, "runners": [], "courseInfo": course_info}},
    }
    script = json.dumps({"props": {"pageProps": {"initialState": state}}})
    return make_fetch(
        race_id,
        f"/racecards/7/somewhere/{day}/{race_id}/",
        f'<script id="__NEXT_DATA__">{script}</script>',
    )


def make_runners_feed(fetch_id: int, race_id: int, *runners: dict) -> dict:
    runners_by_key = {
        str(900 - position): runner for position, runner in enumerate(runners)
    }
    return make_fetch(
        fetch_id, f"/cardrunners/{race_id}.json", {"runners": runners_by_key}
    )


def make_profile_page(
    fetch_id: int, horse_id: int, state: dict | str, status: int = 200
) -> dict:
    text = state if isinstance(state, str) else json.dumps(state, ensure_ascii=False)
    body = f"<body><div><script>nested()</script></div><script>\n window.PRELOADED_STATE = {text}; \n go()</script>"
    return make_fetch(
        fetch_id, f"/profile/horse/{horse_id}/some-horse/form", body, status
    )
