"""Tests for the command-line interface."""

import json

from hoofprint.analysis.queries import horse_form_history
from hoofprint.cli import main
from tests import builders
from tests.builders import DAY, write_tables
from tests.comparison import collect_tuples


def test_results_include_prices_loaded_from_csv_folder(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data",
        index_pages=[
            builders.make_daily_index(
                builders.make_result_path(10), builders.make_result_path(11)
            )
        ],
        result_pages=[
            builders.make_result_page(1, 10, builders.make_runner_rows("1", "Fast One"))
        ],
    )
    (tmp_path / "files").mkdir()
    (tmp_path / "files/ukwin04052024.csv").write_text(
        "event_dt,selection_name,bsp\n03-05-2024 14:35,Fast One,3.5\n"
    )
    (tmp_path / "settings.toml").write_text(
        "exchange_prices = true\n[fields.mine]\nbsp = true\nhorse = true\n"
    )

    assert (
        main(
            f"prices --data {data_dir} --csv-folder {tmp_path}/files --output {tmp_path}/prices".split(),
            spark,
        )
        == 0
    )
    options = f"--settings {tmp_path}/settings.toml --price-table {tmp_path}/prices --output {tmp_path}/out"
    assert (
        main(f"results --data {data_dir} -d 2024/05/03 -c 255 {options}".split(), spark)
        == 0
    )

    assert "1 races finished, 1 still open" in capsys.readouterr().out
    (part_file,) = (tmp_path / "out/course/255/all/2024_05_03").glob(
        "*/run-*/csv/part-*"
    )
    assert part_file.read_text() == "bsp,horse\n3.50,Fast One (IRE)\n"


def test_racecards_day_two_exports_day_after_run_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        meeting_feeds=[builders.make_meetings_feed(1, DAY, {"GB": [1]})],
        card_pages=[builders.make_card_page(1, DAY, "Quillmere", "14:00")],
        card_runners=[builders.make_runners_feed(1, 1)],
    )
    assert (
        main(
            f"racecards --data {data_dir} --output {tmp_path}/out --run-date 2024-05-02 --day 2".split(),
            spark,
        )
        == 0
    )
    (output_file,) = (tmp_path / "out/days").glob("*.json")
    assert (output_file.name, list(json.loads(output_file.read_text()))) == (
        "2024-05-03.json",
        ["GB"],
    )


def test_lists_and_searches_courses_and_regions(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path)

    def list_codes(*args):
        main([*args, "--data", data_dir], spark)
        return [entry.split()[0] for entry in capsys.readouterr().out.splitlines()]

    assert list_codes("courses") == ["8", "7", "255", "9"]
    assert list_codes("courses", "gb") == ["7", "255"]
    assert list_codes("courses", "PARK") == ["8", "9"]
    assert list_codes("regions", "ish") == ["gb", "ire"]


def test_query_writes_parquet_output(spark, awkward, tmp_path):
    assert (
        main(
            [
                "query",
                "race_types",
                "--data",
                awkward,
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "race_id",
        "race_type",
        "race_code",
    ]


def test_invalid_request_returns_exit_code_two(spark, tmp_path, capsys):
    assert (
        main(
            f"results --data {write_tables(tmp_path)} --output {tmp_path}/out -y 2020".split(),
            spark,
        )
        == 2
    )
    assert "needs a type" in capsys.readouterr().err


def test_capture_is_idempotent_and_visible_in_reports(spark, tmp_path, capsys):
    page = builders.make_result_page(1, 10, builders.make_runner_rows("1", "Fast One"))
    data_dir = write_tables(
        tmp_path, result_pages=[page], race_headers=[], runner_lines=[]
    )
    for expected_count in (1, 0):
        assert main(["capture", "--data", data_dir], spark) == 0
        assert capsys.readouterr().out.startswith(f"{expected_count} captures")
    assert collect_tuples(
        horse_form_history(spark, data_dir), "race_id", "horse_id"
    ) == [(10, 9_000_000_001)]


def test_queue_uses_updated_prices_and_rejects_missing_price_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        job_requests=[
            {
                "request_id": 1,
                "submitted_on": DAY,
                "date_arg": "2024/05/03",
                "clean_flag": False,
            }
        ],
        index_pages=[builders.make_daily_index(builders.make_result_path(10))],
        result_pages=[
            builders.make_result_page(1, 10, builders.make_runner_rows("1", "Fast One"))
        ],
    )
    (tmp_path / "settings.toml").write_text(
        "exchange_prices = true\n[fields.mine]\nbsp = true\npre_min = true\n"
    )
    options = f"--settings {tmp_path}/settings.toml --price-table {tmp_path}/prices --output {tmp_path}/out"
    for command in ("queue", "results -d 2024/05/03"):
        assert main(f"{command} --data {data_dir} {options}".split(), spark) == 2
    assert not (tmp_path / "out").exists()

    for bsp in ("3.5", "3.75"):
        write_tables(
            tmp_path / "data",
            exchange_prices=[builders.price(1, "Fast One", bsp=bsp, ppmin="2.50")],
        )
        assert (
            main(
                f"prices --data {data_dir} --output {tmp_path}/prices --compact recent".split(),
                spark,
            )
            == 0
        )
    assert main(f"queue --data {data_dir} {options}".split(), spark) == 0
    (part_file,) = (tmp_path / "out").glob("batch-*/csv/*/*/*/*/part-*")
    assert part_file.read_text() == "bsp,pre_min\n3.75,2.5\n"
