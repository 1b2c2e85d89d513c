"""Tests for the archive's persisted tables and query plans."""

from datetime import date, timedelta
from functools import partial

from hoofprint.analysis.queries import trainer_rolling_form
from hoofprint.archive.amendments import RunnerTable
from hoofprint.archive.queries import finishing_times, race_distances
from hoofprint.archive.typed_tables import TypedArchive, build_typed_tables
from hoofprint.cli import main
from hoofprint.reports import TYPED_RUN_REPORTS
from hoofprint.results.captures import find_new_captures
from hoofprint.sources.tables import SCHEMAS, Tables
from tests.builders import (
    NOON,
    make_df,
    header,
    line,
    make_result_page,
    make_runner_rows,
    write_tables,
)
from tests.comparison import (
    assert_same_rows,
    run_queries_concurrently,
    run_reference_query,
    collect_records,
    collect_tuples,
)


def capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_typed_tables_quarantine_invalid_rows_and_can_be_rebuilt(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path / "data",
        race_headers=[
            header(1, 10),
            header(2, 10, distance="TBC"),
            header(3, 11, course_id="404", race_date=date(2019, 1, 1)),
            header(4, 12),
            header(5, 13),
        ],
        runner_lines=[
            line(1, 1),
            line(2, 1),
            line(3, 1, colour_sex="a b c"),
            line(5, 1, pos="VOI"),
            *[line(9, 1)] * 2,
        ],
    )
    first_build = build_typed_tables(Tables(spark, data_dir), str(tmp_path / "out"))
    assert collect_tuples(
        first_build.races(), "race_id", "year", "region", "dist_f"
    ) == [(10, 2024, "GB", None), (11, 2019, None, 8)]
    assert collect_tuples(first_build.quarantine(), "capture_id", "reason") == [
        (4, "no_lines"),
        (9, "no_header"),
    ]
    assert collect_tuples(first_build.unreadable_cells(), "race_id", "text") == [
        (10, "TBC"),
        (11, "a b c"),
    ]
    assert "PartitionFilters: [isnotnull(region" in capture_plan(
        first_build.runners().filter("region = 'GB'"), capsys
    )

    second_build = build_typed_tables(Tables(spark, data_dir), str(tmp_path / "out"))
    assert (
        TypedArchive.newest(spark, str(tmp_path / "out")) == second_build != first_build
    )
    assert collect_records(second_build.runs(), "race_id") == collect_records(
        first_build.runs(), "race_id"
    )


def test_reports_on_typed_tables_match_reference_queries(spark, awkward, tmp_path):
    options = f"--data {awkward} --typed-tables {tmp_path}/typed --output {tmp_path}/report".split()
    assert main(["query", "race_market_shares", *options], spark) == 2

    runs_df = build_typed_tables(Tables(spark, awkward), f"{tmp_path}/typed").runs()
    for name, future in run_queries_concurrently(
        {name: partial(query, runs_df) for name, query in TYPED_RUN_REPORTS.items()}
    ).items():
        assert_same_rows(future.result(), run_reference_query(name, awkward))

    assert main(["query", "race_names", *options], spark) == 2
    assert main(["query", "race_market_shares", *options], spark) == 0
    assert_same_rows(
        collect_records(spark.read.parquet(f"{tmp_path}/report")),
        run_reference_query("race_market_shares", awkward),
    )


def test_unparseable_distances_are_reported(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        race_headers=[header(1, 10), header(2, 11, distance="about a mile")],
    )
    report_path = str(tmp_path / "report")
    assert collect_tuples(
        race_distances(spark, data_dir, report_path), "race_id", "dist_m"
    ) == [(10, 1609), (11, None)]
    assert collect_tuples(spark.read.parquet(report_path), "race_id", "text") == [
        (11, "about a mile")
    ]


def test_merge_replaces_race_only_with_newer_capture(spark, tmp_path):
    runner_counts = {1: 3, 2: 2, 3: 2, 4: 2, 5: 1, 8: 1}
    all_lines = [
        line(capture_id, n + 1)
        for capture_id, count in runner_counts.items()
        for n in range(count)
    ] + [line(6, 1, pos="VOI")]
    runner_table = RunnerTable(spark, str(tmp_path))

    def merge_captures(*captures):
        headers_df = make_df(
            spark, SCHEMAS["race_headers"], [header(*capture) for capture in captures]
        )
        runner_table.merge(
            headers_df, make_df(spark, SCHEMAS["runner_lines"], all_lines)
        )

    merge_captures((1, 10), (2, 11), (3, 12))
    merge_captures((5, 10), (6, 11), (7, 12), (8, 13))
    merge_captures((4, 11), (5, 10))
    assert collect_tuples(
        runner_table.read(), "race_id", "line_no", "capture_id", "amended"
    ) == [(10, 1, 5, True), (13, 1, 8, False)]
    assert runner_table.table.batches.numbers() == [1, 2]


def test_find_new_captures_skips_stale_and_already_captured_pages(spark, tmp_path):
    pages = [
        make_result_page(race_id, race_id, make_runner_rows("1", f"Winner {race_id}"))
        for race_id in (10, 11, 12)
    ]
    archived_headers = [
        header(70, 10),
        header(71, 11, landed_at=NOON - timedelta(days=1)),
    ]
    tables = Tables(
        spark, write_tables(tmp_path, race_headers=archived_headers, result_pages=pages)
    )
    headers_df, lines_df = find_new_captures(tables)
    assert collect_tuples(
        headers_df.join(lines_df, "capture_id"),
        "capture_id",
        "race_id",
        "going",
        "horse",
    ) == [
        (83, 11, "Soft", "Winner 11"),
        (84, 12, "Soft", "Winner 12"),
    ]
    tables["race_headers"] = tables["race_headers"].union(headers_df)
    assert all(df.isEmpty() for df in find_new_captures(tables))


def test_report_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, awkward, capsys
):
    plan = capture_plan(trainer_rolling_form(spark, awkward), capsys)
    assert "struct<capture_id:bigint,line_no:int,pos:string,trainer_id:bigint>" in plan
    assert "comment_text" not in plan and "title" not in plan
    assert plan.count("row_number(), 1, Partial") == 2


def test_type_conversion_avoids_python_udfs_and_cross_joins(spark, awkward, capsys):
    plan = capture_plan(finishing_times(spark, awkward), capsys)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
