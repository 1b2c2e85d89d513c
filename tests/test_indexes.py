"""Tests that the fetch index and bucketed runner lines reduce scans and shuffles without changing results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from hoofprint.archive.queries import finishing_times
from hoofprint.cli import main
from hoofprint.sources.tables import FETCH_SCHEMA, Tables
from tests.awkward_archive import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    header,
    line,
    make_result_page,
    make_runner_rows,
    write_tables,
)
from tests.comparison import collect_tuples
from tests.scans import find_nodes_with_column, session_without_aqe


@pytest.fixture(scope="module")
def large(spark):
    return session_without_aqe(spark)


def land(data_dir, table_name: str, name: str, rows: list[dict]) -> None:
    (data_dir / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(FETCH_SCHEMA, rows),
        data_dir / f"{table_name}.parquet" / f"{name}.parquet",
    )


def test_bucketed_lines_avoid_shuffle_and_are_bypassed_when_stale(large, tmp_path):
    archive = generate_edge_case_tables()
    data_dir = write_tables(tmp_path, **archive)
    expected = collect_tuples(finishing_times(large, data_dir))
    for _ in range(2):
        assert (
            main(["index", "runner_lines", "--buckets", "4", "--data", data_dir], large)
            == 0
        )
    assert len(list(tmp_path.glob("indexes/runner_lines/build-*/rows/part-*"))) == 4

    bucketed_df = finishing_times(large, data_dir)
    assert not find_nodes_with_column(bucketed_df, "Exchange", "line_no")
    assert collect_tuples(bucketed_df) == expected

    latest_capture_id = max(header["capture_id"] for header in archive["race_headers"])
    write_tables(tmp_path, runner_lines=[line(latest_capture_id, 1)])
    assert finishing_times(large, data_dir).count() == 1


def test_new_captures_are_bucketed_without_rewriting_the_archive(large, tmp_path):
    def make_captures(capture_ids: range, num_runners: int = 2) -> dict:
        lines = [
            line(n, position, horse=f"Horse {n * position}")
            for n in capture_ids
            for position in range(1, num_runners + 1)
        ]
        return {
            "race_headers": [header(n, n) for n in capture_ids],
            "runner_lines": lines,
        }

    def refresh_and_count_rows(num_buckets: int = 4) -> list[int]:
        bucketed_table = Tables(large, data_dir).bucketed_lines()
        bucketed_table.refresh(num_buckets)
        assert collect_tuples(bucketed_table.current()) == collect_tuples(
            Tables(large, data_dir).scan("runner_lines")
        )
        return [
            large.read.parquet(f"{build_dir}/rows").count()
            for build_dir in bucketed_table.folders()
        ]

    data_dir = write_tables(tmp_path, **make_captures(range(5000)))
    assert refresh_and_count_rows() == [10_000]
    write_tables(tmp_path / "captures/batch-000001", **make_captures(range(5000, 5001)))
    assert Tables(large, data_dir).bucketed_lines().current() is None
    assert refresh_and_count_rows() == [10_000, 2]
    write_tables(tmp_path / "captures/batch-000002", **make_captures(range(5001, 5003)))
    assert refresh_and_count_rows() == [10_000, 6]
    assert not find_nodes_with_column(
        finishing_times(large, data_dir), "Exchange", "line_no"
    )
    assert finishing_times(large, data_dir).count() == 10_006

    write_tables(
        tmp_path / "captures/batch-000001",
        **make_captures(range(5000, 5001), num_runners=1),
    )
    assert refresh_and_count_rows() == [10_000, 5]
    assert (
        Tables(large, data_dir).bucketed_lines().folders()[0].endswith("build-000001")
    )
    assert refresh_and_count_rows(num_buckets=2) == [10_005]
