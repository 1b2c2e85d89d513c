"""Tests for the scans and shuffles in query plans when no input is small enough to broadcast."""

import time

import pyarrow.parquet as pq
import pytest

from hoofprint.archive.queries import finishing_times
from hoofprint.operators.extraction import Rule, extract
from hoofprint.results.pages import HEADER_RULES, RUNNER_RULES, validate_fetches
from hoofprint.sources.fetches import RESULT_URL, prune_by_keys
from hoofprint.sources.tables import FETCH_SCHEMA
from tests.builders import make_arrow_table, make_fetch, make_df, make_result_path
from tests.scans import find_nodes_with_column, session_without_aqe


@pytest.fixture(scope="module")
def large(spark):
    return session_without_aqe(spark)


def test_runner_lines_are_scanned_once_and_shuffled_only_by_line_and_by_capture(
    large, samples
):
    df = finishing_times(large, str(samples / "sf0.001"))
    assert (
        len(find_nodes_with_column(df, "Scan", "line_no")),
        len(find_nodes_with_column(df, "Exchange", "line_no")),
    ) == (1, 2)


def test_late_amendment_does_not_break_data_skipping(large, tmp_path):
    for year in range(10):
        fetch_ids = range(100 * year, 100 * year + 100)
        pages = [
            make_fetch(
                fetch_id, make_result_path(5 if fetch_id == 950 else fetch_id), "page"
            )
            for fetch_id in fetch_ids
        ]
        pq.write_table(
            make_arrow_table(FETCH_SCHEMA, pages), tmp_path / f"{year}.parquet"
        )
    pruned_df = prune_by_keys(
        RESULT_URL.parse(large.read.parquet(str(tmp_path))),
        make_df(large, "race_id bigint", [(5,), (6,)]),
    )
    assert sorted(row.fetch_id for row in pruned_df.collect()) == [5, 6, 950]
    (scan,) = find_nodes_with_column(pruned_df, "Scan", "body")
    assert scan.metrics().apply("numOutputRows").value() == 200


def test_unmatched_end_tags_are_parsed_in_linear_time(spark):
    def time_extraction(num_tags: int) -> float:
        # Synthetic malformed HTML.
        page_df = make_df(
            spark, "html string", [("<b>" * num_tags + "</i>" * num_tags + "<p>end",)]
        )
        start_time = time.perf_counter()
        assert extract(page_df, "html", "found", Rule("p")).first().found == "end"
        return time.perf_counter() - start_time

    assert time_extraction(10) + 15 > time_extraction(100_000)
