"""Test the streaming jobs, restarting from the checkpoint for each batch of input files."""

import os
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hoofprint.errors import InvalidRequest
from hoofprint.sinks.keyed_table import KeyedTable
from hoofprint.sources.tables import SCHEMAS, Tables
from hoofprint.streaming.card_changes import CardChangesJob
from hoofprint.streaming.price_pairs import ResultPriceJoinJob
from hoofprint.streaming.result_ingest import ResultIngestJob
from hoofprint.streaming.totals import (
    CourseDayCountsJob,
    HorseRecordsJob,
    HourlyTurnoverJob,
)
from tests import builders
from tests.builders import (
    DAY,
    NOON,
    make_fetch,
    header,
    line,
    price,
    make_result_page,
    make_runner_rows,
    make_runners_feed,
)
from tests.comparison import collect_tuples


class StreamJobHarness:
    """Test harness that runs one streaming job type with its own landing and output directories."""

    def __init__(self, spark, base_dir, job_type, **static_tables):
        self.tables = Tables(
            spark, builders.write_tables(base_dir / "data", **static_tables)
        )
        self.folder = base_dir
        self.job_type = job_type
        self.deliveries = 0

    def job(self):
        return self.job_type(
            self.tables, str(self.folder / "landing"), str(self.folder / "output")
        )

    def land(self, **rows_by_table):
        """Write landing files with an mtime a month before the previous batch's, simulating a restored backup."""
        self.deliveries += 1
        for table_name, rows in rows_by_table.items():
            path = self.folder / "landing" / table_name / f"{self.deliveries}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(builders.make_arrow_table(SCHEMAS[table_name], rows), path)
            mtime = (NOON - timedelta(days=30 * self.deliveries)).timestamp()
            os.utime(path, (mtime, mtime))

    def deliver(self, **rows_by_table):
        self.land(**rows_by_table)
        job = self.job()
        job.catch_up()
        return job


def list_temporary_resources(spark) -> set:
    """Return the session's scratch table paths and persisted RDD IDs."""
    scratch_paths = Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*")
    return {*scratch_paths, *spark.sparkContext._jsc.getPersistentRDDs().keySet()}


def test_result_pages_upsert_by_race_regardless_of_arrival_order(spark, tmp_path):
    two_runners = (make_runner_rows("1", "A"), make_runner_rows("2", "B"))
    void_runner = make_runner_rows("VOI", "A")
    harness = StreamJobHarness(spark, tmp_path, ResultIngestJob)
    initial_resources = list_temporary_resources(spark)
    harness.deliver(
        result_pages=[
            make_result_page(1, 10, *two_runners),
            make_result_page(5, 11, void_runner),
            make_result_page(2, 12, *two_runners),
        ]
    )
    job = harness.deliver(
        result_pages=[
            make_result_page(6, 10, make_runner_rows("1", "Amended")),
            make_result_page(4, 11, *two_runners),
            make_fetch(7, builders.make_result_path(12), None, 500),
        ]
    )
    expected = [(10, 6, "Amended (IRE)"), (12, 2, "A (IRE)"), (12, 2, "B (IRE)")]
    assert collect_tuples(job.result(), "race_id", "fetch_id", "horse") == expected
    assert collect_tuples(job.quarantine(), "fetch_id", "reason") == [(7, "http_error")]
    assert harness.deliver().table.batches.numbers() == [0, 1]
    assert list_temporary_resources(spark) <= initial_resources


def test_temporary_resources_do_not_leak_across_batches(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ResultIngestJob)
    initial_resources = list_temporary_resources(spark)
    for fetch_id in range(20):
        job = harness.deliver(
            result_pages=[
                make_result_page(
                    fetch_id, 10 + fetch_id % 2, make_runner_rows("1", "A")
                )
            ]
        )
        assert list_temporary_resources(spark) <= initial_resources
    assert collect_tuples(job.result(), "race_id", "fetch_id") == [(10, 18), (11, 19)]


def test_failure_after_upsert_does_not_double_count_on_restart(
    spark, tmp_path, monkeypatch
):
    def upsert_then_fail(self, df, batch_id, original_upsert=KeyedTable.upsert):
        original_upsert(self, df, batch_id)
        raise RuntimeError("stopped")

    harness = StreamJobHarness(spark, tmp_path, CourseDayCountsJob)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        harness.deliver(race_headers=[header(1, 10), header(2, 11, course_id="404")])
    monkeypatch.setattr("hoofprint.sinks.keyed_table.BATCHES_PER_SNAPSHOT", 1)
    job = harness.deliver(
        race_headers=[
            header(3, 10, landed_at=NOON + timedelta(days=900)),
            header(4, 12),
        ]
    )
    assert collect_tuples(job.result()) == [
        ("255", DAY, "GB", 3, 2, 1, 900),
        ("404", DAY, None, 1, 1, 0, 0),
    ]
    assert job.table.snapshots.numbers() == [1]


def test_turnover_deduplicates_records_without_state_store(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, HourlyTurnoverJob)
    harness.deliver(
        exchange_prices=[
            price(1, "A", pptradedvol="10"),
            price(2, None),
            price(3, "B", event_dt="never"),
        ]
    )
    job = harness.deliver(
        exchange_prices=[
            price(4, " a ", pptradedvol="10.0"),
            price(5, "B", bsp="1.5", iptradedvol="3"),
        ]
    )
    assert collect_tuples(job.result()) == [("GB", DAY, 14, 2, 10.0, 3.0, 1.5)]
    assert collect_tuples(
        spark.read.parquet(f"{job.output}/quarantine"), "line_id", "reason"
    ) == [(3, "bad_event_time")]
    assert not list(tmp_path.glob("output/checkpoints/turnover/state/*"))


def test_latest_horse_result_uses_race_date_not_arrival_order(spark, tmp_path):
    headers = [header(1, 10), header(2, 10), header(3, 11, race_date=date(2020, 1, 1))]
    latest_line = line(2, 2, horse_id=7, pos=" ", rpr="80")
    harness = StreamJobHarness(spark, tmp_path, HorseRecordsJob, race_headers=headers)
    harness.deliver(
        runner_lines=[
            latest_line,
            line(1, 1, horse_id=7, rpr="150"),
            line(2, 3, horse_id=8, pos="VOI"),
        ]
    )
    job = harness.deliver(
        runner_lines=[latest_line, line(3, 1, horse_id=7, rpr="95"), line(3, 2)]
    )
    assert collect_tuples(job.result()) == [(7, 2, 1, 95, DAY, 10, None)]


def test_amended_races_count_once_and_lines_can_arrive_before_header(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, HorseRecordsJob, race_headers=[header(1, 10)]
    )
    job = harness.deliver(
        runner_lines=[
            line(1, 1, horse_id=7),
            line(1, 2, horse_id=8),
            line(3, 1, horse_id=9),
        ]
    )
    assert collect_tuples(job.result(), "horse_id", "runs", "wins") == [
        (7, 1, 1),
        (8, 1, 0),
    ]

    builders.write_tables(
        tmp_path / "data", race_headers=[header(1, 10), header(2, 10), header(3, 11)]
    )
    job = harness.deliver(runner_lines=[line(2, 1, horse_id=7, pos="DSQ")])
    assert collect_tuples(job.result(), "horse_id", "runs", "wins") == [
        (7, 1, 0),
        (9, 1, 1),
    ]


def test_late_header_updates_results_without_new_lines(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, HorseRecordsJob, race_headers=[header(1, 10)]
    )
    job = harness.deliver(
        runner_lines=[
            line(1, 1, horse_id=7),
            line(2, 1, horse_id=8),
            line(2, 2, horse_id=7),
        ]
    )
    assert collect_tuples(job.result(), "horse_id", "runs", "wins") == [(7, 1, 1)]

    builders.write_tables(
        tmp_path / "data/captures/batch-000001", race_headers=[header(2, 10)]
    )
    assert collect_tuples(harness.deliver().result(), "horse_id", "runs", "wins") == [
        (7, 1, 0),
        (8, 1, 1),
    ]
    assert harness.deliver().table.batches.numbers() == [0, 1]


def test_late_card_version_is_applied_in_fetch_order(spark, tmp_path):
    def make_card_runner(horse_id, jockey_id, **extra_fields):
        return {"horseUid": horse_id, "jockeyUid": jockey_id, **extra_fields}

    harness = StreamJobHarness(spark, tmp_path, CardChangesJob)
    harness.deliver(
        card_runners=[
            make_runners_feed(
                1,
                10,
                make_card_runner(1, 5),
                make_card_runner(2, 6),
                make_card_runner(3, 7),
            ),
            make_runners_feed(
                9,
                10,
                make_card_runner(1, 4),
                make_card_runner(1, 5, weightCarriedLbs=120),
                make_card_runner(2, 6, nonRunner=True),
                {},
            ),
            make_runners_feed(2, 11, make_card_runner(4, 8)),
        ]
    )
    job = harness.deliver(
        card_runners=[
            make_runners_feed(5, 10, make_card_runner(1, None)),
            make_runners_feed(6, 11),
            make_fetch(20, "/cardrunners/10.json", "{"),
        ]
    )
    assert collect_tuples(job.result()) == [
        (10, 1, 3, 5, 120, 2, "declared"),
        (10, 2, 2, 6, None, 0, "non_runner"),
        (10, 3, 1, 7, None, 0, "removed"),
        (11, 4, 1, 8, None, 0, "removed"),
    ]


def test_joins_captures_and_prices_within_one_week_then_evicts_state(spark, tmp_path):
    # The week spans the end of DST in the session time zone, which must not extend the join window.
    start = datetime(2024, 10, 24, 12)
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    harness = StreamJobHarness(spark, tmp_path, ResultPriceJoinJob)
    harness.deliver(
        race_headers=[header(1, 10, landed_at=start)],
        exchange_prices=[price(1, "A", landed_at=start)],
    )
    harness.land(
        race_headers=[
            header(2, 11, landed_at=start + week),
            header(3, 12, landed_at=start + 9 * week),
        ],
        exchange_prices=[
            price(2, "B", landed_at=start + week),
            price(3, None, landed_at=start + week + microsecond),
            price(4, "D", landed_at=start + 20 * week),
        ],
    )
    job = harness.job()
    (query,) = job.start()
    query.awaitTermination()
    assert collect_tuples(job.result(), "capture_id", "line_id") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    assert (
        sum(
            progress.stateOperators[0].numRowsRemoved
            for progress in query.recentProgress
        )
        > 0
    )
    assert job.quarantine().isEmpty()


def test_record_too_late_to_join_is_quarantined(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ResultPriceJoinJob)
    harness.deliver(race_headers=[header(1, 10)], exchange_prices=[price(1, "A")])
    late_prices = [
        price(hours, "B", landed_at=NOON - timedelta(hours=hours)) for hours in (24, 48)
    ]
    job = harness.deliver(exchange_prices=late_prices)
    assert collect_tuples(job.result(), "capture_id", "line_id") == [(1, 1), (1, 24)]
    assert collect_tuples(job.quarantine(), "source", "line_id") == [
        ("exchange_prices", 48)
    ]


def test_salt_count_is_configurable_but_cannot_change_on_restart(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, partial(ResultPriceJoinJob, salts=64))
    job = harness.deliver(
        race_headers=[header(1, 10)],
        exchange_prices=[price(line_id, "A") for line_id in range(300)],
    )
    assert sorted(collect_tuples(job.result(), "capture_id", "line_id")) == [
        (1, line_id) for line_id in range(300)
    ]
    harness.job_type = ResultPriceJoinJob
    with pytest.raises(InvalidRequest, match="64 salts"):
        harness.deliver()
