"""Tests for how keyed table write and lookup costs scale with history size."""

from functools import partial

from hoofprint.sinks.keyed_table import KeyedTable
from hoofprint.sources.arrivals import FileArrivalTracker
from hoofprint.streaming.totals import HorseRecordsJob
from tests.builders import header, line
from tests.comparison import collect_tuples
from tests.scans import sum_scan_metric, session_without_aqe
from tests.test_streaming import StreamJobHarness

SCHEMA = "key bigint, value string"


def rows(spark, start: int, end: int, salt: int = 0):
    keys_df = spark.range(start, end, numPartitions=1)
    return keys_df.selectExpr("id AS key", f"sha2(string(id + {salt}), 256) AS value")


def total_parquet_bytes(directory) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.upsert(rows(spark, 0, 100_000), 0)
    table.compact()
    initial_bytes = total_parquet_bytes(tmp_path)
    snapshot_bytes = total_parquet_bytes(tmp_path / "snapshot-000000")
    for batch_id in range(1, 151):
        table.upsert(rows(spark, 601 * batch_id, 601 * batch_id + 1, salt=1), batch_id)
    assert total_parquet_bytes(tmp_path) - initial_bytes < snapshot_bytes / 20
    assert len(table.folders()) <= 3
    updated_df = table.read().filter("value != sha2(string(key), 256)")
    assert (table.read().count(), collect_tuples(updated_df, "key")) == (
        100_000,
        [(601 * batch_id,) for batch_id in range(1, 151)],
    )


def test_lookup_prunes_partitions_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hoofprint.sinks.keyed_table.PARTITION_BYTES", 40_000)
    monkeypatch.setattr("hoofprint.sinks.keyed_table.LARGE_BATCH", 100_000)
    spark = session_without_aqe(spark)
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    table.upsert(rows(spark, 0, 10_000).union(spark.sql("SELECT NULL, 'keyless'")))
    table.upsert(rows(spark, 0, 2_000, salt=1))
    assert (
        table.snapshots.numbers() == [1, 2]
        and len(list(tmp_path.glob("snapshot-*/part=*"))) > 15
    )

    keys_df = spark.sql("SELECT 1500 AS key")
    assert (
        len(
            {file.rpartition("/")[0] for file in table.history_of(keys_df).inputFiles()}
        )
        == 2
    )
    assert collect_tuples(table.read(keys_df)) == collect_tuples(
        rows(spark, 1500, 1501, salt=1)
    )
    assert collect_tuples(table.read(spark.sql("SELECT bigint(NULL) AS key"))) == [
        (None, "keyless")
    ]
    assert table.read(keys_df.limit(0)).isEmpty()


def test_single_row_batch_scan_cost_does_not_scale_with_history(
    spark, tmp_path, monkeypatch
):
    def read_with_metrics(read_fn, scan_counts: list[int], *args):
        df = read_fn(*args)
        scan_counts.append(sum_scan_metric(df))
        return df

    def count_scanned_rows(num_races: int) -> int:
        headers = [header(race_id, race_id) for race_id in range(num_races)]
        harness = StreamJobHarness(
            session_without_aqe(spark),
            tmp_path / str(num_races),
            HorseRecordsJob,
            race_headers=headers,
        )
        scan_counts = []
        harness.deliver(
            runner_lines=[
                line(n, line_no, horse_id=(n + 100 * line_no) % num_races)
                for n in range(num_races)
                for line_no in (1, 2)
            ]
        )
        with monkeypatch.context() as patch:
            for cls, method_name in (
                (KeyedTable, "history"),
                (KeyedTable, "history_of"),
                (FileArrivalTracker, "batch"),
            ):
                spy = partial(read_with_metrics, getattr(cls, method_name), scan_counts)
                patch.setattr(cls, method_name, lambda *args, spy=spy: spy(*args))
            job = harness.deliver(runner_lines=[line(7, 3, horse_id=500)])
        assert collect_tuples(
            job.result().filter("horse_id = 500"), "runs", "wins"
        ) == [(3, 1)]
        return sum(scan_counts)

    assert 0 < count_scanned_rows(40_000) <= 1.2 * count_scanned_rows(4_000)
