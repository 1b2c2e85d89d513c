"""Tests for merging CSV exports. The files are synthetic, and some rows are intentionally malformed."""

import gzip

import pytest

from hoofprint.cli import main
from hoofprint.errors import InvalidRequest
from hoofprint.results import imports
from hoofprint.results.imports import import_exports
from hoofprint.sources import csv_headers
from hoofprint.sources.listings import list_files
from tests.builders import DAY, make_runner_rows
from tests.comparison import collect_tuples
from tests.scans import find_nodes_with_column, session_without_aqe

RACE_CSV_PREFIX = "2024-05-03,Quillmere,14:35"
OLD_EXPORT_CSV = f"""date,course,off,horse,pos,dist_f,rpr,comment,tip
{RACE_CSV_PREFIX},Kept (GB),1,8.5f,90," Led, ""all""\nthe way",nap
{RACE_CSV_PREFIX},Amended (GB),2,8.5f,80,Second,
{RACE_CSV_PREFIX},Twin (GB),3,8.5f,–,,
{RACE_CSV_PREFIX},,4,8.5f,,,
2024-13-03,Quillmere,14:35,Undated (GB),5,8.5f,,,
"""
NEW_EXPORT_CSV = "RPR,date,course,off,horse,pos,ovr_btn\n"


def test_merge_takes_each_value_from_latest_export_with_that_column(spark, tmp_path):
    (tmp_path / "old results.csv").write_text(OLD_EXPORT_CSV)
    (tmp_path / "new").mkdir()
    compressed = gzip.compress(
        f"{NEW_EXPORT_CSV},{RACE_CSV_PREFIX},Amended (GB),DSQ,.5\n1,{RACE_CSV_PREFIX},Twin (GB)".encode()
    )
    (tmp_path / "new/1.csv.gz").write_bytes(compressed)
    (tmp_path / "new/2.csv").write_text(
        f"{NEW_EXPORT_CSV}2,{RACE_CSV_PREFIX},Twin (GB),9,1\n70,{RACE_CSV_PREFIX},twin (GB),PU,-\n"
    )
    export_paths = [str(tmp_path / name) for name in ("old results.csv", "new")]
    table_path = str(tmp_path / "table")
    imported = import_exports(spark, export_paths, table_path)

    assert collect_tuples(
        imported.rows(),
        "horse",
        "exports",
        "pos",
        "dist_f",
        "rpr",
        "ovr_btn",
        "comment_text",
    ) == [
        ("Amended (GB)", 2, "DSQ", 8.5, None, 0.5, "Second"),
        ("Kept (GB)", 1, "1", 8.5, 90, None, ' Led, "all"\nthe way'),
        ("Twin (GB)", 1, "3", 8.5, None, None, None),
        ("twin (GB)", 1, "PU", None, 70, None, None),
    ]
    assert collect_tuples(
        imported.rows().filter("pos = '1'"), "race_date", "other_fields"
    ) == [(DAY, {"tip": "nap"})]
    assert collect_tuples(
        imported.quarantine().selectExpr(
            "substring_index(file, '/', -1)", "record_no", "reason"
        )
    ) == [
        ("1.csv.gz", 2, "repeated_runner"),
        ("2.csv", 1, "repeated_runner"),
        ("old%20results.csv", 4, "no_key"),
        ("old%20results.csv", 5, "bad_date"),
    ]

    assert import_exports(spark, export_paths, table_path) == imported
    assert (
        main(
            [
                "import",
                "new",
                "old results.csv",
                "--data",
                str(tmp_path),
                "--output",
                table_path,
            ],
            spark,
        )
        == 0
    )
    reordered = import_exports(spark, export_paths[::-1], table_path)
    assert reordered.folder.endswith("build-000002")
    assert collect_tuples(
        reordered.rows().filter("exports = 2"), "pos", "rpr", "ovr_btn"
    ) == [("2", 80, 0.5)]


@pytest.mark.parametrize("names", [[], ["missing.csv"], ["."]])
def test_rejects_exports_without_files(spark, tmp_path, names):
    with pytest.raises(InvalidRequest, match="export"):
        import_exports(
            spark, [str(tmp_path / name) for name in names], str(tmp_path / "table")
        )


def test_header_detection_does_not_sort_record_cells(spark, tmp_path, monkeypatch):
    def materialize_spy(df, original_materialize=csv_headers.materialize):
        sort_nodes.extend(find_nodes_with_column(df, "Sort", "cells"))
        return original_materialize(df)

    sort_nodes, input_dirs = [], [str(tmp_path)]
    monkeypatch.setattr(csv_headers, "materialize", materialize_spy)
    (tmp_path / "a.csv").write_text(",\nHorse,pos\nAlpha,1\nBeta,2\n")
    (tmp_path / "b.csv").write_text("pos,horse\n3,Gamma\n")
    records_df = csv_headers.read_by_header(
        input_dirs, list_files(session_without_aqe(spark), input_dirs), ["horse"], 2
    )
    assert collect_tuples(records_df.selectExpr("record_no", "cells[places[0]]")) == [
        (1, "Alpha"),
        (1, "Gamma"),
        (2, "Beta"),
    ]
    assert not sort_nodes


def test_task_count_scales_with_records_and_all_duplicates_are_quarantined(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(imports, "RECORDS_PER_TASK", 5)
    horses = [*range(40), *range(6)]
    (tmp_path / "all.csv").write_text(
        NEW_EXPORT_CSV
        + "".join(f"{horse},{RACE_CSV_PREFIX},Horse {horse},1,0\n" for horse in horses)
    )
    imported = import_exports(
        spark, [str(tmp_path / "all.csv")], str(tmp_path / "table")
    )
    assert sorted(row.rpr for row in imported.rows().select("rpr").collect()) == list(
        range(6, 40)
    )
    assert (
        collect_tuples(imported.quarantine(), "reason") == [("repeated_runner",)] * 12
    )
    assert len(imported.rows().inputFiles()) > 6
