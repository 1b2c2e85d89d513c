"""Tests for canonical names against manually derived results for a synthetic archive."""

from datetime import date

from hoofprint.archive.register import NameRegister
from hoofprint.cli import main
from tests.builders import DAY, make_df, header, line, write_tables
from tests.comparison import collect_tuples

EARLIER_DATE = date(2020, 1, 1)


def test_selects_most_frequent_spelling_without_merging_ids_that_share_a_name(
    spark, tmp_path
):
    duplicate_line = line(
        2,
        1,
        horse_id=1,
        horse="Star",
        jockey_id=1,
        jockey="Émile",
        damsire_id=2,
        damsire="(Old Star)",
    )
    lines = [
        line(1, 1, horse_id=9, horse="Superseded"),
        *[duplicate_line] * 2,
        line(
            2,
            2,
            horse_id=2,
            horse=" Star ",
            jockey_id=1,
            jockey="Emile",
            damsire_id=2,
            damsire="(Old Star)",
        ),
        line(
            3,
            1,
            horse="No Id",
            jockey_id=1,
            jockey="Émile",
            trainer_id=1,
            trainer="b",
            sire_id=3,
        ),
        line(
            3,
            2,
            jockey_id=1,
            trainer_id=1,
            trainer="B",
            damsire_id=4,
            damsire="(Grey)",
            dam_id=5,
        ),
        line(3, 3, owner_id=1, owner_slug="b"),
        line(4, 1, pos="VOI", horse_id=8, horse="Void"),
    ]
    headers = [
        header(1, 10),
        header(2, 10),
        header(3, 11, race_date=EARLIER_DATE),
        header(4, 12),
    ]
    data_dir = write_tables(tmp_path / "data", race_headers=headers, runner_lines=lines)
    assert (
        main(
            ["register", "--data", data_dir, "--output", str(tmp_path / "names")], spark
        )
        == 0
    )

    register = NameRegister.newest(spark, str(tmp_path / "names"))
    assert collect_tuples(register.entries()) == [
        ("horse", 1, "Star (GB)", [], 1, DAY, DAY, 1),
        ("horse", 2, "Star (GB)", [], 3, DAY, DAY, 1),
        ("horse", 3, None, [], 1, EARLIER_DATE, EARLIER_DATE, 0),
        ("horse", 4, "Grey", [], 1, EARLIER_DATE, EARLIER_DATE, 0),
        ("horse", 5, None, [], 1, EARLIER_DATE, EARLIER_DATE, 0),
        ("jockey", 1, "Émile", ["Emile"], 4, EARLIER_DATE, DAY, 0),
        ("owner", 1, "B", [], 1, EARLIER_DATE, EARLIER_DATE, 0),
        ("trainer", 1, "B", ["b"], 2, EARLIER_DATE, EARLIER_DATE, 0),
    ]
    report_df = make_df(spark, "wins int, sire_id bigint", [(3, 1), (0, 404)])
    assert collect_tuples(
        register.with_name(report_df, "horse", "sire_id", "sire")
    ) == [(0, 404, None), (3, 1, "Star (GB)")]
