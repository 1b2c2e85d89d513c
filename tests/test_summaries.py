"""Test approximate aggregates against exact counts and ranks."""

import math
from collections import defaultdict

import pytest

from hoofprint.analysis.queries import approx_active_horses, approx_price_quantiles
from hoofprint.analysis.summaries import estimate_active_horses
from tests.comparison import run_reference_query, collect_tuples


@pytest.fixture(params=["awkward", "largest sample"])
def data(request, awkward, samples):
    return awkward if request.param == "awkward" else str(samples / "sf0.1")


def test_distinct_horse_estimates_are_within_tolerance_and_sketches_merge(
    spark, data, tmp_path
):
    horse_ids_by_group = defaultdict(list)
    for run in run_reference_query("runs", data):
        region = run["region"] or "UNKNOWN"
        for key in (
            [(region, str(run["race_date"].year)), (region, "*"), ("*", "*")]
            if run["horse_id"]
            else []
        ):
            horse_ids_by_group[key].append(run["horse_id"])
    sketches_path = str(tmp_path / "sketches")
    estimates = collect_tuples(approx_active_horses(spark, data, sketches_path))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(ids)) for key, ids in horse_ids_by_group.items()
    )
    for region, year, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(horse_ids_by_group[region, year])), rel=0.03, abs=1
        )

    spark.read.parquet(sketches_path).write.parquet(str(tmp_path / "again"))
    merged_estimates = collect_tuples(
        estimate_active_horses(spark, sketches_path, str(tmp_path / "again")).filter(
            "region = '*'"
        ),
        "horses",
    )
    assert merged_estimates == [
        (pytest.approx(len(set(horse_ids_by_group["*", "*"])), rel=0.03),)
    ]
